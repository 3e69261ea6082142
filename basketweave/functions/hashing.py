"""String hashing compatible with Java's ``String.hashCode``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_bucket(column: str, n_buckets: int) -> Column:
    """Compute Java's ``String.hashCode`` of a column modulo ``n_buckets``. Null and empty strings map to 0.

    The hash applies ``h = 31h + c`` to each UTF-16 code unit in 32-bit arithmetic, so a character
    outside the Basic Multilingual Plane is hashed as its surrogate pair.
    """
    if n_buckets < 1:
        raise ValueError(f"n_buckets must be positive, not {n_buckets}")
    unsigned_hash_sql = f"""aggregate(
        transform(split(coalesce(`{column}`, ''), ''), letter -> ascii(letter)),
        0L,
        (h, c) -> IF(c < 65536,
                     31 * h + c,
                     31 * (31 * h + 55296 + shiftright(c - 65536, 10)) + 56320 + (c & 1023)) & 4294967295L
    )"""
    return F.expr(
        f"CAST(pmod(shiftright(shiftleft({unsigned_hash_sql}, 32), 32), {n_buckets:d}) AS INT)"
    )
