"""String helpers for cleaning and formatting IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes."""
    return F.replace(text, F.lit('"'))


def strip_leading_zeros(text: Column | str) -> Column:
    """Remove leading zeros (``007`` to ``7``, ``0A0`` to ``A0``), leaving all-zero IDs unchanged."""
    return F.regexp_replace(text, "^0++(?=[^0])", "")


def quoted_list(values: Column | str, separator: str = ", ") -> Column:
    """Format an array of strings as ``'a', 'b'``."""
    quote = F.lit("'")
    return F.concat(quote, F.array_join(values, f"'{separator}'"), quote)


def quoted_tuple(values: Column | str) -> Column:
    """Format an array of strings as ``('a', 'b')``."""
    return F.concat(F.lit("("), quoted_list(values), F.lit(")"))
