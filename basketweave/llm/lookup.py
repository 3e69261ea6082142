"""Join per-document results back to their documents while shuffling as little text as possible."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.columns import unused_column_name
from basketweave.plans.joins import HotKeys
from basketweave.plans.limits import BROADCAST_ROWS
from basketweave.plans.tasks import get_sql_type

# The Bloom filter sets BITS_PER_KEY bits of one 64-bit word per key. Above KEYS_PER_WORD, half of all rows pass it.
BITS_PER_KEY, KEYS_PER_WORD = 3, 32


def look_up(
    df: DataFrame,
    key: Column,
    table: DataFrame,
    max_rows: int,
    *,
    one_to_one: bool = False,
) -> tuple[DataFrame, str]:
    """Left-join ``table`` on its unique ``key`` column; return the result and the name of the added struct column.

    The struct holds the matching row, or null. ``max_rows`` is an upper bound on the size of ``table``, counting
    each array element as a row. Within the broadcast limit, ``df`` is not shuffled. Above it, hot ids are salted,
    and a Bloom filter sized to that limit lets definite non-matches skip the shuffle, provided it is selective enough.

    The key must be a struct with a ``doc_id`` field, unless ``one_to_one`` indicates that each row has its own match.
    """
    match_col = unused_column_name(df)
    limit = BROADCAST_ROWS.of(df)
    key = key.cast(get_sql_type(table, "key"))
    right = table.select(F.struct("*").alias(match_col))
    if max_rows <= limit:
        return (
            df.join(F.broadcast(right), key == F.col(match_col)["key"], "left"),
            match_col,
        )
    salts = (
        {}
        if one_to_one
        else HotKeys(df.select(key["doc_id"].alias("doc_id")), ["doc_id"]).pieces
    )
    if one_to_one or max_rows > KEYS_PER_WORD * limit:
        return _salted_shuffle_join(df, key, right, salts), match_col
    candidates, misses = _split_by_bloom_filter(df, key, table, limit)
    return (
        _salted_shuffle_join(candidates, key, right, salts).union(
            misses.withColumn(match_col, F.lit(None))
        ),
        match_col,
    )


def _split_by_bloom_filter(
    df: DataFrame, key: Column, table: DataFrame, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``table`` and rows whose key definitely is not."""

    def word_index(col: Column) -> Column:
        return F.pmod(F.xxhash64(col), n_words)

    def bit_mask(col: Column) -> Column:
        positions = (F.hash(F.lit(seed), col) for seed in range(BITS_PER_KEY))
        return reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", F.expr("1L"), pos) for pos in positions),
        )

    tmp = unused_column_name(df)
    table_key = F.col("key")
    bloom = table.groupBy(word_index(table_key).alias("word")).agg(
        F.bit_or(bit_mask(table_key)).alias("bits")
    )
    joined = df.join(
        F.broadcast(bloom.select(F.struct("*").alias(tmp))),
        word_index(key) == F.col(tmp)["word"],
        "left",
    )
    might_match = F.coalesce(F.col(tmp)["bits"], F.lit(0)).bitwiseAND(
        bit_mask(key)
    ) == bit_mask(key)
    return joined.filter(might_match).drop(tmp), joined.filter(~might_match).drop(tmp)


def _salted_shuffle_join(
    df: DataFrame, key: Column, right: DataFrame, salts: dict[int, int]
) -> DataFrame:
    """Left-join ``right`` with a shuffle. ``salts`` maps the hash of each hot id to its number of salt buckets.

    The join key is projected to a column first, so text that is only hashed into the key is not shuffled.

    The rows of a hot id may all be identical, so the salt is derived from the input partition id.
    This is safe on retry: the task reads the same partition and assigns the same salt.
    """
    (match_col,) = right.columns
    right_key, key_col = F.col(match_col)["key"], unused_column_name(
        df.withColumn(match_col, F.lit(None))
    )
    if salts:
        salt_counts = F.map_from_arrays(
            F.lit(list(salts)).cast("array<bigint>"), F.lit(list(salts.values()))
        )
        n_left_salts, n_right_salts = (
            F.coalesce(
                F.try_element_at(salt_counts, F.xxhash64(col["doc_id"])), F.lit(1)
            )
            for col in (key, right_key)
        )
        right = right.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), n_right_salts - 1))
        )
        key = F.struct(
            key.alias("key"), (F.spark_partition_id() % n_left_salts).alias("piece")
        )
        right_key = F.struct(right_key.alias("key"), "piece")
    return (
        df.withColumn(key_col, key)
        .join(right.select(right_key.alias(key_col), match_col), key_col, "left")
        .drop(key_col)
    )
