"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.plans.limits import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    SHUFFLE_PARTITIONS_KEY,
)

MAX_HOT_KEYS = 1_000
SAMPLE_ROWS_PER_SALT = 100

# More salts per shuffle partition than this would not improve the balance any further.
SALTS_PER_PARTITION = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _deterministic_row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries, so no row is lost or duplicated in a shuffle.

    Floating-point columns are excluded, since a sum's last digits depend on row order. For the
    same reason, a collected array must be sorted.
    """
    return F.xxhash64(
        *(name for name, dtype in df.dtypes if dtype not in ("float", "double"))
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have too many ``rows`` for one task, detected lazily.

    They are estimated from a small sample and only affect salting, never a result. Any key
    outside the ``MAX_HOT_KEYS`` most frequent holds under a thousandth of the rows and is left to
    AQE skew join handling. ``max_rows`` is an upper bound on the row count, if one is known.
    """

    rows: DataFrame
    keys: Sequence[str]
    max_rows: float = math.inf

    @cached_property
    def pieces(self) -> dict[int, int]:
        """The hash of each hot key, mapped to its number of salts."""
        threshold = HOT_KEY_ROWS.of(self.rows)
        if self.max_rows <= threshold:
            return {}
        samples_per_salt = min(SAMPLE_ROWS_PER_SALT, threshold)
        sample = self.rows.select(F.xxhash64(*self.keys).alias("key")).sample(
            fraction=samples_per_salt / threshold, seed=0
        )
        hot_key_counts = (
            sample.groupBy("key")
            .count()
            .filter(f"count > {samples_per_salt}")
            .orderBy(F.desc("count"))
        )
        max_salts = SALTS_PER_PARTITION * int(
            self.rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
        )
        return {
            key: min(max_salts, math.ceil(n / samples_per_salt))
            for key, n in hot_key_counts.take(MAX_HOT_KEYS)
        }

    def split(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``_salt`` that splits the hot ``keys``. Identical rows get the same salt, so collapse duplicates first."""
        return facts.withColumn(
            "_salt",
            F.pmod(_deterministic_row_hash(facts), self._n_pieces(keys)).cast("int"),
        )

    def copy(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once for every ``_salt`` that ``split`` can assign to its key."""
        return lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._n_pieces(keys) - 1))
        )

    def _n_pieces(self, keys: Sequence[str]) -> Column:
        hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        map_entries = ", ".join(
            f"{key_hash}L, {n_salts}" for key_hash, n_salts in self.pieces.items()
        )
        return F.expr(
            f"IF({hash_sql} IN ({hot_hashes}), map({map_entries})[{hash_sql}], 1)"
        )


def no_hot_keys(df: DataFrame) -> HotKeys:
    """Return an empty ``HotKeys`` that skips sampling, for a ``df`` known to have few rows per join key."""
    return HotKeys(df, (), max_rows=0)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. ``lookup_rows`` is a guaranteed upper bound on the
    lookup's size; within the broadcast limit, the lookup is broadcast and the facts are not shuffled.
    Otherwise the facts of each hot key are salted and its lookup rows are replicated for every salt.

    The facts are sampled for hot keys unless ``hot`` supplies those of an upstream table.
    If ``hot`` has fewer key columns than the join, they correspond to the last columns of ``on``.
    """
    on = list(on)
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS.of(facts):
        return facts.join(F.broadcast(lookup), on, how)
    hot = hot or HotKeys(facts, on)
    if not hot.pieces:
        return facts.join(lookup, on, how)
    skewed_cols = on[-len(hot.keys) :]
    return (
        hot.split(facts, skewed_cols)
        .join(hot.copy(lookup, skewed_cols), [*on, "_salt"], how)
        .drop("_salt")
    )


def with_group_totals(
    df: DataFrame, key: str, *aggregates: str, n_groups: int | None = None
) -> DataFrame:
    """Add each group's SQL ``aggregates`` to its rows, without moving the group to one task as a window would.

    ``df`` is read twice, so it should be cheap or checkpointed. Rows with a null key are dropped.
    """
    totals = df.groupBy(key).agg(*map(F.expr, aggregates))
    return lookup_join(df, totals, [key], lookup_rows=n_groups)


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, n_tiles_col: str
) -> DataFrame:
    """Perform a many-to-many join that spreads the matches of a large key across tasks.

    ``n_tiles_col`` is an integer column on both sides, constant within a key. The key's left rows are
    split into that many tiles and its right rows are replicated to each tile.
    """
    salted = left.withColumn(
        "_tile", F.pmod(_deterministic_row_hash(left), F.col(n_tiles_col))
    ).drop(n_tiles_col)
    replicated = right.withColumn(
        "_tile", F.expr(f"explode(sequence(0L, `{n_tiles_col}` - 1))")
    ).drop(n_tiles_col)
    return salted.join(replicated, [on, "_tile"]).drop("_tile")
