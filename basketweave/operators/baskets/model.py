"""Data model for baskets and support thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.plans.joins import HotKeys, lookup_join
from basketweave.plans.limits import WIDE_BASKET_ITEMS
from basketweave.plans.lineage import checkpoint_with_count, checkpoint_with_metrics


@dataclass(frozen=True)
class Support:
    """An inclusive support threshold: at least ``count`` baskets and at least a fraction ``share`` of all baskets."""

    count: int = 1
    share: float = 0.0

    def __post_init__(self) -> None:
        if self.count < 1 or not 0 <= self.share <= 1:
            raise ValueError(
                f"expected a positive count and a share from 0 to 1, not {self}"
            )

    def among(self, n_baskets: int) -> int:
        """Return the minimum support count for ``n_baskets`` baskets, using exact arithmetic."""
        return max(self.count, math.ceil(Fraction(str(self.share)) * n_baskets))

    def among_column(self, n_baskets_col: str) -> Column:
        """Return the equivalent of ``among`` as an expression over a column of basket counts."""
        numerator, denominator = Fraction(str(self.share)).as_integer_ratio()
        return F.expr(
            f"greatest({self.count}L, (`{n_baskets_col}` * {numerator}BD + {denominator - 1}BD) div {denominator}BD)"
        )


class BasketSizes(NamedTuple):
    """A checkpoint of ``scope, basket, n_items``, with counts of all baskets and of those above the width limit."""

    sizes: DataFrame
    n_baskets: int
    n_wide: int

    @classmethod
    def of(cls, sizes: DataFrame) -> BasketSizes:
        return cls(
            *checkpoint_with_metrics(
                sizes,
                "count(*)",
                f"sum(IF(n_items > {WIDE_BASKET_ITEMS.of(sizes)}, 1, 0))",
            )
        )


class Baskets:
    """Baskets in long format, as distinct ``scope, basket, item`` rows, which supports baskets of any size.

    Each ``scope`` is mined independently and defaults to 0. ``max_rows`` is an upper bound on the
    row count, and therefore on the number of baskets and items. The rows are scanned many times,
    so they should be materialized or checkpointed.
    """

    def __init__(
        self, rows: DataFrame, max_rows: int, basket_sizes: BasketSizes | None = None
    ):
        self.rows = rows
        self.max_rows = max_rows
        self._census = basket_sizes
        self._hot_items = HotKeys(rows, ["item"], max_rows)
        self._hot_baskets = HotKeys(rows, ["basket"], max_rows)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        scope: Column | None = None,
        more_than: int = 0,
        *,
        scope_of_key: Column | None = None,
    ) -> Baskets:
        """Build baskets from ``df``, dropping rows with a null basket or item.

        Only baskets with more than ``more_than`` rows, counted before deduplication, are kept. ``scope``
        must never be null; wrap a nullable column in a struct. A scope that depends only on the ``basket``
        column can be passed as ``scope_of_key``, which is evaluated after deduplication.
        """
        scope = F.lit(0) if scope is None else scope
        renamed_df = df.select(
            scope.alias("scope"),
            F.expr(f"`{basket_col}` AS basket"),
            F.expr(f"`{item_col}` AS item"),
        )
        item_counts = (
            renamed_df.filter("basket IS NOT NULL AND item IS NOT NULL")
            .groupBy("scope", "basket", "item")
            .count()
        )
        if scope_of_key is not None:
            item_counts = item_counts.withColumn("scope", scope_of_key)
        if not more_than:
            return cls(*checkpoint_with_count(item_counts.drop("count")))
        all_baskets = cls(*checkpoint_with_count(item_counts))
        sizes = all_baskets.rows.groupBy("scope", "basket").agg(
            F.expr("count(*) AS n_items"), F.expr("sum(count) AS n")
        )
        filtered_sizes = BasketSizes.of(sizes.filter(f"n > {more_than:d}").drop("n"))
        filtered_rows = all_baskets.join_on_basket(
            all_baskets.rows.drop("count"),
            filtered_sizes.sizes,
            filtered_sizes.n_baskets,
            "left_semi",
        )
        return cls(*checkpoint_with_count(filtered_rows), filtered_sizes)

    @property
    def census(self) -> BasketSizes:
        if self._census is None:
            self._census = BasketSizes.of(
                self.rows.groupBy("scope", "basket").agg(F.expr("count(*) AS n_items"))
            )
        return self._census

    @property
    def sizes(self) -> DataFrame:
        return self.census.sizes

    @property
    def n_baskets(self) -> int:
        return self.census.n_baskets

    def wide(self) -> tuple[DataFrame, int]:
        """Return the ``sizes`` rows of the baskets too wide to collect into an array, and their count."""
        return (
            self.sizes.filter(f"n_items > {WIDE_BASKET_ITEMS.of(self.rows)}"),
            self.census.n_wide,
        )

    def item_supports(self) -> DataFrame:
        """Return ``item, support`` aggregated across all scopes."""
        return self.rows.groupBy("item").agg(F.expr("count(*) AS support"))

    def threshold(self, support: Support | int) -> int:
        """Resolve ``support`` to a minimum support count for these baskets."""
        support = support if isinstance(support, Support) else Support(support)
        return support.among(self.n_baskets) if support.share else support.count

    def join_on_item(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        lookup_rows: int,
        how: str = "inner",
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``lookup_join`` on ``within`` and ``item`` for rows derived from these baskets, salting hot items."""
        return lookup_join(
            rows,
            lookup,
            [*within, "item"],
            how,
            lookup_rows=lookup_rows,
            hot=self._hot_items,
        )

    def join_on_basket(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        lookup_rows: int,
        how: str = "inner",
        within: Sequence[str] = ("scope",),
    ) -> DataFrame:
        """Run ``lookup_join`` on ``within`` and ``basket`` for rows derived from these baskets, salting hot baskets."""
        return lookup_join(
            rows,
            lookup,
            [*within, "basket"],
            how,
            lookup_rows=lookup_rows,
            hot=self._hot_baskets,
        )


def collect_basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return ``basket_id, n_rows, items``: each basket's row count, including duplicates, and sorted distinct items.

    Use this for batch or streaming output that requires one row per basket. Mining uses
    ``Baskets`` instead, which never needs a whole basket to fit in one row.
    """
    return (
        df.dropna(subset=[basket_col, item_col])
        .groupBy(F.col(basket_col).alias("basket_id"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"sort_array(collect_set(`{item_col}`)) AS items"),
        )
    )


def size_percentiles(
    df: DataFrame, basket_col: str, item_col: str, percentiles: tuple[int, ...]
) -> DataFrame:
    """Return ``size_kind, pct, size``: approximate percentiles of ``rows`` and distinct ``products`` per basket.

    Each result is an observed basket size whose rank is within 0.1% of the requested percentile.
    """
    sizes = df.groupBy(basket_col).agg(
        F.expr("count(*) AS n_rows"), F.count_distinct(item_col).alias("n_items")
    )
    unpivoted_sizes = sizes.selectExpr(
        "stack(2, 'rows', n_rows, 'products', n_items) AS (size_kind, size)"
    )
    estimates = unpivoted_sizes.groupBy("size_kind").agg(
        F.percentile_approx("size", [pct / 100 for pct in percentiles], 1_000).alias(
            "sizes"
        )
    )
    return estimates.select(
        "size_kind",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), "sizes")).alias("pct", "size"),
    )
