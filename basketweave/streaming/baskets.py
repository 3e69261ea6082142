"""Streaming jobs for baskets, frequent pairs and frequent itemsets. A basket's rows may span micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.jobs.refreshing import BufferedItemsetStore
from basketweave.operators.baskets.cleaning import (
    BASKET_DAY_BUCKET_EXPR,
    validate_purchases,
    clean_purchases,
)
from basketweave.operators.baskets.model import Support, collect_basket_items
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_metrics
from basketweave.sinks.quarantine import get_invalid_lines
from basketweave.sinks.versioned import VersionedTable
from basketweave.sources.feeds import parse_tills
from basketweave.sources.lines import drop_headers
from basketweave.streaming.job import StreamJob


class TillBaskets(StreamJob):
    """Build baskets with more than ``more_than`` rows from till CSV lines, writing invalid lines to ``quarantine``."""

    keys = ("basket_id",)

    def __init__(self, spark: SparkSession, path: str, more_than: int):
        super().__init__(spark, path)
        self.more_than = more_than

    def updates(self, stream_df: DataFrame) -> DataFrame:
        baskets_df = collect_basket_items(
            clean_purchases(parse_tills(drop_headers(stream_df))),
            "basket_id",
            "product_id",
        )
        return baskets_df.filter(f"n_rows > {self.more_than:d}").withColumnRenamed(
            "items", "products"
        )

    def side_outputs(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "quarantine": get_invalid_lines(
                validate_purchases(parse_tills(drop_headers(stream_df)))
            )
        }


class FrequentPairs(StreamJob):
    """Maintain frequent product pairs and their exact support counts from a stream of purchases.

    Pairs are counted only among *tracked* products, whose support is at least half the threshold. Their
    number is bounded by twice the mean basket size divided by the relative support threshold, however long
    the stream runs. Each batch adds the pairs involving its new rows and reads only its baskets' day partitions.

    The full history is scanned when an untracked product becomes frequent. Every product with at least half
    the threshold is then tracked, so another product must gain the other half to trigger the next scan.
    """

    keys = ("product_a", "product_b")

    def __init__(self, spark: SparkSession, path: str, support: Support):
        super().__init__(spark, path)
        self.support = support
        self.rows = VersionedTable(
            spark,
            f"{path}/baskets",
            ["basket", "item"],
            partition=BASKET_DAY_BUCKET_EXPR,
        )
        self.items = VersionedTable(spark, f"{path}/products", ["item"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        # Add an empty-string sentinel item to every basket, so its support equals the basket count.
        return clean_purchases(stream_df).selectExpr(
            "basket_id AS basket", "explode(array(product_id, '')) AS item"
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.append_new(batch_df, batch_id)
        new_rows_df = self.rows.changes(batch_id)
        item_counts_df = new_rows_df.selectExpr(
            "item", "1L AS support", "false AS is_tracked"
        )
        if batch_id:
            item_counts_df = item_counts_df.union(self.items.read(batch_id - 1))
        items_df, n_baskets, n_rows, max_untracked_support = checkpoint_with_metrics(
            item_counts_df.groupBy("item").agg(
                F.expr("sum(support) AS support"),
                F.expr("any(is_tracked) AS was_tracked"),
            ),
            "max(IF(item = '', support, 0))",
            "sum(support)",
            "max(IF(item = '' OR was_tracked, 0, support))",
        )
        threshold = self.support.among(n_baskets)
        needs_full_scan = max_untracked_support >= threshold
        is_tracked = f"item != '' AND 2 * support >= {threshold} AND (was_tracked OR {needs_full_scan})"
        items_df = items_df.selectExpr("*", f"{is_tracked} AS is_tracked")
        self.items.replace(items_df.drop("was_tracked"), batch_id)

        tracked_df = items_df.filter("is_tracked").select("item", "was_tracked")
        max_tracked = 2 * n_rows // threshold
        basket_items_df = new_rows_df.selectExpr("*", "true AS is_new")
        if batch_id:
            affected_baskets_df = (
                None if needs_full_scan else new_rows_df.select("basket")
            )
            basket_items_df = basket_items_df.union(
                self.rows.read(batch_id - 1, only=affected_baskets_df).selectExpr(
                    "*", "false"
                )
            )
        pairs_df = self._added_pairs(basket_items_df, tracked_df, max_tracked)
        if batch_id:
            previous_pairs_df = self.table.read(batch_id - 1).drop("is_frequent")
            for key in self.keys:
                still_tracked_df = tracked_df.filter("was_tracked").selectExpr(
                    f"item AS {key}"
                )
                previous_pairs_df = lookup_join(
                    previous_pairs_df,
                    still_tracked_df,
                    [key],
                    "left_semi",
                    lookup_rows=max_tracked,
                )
            pairs_df = pairs_df.unionByName(previous_pairs_df)
        pair_counts_df = pairs_df.groupBy(*self.keys).agg(
            F.expr("sum(support) AS support")
        )
        self.table.replace(
            pair_counts_df.selectExpr("*", f"support >= {threshold} AS is_frequent"),
            batch_id,
        )

    @staticmethod
    def _added_pairs(
        basket_items_df: DataFrame, tracked_df: DataFrame, max_tracked: int
    ) -> DataFrame:
        basket_items_df = lookup_join(
            basket_items_df, tracked_df, ["item"], lookup_rows=max_tracked
        ).selectExpr("basket", "item", "is_new OR NOT was_tracked AS is_new")
        affected_df = basket_items_df.join(
            basket_items_df.filter("is_new").select("basket").distinct(),
            "basket",
            "left_semi",
        )
        item_lists_df = affected_df.groupBy("basket").agg(
            F.expr("collect_list(IF(is_new, item, NULL)) AS new"),
            F.expr("collect_list(IF(is_new, NULL, item)) AS old"),
        )
        pairs_df = item_lists_df.selectExpr(
            "new", "old", "posexplode(new) AS (pos, a)"
        ).selectExpr("a", "explode(concat(old, slice(new, 1, pos))) AS b")
        return pairs_df.selectExpr(
            "least(a, b) AS product_a", "greatest(a, b) AS product_b", "1L AS support"
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("is_frequent").drop("is_frequent")


class FrequentItemsets(StreamJob):
    """Maintain frequent itemsets of any size and their exact support counts from a stream of purchases.

    Each batch recounts the baskets it affects. See ``BufferedItemsetStore`` for when the full history is
    scanned and how ``slack`` makes that rare. The rows, counts and result are committed in sequence under the
    batch id, so after a failure between commits, the replayed batch performs only the remaining ones.
    """

    keys = ("itemset",)

    def __init__(
        self, spark: SparkSession, path: str, support: Support, slack: float = 0.8
    ):
        super().__init__(spark, path)
        self.store = BufferedItemsetStore(spark, path, support, slack)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("txn_date", "customer_id", "product_id")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(self.store.absorb(batch_df, batch_id), batch_id)
