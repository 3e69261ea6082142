"""Materialized results that are refreshed incrementally instead of being fully recomputed.

Each stores its input and its result in separate tables with matching version numbers. The input is
committed first and the result is derived from the committed changes, so if a run fails between the
two commits, the next run catches up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.jobs.merging import ReviewStore
from basketweave.operators.baskets.cleaning import (
    BASKET_DAY_BUCKET_EXPR,
    clean_purchases,
)
from basketweave.operators.baskets.containment import baskets_containing, count_itemsets
from basketweave.operators.baskets.lattice import next_candidates
from basketweave.operators.baskets.mining import filter_by_support, frequent_itemsets
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.operators.reviews.cities import city_totals
from basketweave.plans.joins import union_all
from basketweave.plans.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    stage,
)
from basketweave.sinks.versioned import VersionedTable


class CityAverages:
    """Per-city star totals against a static business table, updated incrementally as reviews are added and edited."""

    def __init__(self, businesses: DataFrame, path: str):
        self.businesses = businesses
        self.reviews = ReviewStore(businesses.sparkSession, path)
        self.totals = VersionedTable(
            businesses.sparkSession, f"{path}/city_totals", ["city"]
        )

    def load(self, reviews: DataFrame) -> None:
        """Initialize the review store and city totals from ``reviews``, deduplicated by ID."""
        self.reviews.load(
            reviews.select("review_id", "business_id", "stars", "review_date")
        )
        self.totals.replace(
            city_totals(self.reviews.table.read(), self.businesses),
            self.reviews.table.version,
        )

    def refresh(self, feed_path: str, strict: bool = False) -> None:
        """Merge a review feed, adding upserted rows to the totals and subtracting the rows they replace."""
        self.reviews.merge(feed_path, strict)
        reviews_table = self.reviews.table
        for version in range(self.totals.version + 1, reviews_table.version + 1):
            upserted = reviews_table.changes(version)
            replaced = reviews_table.read(
                version - 1, only=upserted.select("review_id")
            )
            deltas = upserted.selectExpr("*", "1 AS sign").union(
                replaced.selectExpr("*", "-1")
            )
            by_city = (
                self.totals.read()
                .union(city_totals(deltas, self.businesses, weight="sign"))
                .groupBy("city")
            )
            totals = by_city.agg(
                F.expr("sum(n_review) AS n_review"), F.expr("sum(star_sum) AS star_sum")
            )
            self.totals.replace(totals.filter("n_review > 0"), version)

    def compare_with(self, version: int) -> DataFrame:
        """Compare ``version`` with the latest one. Return ``city, n_before, stars_before, n_after, stars_after``."""
        snapshots = {"before": self.totals.read(version), "after": self.totals.read()}
        agg_exprs = []
        for state in snapshots:
            agg_exprs += [
                F.expr(f"sum(IF(state = '{state}', n_review, 0)) AS n_{state}"),
                F.expr(
                    f"max(IF(state = '{state}', star_sum / n_review, NULL)) AS stars_{state}"
                ),
            ]
        combined = union_all(
            totals.withColumn("state", F.lit(state))
            for state, totals in snapshots.items()
        )
        return combined.groupBy("city").agg(*agg_exprs)


class ItemsetStore:
    """Customer-day baskets and their frequent itemsets, updated incrementally as purchases arrive.

    ``counts`` holds the support of every frequent itemset and of the negative border: the infrequent itemsets
    whose proper subsets are all frequent (Thomas et al., 1997). The empty itemset holds the basket count. Each
    batch updates these counts using only the baskets it affects. The full history is scanned only when a border
    itemset becomes frequent and generates new candidates to count.
    """

    def __init__(self, spark: SparkSession, path: str, support: Support):
        self.support = support
        self.rows = VersionedTable(
            spark,
            f"{path}/baskets",
            ["basket", "item"],
            partition=BASKET_DAY_BUCKET_EXPR,
        )
        self.itemsets = VersionedTable(
            spark, f"{path}/itemsets-{support.count}-{support.share}", ["itemset"]
        )
        self.counts = VersionedTable(
            spark, f"{path}/counts-{support.count}-{support.share}", ["itemset"]
        )

    def load(self, purchases: DataFrame) -> None:
        """Add ``purchases`` to any existing baskets and mine the itemsets from scratch."""
        self.rows.append_new(self._as_rows(purchases))
        self._mine()

    def refresh(self, purchases: DataFrame) -> DataFrame:
        """Merge new purchases. Return ``itemset, old_support, new_support, outcome`` (kept, gained or lost)."""
        self.rows.append_new(self._as_rows(purchases))
        changed_baskets = self._touched(self.counts.version)
        counts, n_before, n_after = self._recount(changed_baskets)
        old_threshold = self.support.among(n_before)
        threshold = self.support.among(n_after)
        counts = self._follow_promotions(counts, changed_baskets, threshold)
        self._save(counts.filter("is_needed").select("itemset", "support"), threshold)
        return counts.filter(
            f"size(itemset) > 0 AND (old >= {old_threshold} OR support >= {threshold})"
        ).selectExpr(
            "itemset",
            "old AS old_support",
            "support AS new_support",
            f"IF(old < {old_threshold}, 'gained', IF(support < {threshold}, 'lost', 'kept')) AS outcome",
        )

    def _mine(self) -> None:
        baskets = self._baskets()
        frequent = checkpoint(
            frequent_itemsets(baskets, self.support).select("itemset", "support")
        )
        negative_border = _counted(
            baskets,
            checkpoint(
                _generate_apriori_candidates(frequent).join(
                    frequent, "itemset", "left_anti"
                )
            ),
        )
        counts = union_all(
            [
                _count_base_itemsets(baskets, "1L"),
                frequent.filter("size(itemset) > 1"),
                negative_border,
            ]
        )
        self._save(checkpoint(counts), baskets.threshold(self.support))

    def _recount(self, changed_baskets: Baskets) -> tuple[DataFrame, int, int]:
        """Apply support deltas to the stored itemsets and all single items.

        Return the counts (``old`` and current ``support``), the previous basket count and the current basket count.
        """
        stored_counts = self.counts.read()
        deltas = _count_base_itemsets(changed_baskets, "scope").union(
            _compute_support_deltas(
                changed_baskets, stored_counts.filter("size(itemset) > 1")
            )
        )
        return checkpoint_with_metrics(
            _sum_by_itemset(
                stored_counts.selectExpr("*", "support AS old").union(
                    deltas.selectExpr("*", "0L")
                )
            ),
            *(
                f"max(IF(size(itemset) = 0, {support_col}, 0))"
                for support_col in ("old", "support")
            ),
        )

    def _follow_promotions(
        self, counts: DataFrame, changed_baskets: Baskets, threshold: int
    ) -> DataFrame:
        """Extend ``counts`` to cover the new negative border. Itemsets beyond it are not flagged ``is_needed``."""
        all_baskets = None
        while True:
            candidates = stage(
                _generate_apriori_candidates(filter_by_support(counts, threshold))
            )
            new_candidates, n_new_candidates = checkpoint_with_count(
                candidates.join(counts, "itemset", "left_anti")
            )
            if not n_new_candidates:
                flagged = counts.join(
                    candidates.withColumn("is_needed", F.lit(True)), "itemset", "left"
                )
                return flagged.withColumn(
                    "is_needed", F.expr("size(itemset) < 2 OR is_needed")
                )
            all_baskets = all_baskets or self._baskets()
            new_counts = _counted(all_baskets, new_candidates).selectExpr(
                "*", "support AS old"
            )
            negated_deltas = _compute_support_deltas(
                changed_baskets, new_candidates
            ).selectExpr("itemset", "0L", "-support")
            counts = stage(
                counts.union(_sum_by_itemset(new_counts.union(negated_deltas)))
            )

    def _save(self, counts: DataFrame, threshold: int) -> None:
        frequent = filter_by_support(counts, threshold).selectExpr(
            "itemset", "size(itemset) AS size", "support"
        )
        self.itemsets.replace(frequent.filter("size > 0"), self.rows.version)
        self.counts.replace(counts, self.rows.version)

    @staticmethod
    def _as_rows(purchases: DataFrame) -> DataFrame:
        return clean_purchases(purchases).selectExpr(
            "basket_id AS basket", "product_id AS item"
        )

    def _baskets(self) -> Baskets:
        """Return all baskets, checkpointed to avoid repeatedly scanning the store's many files."""
        return Baskets(
            *checkpoint_with_count(self.rows.read().selectExpr("0 AS scope", "*"))
        )

    def _touched(self, since_version: int) -> Baskets:
        """Return baskets changed after ``since_version``: previous contents in scope -1, current in scope 1."""
        added_rows = union_all(
            self.rows.changes(version)
            for version in range(since_version + 1, self.rows.version + 1)
        )
        previous_rows = self.rows.read(since_version, only=added_rows.select("basket"))
        scoped_rows = previous_rows.selectExpr(
            "explode(array(-1, 1)) AS scope", "*"
        ).union(added_rows.selectExpr("1", "*"))
        return Baskets(*checkpoint_with_count(scoped_rows))


class BufferedItemsetStore(ItemsetStore):
    """An ``ItemsetStore`` for many small batches, most of which would otherwise promote a borderline itemset.

    It mines at a lower threshold, ``slack`` times the ``wanted`` relative support, and then only updates the counts
    of those itemsets and their negative border. Every other itemset has a subset in the border, so the full
    history is not rescanned until a border itemset reaches the ``wanted`` threshold.
    """

    def __init__(self, spark: SparkSession, path: str, wanted: Support, slack: float):
        if not 0 < slack <= 1:
            raise ValueError(f"slack must be above 0 and at most 1, not {slack}")
        super().__init__(
            spark, path, Support(wanted.count, round(wanted.share * slack, 12))
        )
        self.wanted = wanted

    def absorb(self, purchases: DataFrame, version: int) -> DataFrame:
        """Idempotently merge a batch as ``version``. Return ``itemset, size, support`` at the ``wanted`` threshold."""
        self.rows.append_new(self._as_rows(purchases), version)
        if self.counts.version < 0:
            self._mine()
        elif self.counts.version < version:
            counts, _, n_baskets = self._recount(self._touched(self.counts.version))
            mined_itemsets = self.itemsets.read(self.counts.version)
            if (
                self._wanted(counts, n_baskets)
                .join(mined_itemsets, "itemset", "left_anti")
                .isEmpty()
            ):
                self.counts.replace(counts.drop("old"), version)
            else:
                self._mine()
        counts = self.counts.read()
        return self._wanted(
            counts, counts.selectExpr("coalesce(max(support), 0)").first()[0]
        )

    def _wanted(self, counts: DataFrame, n_baskets: int) -> DataFrame:
        frequent = filter_by_support(counts, self.wanted.among(n_baskets))
        return frequent.selectExpr(
            "itemset", "size(itemset) AS size", "support"
        ).filter("size > 0")


def refresh_itemsets(
    spark: SparkSession, support: Support | int, purchase_path: str, store_path: str
) -> None:
    """Merge a Parquet table of purchases into a store of baskets and frequent itemsets, creating it if needed."""
    store = ItemsetStore(
        spark, store_path, support if isinstance(support, Support) else Support(support)
    )
    update_fn = store.refresh if store.counts.version >= 0 else store.load
    update_fn(spark.read.parquet(purchase_path))


def _generate_apriori_candidates(frequent: DataFrame) -> DataFrame:
    """Generate the itemsets of two or more items whose proper subsets are all in ``frequent``."""
    return (
        next_candidates(frequent).filter("n_subsets = size(itemset)").select("itemset")
    )


def _sum_by_itemset(counts: DataFrame) -> DataFrame:
    return counts.groupBy("itemset").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def _count_base_itemsets(baskets: Baskets, weight: str) -> DataFrame:
    """Return ``itemset, support`` for the empty itemset and each single item, weighting each basket by ``weight``."""
    singletons = baskets.rows.selectExpr(
        "array(item) AS itemset", f"{weight} AS support"
    )
    return _sum_by_itemset(
        singletons.union(baskets.sizes.selectExpr("array()", weight))
    )


def _counted(baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    """Return ``itemset, support`` for each given itemset, including those with zero support."""
    return _sum_by_itemset(
        count_itemsets(baskets, itemsets).union(itemsets.selectExpr("itemset", "0L"))
    )


def _compute_support_deltas(changed_baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    return _sum_by_itemset(
        baskets_containing(changed_baskets, itemsets).selectExpr(
            "itemset", "scope AS support"
        )
    )
