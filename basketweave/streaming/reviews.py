"""Streaming jobs that incrementally maintain review tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.dates import day_of, year_of
from basketweave.functions.numbers import finite
from basketweave.operators.reviews.cities import (
    compute_city_totals_from_listings,
    listings,
)
from basketweave.operators.reviews.counts import (
    REPORT_YEAR,
    DEFAULT_TOP_K,
    collect_ranked_list,
)
from basketweave.operators.reviews.versions import get_latest_reviews
from basketweave.plans.lineage import checkpoint
from basketweave.plans.ordering import top_k_per_group
from basketweave.sinks.quarantine import get_invalid_lines, require_non_null
from basketweave.sinks.versioned import VersionedTable
from basketweave.sources.feeds import parse_reviews
from basketweave.sources.lines import stream_lines
from basketweave.streaming.job import StreamJob


class ReviewIngest(StreamJob):
    """Upsert the latest version of each review from JSON lines, routing invalid lines to ``quarantine``."""

    keys = ("review_id",)

    def updates(self, stream: DataFrame) -> DataFrame:
        return get_latest_reviews(
            self._parse(stream).filter("is_valid").drop("is_valid", "raw_line")
        )

    def side_outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {"quarantine": get_invalid_lines(self._parse(stream))}

    @staticmethod
    def _parse(lines: DataFrame) -> DataFrame:
        return require_non_null(parse_reviews(lines), "review_id")


def ingest_reviews(spark: SparkSession, landing_path: str, store_path: str) -> None:
    """Ingest the review JSON files that have landed since the last run into the table of latest reviews."""
    ReviewIngest(spark, store_path).catch_up(stream_lines(spark, landing_path))


class ReviewSummary(StreamJob):
    """Maintain review counts per user and business, and their ``summary``, deduplicating by review ID.

    Counts never decrease, so each summary is computed from the previous one and the counts the batch changed.
    """

    keys = ("key_type", "id")

    def __init__(self, spark: SparkSession, path: str, year: int = REPORT_YEAR):
        super().__init__(spark, path)
        self.year = year
        self.summary = VersionedTable(spark, f"{path}/summary")

    def updates(self, stream: DataFrame) -> DataFrame:
        reviews = stream.select("review_id", "user_id", "business_id", "review_date")
        keyed_reviews = reviews.dropDuplicates(["review_id"]).select(
            F.expr(
                "stack(3, 'user', user_id, 'business', business_id, 'all', NULL) AS (key_type, id)"
            ),
            year_of("review_date").alias("review_year"),
            F.current_timestamp().alias("batch_time"),
        )
        return keyed_reviews.groupBy(*self.keys).agg(
            F.expr("count(*) AS n_review"),
            F.expr(f"count_if(review_year = {self.year:d}) AS n_review_{self.year:d}"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        super().commit(batch, batch_id)
        counts = self.table.changes(batch_id).selectExpr(
            "*", "0L AS n_user", "0L AS n_business"
        )
        candidates = counts.filter("id IS NOT NULL").select(*self.keys, "n_review")
        agg_exprs = [
            F.expr(f"coalesce(max({name}), 0) AS {name}")
            for name in ("n_review", f"n_review_{self.year:d}")
        ]
        if batch_id:
            counts = counts.unionByName(
                prev_summary := self.summary.read(batch_id - 1),
                allowMissingColumns=True,
            )
        for key_type in ("user", "business"):
            if batch_id:
                candidates = candidates.union(
                    prev_summary.selectExpr(
                        f"'{key_type}'", f"inline(top{DEFAULT_TOP_K}_{key_type})"
                    )
                )
            new_key_count_sql = (
                f"count(id) FILTER (WHERE key_type = '{key_type}' AND is_new)"
            )
            agg_exprs += [
                F.expr(
                    f"coalesce(max(n_{key_type}), 0) + {new_key_count_sql} AS n_{key_type}"
                ),
                collect_ranked_list(
                    "id", "n_review", f"key_type = '{key_type}' AND place IS NOT NULL"
                ).alias(f"top{DEFAULT_TOP_K}_{key_type}"),
            ]
        latest_counts = candidates.groupBy(*self.keys).agg(
            F.expr("max(n_review) AS n_review")
        )
        top_k = top_k_per_group(
            latest_counts,
            ["key_type"],
            [F.desc("n_review"), "id"],
            DEFAULT_TOP_K,
            "place",
        )
        self.summary.replace(
            counts.unionByName(top_k, allowMissingColumns=True).agg(*agg_exprs),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class CityStars(StreamJob):
    """Maintain the average star rating per city by joining reviews to a static business table.

    Each batch is pre-aggregated to one row per business before the join, and its city totals
    are added to the stored totals.
    """

    keys = ("city",)

    def __init__(self, businesses: DataFrame, path: str):
        super().__init__(businesses.sparkSession, path)
        self.listings = checkpoint(listings(businesses))

    def updates(self, stream: DataFrame) -> DataFrame:
        return stream.select("business_id", "stars")

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        totals = compute_city_totals_from_listings(batch, self.listings).selectExpr(
            "*", "true AS is_changed"
        )
        if batch_id:
            totals = totals.union(
                self.table.read(batch_id - 1).selectExpr("*", "false")
            )
        merged_totals = totals.groupBy("city").agg(
            F.expr("sum(n_review) AS n_review"),
            F.expr("sum(star_sum) AS star_sum"),
            F.expr("any(is_changed) AS keep"),
        )
        super().commit(merged_totals.filter("keep").drop("keep"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "city", "n_review", "star_sum / n_review AS stars"
        )


class MonthlyReviews(StreamJob):
    """Count deduplicated reviews per business and review month, with a side output for ``late`` reviews.

    A review is late if it was received more than ``grace_days`` after its review date, regardless of its batch.
    """

    keys = ("business_id", "review_month")

    def __init__(self, spark: SparkSession, path: str, grace_days: int = 7):
        super().__init__(spark, path)
        self.grace_days = grace_days

    def updates(self, stream: DataFrame) -> DataFrame:
        projected = stream.select(
            "review_id", "business_id", "stars", "review_date", "received_at"
        )
        reviews = self._dated(projected).dropDuplicates(["review_id"])
        return reviews.groupBy(
            "business_id", F.expr("left(review_date, 7) AS review_month")
        ).agg(
            F.expr("count_if(NOT is_late) AS n_on_time"),
            F.expr("count_if(is_late) AS n_late"),
            F.avg(F.when(F.expr("NOT is_late"), finite("stars"))).alias("stars"),
        )

    def side_outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {
            "late": self._dated(stream)
            .filter("is_late")
            .drop("is_late")
            .dropDuplicates(["review_id"])
        }

    def _dated(self, stream: DataFrame) -> DataFrame:
        delay_days = F.datediff(
            F.expr("CAST(received_at AS DATE)"), day_of("review_date")
        )
        return stream.withColumn("is_late", delay_days > self.grace_days).dropna(
            subset=["business_id", "is_late"]
        )
