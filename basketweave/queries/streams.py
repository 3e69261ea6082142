"""Queries that run the streaming jobs by replaying stored tables as micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.plans.lineage import new_scratch_path
from basketweave.queries.baskets import MORE_ROWS_THAN, PURCHASE_SUPPORT
from basketweave.sources.tables import read_table
from basketweave.streaming.baskets import FrequentItemsets, FrequentPairs, TillBaskets
from basketweave.streaming.graphs import (
    FriendDegrees,
    IncrementalComponents,
    union_link_events,
)
from basketweave.streaming.job import replay
from basketweave.streaming.reviews import (
    CityStars,
    MonthlyReviews,
    ReviewIngest,
    ReviewSummary,
)


def _replay_table(
    spark: SparkSession, data_dir: str, name: str, *unused: str
) -> DataFrame:
    return replay(read_table(spark, data_dir, name).drop(*unused))


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review in the feed, with its version count."""
    job = ReviewIngest(spark, new_scratch_path(spark, "ingest"))
    return job.catch_up(_replay_table(spark, data_dir, "review_lines")).drop(
        "review_text"
    )


def stream_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review summary over deduplicated reviews."""
    job = ReviewSummary(spark, new_scratch_path(spark, "summary"))
    return job.catch_up(_replay_table(spark, data_dir, "reviews", "review_text"))


def stream_city_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and average rating per city."""
    job = CityStars(
        read_table(spark, data_dir, "businesses"), new_scratch_path(spark, "city-stars")
    )
    return job.catch_up(_replay_table(spark, data_dir, "reviews", "review_text"))


def stream_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving reviews per business and event-time month."""
    return MonthlyReviews(spark, new_scratch_path(spark, "monthly")).catch_up(
        _replay_table(spark, data_dir, "reviews")
    )


def stream_till_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-of-sale baskets with more than five line items."""
    job = TillBaskets(spark, new_scratch_path(spark, "baskets"), MORE_ROWS_THAN)
    return job.catch_up(_replay_table(spark, data_dir, "till_lines"))


def stream_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product pairs with at least 0.5% support."""
    job = FrequentPairs(spark, new_scratch_path(spark, "pairs"), PURCHASE_SUPPORT)
    return job.catch_up(_replay_table(spark, data_dir, "purchases"))


def stream_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product itemsets of any size with at least 0.5% support."""
    job = FrequentItemsets(spark, new_scratch_path(spark, "itemsets"), PURCHASE_SUPPORT)
    return job.catch_up(_replay_table(spark, data_dir, "purchases"))


def stream_friend_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's active and ended friendships."""
    events = union_link_events(
        _replay_table(spark, data_dir, "friendships"),
        _replay_table(spark, data_dir, "unfriendings"),
    )
    return FriendDegrees(spark, new_scratch_path(spark, "degrees")).catch_up(events)


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the vertices and edges of each connected component in the edge lists."""
    job = IncrementalComponents(spark, new_scratch_path(spark, "components"))
    return job.catch_up(_replay_table(spark, data_dir, "edge_lines"))
