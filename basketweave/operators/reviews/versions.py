"""Deduplication and change detection for reviews and businesses.

The latest record is selected by aggregation rather than a window, so any number of versions of one
id is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.functions.dates import recency


def _get_latest_records(feed: DataFrame, key: str, *order_by: Column) -> DataFrame:
    value_cols = [
        name for name in feed.columns if name not in (key, "file_name", "line_no")
    ]
    latest_record = F.max_by(
        F.struct(*value_cols), F.struct(*order_by, "file_name", "line_no")
    )
    latest_per_key = feed.groupBy(key).agg(
        latest_record.alias("winner"), F.expr("count(*) AS n_versions")
    )
    return latest_per_key.select(key, "winner.*", "n_versions")


def get_latest_reviews(feed: DataFrame) -> DataFrame:
    """Return the latest row per ``review_id`` of a feed or stream, by date, file and line, with ``n_versions``."""
    return _get_latest_records(feed, "review_id", recency("review_date"))


def get_latest_businesses(feed: DataFrame) -> DataFrame:
    """Return the latest row per ``business_id`` of a feed, by file and line, with ``n_versions``."""
    return _get_latest_records(feed, "business_id")


def deduplicate_businesses(businesses: DataFrame) -> DataFrame:
    """Keep one directory row per business: the first by city, then name, with nulls last."""
    sort_key = "struct(city IS NULL, city, business_name IS NULL, business_name)"
    deduplicated = businesses.groupBy("business_id").agg(
        F.expr(f"min({sort_key}) AS listing")
    )
    return deduplicated.select("business_id", "listing.business_name", "listing.city")


def _join_new_and_old(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    row = F.struct(*existing.columns)
    return incoming.select(key, row.alias("new")).join(
        existing.select(key, row.alias("old")), key, "left"
    )


def detect_review_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``review_id, new, old, outcome`` for each incoming review that is new or not older than the existing one."""
    joined = _join_new_and_old(incoming, existing, "review_id")
    upserts = joined.filter(recency("new.review_date") >= recency("old.review_date"))
    return upserts.withColumn(
        "outcome", F.expr("IF(old IS NULL, 'inserted', 'replaced')")
    )


def detect_business_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``business_id, new, old, outcome`` for each incoming business that is new or changed."""
    upserts = _join_new_and_old(incoming, existing, "business_id").filter(
        "new IS DISTINCT FROM old"
    )
    return upserts.withColumn(
        "outcome", F.expr("IF(old IS NULL, 'inserted', 'updated')")
    )
