"""Upsert raw feeds into the stored review and business tables.

Each merge writes only the changed rows in a single atomic commit. Merges are idempotent.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.reviews.versions import (
    detect_business_changes,
    get_latest_businesses,
    get_latest_reviews,
    detect_review_changes,
    deduplicate_businesses,
)
from basketweave.plans.lineage import checkpoint
from basketweave.sinks.quarantine import get_valid_rows, require_non_null
from basketweave.sinks.versioned import VersionedTable
from basketweave.sources.feeds import REVIEW_FIELDS, parse_businesses, parse_reviews
from basketweave.sources.lines import Parser, read_feed
from basketweave.sources.tables import SCHEMAS


def with_merge_outcomes(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Return the full table after its latest merge, with each row's ``outcome`` from ``changes``, or 'kept'."""
    unchanged = table.read(table.version - 1).join(changes, table.keys, "left_anti")
    return changes.select("new.*", "outcome").unionByName(
        unchanged.withColumn("outcome", F.lit("kept"))
    )


def _read_keyed_records(
    table: VersionedTable, feed_path: str, parser: Parser, strict: bool
) -> DataFrame:
    """Read valid feed records with non-null table keys. Other lines are quarantined under the next table version."""
    parsed = read_feed(
        table.spark,
        feed_path,
        lambda lines: require_non_null(parser(lines), *table.keys),
    )
    quarantine_path = (
        f"{posixpath.dirname(table.path)}/quarantine/version={table.version + 1}"
    )
    return get_valid_rows(parsed, quarantine_path, strict, with_origin=True)


class ReviewStore:
    """Versioned table holding the latest record for each review."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, f"{path}/reviews", ["review_id"])

    def load(self, reviews: DataFrame) -> None:
        """Initialize the table from ``reviews``. Rows that share an ID are assumed to be exact duplicates."""
        self.table.replace(reviews.dropDuplicates(["review_id"]))

    def merge(self, feed_path: str, strict: bool = False) -> DataFrame:
        """Upsert new and edited reviews, ignoring stale records. Return the changes.

        Stored columns that are not in the feed schema keep their value on update and are null on insert.
        """
        existing = self.table.read()
        feed_columns = [name for name in existing.columns if name in REVIEW_FIELDS]
        missing_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in existing.dtypes
            if name not in feed_columns
        }
        feed = _read_keyed_records(
            self.table,
            feed_path,
            lambda lines: parse_reviews(lines, *feed_columns),
            strict,
        )
        merged_row = F.struct(
            *(
                F.col("old" if name in missing_columns else "new")[name].alias(name)
                for name in existing.columns
            )
        )
        changes = checkpoint(
            detect_review_changes(
                existing, get_latest_reviews(feed).withColumns(missing_columns)
            ).withColumn("new", merged_row)
        )
        self.table.upsert(changes.filter("new IS DISTINCT FROM old").select("new.*"))
        return changes


def merge_reviews(
    spark: SparkSession, feed_path: str, store_path: str, strict: bool = False
) -> None:
    """Upsert review JSON lines into a store of the latest record per review, creating the store if needed."""
    store = ReviewStore(spark, store_path)
    if store.table.version < 0:
        store.load(spark.createDataFrame([], SCHEMAS["reviews"]))
    store.merge(feed_path, strict)


class BusinessDirectory:
    """Business dimension table with one row per business, so that joins do not duplicate reviews."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, f"{path}/businesses", ["business_id"])

    def load(self, businesses: DataFrame) -> None:
        """Deduplicate ``businesses`` and initialize the table from the result."""
        self.table.replace(deduplicate_businesses(businesses))

    def merge(self, feed_path: str, strict: bool = False) -> DataFrame:
        """Upsert new and changed businesses from a feed without deleting any rows. Return the changes."""
        feed = _read_keyed_records(self.table, feed_path, parse_businesses, strict)
        changes = checkpoint(
            detect_business_changes(self.table.read(), get_latest_businesses(feed))
        )
        self.table.upsert(changes.select("new.*"))
        return changes
