"""Queries that load, validate and merge the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions import dates, text
from basketweave.jobs import loading
from basketweave.jobs.baskets import export_pairs
from basketweave.jobs.merging import BusinessDirectory, ReviewStore, with_merge_outcomes
from basketweave.jobs.reviews import write_partitioned_by_year
from basketweave.operators.reviews.counts import REPORT_YEAR
from basketweave.plans.lineage import new_scratch_path
from basketweave.queries.inputs import read_till_rows
from basketweave.sources.feeds import TILL_FIELDS, parse_businesses
from basketweave.sources.tables import read_table, table_path


def load_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse review lines into typed columns with the review year, flagging and quarantining invalid lines."""
    return loading.load_reviews(
        spark, table_path(data_dir, "review_lines"), new_scratch_path(spark, "reviews")
    )


def load_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct user-business pairs from the visit files, with a line count for each pair."""
    return loading.load_visits(
        spark, table_path(data_dir, "visit_lines"), new_scratch_path(spark, "visits")
    )


def load_till_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw date, customer and product from each till line, quarantining incomplete lines."""
    return loading.load_tills(
        spark, table_path(data_dir, "till_lines"), new_scratch_path(spark, "tills")
    )


def load_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct undirected edges between integer node IDs, with a line count for each edge."""
    return loading.load_edges(
        spark, table_path(data_dir, "edge_lines"), new_scratch_path(spark, "edges")
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invalid line count and first invalid line number for each file in all five feeds."""
    return loading.check_feeds(
        spark, {feed: table_path(data_dir, feed) for feed in loading.FEED_CHECKS}
    )


def project_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID, name and city from each valid line of the business directory export."""
    parsed_df = parse_businesses(read_table(spark, data_dir, "business_lines"))
    return parsed_df.filter("is_valid").drop("is_valid", "raw_line")


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove double quotes from each purchase's date, customer ID and product ID."""
    return read_table(spark, data_dir, "purchases").select(
        *(text.strip_quotes(c).alias(c) for c in TILL_FIELDS)
    )


def strip_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove leading zeros from each purchase's customer ID and product ID."""
    id_cols = (
        text.strip_leading_zeros(name).alias(name)
        for name in ("customer_id", "product_id")
    )
    return read_table(spark, data_dir, "purchases").select(*id_cols)


def shorten_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed purchase date along with its two-digit-year format."""
    valid_df = read_table(spark, data_dir, "purchases").filter(
        dates.is_pos_date_format("txn_date")
    )
    return valid_df.select(
        "txn_date", dates.shorten_date("txn_date").alias("short_date")
    )


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket key and normalized product ID for each valid till line."""
    return read_till_rows(spark, data_dir).select("basket_id", "product_id")


def normalize_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket key and normalized product ID for each valid stored purchase and export them as CSV."""
    return export_pairs(
        read_table(spark, data_dir, "purchases"), new_scratch_path(spark, "pairs")
    )


def merge_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored reviews and return every review, labeled kept, replaced or inserted."""
    store = ReviewStore(spark, new_scratch_path(spark, "review-store"))
    store.load(read_table(spark, data_dir, "reviews"))
    changes = store.merge(table_path(data_dir, "review_lines"))
    return with_merge_outcomes(store.table, changes).drop("review_text", "received_at")


def merge_business_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the directory and return one row per business, labeled kept, updated or inserted."""
    directory = BusinessDirectory(spark, new_scratch_path(spark, "directory"))
    directory.load(read_table(spark, data_dir, "businesses"))
    return with_merge_outcomes(
        directory.table, directory.merge(table_path(data_dir, "business_lines"))
    )


def export_reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reviews partitioned by year and read back the 2018 partition."""
    partitioned_df = write_partitioned_by_year(
        read_table(spark, data_dir, "reviews"),
        new_scratch_path(spark, "reviews-by-year"),
    )
    return partitioned_df.filter(f"review_year = {REPORT_YEAR}").drop(
        "review_year", "received_at"
    )
