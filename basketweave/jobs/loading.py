"""Load raw feeds into typed Parquet tables, and validate feeds before a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.dates import year_of
from basketweave.operators.baskets.cleaning import validate_purchases
from basketweave.operators.graphs.model import canonicalize_edges, get_vertices
from basketweave.plans.joins import union_all
from basketweave.sinks.quarantine import (
    get_valid_rows,
    require_non_null,
    quarantine_invalid_lines,
)
from basketweave.sinks.reports import write_table
from basketweave.sources.feeds import (
    parse_businesses,
    parse_reviews,
    parse_tills,
    parse_visits,
)
from basketweave.sources.formats import parse_edges
from basketweave.sources.lines import Parser, read_feed, drop_headers

# Maps each feed name to its validating parser and the number of header lines per file.
FEED_CHECKS: dict[str, tuple[Parser, int]] = {
    "review_lines": (
        lambda lines: require_non_null(parse_reviews(lines, "stars"), "stars"),
        0,
    ),
    "business_lines": (lambda lines: parse_businesses(lines, "business_id"), 0),
    "visit_lines": (parse_visits, 1),
    "till_lines": (lambda lines: validate_purchases(parse_tills(lines)), 1),
    "edge_lines": (parse_edges, 0),
}


def load_reviews(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Load review JSON lines into a typed table with a year column. Return all rows with their validity flag."""
    columns = ("review_id", "user_id", "business_id", "stars", "review_date")
    parsed = read_feed(spark, input_path, lambda lines: parse_reviews(lines, *columns))
    validated = quarantine_invalid_lines(
        parsed.withColumn("review_year", year_of("review_date")),
        f"{output_path}/quarantine",
        strict,
    )
    write_table(validated.filter("is_valid").drop("is_valid"), f"{output_path}/reviews")
    return validated


def load_tills(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Load a POS CSV into a table of date, customer and product strings. Return all data rows with a validity flag."""
    validated = quarantine_invalid_lines(
        drop_headers(read_feed(spark, input_path, parse_tills)),
        f"{output_path}/quarantine",
        strict,
    )
    write_table(
        validated.filter("is_valid").drop("is_valid"), f"{output_path}/purchases"
    )
    return validated


def load_visits(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Load a user-business CSV into a table of distinct pairs with their source line counts."""
    pairs = get_valid_rows(
        drop_headers(read_feed(spark, input_path, parse_visits)),
        f"{output_path}/quarantine",
        strict,
    )
    pair_counts = pairs.groupBy("user_id", "business_id").agg(
        F.expr("count(*) AS n_lines")
    )
    return write_table(pair_counts, f"{output_path}/pairs")


def load_edges(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Load an integer edge list into an undirected edge table and a vertex table. Return the edges."""
    pairs = get_valid_rows(
        read_feed(spark, input_path, parse_edges), f"{output_path}/quarantine", strict
    )
    edges = write_table(
        canonicalize_edges(pairs)
        .groupBy("src", "dst")
        .agg(F.expr("count(*) AS n_lines")),
        f"{output_path}/edges",
    )
    write_table(get_vertices(edges), f"{output_path}/vertices")
    return edges


def check_feeds(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Validate the feeds in ``paths``, which is keyed by the feed names in ``FEED_CHECKS``.

    Return one row per file: ``feed, file_name, n_lines, n_bad, first_bad_line``.
    """

    def validate_feed(feed: str, path: str) -> DataFrame:
        parser, n_headers = FEED_CHECKS[feed]
        is_bad_sql = (
            f"IF(line_no BETWEEN 1 AND {n_headers}, NULL, NOT is_valid) AS is_bad"
        )
        return read_feed(spark, path, parser).selectExpr(
            f"'{feed}' AS feed", "file_name", "line_no", is_bad_sql
        )

    return (
        union_all(validate_feed(feed, path) for feed, path in paths.items())
        .groupBy("feed", "file_name")
        .agg(
            F.expr("count(is_bad) AS n_lines"),
            F.expr("count_if(is_bad) AS n_bad"),
            F.expr("min(IF(is_bad, line_no, NULL)) AS first_bad_line"),
        )
    )
