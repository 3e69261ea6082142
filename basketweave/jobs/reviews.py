"""Reporting jobs for review data in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.dates import year_of
from basketweave.operators.reviews.cities import city_stars, rank_cities
from basketweave.operators.reviews.counts import (
    REPORT_YEAR,
    DEFAULT_TOP_K,
    review_summary,
)
from basketweave.operators.reviews.layout import compare_layouts
from basketweave.plans.lineage import checkpoint
from basketweave.sinks.quarantine import get_valid_rows, require_non_null
from basketweave.sinks.reports import (
    format_json_lines,
    write_csv,
    write_lines,
    write_ranked_csv,
)
from basketweave.sources.feeds import parse_businesses, parse_reviews
from basketweave.sources.lines import read_feed


def summarize_reviews(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    year: int = REPORT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Write a JSON report of review totals, distinct users and businesses, and the top ten of each by review count."""
    parsed = read_feed(
        spark,
        review_path,
        lambda lines: parse_reviews(lines, "user_id", "business_id", "review_date"),
    )
    summary = checkpoint(
        review_summary(
            get_valid_rows(parsed, f"{output_path}/quarantine", strict), year
        )
    )
    write_lines(format_json_lines(summary), f"{output_path}/report")
    return summary


def profile_layouts(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    n_partitions: int,
    strict: bool = False,
) -> DataFrame:
    """Write a JSON report of review counts per partition when distributed evenly and when partitioned by business."""
    if n_partitions < 1:
        raise ValueError(f"n_partitions must be positive, not {n_partitions}")
    parsed = read_feed(
        spark, review_path, lambda lines: parse_reviews(lines, "business_id")
    )
    layouts = checkpoint(
        compare_layouts(
            get_valid_rows(parsed, f"{output_path}/quarantine", strict), n_partitions
        )
    )
    report = layouts.selectExpr(
        *(
            f"max(IF(layout = '{name}', struct(n_partition, n_items), NULL)) AS `{name}`"
            for name in ("default", "customized")
        )
    )
    write_lines(format_json_lines(report), f"{output_path}/report")
    return layouts


def rank_city_stars(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write a CSV of all cities ranked by average star rating, and a separate CSV of the top ten."""
    reviews = read_feed(
        spark,
        review_path,
        lambda lines: require_non_null(
            parse_reviews(lines, "business_id", "stars"), "stars"
        ),
    )
    businesses = read_feed(
        spark,
        business_path,
        lambda lines: parse_businesses(lines, "business_id", "city"),
    )
    averages = city_stars(
        get_valid_rows(reviews, f"{output_path}/quarantine/reviews", strict),
        get_valid_rows(businesses, f"{output_path}/quarantine/businesses", strict),
    )
    ranking = rank_cities(averages.select("city", "stars"))
    write_ranked_csv(ranking, "city_rank", f"{output_path}/report")
    write_csv(
        ranking.orderBy("city_rank").limit(DEFAULT_TOP_K).drop("city_rank"),
        f"{output_path}/top",
    )
    return ranking


def write_partitioned_by_year(reviews: DataFrame, output_path: str) -> DataFrame:
    """Write reviews partitioned by ``review_year``, with null years in their own partition. Return the written table.

    Each task writes its own rows, which avoids a shuffle and keeps a skewed year from landing on a single task.
    """
    reviews_with_year = reviews.withColumn("review_year", year_of("review_date"))
    path = f"{output_path}/reviews"
    reviews_with_year.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="review_year"
    )
    return reviews.sparkSession.read.schema(reviews_with_year.schema).parquet(path)
