"""Review queries: counts, city rankings, partition profiles, approximate aggregates and rating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.dates import year_of
from basketweave.jobs import reviews as jobs
from basketweave.jobs.refreshing import CityAverages
from basketweave.operators.reviews import cities, counts, layout, ratings, sketches
from basketweave.plans.lineage import new_scratch_path
from basketweave.sinks.reports import format_json_lines, write_csv, write_lines
from basketweave.sinks.versioned import VersionedTable
from basketweave.sources.feeds import parse_businesses, parse_reviews
from basketweave.sources.tables import read_table, table_path

CUSTOM_PARTITIONS = 8
SKEW_BUCKETS = 32
FIRST_PREDICTED_YEAR = 2019


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _read_reviews_and_businesses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_reviews(spark, data_dir), read_table(spark, data_dir, "businesses")


def review_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review feed's totals, distinct user and business counts and top-ten lists, and write them as JSON."""
    return jobs.summarize_reviews(
        spark, table_path(data_dir, "review_lines"), new_scratch_path(spark, "summary")
    )


def partition_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the review feed's rows per partition, for 16 round-robin partitions and 8 hash partitions by business."""
    feed_path = table_path(data_dir, "review_lines")
    return jobs.profile_layouts(
        spark, feed_path, new_scratch_path(spark, "layouts"), CUSTOM_PARTITIONS
    )


def city_stars_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities in the review and business JSON feeds by average rating, and write the ranking as CSV."""
    feed_paths = table_path(data_dir, "review_lines"), table_path(
        data_dir, "business_lines"
    )
    return jobs.rank_city_stars(
        spark, *feed_paths, new_scratch_path(spark, "city-stars")
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each review's date, or null if it cannot be parsed."""
    return _read_reviews(spark, data_dir).select(
        "review_id", "review_date", year_of("review_date").alias("review_year")
    )


def filter_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews from 2018, without the ``review_text`` and ``received_at`` columns."""
    return counts.filter_to_year(
        _read_reviews(spark, data_dir), counts.REPORT_YEAR
    ).drop("review_text", "received_at")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the reviews table."""
    return _read_reviews(spark, data_dir).selectExpr("count(*) AS n_review")


def count_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows from 2018 in the reviews table."""
    return filter_by_year(spark, data_dir).selectExpr("count(*) AS n_review")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the review rows per business."""
    return counts.count_by_key(_read_reviews(spark, data_dir), "business_id")


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct counts of users and businesses in the reviews table."""
    return _read_reviews(spark, data_dir).selectExpr(
        "count(DISTINCT user_id) AS n_user", "count(DISTINCT business_id) AS n_business"
    )


def top_k_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by review count."""
    return counts.get_top_keys(
        counts.count_by_key(_read_reviews(spark, data_dir), "user_id"), "user_id"
    )


def review_counts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct reviews per user and per business."""
    return counts.count_reviews_by_key(_read_reviews(spark, data_dir))


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews table's totals, distinct user and business counts and top-ten lists."""
    return counts.review_summary(_read_reviews(spark, data_dir))


def review_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review summary for each year."""
    return counts.summarize_reviews_by_year(_read_reviews(spark, data_dir))


def sink_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly summaries as JSON Lines and read them back as text."""
    path = new_scratch_path(spark, "yearly-summaries")
    write_lines(format_json_lines(review_summary_by_year(spark, data_dir)), path)
    return spark.read.text(path).toDF("line")


def join_fact_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews to business listings and return the city and rating of each matching pair."""
    return cities.join_reviews_with_city(*_read_reviews_and_businesses(spark, data_dir))


def avg_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and average rating per city."""
    return cities.city_stars(*_read_reviews_and_businesses(spark, data_dir))


def sort_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by average rating, using the reviews and businesses tables."""
    return cities.rank_cities(avg_by_group(spark, data_dir))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city ranking as CSV and read it back."""
    path = new_scratch_path(spark, "city-ranking")
    ranking = sort_by_average(spark, data_dir)
    write_csv(ranking, path)
    # Use a nullValue that never occurs in the data, so an empty field is read as null and "" as an empty string.
    return spark.read.csv(
        path, ranking.schema, header=True, escape='"', multiLine=True, nullValue="\0"
    )


def top_cities_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by average rating."""
    return cities.get_top_cities(avg_by_group(spark, data_dir)).select(
        "city_rank", "city", "stars", "n_review"
    )


def top_k_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by average rating, using the review and business JSON feeds."""
    reviews = parse_reviews(
        read_table(spark, data_dir, "review_lines"), "business_id", "stars"
    )
    businesses = parse_businesses(
        read_table(spark, data_dir, "business_lines"), "business_id", "city"
    )
    return cities.get_top_cities(cities.city_stars(reviews, businesses))


def top_businesses_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed businesses per city, with their average ratings."""
    return cities.get_top_businesses(*_read_reviews_and_businesses(spark, data_dir))


def city_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by average rating within each year, including each city's rank in the previous year."""
    return cities.rank_cities_by_year(*_read_reviews_and_businesses(spark, data_dir))


def review_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the businesses that cause the review-to-business join to drop or duplicate rows."""
    return cities.audit_join(*_read_reviews_and_businesses(spark, data_dir))


def city_stars_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored city averages before and after a refresh from the review feed."""
    reviews, businesses = _read_reviews_and_businesses(spark, data_dir)
    averages = CityAverages(businesses, new_scratch_path(spark, "city-averages"))
    averages.load(reviews)
    averages.refresh(table_path(data_dir, "review_lines"))
    return averages.compare_with(version=0)


def partition_profile_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews per partition under round-robin partitioning into 16 partitions."""
    return layout.profile_round_robin_partitions(_read_reviews(spark, data_dir))


def partition_profile_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews per partition under hash partitioning by business into 8 partitions."""
    return layout.profile_hash_partitions(
        count_by_key(spark, data_dir), "business_id", CUSTOM_PARTITIONS
    )


def business_hash_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure review skew across 32 hash buckets keyed by business, including each bucket's most frequent key."""
    return layout.measure_bucket_skew(
        _read_reviews(spark, data_dir), "business_id", SKEW_BUCKETS
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reviewer count per city and overall from stored sketches."""
    sketch_table = VersionedTable(
        spark, new_scratch_path(spark, "city-sketches"), ["city"]
    )
    sketch_table.replace(
        sketches.build_city_reviewer_sketches(
            *_read_reviews_and_businesses(spark, data_dir)
        )
    )
    return sketches.estimate_reviewers(sketch_table.read())


def approx_heavy_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter businesses, with roughly 0.5% or more of all reviews, using a fixed-size sketch."""
    return sketches.find_heavy_hitters(
        _read_reviews(spark, data_dir), "business_id"
    ).withColumnRenamed("n", "n_review")


def predict_review_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted ratings for reviews from 2019 onward, using a model trained on earlier reviews."""
    return ratings.backtest_ratings(
        _read_reviews(spark, data_dir), FIRST_PREDICTED_YEAR
    )
