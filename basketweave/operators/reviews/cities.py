"""Aggregations over reviews joined to the business directory.

Both sides are pre-aggregated to one row per business before the join to avoid skew. A business with
a third of all reviews, or one listed a million times, therefore contributes a single row to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.functions.dates import year_of
from basketweave.functions.numbers import finite
from basketweave.operators.reviews.counts import DEFAULT_TOP_K
from basketweave.plans.joins import lookup_join
from basketweave.plans.ordering import top_k_per_group, with_global_row_number


def listings(businesses: DataFrame) -> DataFrame:
    """Count the directory rows per business and city, as ``business_id, city, n_listing``."""
    return businesses.groupBy("business_id", "city").agg(
        F.expr("count(*) AS n_listing")
    )


def join_reviews_with_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``city, stars`` for each review joined to every listing of its business. Hot keys are salted."""
    facts = reviews.select("review_id", "business_id", "stars")
    return lookup_join(
        facts, businesses.select("business_id", "city"), ["business_id"]
    ).select("city", "stars")


def filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the reviews whose ``stars`` is a finite number."""
    return reviews.filter(F.isnotnull(finite("stars")))


def city_totals(
    reviews: DataFrame, businesses: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return ``city, n_review, star_sum`` over rated reviews joined to every listing of their business.

    ``weight`` is a SQL expression for how many times each review counts; -1 retracts a review.
    """
    return compute_city_totals_from_listings(reviews, listings(businesses), by, weight)


def compute_city_totals_from_listings(
    reviews: DataFrame,
    listing_counts: DataFrame,
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute ``city_totals`` from precomputed ``listings``."""
    per_business = (
        filter_rated_reviews(reviews)
        .groupBy(*by, "business_id")
        .agg(F.expr(f"sum({weight}) AS n"), F.expr(f"sum(stars * {weight}) AS total"))
    )
    return (
        per_business.join(listing_counts, "business_id")
        .groupBy(*by, "city")
        .agg(
            F.expr("sum(n * n_listing) AS n_review"),
            F.expr("sum(total * n_listing) AS star_sum"),
        )
    )


def city_stars(
    reviews: DataFrame, businesses: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``city, n_review, stars``, averaging over a city's reviews rather than over per-business means."""
    return city_totals(reviews, businesses, by).selectExpr(
        *by, "city", "n_review", "star_sum / n_review AS stars"
    )


def _city_rank_order() -> list[Column]:
    return [F.desc("stars"), F.asc_nulls_last("city")]


def rank_cities(averages: DataFrame) -> DataFrame:
    """Sort all cities by ``stars`` descending, then name, and add ``city_rank``."""
    return with_global_row_number(averages, _city_rank_order(), "city_rank")


def get_top_cities(averages: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the first ``k`` rows of ``rank_cities`` without a full sort."""
    top_cities = averages.orderBy(*_city_rank_order()).limit(k)
    return top_cities.withColumn(
        "city_rank",
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*_city_rank_order())),
    )


def rank_cities_by_year(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each city's mean stars and rank per year, with its rank in the previous calendar year.

    The windows run over one row per city and year, regardless of the number of reviews.
    """
    with_year = reviews.withColumn("review_year", year_of("review_date")).filter(
        "review_year IS NOT NULL"
    )
    ranked = city_stars(with_year, businesses, by=["review_year"]).withColumn(
        "city_rank",
        F.row_number().over(
            Window.partitionBy("review_year").orderBy(*_city_rank_order())
        ),
    )
    previous_year_window = (
        Window.partitionBy("city").orderBy("review_year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_rank", F.max("city_rank").over(previous_year_window)
    )


def get_top_businesses(
    reviews: DataFrame, businesses: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most reviewed businesses in each city, with their mean stars."""
    per_business = reviews.groupBy("business_id").agg(
        F.expr("count(*) AS n_review"), F.avg(finite("stars")).alias("stars")
    )
    with_city = per_business.join(listings(businesses), "business_id")
    top_businesses = top_k_per_group(
        with_city, ["city"], [F.desc("n_review"), "business_id"], k, "business_rank"
    )
    return top_businesses.select(
        "city", "business_id", "business_rank", "n_review", "stars"
    )


def audit_join(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the businesses whose rows the join drops (unlisted, unreviewed) or duplicates (multiplied)."""
    review_counts = reviews.groupBy("business_id").agg(F.expr("count(*) AS n_review"))
    listing_counts = (
        listings(businesses)
        .groupBy("business_id")
        .agg(F.expr("sum(n_listing) AS n_listing"), F.expr("count(*) AS n_city"))
    )
    joined = review_counts.join(listing_counts, "business_id", "full").fillna(
        0, ["n_review", "n_listing", "n_city"]
    )
    problem = """CASE WHEN n_listing = 0 THEN 'unlisted'
                      WHEN n_review = 0 THEN 'unreviewed'
                      WHEN n_listing > 1 THEN 'multiplied' END"""
    return joined.selectExpr(
        "business_id",
        f"{problem} AS problem",
        "n_review",
        "n_listing",
        "n_review * n_listing AS n_joined",
        "n_city",
    ).filter("problem IS NOT NULL")
