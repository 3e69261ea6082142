"""Review counts, and the top users and businesses by number of reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.functions.dates import year_of
from basketweave.plans.lineage import checkpoint
from basketweave.plans.ordering import top_k_per_group

REPORT_YEAR = 2018
DEFAULT_TOP_K = 10


def filter_to_year(
    reviews: DataFrame, year: int, date_col: str = "review_date"
) -> DataFrame:
    """Keep the rows dated in ``year``. The prefix filter is pushed down so the scan can skip row groups."""
    return reviews.filter(
        F.col(date_col).startswith(f"{year:04d}") & (year_of(date_col) == year)
    )


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per key, including null, as ``key, n``."""
    return df.groupBy(key).agg(F.expr("count(*) AS n"))


def get_top_keys(counts: DataFrame, key: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` non-null keys with the highest ``n``, breaking ties by ascending key."""
    return counts.dropna(subset=key).orderBy(F.desc("n"), key).limit(k)


def collect_ranked_list(key: str, count_col: str, condition: str = "true") -> Column:
    """Collect the rows matching ``condition``, which should be few, into a list of ``(id, n)`` by ``n`` descending."""
    sorted_sql = f"sort_array(collect_list(IF({condition}, struct(-{count_col} AS fewer, {key} AS id), NULL)))"
    return F.expr(
        f"transform({sorted_sql}, entry -> struct(entry.id AS id, -entry.fewer AS n))"
    )


def aggregate_users_and_businesses(
    reviews: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``key_type, id`` and the ``aggregates`` per user and per business, using one scan and one shuffle."""
    keyed = reviews.selectExpr(
        "*", "stack(2, 'user', user_id, 'business', business_id) AS (key_type, id)"
    )
    return keyed.groupBy(*by, "key_type", "id").agg(*aggregates)


def count_reviews_by_key(reviews: DataFrame) -> DataFrame:
    """Count the rows (``n_review``) and distinct review ids (``n_distinct``) per user and per business."""
    return aggregate_users_and_businesses(
        reviews,
        F.expr("count(*) AS n_review"),
        F.expr("count(DISTINCT review_id) AS n_distinct"),
    )


def compute_summary_counts(reviews: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compute the per-key counts that ``summarize`` needs, from a batch or streaming DataFrame."""
    with_year = reviews.withColumn("review_year", year_of("review_date"))
    return aggregate_users_and_businesses(
        with_year,
        F.expr("count(*) AS n_review"),
        F.expr(f"count_if(review_year = {year:d}) AS n_review_{year:d}"),
    )


def summarize(
    counts: DataFrame, k: int = DEFAULT_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate materialized per-key counts into totals, distinct id counts and the top ``k`` of each key type.

    Returns one row per value of ``by``, or exactly one row without it. Null ids count towards the
    totals only.
    """
    count_cols = [
        name for name in counts.columns if name not in (*by, "key_type", "id")
    ]
    top_keys = top_k_per_group(
        counts.filter("id IS NOT NULL"),
        [*by, "key_type"],
        [F.desc("n_review"), "id"],
        k,
        "place",
    )
    aggregates = [
        F.expr(
            f"coalesce(sum({name}) FILTER (WHERE key_type = 'user' AND place IS NULL), 0) AS {name}"
        )
        for name in count_cols
    ]
    for key_type in ("user", "business"):
        aggregates += [
            F.expr(
                f"count(id) FILTER (WHERE key_type = '{key_type}' AND place IS NULL) AS n_{key_type}"
            ),
            collect_ranked_list(
                "id", "n_review", f"key_type = '{key_type}' AND place IS NOT NULL"
            ).alias(f"top{k}_{key_type}"),
        ]
    return (
        counts.unionByName(top_keys, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*aggregates)
    )


def review_summary(
    reviews: DataFrame, year: int = REPORT_YEAR, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return one row: review counts overall and in ``year``, distinct users and businesses, and the top ``k`` of each."""
    return summarize(checkpoint(compute_summary_counts(reviews, year)), k)


def summarize_reviews_by_year(reviews: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the review summary per ``review_year``, with an extra row for reviews without a year."""
    with_year = reviews.withColumn("review_year", year_of("review_date"))
    counts = aggregate_users_and_businesses(
        with_year, F.expr("count(*) AS n_review"), by=["review_year"]
    )
    return summarize(checkpoint(counts), k, by=["review_year"])
