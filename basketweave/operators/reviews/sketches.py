"""Approximate aggregations using sketches whose size does not grow with the number of reviews."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.reviews.cities import listings

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
REVIEWER_SKETCH_BITS = 14

# Per-partition sketches are first merged into this many shards, to avoid merging them all in one task.
MERGE_SHARDS = 512


def build_city_reviewer_sketches(
    reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch of each city's reviewers, as ``city, sketch``.

    Users are pre-aggregated per business before the join. Ids are hashed first because the sketch
    would ignore an empty-string id.
    """
    per_business = (
        reviews.filter("user_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            F.hll_sketch_agg(F.xxhash64("user_id"), REVIEWER_SKETCH_BITS).alias(
                "sketch"
            )
        )
    )
    with_city = per_business.join(listings(businesses), "business_id")
    return with_city.groupBy("city").agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct reviewers per city and across all cities, as ``is_total, city, n_user``."""
    cities = sketches.selectExpr(
        "false AS is_total", "city", "hll_sketch_estimate(sketch) AS n_user"
    )
    total = sketches.selectExpr(
        "true", "CAST(NULL AS STRING)", "hll_sketch_estimate(hll_union_agg(sketch))"
    )
    return cities.union(total)


def find_heavy_hitters(
    df: DataFrame, key: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return ``key, n, n_total`` for the non-null keys that account for ``min_share`` of the rows, in one pass.

    Every key at or above ``min_share`` is included, and none below ``min_share - error``. The frequent-items
    sketch miscounts by at most 3.5 / capacity of all rows in any row order, and its capacity is
    chosen to keep that under half of ``error``.
    """
    if not 0 < error < min_share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    max_keys = math.ceil(1 / (min_share - error))
    capacity = max(max_keys, math.ceil(8 / error))
    sharded = df.dropna(subset=key).selectExpr(
        f"`{key}` AS key", f"spark_partition_id() % {MERGE_SHARDS} AS shard"
    )
    shard_sketches = sharded.groupBy("shard").agg(
        F.expr(f"approx_top_k_accumulate(key, {capacity}) AS sketch"),
        F.expr("count(*) AS n"),
    )
    # Group by a constant, because Spark cannot combine an empty set of sketches.
    merged = shard_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_keys}) AS top"
        ),
        F.expr("sum(n) AS n_total"),
    )
    estimates = merged.selectExpr(f"inline(top) AS (`{key}`, n)", "n_total")
    return estimates.filter(f"n >= n_total * {min_share - error / 2}")
