"""Profile how a table's rows would be distributed across partitions, to detect skew before it slows a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.hashing import string_bucket
from basketweave.operators.reviews.counts import (
    DEFAULT_TOP_K,
    get_top_keys,
    count_by_key,
    collect_ranked_list,
)
from basketweave.plans.lineage import checkpoint

DEFAULT_PARTITIONS = 16


def _fill_empty_partitions(
    profile: DataFrame, n_partitions: int, partition_col: str = "partition"
) -> DataFrame:
    """Add a row of zero counts to the profile for each empty partition."""
    if n_partitions < 1:
        raise ValueError(
            f"the number of partitions must be positive, not {n_partitions}"
        )
    partition_ids = profile.sparkSession.range(0, n_partitions, 1, 1).selectExpr(
        f"CAST(id AS INT) AS {partition_col}"
    )
    return partition_ids.join(profile, partition_col, "left").fillna(0)


def profile_round_robin_partitions(
    df: DataFrame, n_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Return ``partition, n_items`` under round-robin partitioning. No column data is shuffled."""
    repartitioned = (
        df.select()
        .repartition(n_partitions)
        .selectExpr("spark_partition_id() AS partition")
    )
    return _fill_empty_partitions(
        repartitioned.groupBy("partition").agg(F.expr("count(*) AS n_items")),
        n_partitions,
    )


def profile_hash_partitions(
    counts: DataFrame, key: str, n_partitions: int
) -> DataFrame:
    """Return the ``partition, n_items`` of ``repartition(n_partitions, key)``, from the output of ``count_by_key``.

    Partitioning the counts instead of the rows measures a hot key without sending its rows to one task.
    """
    partition = F.pmod(F.hash(key), F.lit(n_partitions)).alias("partition")
    return _fill_empty_partitions(
        counts.groupBy(partition).agg(F.expr("sum(n) AS n_items")), n_partitions
    )


def compare_layouts(
    reviews: DataFrame, n_partitions: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Profile the ``default`` (round-robin) and ``customized`` (hashed by business) layouts, with the top businesses."""
    counts = checkpoint(count_by_key(reviews, "business_id"))
    default = profile_round_robin_partitions(reviews).withColumn(
        "layout", F.lit("default")
    )
    customized = profile_hash_partitions(
        counts, "business_id", n_partitions
    ).withColumn("layout", F.lit("customized"))
    layouts = (
        default.unionByName(customized)
        .groupBy("layout")
        .agg(
            F.expr("CAST(count(*) AS INT) AS n_partition"),
            F.expr(
                "sort_array(collect_list(struct(partition, n_items))).n_items AS n_items"
            ),
            F.expr("sum(n_items) AS n_review"),
        )
    )
    top_businesses = get_top_keys(counts, "business_id", k).agg(
        collect_ranked_list("business_id", "n")
    )
    return layouts.withColumn(f"top{k}_business", top_businesses.scalar())


def measure_bucket_skew(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Return the row count, distinct key count and most frequent key of each ``string_bucket`` bucket."""
    buckets = (
        count_by_key(df, key)
        .groupBy(string_bucket(key, n_buckets).alias("bucket_no"))
        .agg(
            F.expr("sum(n) AS n_items"),
            F.expr(f"count(`{key}`) AS n_keys"),
            F.expr(
                f"min(struct(-n AS fewer, `{key}` AS id)) FILTER (WHERE `{key}` IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "bucket_no",
            "n_items",
            "n_keys",
            f"top.id AS `top_{key}`",
            "-top.fewer AS top_items",
        )
    )
    return _fill_empty_partitions(buckets, n_buckets, "bucket_no")
