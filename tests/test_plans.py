from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from basketweave.plans.joins import HotKeys, lookup_join, tiled_join
from basketweave.plans.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from basketweave.plans.lineage import (
    CHECKPOINT_DIR_KEY,
    IterationCheckpointer,
    checkpoint_with_metrics,
    new_scratch_path,
    get_app_checkpoint_dir,
)
from basketweave.plans.ordering import (
    top_k_per_group,
    with_global_row_number,
    with_running_sums,
)
from basketweave.queries import loading, reviews
from tests.support import assert_same_rows, physical_plan, collect_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows have key 0."""
    return spark.range(6000).selectExpr("IF(id % 2 = 0, 0, id % 500) AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, configure, facts, how):
    configure({**SHUFFLE_JOIN_CONF, HOT_KEY_ROWS: 200})
    lookup_df = spark.range(0, 500, 3).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(facts, lookup_df, ["key"], how),
        collect_rows(facts.join(lookup_df, "key", how)),
    )


def test_salting_spreads_hot_key_across_partitions(spark, configure, facts):
    configure({**SHUFFLE_JOIN_CONF, HOT_KEY_ROWS: 100})
    assert list(HotKeys(facts, ["key"]).pieces.values()) == [30]
    joined_df = lookup_join(facts, spark.range(500).toDF("key"), ["key"])
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(n for _, n in partition_sizes) < 6000 / 4


def test_salts_are_unaffected_by_floating_point_error(configure, facts):
    configure({HOT_KEY_ROWS: 100})
    hot_keys = HotKeys(facts, ["key"])
    first_df, retry_df = (
        hot_keys.split(facts.selectExpr("*", f"{total}D AS total"), ["key"])
        for total in (0.3, 0.1 + 0.2)
    )
    assert collect_rows(first_df.drop("total")) == collect_rows(retry_df.drop("total"))


def test_broadcast_requires_row_bound_within_limit(configure, facts):
    configure({**SHUFFLE_JOIN_CONF, BROADCAST_ROWS: 500})
    lookup_df = facts.select("key").distinct()
    plans = [
        physical_plan(lookup_join(facts, lookup_df, ["key"], lookup_rows=bound))
        for bound in (500, 501, None)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False, False]


def test_tiled_join_matches_plain_join(spark):
    left_df = spark.range(40).selectExpr(
        "id % 3 AS key", "id % 3 + 1 AS tiles", "id AS a"
    )
    expected = [(a % 3, a, b) for a in range(40) for b in range(40) if a % 3 == b % 3]
    assert_same_rows(
        tiled_join(left_df, left_df.withColumnRenamed("a", "b"), "key", "tiles"),
        expected,
    )


def test_row_numbers_and_running_sums_continue_across_range_partitions(
    spark, configure
):
    configure(SHUFFLE_JOIN_CONF)
    df = spark.range(1000).selectExpr(
        "id * 7 % 1000 AS x", f"(id * 7 % 1000 - 500) * {10**17}BD AS value"
    )
    assert collect_rows(with_global_row_number(df, ["x"], "place").drop("value")) == [
        (x, x + 1) for x in range(1000)
    ]
    summed_df = with_running_sums(df, ["x"], {"total": "value"})
    assert "SinglePartition" not in physical_plan(summed_df)
    assert [total for *_, total in sorted(collect_rows(summed_df))] == list(
        accumulate((x - 500) * 10**17 for x in range(1000))
    )


def test_checkpoint_metrics_are_zero_for_empty_input(spark):
    assert checkpoint_with_metrics(
        spark.range(5).filter("id < 0"), "count(*)", "max(id)"
    )[1:] == (0, 0)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in new_scratch_path(spark, "x")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_app_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    "query",
    [
        reviews.top_cities_by_stars,
        reviews.top_businesses_per_city,
        reviews.review_join_audit,
        reviews.business_hash_skew,
    ],
)
def test_review_queries_prune_text_and_avoid_python_udfs_and_cross_joins(
    spark, data_dir, query
):
    plan = physical_plan(query(spark, data_dir))
    assert not any(
        token in plan for token in ("review_text", "Python", "Cartesian", "NestedLoop")
    )


def test_single_year_read_uses_partition_pruning(spark, data_dir):
    assert "PartitionFilters: [isnotnull(review_year" in physical_plan(
        loading.export_reviews_by_year(spark, data_dir)
    )


def test_year_filter_is_pushed_down_to_scan(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 500})
    assert "StringStartsWith(review_date,2018)" in physical_plan(
        reviews.filter_by_year(spark, data_dir)
    )


def test_fact_dimension_join_salts_hot_business_keys(spark, data_dir, configure):
    expected = collect_rows(reviews.join_fact_dimension(spark, data_dir))
    configure({**SHUFFLE_JOIN_CONF, HOT_KEY_ROWS: 50})
    salted_df = reviews.join_fact_dimension(spark, data_dir)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, expected)


def test_iteration_checkpointer_deletes_only_superseded_checkpoints(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.stage(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    assert_same_rows(
        checkpointer.stage(first_df.selectExpr("id + 1 AS id")), [(1,), (2,), (3,)]
    )
    assert files and not any(file.exists() for file in files)


def test_large_top_k_applies_partial_limit_before_group_shuffle(spark):
    df = spark.range(0, 60_000, 1, 4).selectExpr("id % 2 AS lang", "-id AS x")
    top_df = top_k_per_group(df, ["lang"], ["x"], 5_000, "r")
    post_shuffle, _, pre_shuffle = physical_plan(top_df).partition(
        "Exchange hashpartitioning(lang"
    )
    assert "Window" in post_shuffle and pre_shuffle.index(
        "<= 5000"
    ) < pre_shuffle.index("Exchange hashpartitioning(lang")
    assert sorted(collect_rows(top_df)) == [
        (g, -59_998 - g + 2 * i, i + 1) for g in (0, 1) for i in range(5_000)
    ]
