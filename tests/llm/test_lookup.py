import pytest
from pyspark.sql import functions as F

from basketweave.llm.columns import document_key
from basketweave.llm.lookup import _split_by_bloom_filter, look_up
from basketweave.plans.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from tests.llm.corpora import assert_clashing_columns_preserved, with_clashing_columns
from tests.support import assert_same_rows, physical_plan

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 12,
}


@pytest.fixture
def docs(spark):
    """Return skewed documents: half are duplicates of document 0, and some others have a null ID or text."""
    ids = spark.range(0, 6000, numPartitions=24).selectExpr(
        "IF(id % 2 = 0, 0, CAST(id AS INT)) AS id"
    )
    return ids.selectExpr(
        "nullif(id, 7) AS doc_id", "IF(id = 25, NULL, concat('text ', id)) AS text"
    )


@pytest.fixture
def findings(docs):
    """Return a 121-row lookup table keyed by document key."""
    return (
        docs.filter("doc_id % 25 = 0")
        .select(document_key().alias("key"), F.expr("-doc_id AS finding"))
        .distinct()
    )


@pytest.mark.parametrize(
    "broadcast_rows", [500, 20, 0], ids=["broadcast", "sifted", "shuffled"]
)
def test_all_join_strategies_return_same_rows(
    configure, docs, findings, broadcast_rows
):
    configure({**SHUFFLE_JOIN_CONF, BROADCAST_ROWS: broadcast_rows, HOT_KEY_ROWS: 100})
    input_df = with_clashing_columns(docs).selectExpr("*", "map(1, 2) AS piece")
    joined_df, match_col = look_up(input_df, document_key(), findings, 121)
    rows = joined_df.collect()
    assert joined_df.drop(match_col).dtypes == input_df.dtypes
    assert_clashing_columns_preserved(rows)
    assert_same_rows(
        [
            (row.doc_id, row.text, row[match_col] and row[match_col].finding)
            for row in rows
        ],
        [
            (i, text, -i if i is not None and i % 25 == 0 else None)
            for i, text in docs.collect()
        ],
    )


def test_hot_key_is_spread_across_partitions(configure, docs, findings):
    configure({**SHUFFLE_JOIN_CONF, BROADCAST_ROWS: 0, HOT_KEY_ROWS: 100})
    joined_df, match_col = look_up(docs, document_key(), findings, 121)
    partition_counts = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count(match_col))
        .collect()
    )
    assert max(n for _, n in partition_counts) < 1500


def test_bloom_filter_excludes_most_unmatched_rows_from_shuffle(docs, findings):
    candidates_df, _ = _split_by_bloom_filter(
        docs.filter("doc_id % 25 != 0"), document_key(), findings, n_words=20
    )
    assert candidates_df.count() < 150


def test_text_is_not_shuffled_when_only_its_hash_is_needed(
    configure, docs, findings, tmp_path
):
    configure({**SHUFFLE_JOIN_CONF, BROADCAST_ROWS: 0})
    docs.coalesce(1).write.parquet(f"{tmp_path}/docs")
    joined_df, match_col = look_up(
        docs.sparkSession.read.parquet(f"{tmp_path}/docs"),
        document_key(),
        findings,
        121,
    )
    exchanges = [
        line
        for line in physical_plan(joined_df.select(match_col)).splitlines()
        if "Exchange" in line
    ]
    assert exchanges and not any("text#" in line for line in exchanges)
