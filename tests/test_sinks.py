import pytest
from pyspark.errors import PySparkException

from basketweave.sinks.reports import write_itemset_report, write_ranked_csv
from basketweave.sinks.versioned import VersionedTable
from tests.support import assert_same_rows, physical_plan, read_report


@pytest.mark.parametrize(
    ("candidates", "expected"),
    [
        ([], "Candidates:\n\nFrequent Itemsets:\n"),
        ([(["a"], False)], "Candidates:\n('a')\n\nFrequent Itemsets:\n"),
        (
            [(["9"], True), (["10"], False), (["x)"], True), (["10", "9"], False)],
            "Candidates:\n('10'),('9'),('x)')\n\n('10', '9')\n\nFrequent Itemsets:\n('9'),('x)')\n",
        ),
    ],
    ids=["no candidates", "none frequent", "text order"],
)
def test_itemset_report_is_complete_across_part_files(
    spark, tmp_path, configure, candidates, expected
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    candidates_df = spark.createDataFrame(
        candidates, "itemset array<string>, is_frequent boolean"
    )
    write_itemset_report(
        candidates_df.selectExpr("*", "size(itemset) AS size"), str(tmp_path / "report")
    )
    assert read_report(tmp_path / "report") == expected


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        pairs, "key string, value int"
    ).coalesce(1)


def test_table_keeps_latest_row_per_key(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    assert table.version == -1
    table.replace(rows(("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("b", None), (None, 2), ("c", 2)))
    table.append_new(rows(("c", 3), ("d", 3), ("d", 3)))

    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    assert_same_rows(
        reopened.read(), [("a", 1), ("b", None), (None, 2), ("c", 2), ("d", 3)]
    )
    assert_same_rows(reopened.read(as_of=0), [("a", 1), ("b", 1), (None, 1)])
    assert_same_rows(reopened.read(only=rows(("b", 0)).select("key")), [("b", None)])
    assert_same_rows(reopened.changes(2), [("d", 3)])


def test_commits_are_atomic_and_idempotent(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(("a", 1)), version=0)
    with pytest.raises(PySparkException):
        table.upsert(
            rows(("a", 2), ("b", 0)).selectExpr(
                "key", "CAST(4 div value AS INT) AS value"
            )
        )
    table.upsert(rows(("a", 9)), version=0)
    assert table.version == 0
    assert_same_rows(table.read(), [("a", 1)])


def test_compaction_avoids_shuffle_on_read(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for value in range(3):
        table.upsert(rows(("a", value), (f"k{value}", value)))
    assert "Exchange" not in physical_plan(table.read())
    assert table.obsolete_paths() == []
    table.upsert(rows(("k0", 7)))
    assert len(table.obsolete_paths()) == 2 * 3
    assert_same_rows(table.read(), [("a", 2), ("k0", 7), ("k1", 1), ("k2", 2)])


def test_ranked_csv_has_single_header_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_ranked_csv(
        spark.range(40).selectExpr("id AS city", "40 - id AS place", "0.5D AS stars"),
        "place",
        str(tmp_path / "r"),
    )
    assert len(list(tmp_path.glob("r/part-*"))) > 1
    assert read_report(tmp_path / "r").splitlines() == [
        "city,stars",
        *(f"{n},0.5" for n in range(39, -1, -1)),
    ]


def test_lookup_prunes_partitions_and_appends_are_compacted(spark, tmp_path):
    def open_table():
        return VersionedTable(
            spark, str(tmp_path), ["id"], compact_every=2, partition="id % 4"
        )

    for end in (0, 8, 12):
        open_table().append_new(spark.range(end))
    lookup_df = open_table().read(only=spark.range(5, 6))
    assert [path.split("/")[-2] for path in lookup_df.inputFiles()] == ["part=1"]
    assert (
        lookup_df.collect() == [(5,)]
        and open_table().read().count() == 12
        and open_table().changes(2).count() == 4
    )


def test_small_upserts_are_merged_without_rewriting_large_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], compact_every=3)
    table.replace(
        spark.range(0, 20_000, 1, 1).selectExpr("id", "xxhash64(id) AS value")
    )
    for value in range(1, 6):
        table.upsert(
            spark.range(value - 1, value + 1, 1, 1).selectExpr(
                "id", f"{value}L AS value"
            )
        )
    assert (
        len(list(tmp_path.glob("*-full-*"))) == 1
        and len(table.read().inputFiles()) == 2
    )
    assert_same_rows(
        table.read().filter("id <= 5"), [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 5)]
    )
    assert_same_rows(table.read(as_of=2).filter("id <= 2"), [(0, 1), (1, 2), (2, 2)])
    assert_same_rows(table.changes(5), [(4, 5), (5, 5)])
    assert table.read().count() == 20_000
