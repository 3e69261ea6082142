"""Streaming job tests. Restart tests fail the job right after a commit, so that Spark replays that batch on restart."""

import json
import random
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from basketweave.operators.baskets.model import Support
from basketweave.sinks.versioned import VersionedTable
from basketweave.sources.lines import stream_lines
from basketweave.streaming.baskets import FrequentItemsets, FrequentPairs, TillBaskets
from basketweave.streaming.graphs import FriendDegrees, IncrementalComponents
from basketweave.streaming.job import replay
from basketweave.streaming.reviews import (
    CityStars,
    MonthlyReviews,
    ReviewIngest,
    ReviewSummary,
)
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_rows, write_file

REVIEW_SCHEMA = "review_id string, user_id string, business_id string, stars double, review_date string, received_at timestamp_ntz"
PURCHASE_SCHEMA = "txn_date string, customer_id string, product_id string"
ON_TIME_REVIEW = (
    "r1",
    "u1",
    "b1",
    5.0,
    "2018-03-01 00:00:00",
    datetime(2018, 3, 8, 23, 59),
)
LATE_REVIEW = ("r2", "u2", "b1", 2.0, "2018-03-01", datetime(2018, 3, 9))
UNDATED_REVIEW = ("r3", "u1", "b2", None, None, datetime(2019, 1, 1))


@pytest.fixture
def run_with_restart(spark, tmp_path, configure):
    """Return a runner that feeds batches to a job, restarts it after the last commit and returns its final result.

    Each batch is written to the landing directory as a text file, or as Parquet if a ``schema`` is given.
    """
    configure({"spark.sql.shuffle.partitions": 2})
    landing_dir = tmp_path / "landing"

    def stage_batch(index, records, schema):
        if schema is None:
            write_file(landing_dir / f"{index}.txt", records)
            return stream_lines(spark, str(landing_dir))
        spark.createDataFrame(records, schema).coalesce(1).write.parquet(
            str(landing_dir), mode="append"
        )
        return spark.readStream.schema(schema).parquet(str(landing_dir))

    def run(make_job, batches, schema=None):
        for index, records in enumerate(batches[:-1]):
            make_job(str(tmp_path / "job")).catch_up(
                stage_batch(index, records, schema)
            )
        stream_df = stage_batch(len(batches), batches[-1], schema)
        failing_job = make_job(str(tmp_path / "job"))
        original_commit = failing_job.commit

        def commit_and_fail(batch_df, batch_id):
            original_commit(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        failing_job.commit = commit_and_fail
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            failing_job.catch_up(stream_df)
        return make_job(str(tmp_path / "job")).catch_up(stream_df)

    return run


def read_side_output(spark, tmp_path, name):
    return spark.read.parquet(str(tmp_path / "job" / name))


def test_stale_review_does_not_overwrite_latest_version(
    spark, tmp_path, run_with_restart
):
    def make_review_json(date, stars):
        return json.dumps(
            {"review_id": "r", "date": date, "stars": stars, "text": f"{stars} stars"}
        )

    # The malformed line is synthetic test data.
    batches = [
        [make_review_json("2019-01-01", 1), make_review_json("2019-01-01", 2)],
        ["oops", make_review_json("2018-01-01", 3), "{}"],
    ]
    latest_df = run_with_restart(partial(ReviewIngest, spark), batches)
    assert_same_rows(latest_df, [("r", None, None, 2.0, "2019-01-01", "2 stars", 3)])
    assert_same_rows(
        read_side_output(spark, tmp_path, "quarantine").drop("file_name"),
        [(1, "oops"), (3, "{}")],
    )


def test_summary_deduplicates_redelivered_reviews(spark, run_with_restart):
    batches = [
        [ON_TIME_REVIEW, ON_TIME_REVIEW],
        [ON_TIME_REVIEW, LATE_REVIEW, UNDATED_REVIEW],
    ]
    summary_df = run_with_restart(partial(ReviewSummary, spark), batches, REVIEW_SCHEMA)
    assert_same_rows(
        summary_df, [(3, 2, 2, [("u1", 2), ("u2", 1)], 2, [("b1", 2), ("b2", 1)])]
    )


def test_city_stars_counts_each_row_exactly_once(spark, run_with_restart):
    businesses_df = spark.createDataFrame(
        [("b1", None), ("b1", None), ("b2", "Oak")], "business_id string, city string"
    )
    cities_df = run_with_restart(
        partial(CityStars, businesses_df),
        [[ON_TIME_REVIEW], [LATE_REVIEW, UNDATED_REVIEW]],
        REVIEW_SCHEMA,
    )
    assert_same_rows(cities_df, [(None, 4, 3.5)])


def test_late_reviews_are_written_to_side_output_once(
    spark, tmp_path, run_with_restart
):
    monthly_df = run_with_restart(
        partial(MonthlyReviews, spark),
        [[LATE_REVIEW], [LATE_REVIEW, ON_TIME_REVIEW, UNDATED_REVIEW]],
        REVIEW_SCHEMA,
    )
    assert_same_rows(monthly_df, [("b1", "2018-03", 1, 1, 5.0)])
    assert_same_rows(read_side_output(spark, tmp_path, "late"), [LATE_REVIEW])


def test_late_line_is_merged_into_existing_basket(spark, tmp_path, run_with_restart):
    batches = [
        ["header", "1/2/2020,01,,,,7", "1/2/2020,1,,,,7", "1/2/2020,2,,,,7"],
        ["1/2/2020,1,,,,header", "1/2/2020,1,,,,10", "", "1/2/2020,3,,,,7"],
    ]
    baskets_df = run_with_restart(partial(TillBaskets, spark, more_than=1), batches)
    assert_same_rows(baskets_df, [("1/2/20-1", 3, ["10", "7"])])
    assert_same_rows(
        read_side_output(spark, tmp_path, "quarantine").drop("file_name"), [(3, "")]
    )


def test_pair_counts_are_correct_when_product_becomes_frequent_again(
    spark, run_with_restart
):
    """``b`` is frequent after the first batch, infrequent after the second, and frequent again after the third."""
    batches = [
        {1: "ab"},
        {1: "ac", 2: "ac", 3: "bc", 4: "a", 5: "c"},
        {3: "a", 4: "b", 6: "abb"},
    ]
    row_batches = [
        [("1/1/20", str(n), item) for n, items in baskets.items() for item in items]
        for baskets in batches
    ]
    make_job = partial(FrequentPairs, spark, support=Support(share=0.5))
    pairs_df = run_with_restart(
        make_job, row_batches, "txn_date string, customer_id string, product_id string"
    )
    assert_same_rows(pairs_df, [("a", "b", 4), ("a", "c", 3)])


def test_friend_degrees_handles_out_of_order_events(spark, run_with_restart):
    day1 = datetime(2018, 1, 1)
    day2 = datetime(2018, 1, 2)
    end_events = [(1, 2, None, day1), (3, 1, None, day2), (8, 9, None, day1)]
    link_events = [
        (2, 1, day2, None),
        (1, 3, day2, None),
        (4, 4, day1, None),
        (5, 6, None, None),
    ]
    schema = "member_id bigint, friend_id bigint, linked_at timestamp_ntz, ended_at timestamp_ntz"
    degrees_df = run_with_restart(
        partial(FriendDegrees, spark), [end_events, link_events], schema
    )
    assert_same_rows(degrees_df, [(1, 1, 1), (2, 1, 0), (3, 0, 1)])


def test_new_edge_merges_components(spark, run_with_restart):
    batches = [["1 2", "4 5", "5 6", "7 7", "8 9"], ["2 1", "2 4", "x", "7 7"]]
    assert_same_rows(
        run_with_restart(partial(IncrementalComponents, spark), batches),
        [(1, 5, 4), (7, 1, 0), (8, 2, 1)],
    )


def test_component_with_unchanged_label_rewrites_one_row(spark, tmp_path):
    job = IncrementalComponents(spark, str(tmp_path))
    for batch_id, edges in enumerate(
        [[(1, 2), (3, 4), (5, 6)], [(2, 3), (4, 5)], [(6, 7)]]
    ):
        job.commit(
            spark.createDataFrame(edges, "src bigint, dst bigint").coalesce(1), batch_id
        )
    job.close()
    assert collect_rows(job.table.changes(2).select("label")) == [(1,)]
    assert collect_rows(job.result()) == [(1, 7, 6)]


def test_very_wide_till_line_does_not_fail_the_stream(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    write_file(
        tmp_path / "landing" / "till.csv",
        ["header", "1/2/2020,1,,,,7" + ',"x"' * 50_000, "1/2/2020,1,,,,8"],
    )
    job = TillBaskets(spark, str(tmp_path / "job"), more_than=1)
    assert_same_rows(
        job.catch_up(stream_lines(spark, str(tmp_path / "landing"))),
        [("1/2/20-1", 2, ["7", "8"])],
    )


def test_replay_runs_multiple_batches_and_caps_state_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 5000})
    job = MonthlyReviews(spark, str(tmp_path))
    monthly_df = job.catch_up(
        replay(
            spark.createDataFrame(
                [ON_TIME_REVIEW, LATE_REVIEW, LATE_REVIEW], REVIEW_SCHEMA
            ).coalesce(1)
        )
    )
    assert_same_rows(monthly_df, [("b1", "2018-03", 1, 1, 5.0)])
    assert job.table.version == 2
    assert (
        len(list(tmp_path.glob("progress/table/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


@pytest.fixture
def scans(monkeypatch):
    """Record the DataFrame of every ``VersionedTable`` scan planned during the test."""
    recorded_scans = []
    original_scan = VersionedTable._scan
    monkeypatch.setattr(
        VersionedTable,
        "_scan",
        lambda *args: recorded_scans.append(original_scan(*args)) or recorded_scans[-1],
    )
    return recorded_scans


def purchases(spark, baskets, day="1/1/20"):
    rows = [
        (day, str(customer), item)
        for customer, items in baskets.items()
        for item in items
    ]
    return spark.createDataFrame(rows, PURCHASE_SCHEMA).coalesce(1)


def test_components_and_memberships_after_repeated_merges(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    ids = random.Random(1).sample(range(1_000), 32)
    batches = [
        [(ids[i], ids[i + gap]) for i in range(gap - 1, 32, 2 * gap)]
        for gap in (1, 2, 4)
    ]
    batches += [[], [(ids[0], -5), (-5, ids[31]), (-7, -7)]]
    job = IncrementalComponents(spark, str(tmp_path))
    for batch_id, edges in enumerate(batches):
        job.commit(
            spark.createDataFrame(edges, "src bigint, dst bigint").coalesce(1), batch_id
        )
    job.close()
    components = brute.components(
        brute.build_adjacency(edge for edges in batches for edge in edges)
    )
    assert_same_rows(job.result(), [(min(c), len(c), len(c) - 1) for c in components])
    assert_same_rows(
        job.memberships(), [(vertex, min(c)) for c in components for vertex in c]
    )


def test_rows_read_per_edge_batch_do_not_grow_with_history(
    spark, tmp_path, configure, scans
):
    configure({"spark.sql.shuffle.partitions": 2})

    def count_rows_read(history_size):
        job = IncrementalComponents(spark, str(tmp_path / str(history_size)))
        for batch_id, (n_edges, start) in enumerate(
            [(history_size, 0), (1_000, 1), (1_000, 2)]
        ):
            scans.clear()
            seen_batch_ids = (
                {progress.batchId for progress in job.forest.query.recentProgress}
                if job.forest.query
                else ()
            )
            edges_df = spark.range(start, 4 * n_edges, 4, 1).selectExpr(
                "id AS src", "id + 1 AS dst"
            )
            job.commit(edges_df, batch_id)
        n_input_rows = sum(
            progress.numInputRows
            for progress in job.forest.query.recentProgress
            if progress.batchId not in seen_batch_ids
        )
        job.close()
        return n_input_rows + sum(scan.count() for scan in scans)

    assert count_rows_read(50_000) == count_rows_read(5_000) < 10_000


def test_summary_batch_reads_only_changed_rows(spark, tmp_path, configure, scans):
    configure({"spark.sql.shuffle.partitions": 2})
    initial_reviews = [
        (f"r{n}", f"u{n % 300:03}", None, None, "2018", None) for n in range(305)
    ]
    new_reviews = [
        (f"s{n}", user, "b", None, None, None)
        for n, user in enumerate(["u299", "u299", "u002", "new", None])
    ]
    for reviews in (initial_reviews, initial_reviews[:1], new_reviews):
        scans.clear()
        spark.createDataFrame(reviews, REVIEW_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        stream_df = spark.readStream.schema(REVIEW_SCHEMA).parquet(str(tmp_path / "in"))
        summary_df = ReviewSummary(spark, str(tmp_path / "job")).catch_up(stream_df)
    top_users = [
        ("u002", 3),
        ("u299", 3),
        ("u000", 2),
        ("u001", 2),
        ("u003", 2),
        ("u004", 2),
    ]
    top_users += [("new", 1), ("u005", 1), ("u006", 1), ("u007", 1)]
    assert_same_rows(summary_df, [(310, 305, 301, top_users, 1, [("b", 5)])])
    assert sum(scan.count() for scan in scans) < 10


def test_product_at_support_threshold_does_not_trigger_full_scan(
    spark, tmp_path, monkeypatch
):
    job = FrequentPairs(spark, str(tmp_path), Support(share=0.5))
    full_scan_flags = []
    original_read = job.rows.read
    monkeypatch.setattr(
        job.rows,
        "read",
        lambda version=None, only=None: full_scan_flags.append(only is None)
        or original_read(version, only),
    )
    for batch_id, baskets in enumerate([{1: "ab", 2: "a"}, {3: "a"}, {4: "ab"}]):
        job.commit(job.updates(purchases(spark, baskets)), batch_id)
        assert (
            collect_rows(job.result())
            == [[("a", "b", 1)], [], [("a", "b", 2)]][batch_id]
        )
    assert full_scan_flags and not any(full_scan_flags)


def test_itemsets_are_correct_after_each_failed_and_retried_commit(
    spark, tmp_path, monkeypatch
):
    """The second batch only promotes tracked itemsets. The third completes the untracked ``cd`` in existing baskets."""
    batches = [{1: "abc", 2: "abc", 3: "ab", 4: "c", 5: "c", 6: "e"}, {3: "cc", 1: "a"}]
    batches += [{4: "d", 5: "d", 3: "d", 7: "cd"}]
    job = FrequentItemsets(spark, str(tmp_path), Support(share=0.5), slack=0.6)
    mined_versions = []
    rows = []
    original_mine = job.store._mine
    monkeypatch.setattr(
        job.store,
        "_mine",
        lambda: mined_versions.append(job.store.rows.version) or original_mine(),
    )
    for batch_id, (baskets, failing_table) in enumerate(
        zip(batches, (job.table, job.store.counts, job.store.counts))
    ):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(failing_table, "replace", None)
            job.commit(purchases(spark, baskets), batch_id)
        job.commit(purchases(spark, baskets), batch_id)

        rows += [
            (customer, item) for customer, items in baskets.items() for item in items
        ]
        all_baskets = brute.group_by_key(rows).values()
        assert_same_rows(
            job.result(),
            [
                (s, len(s), n)
                for s, n in brute.itemsets(all_baskets, len(all_baskets) / 2).items()
            ],
        )
    assert set(mined_versions) == {0, 2}
