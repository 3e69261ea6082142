"""End-to-end job tests, from text input to reports, invoked as the CLI does. Malformed lines are synthetic."""

import csv
import json
import random

import pytest

from basketweave.cli import main
from basketweave.jobs import graphs as graph_jobs
from basketweave.jobs import refreshing
from basketweave.jobs.baskets import export_pairs, mine_visits
from basketweave.jobs.loading import check_feeds
from basketweave.jobs.merging import BusinessDirectory, ReviewStore
from basketweave.jobs.reviews import write_partitioned_by_year
from basketweave.operators.baskets.model import Support
from basketweave.operators.graphs.model import Graph
from basketweave.sinks.versioned import VersionedTable
from basketweave.streaming.reviews import ReviewIngest
from tests import brute_force as brute
from tests.support import assert_same_rows, read_report, collect_rows, write_file

pytestmark = pytest.mark.usefixtures("spark")

REVIEW_KEYS = ("review_id", "user_id", "business_id", "stars", "date")
REVIEW_SCHEMA = "review_id string, user_id string, business_id string, stars double, review_date string"
REVIEWS = [
    ("r1", "u1", "b1", 5.0, "2018-01-05 10:00:00"),
    ("r2", "u1", "b1", 5.0, "2017-12-31 23:59:59"),
    ("r3", "u2", "b2", 2.0, "2018-06-01 08:30:00"),
    ("r4", "u2", "b3", 4.0, "2019-01-01 00:00:00"),
    ("r5", "u3", "b4", 1.0, "2018-12-31"),
    ("r6", 'u(4")', "b9", 3.0, "03/03/2016"),
]
CITIES = {"b1": "Oak", "b2": "Oak", "b3": ' Oak, "Park" ', "b4": "", "b5": "Elm"}
BRIDGE_EDGE_LINES = ["1 2", "1 3", "2 3", "2 4", "4 5", "4 6", "4 7", "5 6", "6 7"]
PURCHASE_SCHEMA = "txn_date string, customer_id string, product_id string"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def review_lines(reviews):
    return [json.dumps(dict(zip(REVIEW_KEYS, review))) for review in reviews]


def read_quarantine(spark, path):
    return sorted(row[1:] for row in collect_rows(spark.read.parquet(str(path))))


def inject_commit_failure(monkeypatch, path_part, version):
    """Fail the first attempt to commit ``version`` to a table whose path contains ``path_part``."""
    original_commit = VersionedTable._commit

    def failing_commit(table, df, kind, commit_version):
        if path_part in table.path and commit_version == version:
            monkeypatch.setattr(VersionedTable, "_commit", original_commit)
            raise SimulatedCrash
        original_commit(table, df, kind, commit_version)

    monkeypatch.setattr(VersionedTable, "_commit", failing_commit)


@pytest.fixture
def review_file(tmp_path):
    return write_file(tmp_path / "reviews.json", [*review_lines(REVIEWS), '{"cut off'])


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_summary_report_is_overwritten_only_by_successful_rerun(
    spark, review_file, out, capsys
):
    write_file(out / "notes.txt", ["not the job's"])
    main(["summarize-reviews", review_file, str(out), "--year", "2017"])
    main(["summarize-reviews", review_file, str(out)])
    with pytest.raises(SystemExit):
        main(["summarize-reviews", review_file, str(out), "--strict"])
    assert "line 7" in capsys.readouterr().err
    assert json.loads(read_report(out / "report")) == {
        "n_review": 6,
        "n_review_2018": 3,
        "n_user": 4,
        "top10_user": [["u1", 2], ["u2", 2], ['u(4")', 1], ["u3", 1]],
        "n_business": 5,
        "top10_business": [["b1", 2], ["b2", 1], ["b3", 1], ["b4", 1], ["b9", 1]],
    }
    assert read_quarantine(spark, out / "quarantine") == [(7, '{"cut off')]
    assert (out / "notes.txt").exists()


def test_partition_layout_report(review_file, out):
    main(["profile-layouts", review_file, str(out), "3"])
    report = json.loads(read_report(out / "report"))
    layout_stats = {
        name: (r["n_partition"], len(r["n_items"]), sum(r["n_items"]))
        for name, r in report.items()
    }
    assert layout_stats == {"default": (16, 16, 6), "customized": (3, 3, 6)}


def test_city_report(review_file, tmp_path, out):
    business_lines = [
        json.dumps({"business_id": business_id, "city": city})
        for business_id, city in CITIES.items()
    ]
    main(
        [
            "rank-city-stars",
            review_file,
            write_file(tmp_path / "businesses.json", business_lines),
            str(out),
        ]
    )
    expected = [["city", "stars"], [CITIES["b3"], "4.0"], ["Oak", "4.0"], ["", "1.0"]]
    assert list(csv.reader(read_report(out / "report").splitlines())) == expected
    assert read_report(out / "top") == read_report(out / "report")


def test_visit_itemset_reports(spark, tmp_path, out):
    baskets = {1: "abca", 2: "ab", 3: "ac", 4: "bc", 5: "abcd"}
    lines = [
        f"{basket_id},{item}" for basket_id, items in baskets.items() for item in items
    ]
    write_file(tmp_path / "in" / "a.csv", ["user,business", *lines[:5], "6,"])
    write_file(tmp_path / "in" / "b.csv", ["user,business", *lines[5:]])
    main(["mine-visits", "1", "3", str(tmp_path / "in"), str(out)])
    frequent = "('a'),('b'),('c')\n\n('a', 'b'),('a', 'c'),('b', 'c')\n"
    assert (
        read_report(out / "report")
        == f"Candidates:\n{frequent}\n('a', 'b', 'c')\n\nFrequent Itemsets:\n{frequent}"
    )
    assert read_quarantine(spark, out / "quarantine") == [(7, "6,")]

    main(["mine-visits", "2", "75%", str(tmp_path / "in"), str(out)])
    assert read_report(out / "report").endswith(
        "Frequent Itemsets:\n('1'),('5')\n\n('1', '5')\n"
    )
    with pytest.raises(ValueError, match="case"):
        mine_visits(spark, 3, 3, str(tmp_path / "in"), str(out))


def test_till_report_counts_lines_before_deduplication(spark, tmp_path, out):
    purchases = [
        ("11/1/2000", "0012", "0047"),
        ("11/1/2000", "0012", "047"),
        ("11/1/2000", "012", "100"),
    ]
    purchases += [
        ("01/02/2001", "000", "0A0"),
        ("01/02/2001", "000", "0047"),
        ("2001-01-02", "1", "1"),
    ]
    lines = [
        "date,customer,x,x,x,product",
        *(f'"{d}","{c}","","a, b","","{p}"' for d, c, p in purchases),
    ]
    main(["mine-tills", "2", "1", write_file(tmp_path / "till.csv", lines), str(out)])
    pairs = [
        "11/1/00-12,47",
        "11/1/00-12,47",
        "11/1/00-12,100",
        "01/02/01-000,A0",
        "01/02/01-000,47",
    ]
    assert read_report(out / "pairs").splitlines() == [
        "DATE-CUSTOMER_ID,PRODUCT_ID",
        *pairs,
    ]
    assert read_report(out / "report").endswith(
        "Frequent Itemsets:\n('100'),('47')\n\n('100', '47')\n"
    )
    assert read_quarantine(spark, out / "quarantine") == [(7, lines[-1])]


def test_label_propagation_report(tmp_path, out):
    main(
        [
            "find-label-communities",
            write_file(tmp_path / "edges.txt", ["9 10", "10 11", "2 3"]),
            str(out),
        ]
    )
    assert read_report(out / "communities") == "'10'\n'2'\n'3'\n'11', '9'\n"


def test_girvan_newman_reports(spark, tmp_path, out):
    edges_path = write_file(
        tmp_path / "edges.txt", [*BRIDGE_EDGE_LINES, "9 010", "v1 2"]
    )
    main(["find-divisive-communities", edges_path, str(out / "a"), str(out / "b")])
    scores = [
        (2, 4, 12.0),
        (1, 2, 5.0),
        (2, 3, 5.0),
        (4, 5, 4.5),
        (4, 7, 4.5),
        (4, 6, 4.0),
        (5, 6, 1.5),
        (6, 7, 1.5),
    ]
    scores += [(1, 3, 1.0), (10, 9, 1.0)]
    assert read_report(out / "a" / "betweenness").splitlines() == [
        f"('{a}', '{b}'), {score}" for a, b, score in scores
    ]
    assert (
        read_report(out / "b" / "communities")
        == "'10','9'\n'1','2','3'\n'4','5','6','7'\n"
    )
    assert read_quarantine(spark, out / "b" / "quarantine") == [(11, "v1 2")]


def test_load_edges_writes_edge_and_vertex_tables(spark, tmp_path, out):
    main(
        [
            "load-edges",
            write_file(tmp_path / "edges.txt", ["10 9", "09 10", "3 3", ""]),
            str(out),
        ]
    )
    assert_same_rows(spark.read.parquet(str(out / "edges")), [(9, 10, 2), (3, 3, 1)])
    assert_same_rows(spark.read.parquet(str(out / "vertices")), [(3,), (9,), (10,)])
    assert read_quarantine(spark, out / "quarantine") == [(4, "")]


def test_run_query_by_name(spark, data_dir, db, out, capsys):
    main(["run-query", "count_rows", data_dir, str(out)])
    assert (
        collect_rows(spark.read.parquet(str(out / "count_rows")))
        == db.sql("SELECT count(*) FROM reviews").fetchall()
    )
    with pytest.raises(SystemExit):
        main(["run-query", "unknown", data_dir, str(out)])
    assert "bridge_edges: The friendships" in capsys.readouterr().err


def test_exports_preserve_all_rows(spark, out):
    export_pairs(
        spark.createDataFrame(
            [("1/2/2020", "01", "02"), ("1/2", "1", "2")], PURCHASE_SCHEMA
        ),
        str(out),
    )
    assert collect_rows(spark.read.csv(str(out / "pairs"), header=True)) == [
        ("1/2/20-1", "2")
    ]
    assert collect_rows(spark.read.parquet(str(out / "rejected"))) == [
        ("1/2", "1", "2")
    ]

    write_partitioned_by_year(
        spark.createDataFrame([("old", None, None, None, "1999")], REVIEW_SCHEMA),
        str(out),
    )
    written_df = write_partitioned_by_year(
        spark.createDataFrame(REVIEWS * 2, REVIEW_SCHEMA), str(out)
    )
    assert_same_rows(written_df.drop("review_year"), REVIEWS * 2)
    assert len(list((out / "reviews").glob("review_year=*"))) == 4


def test_review_merge_is_idempotent(spark, tmp_path):
    updated = ("r1", "u1", None, 1.0, "2019-01-01")
    stale = ("r2", "u1", "b1", 1.0, "2001-01-01")
    inserted = ("r7", "", "", 2.0, None)
    feed_path = write_file(
        tmp_path / "feed.json", [*review_lines([updated, stale, inserted]), "{}"]
    )
    store = ReviewStore(spark, str(tmp_path / "store"))
    store.load(spark.createDataFrame(REVIEWS[:2] * 2, REVIEW_SCHEMA))
    assert_same_rows(
        store.merge(feed_path).select("review_id", "outcome"),
        [("r1", "replaced"), ("r7", "inserted")],
    )
    store.merge(feed_path)
    assert store.table.changes(2).isEmpty()
    assert_same_rows(store.table.read(), [updated, REVIEWS[1], inserted])
    assert read_quarantine(spark, tmp_path / "store" / "quarantine" / "version=1") == [
        (4, "{}")
    ]


def test_business_merge_is_idempotent(spark, tmp_path):
    export_path = write_file(
        tmp_path / "export.json", ['{"business_id": "b1", "city": "Elm"}']
    )
    directory = BusinessDirectory(spark, str(tmp_path / "directory"))
    initial_rows = [("b1", "A", "Oak"), ("b2", "A", None), ("b2", "B", "Oak")]
    directory.load(
        spark.createDataFrame(
            initial_rows, "business_id string, business_name string, city string"
        )
    )
    assert [directory.merge(export_path).count() for _ in range(2)] == [1, 0]
    assert_same_rows(directory.table.read(), [("b1", None, "Elm"), ("b2", "B", "Oak")])


def test_city_averages_recover_after_crash(spark, tmp_path, monkeypatch):
    businesses_df = spark.createDataFrame(
        list(CITIES.items()), "business_id string, city string"
    )
    feed_path = write_file(
        tmp_path / "feed.json", review_lines([("r5", "u3", "b5", 3.0, "2019-01-01")])
    )
    averages = refreshing.CityAverages(businesses_df, str(tmp_path / "store"))
    averages.load(spark.createDataFrame([REVIEWS[0], REVIEWS[4]], REVIEW_SCHEMA))
    inject_commit_failure(monkeypatch, "city_totals", version=1)
    with pytest.raises(SimulatedCrash):
        averages.refresh(feed_path)
    averages.refresh(feed_path)
    expected = [
        ("Oak", 1, 5.0, 1, 5.0),
        ("", 1, 1.0, 0, None),
        ("Elm", 0, None, 1, 3.0),
    ]
    assert_same_rows(averages.compare_with(0), expected)


def test_itemsets_update_incrementally_from_affected_baskets(spark, tmp_path):
    initial = {1: "ab", 2: "ab", 3: "ac", 4: "d"}
    late = {1: "c", 4: "d", 5: "ac", 6: "e"}

    def make_purchases(baskets):
        rows = [
            ("1/1/20", str(customer), item)
            for customer, items in baskets.items()
            for item in items
        ]
        return spark.createDataFrame(rows, PURCHASE_SCHEMA)

    store = refreshing.ItemsetStore(spark, str(tmp_path), Support(share=0.5))
    store.load(make_purchases(initial))
    changes = [("a", 3, 4, "kept"), ("b", 2, 2, "lost"), ("ab", 2, 2, "lost")]
    changes += [("c", 1, 3, "gained"), ("ac", 1, 3, "gained")]
    assert_same_rows(
        store.refresh(make_purchases(late)),
        [(tuple(items), *rest) for items, *rest in changes],
    )
    expected = brute.itemsets(
        [set(initial.get(n, "") + late.get(n, "")) for n in range(1, 7)], 3
    )
    assert_same_rows(
        store.refresh(make_purchases(late)),
        [(itemset, n, n, "kept") for itemset, n in expected.items()],
    )
    assert_same_rows(store.itemsets.read().drop("size"), expected.items())


def test_label_propagation_resumes_from_last_committed_iteration(
    spark, tmp_path, monkeypatch
):
    edges = [tuple(map(int, line.split())) for line in BRIDGE_EDGE_LINES]
    graph = Graph.of(spark.createDataFrame(edges, "src bigint, dst bigint"))
    inject_commit_failure(monkeypatch, "labels", version=4)
    with pytest.raises(SimulatedCrash):
        graph_jobs.label_with_resume(graph, str(tmp_path))
    committed = set(tmp_path.glob("*/_commits/0*"))
    labels = collect_rows(graph_jobs.label_with_resume(graph, str(tmp_path)))
    assert (
        len(committed) == 3
        and len(set(tmp_path.glob("*/_commits/0*")) - committed) == 2
    )
    communities = brute.group_by_key(
        (community, vertex) for vertex, community, *_ in labels
    ).values()
    assert sorted(map(sorted, communities)) == sorted(
        map(sorted, brute.label_propagation_communities(brute.build_adjacency(edges)))
    )

    other_graph = Graph.of(spark.createDataFrame([(1, 2)], "src bigint, dst bigint"))
    assert_same_rows(
        graph_jobs.label_with_resume(other_graph, str(tmp_path), rounds=1),
        [(1, 2, 1, False), (2, 1, 1, False)],
    )


def test_girvan_newman_resumes_without_recomputing_finished_components(
    spark, tmp_path, monkeypatch
):
    edges = [(n + a, n + a + 1) for n in range(0, 80, 10) for a in range(3)] + [
        (99, 99)
    ]
    graph = Graph.of(spark.createDataFrame(edges, "src bigint, dst bigint"))
    inject_commit_failure(monkeypatch, "communities", version=1)
    with pytest.raises(SimulatedCrash):
        graph_jobs.divide_with_resume(graph, str(tmp_path), edges_per_wave=12)
    (first_batch_dir,) = tmp_path.glob("*/0*")
    assert 0 < spark.read.parquet(str(first_batch_dir)).count() < 33

    expected = [
        (n + a, n, n + a // 2 * 2, 1 / 6) for n in range(0, 80, 10) for a in range(4)
    ] + [(99, 99, 99, None)]
    assert_same_rows(
        graph_jobs.divide_with_resume(graph, str(tmp_path), edges_per_wave=12), expected
    )
    assert len(list(tmp_path.glob("*/0*"))) == 2


def test_incremental_refresh_matches_full_recompute_and_reads_history_only_on_promotion(
    spark, tmp_path, monkeypatch
):
    rng, support = random.Random(5), Support(3, 0.15)
    initial_rows = [
        (n, item) for n in range(30) for item in "abcd" if rng.random() < 0.5
    ]
    new_products = [(n, item) for n in range(25, 35) for item in "axy"]
    wide_basket = [(99, item) for item in [*"abcdxy", *map(str, range(1, 1_200))]]

    def make_purchases(rows):
        return spark.createDataFrame(
            [(f"1/{n % 3}/20", str(n), item) for n, item in rows], PURCHASE_SCHEMA
        )

    store = refreshing.ItemsetStore(spark, str(tmp_path), support)
    all_rows = initial_rows
    store.load(make_purchases(initial_rows))
    monkeypatch.setattr(refreshing, "frequent_itemsets", None)
    for batch in (new_products, wide_basket, [], initial_rows):
        if not batch:
            monkeypatch.setattr(store, "_baskets", None)
        store.refresh(make_purchases(batch))
        all_rows = all_rows + batch
        baskets = brute.group_by_key(all_rows).values()
        assert_same_rows(
            store.itemsets.read().drop("size"),
            brute.itemsets(baskets, support.among(len(baskets))).items(),
        )


def test_review_merge_preserves_columns_missing_from_feed(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path / "store"))
    store.load(
        spark.createDataFrame(
            [(*REVIEWS[0], "app")], f"{REVIEW_SCHEMA}, channel string"
        )
    )
    updated = ("r1", "u1", "b1", 1.0, "2019-01-01")
    main(
        [
            "merge-reviews",
            write_file(tmp_path / "feed.json", review_lines([updated, REVIEWS[1]])),
            str(tmp_path / "store"),
        ]
    )
    assert_same_rows(store.table.read(), [(*updated, "app"), (*REVIEWS[1], None)])


@pytest.mark.parametrize(
    ("job", "table", "options"),
    [
        ("label-vertices", "labels", []),
        ("divide-networks", "communities", ["--wave-edges", "6"]),
    ],
)
def test_cli_resumes_from_given_state_dir(
    spark, tmp_path, out, monkeypatch, job, table, options
):
    command = [
        job,
        write_file(tmp_path / "edges.txt", [*BRIDGE_EDGE_LINES, "8 9"]),
        str(tmp_path / "state"),
        str(out),
        *options,
    ]
    inject_commit_failure(monkeypatch, table, version=1 if options else 3)
    with pytest.raises(SimulatedCrash):
        main(command)
    version_dirs = set(tmp_path.glob("state/*/0*"))
    main(command)
    assert version_dirs and version_dirs <= set(tmp_path.glob("state/*/0*"))
    assert sorted(
        row.id for row in spark.read.parquet(str(out / "vertices")).collect()
    ) == list(range(1, 10))


@pytest.mark.parametrize(
    "command",
    [
        "profile-layouts IN OUT 2",
        "rank-city-stars IN IN OUT",
        "mine-visits 1 2 IN OUT",
        "mine-tills 1 2 IN OUT",
        *(f"{job} IN OUT" for job in ("find-label-communities", "score-edges")),
        *(
            f"{job} IN OUT OUT"
            for job in (
                "find-divisive-communities",
                "label-vertices",
                "divide-networks",
            )
        ),
        *(f"load-{feed} IN OUT" for feed in ("reviews", "visits", "tills", "edges")),
    ],
)
def test_strict_mode_fails_on_malformed_line_before_writing(
    tmp_path, out, capsys, command
):
    paths = {
        "IN": write_file(tmp_path / "input.txt", ["header", "unreadable"]),
        "OUT": str(out),
    }
    with pytest.raises(SystemExit):
        main([*(paths.get(arg, arg) for arg in command.split()), "--strict"])
    assert "bad line" in capsys.readouterr().err and not out.exists()


@pytest.mark.parametrize(
    ("feed", "lines", "values"),
    [
        (
            "reviews",
            ['{"review_id": "r", "stars": {"a": 1, "a": 2}}'],
            {"review_id": "r", "stars": None},
        ),
        (
            "visits",
            ["header", '"u,1",b' + ",x" * 50_000],
            {"user_id": "u,1", "business_id": "b"},
        ),
        (
            "tills",
            ["header", '1/2/2020,7,,,,"9"' + ',"x"' * 50_000],
            {"customer_id": "7", "product_id": "9"},
        ),
    ],
    ids=["repeated key under stars", "very wide visit", "very wide till line"],
)
def test_loader_writes_table_and_quarantine(spark, tmp_path, out, feed, lines, values):
    main(
        [
            f"load-{feed}",
            write_file(tmp_path / "input.txt", [*lines, "unreadable"]),
            str(out),
        ]
    )
    (table_dir,) = (path for path in out.iterdir() if path.name != "quarantine")
    assert collect_rows(spark.read.parquet(str(table_dir)).select(*values)) == [
        tuple(values.values())
    ]
    assert read_quarantine(spark, out / "quarantine") == [
        (len(lines) + 1, "unreadable")
    ]


def test_check_feeds_counts_malformed_lines_per_file(spark, tmp_path):
    feeds = {
        "review_lines": ['{"stars": 4}', '{"stars": 4', "[]"],
        "business_lines": ["", "{}"],
        "visit_lines": ["", "u,b" + ",x" * 50_000, "u,", ",b"],
        "till_lines": [
            "header",
            '"1/2/2020",7,,,,9' + ",x" * 50_000,
            "1/2/2020,7,,,,9",
            "2020-01-02,7,,,,9",
        ],
        "edge_lines": ["1 2", "01 2 x"],
    }
    paths = {
        feed: write_file(tmp_path / f"{feed}.txt", lines)
        for feed, lines in feeds.items()
    }
    counts = [(3, 2, 2), (2, 1, 1), (3, 2, 3), (3, 1, 4), (2, 0, None)]
    assert_same_rows(
        check_feeds(spark, paths).drop("file_name"),
        [(feed, *n) for feed, n in zip(feeds, counts)],
    )


def test_cli_creates_then_refreshes_itemset_store(spark, tmp_path):
    for name, customer in (("first", "1"), ("second", "2")):
        batch_df = spark.createDataFrame(
            [("1/1/20", customer, item) for item in ("a", name)], PURCHASE_SCHEMA
        )
        batch_df.coalesce(1).write.parquet(str(tmp_path / name))
        main(["refresh-itemsets", "2", str(tmp_path / name), str(tmp_path / "store")])
    store = refreshing.ItemsetStore(spark, str(tmp_path / "store"), Support(2))
    assert collect_rows(store.itemsets.read()) == [(("a",), 1, 2)]


def test_cli_ingests_each_landing_file_exactly_once(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    for review in REVIEWS[:2]:
        write_file(tmp_path / "landing" / f"{review[0]}.json", review_lines([review]))
        main(["ingest-reviews", str(tmp_path / "landing"), str(tmp_path / "store")])
    table = ReviewIngest(spark, str(tmp_path / "store")).table
    assert_same_rows(
        table.read().select(
            "review_id", "user_id", "business_id", "stars", "review_date"
        ),
        REVIEWS[:2],
    )
    assert collect_rows(table.changes(1).select("review_id")) == [("r2",)]


def test_check_feeds_requires_numeric_review_stars(spark, tmp_path):
    valid = ['{"stars": 4}', '{"stars": 0.5e1, "review_id": null}']
    invalid = [
        '{"review_id": "r"}',
        '{"stars": null}',
        '{"stars": "4"}',
        '{"stars": true}',
        '{"reply": {"stars": 4}}',
    ]
    report_df = check_feeds(
        spark,
        {"review_lines": write_file(tmp_path / "reviews.json", [*valid, *invalid])},
    )
    assert collect_rows(report_df.select("n_lines", "n_bad", "first_bad_line")) == [
        (7, 5, 3)
    ]
