"""Check queries on small tables against hand-computed results."""

import pytest

from basketweave.queries import baskets, networks, reviews, social
from basketweave.sources.tables import table_path
from tests.support import assert_same_rows

FRIENDSHIPS = [(10, 9), (9, 10), (9, 2), (2, 2), (7, 7), (5, None)]
BUSINESSES = [
    ("b1", "Oak"),
    ("b1", "Oak"),
    ("b2", None),
    ("b2", ""),
    ("b3", "Oak"),
    ("idle", "Elm"),
]
REVIEWS = [
    ("b1", 5.0, "2016-01-01"),
    ("b3", 2.0, "2016-02-01"),
    ("b2", 3.0, "2016-03-01"),
    ("b1", 1.0, "2017-01-01"),
    ("b2", 4.0, "2017-01-01"),
    ("b3", 3.0, "2019-01-01"),
    ("b3", 4.0, "01/01/2018"),
    ("b1", float("nan"), "2018-01-01"),
    ("stray", 5.0, "2016-01-01"),
    (None, 5.0, "2016-01-01"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a data directory whose tables contain only the columns these queries read."""
    path = str(tmp_path_factory.mktemp("by-hand"))
    edge_lines = ["9 10", "10 9", "9 2", "2 9"]
    tables = {
        "reviews": (REVIEWS, "business_id string, stars double, review_date string"),
        "businesses": (BUSINESSES, "business_id string, city string"),
        "friendships": (FRIENDSHIPS, "member_id bigint, friend_id bigint"),
        "unfriendings": (
            [(9, 10), (10, 9), (2, 10), (9, None), (3, 4)],
            "member_id bigint, friend_id bigint",
        ),
        "edge_lines": (
            [("edges.txt", *line) for line in enumerate(edge_lines, 1)],
            "file_name string, line_no bigint, raw_line string",
        ),
    }
    for name, (rows, schema) in tables.items():
        write_table(spark, path, name, rows, schema)
    return path


def write_table(spark, data_dir, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
        table_path(str(data_dir), name)
    )


def test_previous_city_rank_is_null_after_year_without_reviews(spark, folder):
    expected = [
        (2016, "Oak", 3, 4.0, 1, None),
        (2016, "", 1, 3.0, 2, None),
        (2016, None, 1, 3.0, 3, None),
        (2017, "", 1, 4.0, 1, 2),
        (2017, None, 1, 4.0, 2, 3),
        (2017, "Oak", 2, 1.0, 3, 1),
        (2019, "Oak", 1, 3.0, 1, None),
    ]
    assert_same_rows(reviews.city_rank_by_year(spark, folder), expected)


def test_business_is_counted_once_per_city(spark, folder):
    expected = [
        ("Oak", "b1", 1, 3, 3.0),
        ("Oak", "b3", 2, 3, 3.0),
        ("", "b2", 1, 2, 3.5),
        (None, "b2", 1, 2, 3.5),
    ]
    assert_same_rows(reviews.top_businesses_per_city(spark, folder), expected)


def test_join_audit_reports_only_duplicate_or_unmatched_keys(spark, folder):
    expected = [
        ("b1", "multiplied", 3, 2, 6, 1),
        ("b2", "multiplied", 2, 2, 4, 2),
        ("idle", "unreviewed", 0, 1, 0, 1),
        ("stray", "unlisted", 1, 0, 0, 0),
        (None, "unlisted", 1, 0, 0, 0),
    ]
    assert_same_rows(reviews.review_join_audit(spark, folder), expected)


def test_adjacency_lists_sort_numerically_and_include_self_loops_once(spark, folder):
    expected = [(2, [2, 9], 2), (7, [7], 1), (9, [2, 10], 2), (10, [9], 1)]
    assert_same_rows(social.adjacency_lists(spark, folder), expected)


def test_adjacency_deduplicates_neighbours(spark, folder):
    assert_same_rows(
        networks.adjacency(spark, folder),
        [("2", ["9"], 1), ("9", ["10", "2"], 2), ("10", ["9"], 1)],
    )


def test_remove_edges_preserves_vertex_set(spark, folder):
    assert_same_rows(
        social.remove_edges(spark, folder),
        [(2, [9], 0), (7, [], 0), (9, [2], 1), (10, [], 1)],
    )


def test_community_graph_contracts_two_linked_cliques(spark, tmp_path):
    """Label 4 crosses the bridge in the first iteration; the second clique's halves then oscillate between 4 and 11."""
    clique_edges = [
        (offset + a, offset + b)
        for offset in (1, 11)
        for a in range(4)
        for b in range(a)
    ]
    edges = [*clique_edges, (4, 14), (14, 4), (20, 20)]
    write_table(
        spark, tmp_path, "friendships", edges, "member_id bigint, friend_id bigint"
    )
    intra_community = [
        (1, 1, 6, 4, 4),
        (4, 4, 1, 2, 2),
        (11, 11, 1, 2, 2),
        (20, 20, 1, 1, 1),
    ]
    inter_community = [(1, 4, 1, 4, 2), (4, 11, 4, 2, 2)]
    assert_same_rows(
        social.community_graph(spark, str(tmp_path)), intra_community + inter_community
    )


def test_son_chunk_profile_distinguishes_globally_frequent_from_single_chunk_itemsets(
    spark, tmp_path
):
    """The support threshold is 3 baskets per chunk and 25 globally; only ``a`` is globally frequent."""

    def get_chunk_id(customer):
        return (
            sum(
                ord(char) * 31**power
                for power, char in enumerate(reversed(f"1/1/20-{customer}"))
            )
            % 8
        )

    rows = []
    for chunk_id, chunk_baskets in {
        0: ["ab"] * 3 + ["a"] * 17,
        5: ["a"] * 3 + ["b"] * 3,
        6: ["ac"] * 2,
    }.items():
        customers = (
            customer
            for customer in range(1, 1000)
            if get_chunk_id(customer) == chunk_id
        )
        rows += [
            ("1/1/2020", str(customer), item)
            for items, customer in zip(chunk_baskets, customers)
            for item in items
        ]
    write_table(
        spark,
        tmp_path,
        "purchases",
        rows,
        "txn_date string, customer_id string, product_id string",
    )
    expected = [(0, 1, 2, 1, 0), (0, 2, 1, 0, 1), (5, 1, 2, 1, 0)]
    assert_same_rows(baskets.son_chunk_profile(spark, str(tmp_path)), expected)
