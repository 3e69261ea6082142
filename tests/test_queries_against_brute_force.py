"""Check exact queries that cannot be expressed in SQL against pure Python reference implementations."""

import ast
import json
from collections import Counter

import pytest

from basketweave.queries import (
    baskets,
    baskets_sql,
    loading_sql,
    networks,
    reviews,
    reviews_sql,
    social,
    social_sql,
    streams,
)
from tests import brute_force as brute
from tests.support import assert_same_rows, plain, collect_rows


@pytest.fixture(scope="module")
def graph(db):
    return brute.build_adjacency(db.sql(loading_sql.INTEGER_PAIRS).fetchall())


@pytest.fixture(scope="module")
def friends(db):
    return brute.build_adjacency(db.sql(social_sql.FRIEND_PAIRS).fetchall())


@pytest.fixture(scope="module")
def landmarks(db, friends):
    return [
        root
        for (root,) in db.sql(
            "SELECT member_id FROM members WHERE is_landmark"
        ).fetchall()
        if root in friends
    ]


@pytest.fixture(scope="module")
def scores(graph):
    return brute.betweenness(graph)


@pytest.fixture(scope="module")
def run(graph):
    return list(brute.girvan_newman_partitions(graph))


@pytest.fixture(scope="module")
def best(run):
    return max(run, key=lambda state: state[2])


@pytest.fixture(scope="module")
def purchases(db):
    return list(
        brute.group_by_key(db.sql(loading_sql.NORMALIZE_PURCHASES).fetchall()).values()
    )


def rounded(score):
    return float(f"{score:.9e}")


def stringify_edge(edge):
    return tuple(sorted(map(str, edge)))


def rank_edges(scores):
    sorted_edges = sorted(
        scores, key=lambda edge: (-rounded(scores[edge]), stringify_edge(edge))
    )
    return [
        (*stringify_edge(edge), scores[edge], rank)
        for rank, edge in enumerate(sorted_edges, 1)
    ]


def number_groups(groups):
    sorted_groups = sorted((len(group), stringify_edge(group)) for group in groups)
    return [(number, *group) for number, group in enumerate(sorted_groups, 1)]


@pytest.mark.parametrize(
    "query", [networks.edge_betweenness_report, networks.rank_edges]
)
def test_edge_ranking(spark, data_dir, scores, query):
    assert_same_rows(query(spark, data_dir), rank_edges(scores))


def test_edge_betweenness(spark, data_dir, scores):
    assert_same_rows(
        networks.edge_betweenness(spark, data_dir),
        [(*edge, score) for edge, score in scores.items()],
    )


def test_betweenness_lines_round_trip(spark, data_dir, scores):
    written = [
        ast.literal_eval(line)
        for (line,) in networks.sink_betweenness(spark, data_dir).collect()
    ]
    assert_same_rows(
        written, [(stringify_edge(edge), score) for edge, score in scores.items()]
    )


def test_girvan_newman_step(spark, data_dir, graph, scores):
    max_score = rounded(max(scores.values()))
    removed_edges = {edge for edge in scores if rounded(scores[edge]) == max_score}
    new_scores = brute.betweenness(brute.build_adjacency(scores.keys() - removed_edges))
    assert_same_rows(
        networks.filter_max_ties(spark, data_dir),
        [(*edge, scores[edge]) for edge in removed_edges],
    )
    assert_same_rows(
        networks.girvan_newman_step(spark, data_dir),
        [
            (*stringify_edge(edge), score, edge in removed_edges, new_scores.get(edge))
            for edge, score in scores.items()
        ],
    )


def test_girvan_newman_best_partition(spark, data_dir, best):
    communities, _, modularity = best
    report_df = networks.girvan_newman_report(spark, data_dir)
    assert_same_rows(
        report_df, [(*row, float(modularity)) for row in number_groups(communities)]
    )
    assert_same_rows(
        networks.girvan_newman(spark, data_dir),
        [
            (v, min(community), len(community), float(modularity))
            for community in communities
            for v in community
        ],
    )


def test_girvan_newman_at_target_community_count(spark, data_dir, graph, run):
    communities, _, modularity = min(
        run, key=lambda state: abs(len(state[0]) - len(graph) // 8)
    )
    expected = [
        (v, min(community), len(community), float(modularity))
        for community in communities
        for v in community
    ]
    assert_same_rows(networks.girvan_newman_cut_at(spark, data_dir), expected)


def test_girvan_newman_modularity_curve(spark, data_dir, run, best):
    expected = [
        (len(communities), n_edges, float(score), communities is best[0])
        for communities, n_edges, score in run
    ]
    assert_same_rows(networks.girvan_newman_curve(spark, data_dir), expected)


def test_girvan_newman_per_component(spark, data_dir, graph):
    expected = []
    for component in brute.components(graph):
        communities, modularity = brute.find_best_partition(
            {vertex: graph[vertex] for vertex in component}
        )
        expected += [
            (v, min(component), min(c), modularity)
            for c in communities or [component]
            for v in c
        ]
    assert_same_rows(networks.girvan_newman_per_network(spark, data_dir), expected)


def test_community_method_comparison(spark, data_dir, graph, best):
    string_graph = {
        str(vertex): set(map(str, neighbours)) for vertex, neighbours in graph.items()
    }
    communities = brute.label_propagation_communities(string_graph)
    expected = [
        (
            "label_propagation",
            len(communities),
            max(map(len, communities)),
            float(brute.modularity(string_graph, communities)),
        ),
        ("girvan_newman", len(best[0]), max(map(len, best[0])), float(best[2])),
    ]
    assert_same_rows(networks.community_method_comparison(spark, data_dir), expected)


def test_vertex_centrality(spark, data_dir, graph):
    assert_same_rows(
        networks.vertex_centrality(spark, data_dir), brute.centrality(graph)
    )


def test_connected_components_as_communities(spark, data_dir, graph):
    components = brute.components(graph)
    assert_same_rows(
        networks.group_communities(spark, data_dir),
        [row[1:] for row in number_groups(components)],
    )
    assert_same_rows(
        networks.sort_communities(spark, data_dir), number_groups(components)
    )
    assert_same_rows(
        networks.sink_communities(spark, data_dir),
        [(", ".join(map(repr, stringify_edge(c))),) for c in components],
    )
    summary = (
        len(components),
        max(map(len, components)),
        len(brute.list_edges(graph)),
        float(brute.modularity(graph, components)),
    )
    assert_same_rows(networks.modularity(spark, data_dir), [summary])


def test_streaming_components(spark, data_dir, graph):
    expected = [
        (min(c), len(c), sum(len(graph[v]) for v in c) // 2)
        for c in brute.components(graph)
    ]
    assert_same_rows(streams.stream_components(spark, data_dir), expected)


def test_connected_components(spark, data_dir, friends):
    components_by_id = {
        min(component): component for component in brute.components(friends)
    }
    expected = [
        (v, component_id, len(members))
        for component_id, members in components_by_id.items()
        for v in members
    ]
    assert_same_rows(social.connected_components(spark, data_dir), expected)


def test_landmark_shortest_paths(spark, data_dir, friends, landmarks):
    expected = []
    for root in landmarks:
        dist, n_paths = brute.search(friends, root)
        for vertex, d in dist.items():
            parents = sorted(
                neighbour for neighbour in friends[vertex] if dist[neighbour] < d
            )
            expected.append((root, vertex, d, parents, float(n_paths[vertex])))
    assert_same_rows(social.landmark_shortest_paths(spark, data_dir), expected)
    assert_same_rows(
        social.shortest_path_counts(spark, data_dir),
        [(r, v, d, n) for r, v, d, _, n in expected],
    )
    dag_edges = [
        (root, parent, vertex, d)
        for root, vertex, d, parents, _ in expected
        for parent in parents
    ]
    assert_same_rows(social.bfs_dag(spark, data_dir), dag_edges)


def test_landmark_edge_credits(spark, data_dir, friends, landmarks):
    expected = [
        (root, *edge, credit)
        for root in landmarks
        for edge, credit in brute.credits(friends, root).items()
    ]
    assert_same_rows(social.landmark_edge_credits(spark, data_dir), expected)
    assert_same_rows(
        social.edge_credits(spark, data_dir),
        [(r, min(a, b), max(a, b), c) for r, a, b, c in expected],
    )


def test_bridges(spark, data_dir, friends):
    assert_same_rows(social.bridge_edges(spark, data_dir), brute.bridges(friends))


def test_product_communities(spark, data_dir, purchases):
    n = len(purchases)
    counts = brute.itemsets(purchases, max(5, n / 200))
    edges = [
        pair
        for pair, c in counts.items()
        if len(pair) == 2 and c * n >= 2 * counts[pair[:1]] * counts[pair[1:]]
    ]
    communities, _ = brute.find_best_partition(brute.build_adjacency(edges))
    assert_same_rows(
        social.product_communities(spark, data_dir),
        [(v, min(c), len(c)) for c in communities for v in c],
    )


def test_top_itemsets(spark, data_dir, purchases):
    min_support = len(purchases)
    while (
        len(
            counts := {
                s: n
                for s, n in brute.itemsets(purchases, min_support).items()
                if len(s) > 1
            }
        )
        < 100
    ):
        min_support = min_support * 3 // 4
    top_itemsets = sorted(
        counts, key=lambda itemset: (-counts[itemset], len(itemset), itemset)
    )[:100]
    expected = [
        (rank, itemset, len(itemset), counts[itemset])
        for rank, itemset in enumerate(top_itemsets, 1)
    ]
    assert_same_rows(baskets.top_itemsets(spark, data_dir), expected)


def test_itemset_report_round_trip(spark, data_dir, db):
    fragments = [
        fragment
        for (fragment,) in baskets.sink_itemset_report(spark, data_dir).collect()
        if "(" in fragment
    ]
    candidates = db.sql(
        f"{baskets_sql.PURCHASE_TWO_PASS_CTES} SELECT itemset, is_frequent FROM counted"
    ).fetchall()
    written = Counter(
        tuple(fragment.partition("('")[2][:-1].split("', '")) for fragment in fragments
    )
    assert written == {
        tuple(itemset): 1 + is_frequent for itemset, is_frequent in candidates
    }


def test_json_report_round_trip(spark, data_dir, db):
    written = [
        json.loads(line)
        for (line,) in reviews.sink_json_report(spark, data_dir).collect()
    ]
    assert_same_rows(written, db.sql(reviews_sql.REVIEW_SUMMARY_BY_YEAR).fetchall())


def test_partition_layout_report(spark, data_dir, db):
    n_review, *_, top_businesses = plain(
        db.sql(reviews_sql.REVIEW_SUMMARY_REPORT).fetchall()[0]
    )
    layouts = {
        row[0]: row[1:]
        for row in collect_rows(reviews.partition_layout_report(spark, data_dir))
    }
    assert layouts.keys() == {"default", "customized"}
    for name, expected_partitions in (("default", 16), ("customized", 8)):
        n_partition, n_items, total, top = layouts[name]
        assert (n_partition, len(n_items)) == (expected_partitions, expected_partitions)
        assert (sum(n_items), total, top) == (n_review, n_review, top_businesses)
    assert max(layouts["default"][1]) - min(layouts["default"][1]) <= 8


def test_partition_profiles(spark, data_dir):
    reviews_df = spark.read.parquet(f"{data_dir}/reviews.parquet")
    hash_sizes = Counter(
        p
        for (p,) in reviews_df.repartition(8, "business_id")
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert_same_rows(
        reviews.partition_profile_hash(spark, data_dir),
        [(p, hash_sizes[p]) for p in range(8)],
    )
    round_robin_sizes = dict(
        collect_rows(reviews.partition_profile_round_robin(spark, data_dir))
    )
    assert sorted(round_robin_sizes) == list(range(16))
    assert sum(round_robin_sizes.values()) == hash_sizes.total()
    assert max(round_robin_sizes.values()) - min(round_robin_sizes.values()) <= 8
