"""Check triangles, k-cores, PageRank, link suggestions, snapshots and clustering agreement against plain Python."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import combinations, pairwise

import numpy as np
import pytest

from basketweave.operators.graphs import cores
from basketweave.operators.graphs.agreement import compare_clusterings
from basketweave.operators.graphs.evolution import YearlySnapshots
from basketweave.operators.graphs.model import Graph
from basketweave.operators.graphs.pagerank import pagerank
from basketweave.operators.graphs.suggesting import suggest_links
from basketweave.operators.graphs.triangles import Triangles
from basketweave.plans.limits import BROADCAST_ROWS, HOT_KEY_ROWS, HUB_DEGREE
from basketweave.queries import social, social_sql
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_rows

EVENT_SCHEMA = "member_id bigint, friend_id bigint, linked_at timestamp_ntz, ended_at timestamp_ntz"
SALTED_JOIN_CONF = {BROADCAST_ROWS: 0, HOT_KEY_ROWS: 20}


def make_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint").coalesce(2)


def make_graph(spark, pairs):
    return Graph.of(make_edges_df(spark, pairs))


def expected_core_numbers(graph):
    degree = {vertex: len(neighbors) for vertex, neighbors in graph.items()}
    core_numbers = {}
    k = 0
    while degree:
        vertex = min(degree, key=degree.get)
        core_numbers[vertex] = k = max(k, degree.pop(vertex))
        for neighbor in graph[vertex] & degree.keys():
            degree[neighbor] -= 1
    return core_numbers


def expected_triangle_communities(graph):
    triangles = [
        (a, b, c) for a, b in brute.list_edges(graph) for c in graph[a] & graph[b]
    ]
    edge_pairs = [
        ((a, b), (min(endpoint, c), max(endpoint, c)))
        for a, b, c in triangles
        for endpoint in (a, b)
    ]
    communities = {
        min(edges): set().union(*edges)
        for edges in brute.components(brute.build_adjacency(edge_pairs))
    }
    counts = Counter(vertex for members in communities.values() for vertex in members)
    return [
        (*label, vertex, len(members), counts[vertex])
        for label, members in communities.items()
        for vertex in members
    ]


def expected_pagerank(graph, damping=0.85):
    vertex_index = {vertex: i for i, vertex in enumerate(graph)}
    src, dst = np.array(
        [
            (vertex_index[v], vertex_index[neighbor])
            for v in graph
            for neighbor in graph[v]
        ]
    ).T
    degree = np.bincount(src, minlength=len(graph))
    score = np.full(len(graph), 1 / len(graph))
    for _ in range(600):
        contributions = np.bincount(dst, score[src] / degree[src], len(graph)) + score[
            degree == 0
        ].sum() / len(graph)
        score = (1 - damping) / len(graph) + damping * contributions
    return dict(zip(graph, score))


def expected_evolution(events):
    rows, prev_labels = [], {}
    for year in sorted({event_time.year for _, _, event_time, _ in events}):
        timeline = sorted(
            (event_time, not is_link, a, b)
            for a, b, event_time, is_link in events
            if event_time.year <= year
        )
        is_ended = {(a, b): ended for _, ended, a, b in timeline}
        labels = brute.propagate_labels(
            brute.build_adjacency(pair for pair, ended in is_ended.items() if not ended)
        )
        prev_communities = brute.group_by_key(
            (label, vertex) for vertex, label in prev_labels.items()
        )
        for label, members in brute.group_by_key(
            (label, vertex) for vertex, label in labels.items()
        ).items():
            predecessor = brute.most_common(
                prev_labels[vertex] for vertex in members if vertex in prev_labels
            )
            prev_members = prev_communities.get(predecessor, set())
            n_new = sum(vertex not in prev_labels for vertex in members)
            jaccard = len(members & prev_members) / len(members | prev_members)
            rows.append(
                (
                    year,
                    label,
                    len(members),
                    n_new,
                    predecessor,
                    len(members & prev_members),
                    jaccard,
                )
            )
        prev_labels = labels
    return rows


def expected_agreement(assignments):
    """Return the expected agreement rows, given the ``(community, label)`` pair of every scored vertex."""
    n, contingency, (a, b) = (
        len(assignments),
        Counter(assignments),
        map(Counter, zip(*assignments)),
    )
    mutual_info = sum(
        k / n * math.log(k * n / (a[x] * b[y])) for (x, y), k in contingency.items()
    )
    entropy_sum = -sum(k / n * math.log(k / n) for k in (*a.values(), *b.values()))
    pairs_both, pairs_a, pairs_b = (
        sum(math.comb(k, 2) for k in sizes.values()) for sizes in (contingency, a, b)
    )
    expected_pairs = pairs_a * pairs_b / math.comb(n, 2)
    scores = 2 * mutual_info / entropy_sum, (pairs_both - expected_pairs) / (
        (pairs_a + pairs_b) / 2 - expected_pairs
    )
    top_labels = {
        x: brute.most_common(y for community, y in assignments if community == x)
        for x in a
    }
    return [
        (x, a[x], top_label, contingency[x, top_label] / a[x], *scores)
        for x, top_label in top_labels.items()
    ]


@pytest.fixture(scope="module")
def friend_pairs(db):
    return db.sql(social_sql.FRIEND_PAIRS).fetchall()


@pytest.fixture(scope="module")
def friends(friend_pairs):
    return brute.build_adjacency(friend_pairs)


def test_member_cohesion(spark, data_dir, friends):
    core_numbers = expected_core_numbers(friends)
    expected = []
    for vertex, neighbors in friends.items():
        n = sum(len(friends[neighbor] & neighbors) for neighbor in neighbors) // 2
        expected.append(
            (
                vertex,
                len(neighbors),
                n,
                n / math.comb(len(neighbors), 2) if len(neighbors) > 1 else None,
                core_numbers[vertex],
            )
        )
    assert_same_rows(social.member_cohesion(spark, data_dir), expected)


def test_overlapping_communities(spark, data_dir, friends):
    assert_same_rows(
        social.overlapping_communities(spark, data_dir),
        expected_triangle_communities(friends),
    )


def test_member_pagerank(spark, data_dir, friends):
    assert dict(collect_rows(social.member_pagerank(spark, data_dir))) == pytest.approx(
        expected_pagerank(friends), rel=0.0005
    )


def test_community_evolution(spark, data_dir, db):
    events = db.sql(social_sql.LINK_EVENTS).fetchall()
    assert_same_rows(
        social.community_evolution(spark, data_dir), expected_evolution(events)
    )


def test_community_club_agreement(spark, data_dir, db, friend_pairs):
    labels = brute.propagate_labels(
        brute.group_by_key(arc for a, b in friend_pairs for arc in ((a, b), (b, a)))
    )
    clubs = db.sql(
        "SELECT member_id, club_id FROM members WHERE club_id IS NOT NULL"
    ).fetchall()
    assignments = [(labels[member], club) for member, club in clubs if member in labels]
    assert_same_rows(
        social.community_club_agreement(spark, data_dir),
        expected_agreement(assignments),
    )


def test_triangles_sharing_only_a_hub_form_separate_communities(spark, configure):
    configure(SALTED_JOIN_CONF)
    windmill_edges = [
        pair for n in range(1, 60, 2) for pair in combinations((0, n, n + 1), 2)
    ]
    pairs = [
        *windmill_edges,
        (2, 3),
        *((n, n + gap) for n in range(100, 400) for gap in (1, 2)),
        (7, 500),
        (9, 9),
    ]
    triangles = Triangles.of(make_graph(spark, pairs))
    assert triangles.arcs.filter("tail = 0").isEmpty()
    assert_same_rows(
        triangles.communities(),
        expected_triangle_communities(brute.build_adjacency(pairs)),
    )


def test_core_numbers_converge_quickly_on_path_and_ladder_graphs(spark, monkeypatch):
    sweep_calls, original_sweep = [], cores._sweep
    monkeypatch.setattr(
        cores,
        "_sweep",
        lambda messages: sweep_calls.append(1) or original_sweep(messages),
    )
    ladder_edges = [
        *((n, n + 2) for n in range(10_000, 12_000)),
        *((n, n + 1) for n in range(10_000, 12_002, 2)),
    ]
    pairs = [*combinations(range(5), 2), *pairwise(range(4, 2_000)), *ladder_edges]
    pairs += [*pairwise([*range(-99, -1), -99]), (-500, -500)]
    assert dict(
        collect_rows(cores.core_numbers(make_graph(spark, pairs)))
    ) == expected_core_numbers(brute.build_adjacency(pairs))
    assert len(sweep_calls) <= 16


def test_pagerank_is_within_tolerance_on_stars_paths_and_isolated_vertices(spark):
    pairs = [
        *((0, leaf) for leaf in range(1, 300)),
        *pairwise(range(299, 340)),
        (400, 401),
        (500, 500),
        (0, 0),
    ]
    scores_df = pagerank(make_graph(spark, pairs), damping=0.6, tolerance=0.01)
    assert dict(collect_rows(scores_df)) == pytest.approx(
        expected_pagerank(brute.build_adjacency(pairs), 0.6), rel=0.01
    )


@pytest.mark.parametrize(
    "limits",
    [{HUB_DEGREE: 20}, {HUB_DEGREE: 5} | SALTED_JOIN_CONF],
    ids=["few hubs", "many hubs, salted"],
)
def test_suggestions_through_hubs_are_exact(spark, configure, limits):
    configure(limits)
    rng = random.Random(8)
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(200)]
    for hub, edge_probability in ((3, 0.6), (50, 0.3), (120, 0.2)):
        pairs += [
            (hub, other) for other in range(200) if rng.random() < edge_probability
        ]
    former_pairs = [
        *((7, other) for other in range(80)),
        *((rng.randrange(200), rng.randrange(12)) for _ in range(400)),
    ]
    graph = brute.build_adjacency(pairs)
    excluded = brute.build_adjacency([*pairs, *former_pairs])
    expected = []
    for vertex in graph:
        mutual_counts = Counter(
            candidate
            for neighbor in graph[vertex]
            for candidate in graph[neighbor] - excluded[vertex] - {vertex}
        )
        top_candidates = sorted(
            mutual_counts.items(), key=lambda pair: (-pair[1], pair[0])
        )[:4]
        expected += [
            (vertex, rank, *suggestion)
            for rank, suggestion in enumerate(top_candidates, 1)
        ]
    assert_same_rows(
        suggest_links(make_graph(spark, pairs), 4, make_edges_df(spark, former_pairs)),
        expected,
    )


def test_suggestions_avoid_pair_explosion_on_large_hub(spark):
    star_graph = Graph.of(spark.range(1, 100_001).selectExpr("0L AS src", "id AS dst"))
    counts_df = suggest_links(star_graph, 1).groupBy("other", "n_mutual").count()
    assert_same_rows(counts_df, [(1, 1, 99_999), (2, 1, 1)])


def test_snapshots_skip_years_without_events_and_reset_after_empty_graph(spark):
    def month_start(year, month=1):
        return datetime(year, month, 1)

    cycle = [(1, 2), (2, 3), (3, 1)]
    events = [(*pair, month_start(2010), None) for pair in cycle] + [
        (3, 4, month_start(2013), None),
        (8, 9, None, month_start(2013)),
    ]
    events += [(*pair, None, month_start(2014, 6)) for pair in (*cycle, (4, 3))] + [
        (1, 2, month_start(2014, 6), None)
    ]
    events += [(*pair, month_start(2016), None) for pair in cycle]
    events += [
        (5, 5, month_start(2020), None),
        (1, None, month_start(2021), None),
        (1, 7, None, None),
    ]
    snapshots = YearlySnapshots.yearly(
        spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1)
    )
    assert snapshots.years == [2010, 2013, 2014, 2016]
    expected = [
        (2010, 1, 3, 3, None, 0, 0.0),
        (2013, 1, 4, 1, 1, 3, 0.75),
        (2016, 1, 3, 3, None, 0, 0.0),
    ]
    assert_same_rows(snapshots.trace_communities(), expected)


@pytest.mark.parametrize(
    ("n", "community", "label", "scores"),
    [
        (9, "id % 3", "-id % 3", (1, 1)),
        (1, "0", "7", (1, 1)),
        (6, "0", "id % 2", (0, 0)),
        (4, "id % 2", "id div 2", (0, -0.5)),
    ],
    ids=["equal groupings", "one vertex", "one community", "crossed"],
)
def test_clustering_agreement_edge_cases(spark, n, community, label, scores):
    ids_df = spark.range(0, n, 1, 1)
    communities_df = ids_df.selectExpr("id", f"id * 0 + {community} AS community")
    labels_df = ids_df.selectExpr("id", f"{label} AS label")
    assert compare_clusterings(communities_df, labels_df).select(
        "nmi", "adjusted_rand"
    ).first() == pytest.approx(scores)


def test_empty_graph_returns_no_rows(spark):
    graph = make_graph(spark, [])
    empty_df = spark.range(0).selectExpr("id", "id AS community", "id AS label")
    results = [
        Triangles.of(graph).communities(),
        cores.core_numbers(graph),
        pagerank(graph),
        suggest_links(graph),
        YearlySnapshots.yearly(
            spark.createDataFrame([], EVENT_SCHEMA)
        ).trace_communities(),
        compare_clusterings(empty_df.drop("label"), empty_df.drop("community")),
    ]
    assert all(result.isEmpty() for result in results)
