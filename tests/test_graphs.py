import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from basketweave.operators.graphs import betweenness, cutting, pieces
from basketweave.operators.graphs.agglomerative import maximize_modularity
from basketweave.operators.graphs.arrays import number_ends
from basketweave.operators.graphs.bridges import find_bridges
from basketweave.operators.graphs.components import Networks, connected_components
from basketweave.operators.graphs.cutting import assign_pieces_to_tasks
from basketweave.operators.graphs.divisive import DivisiveClustering
from basketweave.operators.graphs.model import Graph
from basketweave.operators.graphs.paths import MultiSourceBFS
from basketweave.operators.graphs.propagation import propagate_labels
from basketweave.plans.limits import (
    BRIDGE_TASK_EDGES,
    BROADCAST_ROWS,
    DIVISION_TASK_EDGES,
    HOT_KEY_ROWS,
    TASK_EDGES,
)
from tests import brute_force as brute
from tests.support import assert_same_rows, physical_plan, collect_rows

BRIDGE_EDGES = [(1, 2), (1, 3), (2, 3), (2, 4), (4, 5), (4, 6), (4, 7), (5, 6), (6, 7)]
SQUARE_EDGES = [(1, 2), (2, 3), (3, 4), (4, 1)]
TWO_NETWORK_EDGES = [
    (1, 2),
    (1, 5),
    (1, 6),
    (2, 5),
    (2, 6),
    (3, 4),
    (4, 5),
    (7, 9),
    (8, 9),
    (9, 10),
    (9, 11),
    (10, 13),
]
MIXED_EDGES = [*BRIDGE_EDGES, (2, 1), (4, 4), (20, 20), (31, 30), (31, 32)]

SALTED_JOIN_CONF = {BROADCAST_ROWS: 0, HOT_KEY_ROWS: 3}


def make_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint").coalesce(2)


def make_graph(spark, pairs):
    return Graph.of(make_edges_df(spark, [*pairs, (99, None)]))


def collect_communities(membership_df):
    return sorted(
        map(
            sorted,
            brute.group_by_key(
                collect_rows(membership_df.select("community", "id"))
            ).values(),
        )
    )


def make_small_networks(n_networks):
    """Return the edges of random networks of up to nine vertices, where tied scores are common."""
    randrange = random.Random(5).randrange
    return [
        (10 * n + randrange(9), 10 * n + randrange(9))
        for n in range(n_networks)
        for _ in range(randrange(16))
    ]


def test_components_of_long_chains_and_hubs_across_many_blocks(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            BROADCAST_ROWS: 0,
            HOT_KEY_ROWS: 500,
        }
    )
    pairs = [
        *pairwise(range(1000, 4000)),
        *((-1, -leaf) for leaf in range(1, 1500)),
        *set(make_small_networks(30)),
    ]
    graph = brute.build_adjacency(pairs)
    component_stats = {
        c: (min(c), len(c), sum(len(graph[v]) for v in c) // 2)
        for c in brute.components(graph)
    }
    components_df = connected_components(make_graph(spark, pairs).edges)
    assert_same_rows(
        components_df,
        [
            (vertex, *stats)
            for component, stats in component_stats.items()
            for vertex in component
        ],
    )


def test_components_are_merged_in_blocks_well_below_task_limit(
    spark, configure, monkeypatch
):
    def number_ends_with_size_limit(block):
        if len(block) > 110:
            raise MemoryError(f"{len(block)} edges are held at once")
        return number_ends(block)

    configure({TASK_EDGES: 2000, "spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    monkeypatch.setattr(
        "basketweave.operators.graphs.components.number_ends",
        number_ends_with_size_limit,
    )
    components_df = connected_components(
        make_edges_df(
            spark, [*pairwise(range(1000)), *((-1, -leaf) for leaf in range(2, 501))]
        )
    )
    assert_same_rows(
        components_df,
        [
            (v, -500, 500, 499) if v < 0 else (v, 0, 1000, 999)
            for v in range(-500, 1000)
        ],
    )


def test_edge_betweenness_matches_brute_force(spark):
    pairs = make_small_networks(60)
    exact = brute.edge_betweenness(brute.build_adjacency(pairs))
    scores_df = betweenness.edge_betweenness(Networks.of(make_graph(spark, pairs)))
    assert_same_rows(
        scores_df, [(*edge, float(score)) for edge, score in exact.items()]
    )


@pytest.mark.parametrize("plan", ["root slices", "joins"])
def test_centralities_match_across_execution_plans(spark, configure, monkeypatch, plan):
    networks = Networks.of(make_graph(spark, MIXED_EDGES))
    graph = brute.build_adjacency(MIXED_EDGES)
    monkeypatch.setattr("basketweave.operators.graphs.roots.MIN_TASK_COST", 1)
    monkeypatch.setattr("basketweave.operators.graphs.roots.ROOTS_PER_BATCH", 4)
    configure({TASK_EDGES: 8} if plan == "joins" else {})
    assert_same_rows(
        betweenness.edge_betweenness(networks),
        [(*e, s) for e, s in brute.betweenness(graph).items()],
    )
    assert_same_rows(betweenness.vertex_centrality(networks), brute.centrality(graph))


def test_root_sample_grows_when_variance_is_high(spark):
    n = 1200
    networks = Networks.of(make_graph(spark, pairwise(range(n))))
    estimates = collect_rows(betweenness.estimate_betweenness(networks, n_roots=8))
    errors = sorted(abs(score - dst * (n - dst)) for _, dst, score in estimates)
    assert errors[int(0.99 * len(errors))] <= 0.03 * n * (n - 1) / 2


def test_bfs_paths_and_credits_on_square_graph(spark, configure):
    configure({BROADCAST_ROWS: 0, HOT_KEY_ROWS: 1})
    bfs = MultiSourceBFS.run(
        make_graph(spark, SQUARE_EDGES),
        spark.createDataFrame([(1,), (1,), (8,)], "id bigint"),
    )
    expected_paths = [
        (1, 1, 0, (), 1.0),
        (1, 2, 1, (1,), 1.0),
        (1, 4, 1, (1,), 1.0),
        (1, 3, 2, (2, 4), 2.0),
    ]
    assert_same_rows(bfs.with_parents(), expected_paths)
    assert_same_rows(
        bfs.credits(), [(1, 1, 2, 1.5), (1, 1, 4, 1.5), (1, 2, 3, 0.5), (1, 4, 3, 0.5)]
    )
    assert_same_rows(
        bfs.credits(tapered=True),
        [(1, 1, 2, 1.25), (1, 1, 4, 1.25), (1, 2, 3, 0.75), (1, 4, 3, 0.75)],
    )


def test_message_passing_shuffles_edges_only_once(spark, configure):
    configure({BROADCAST_ROWS: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    graph = make_graph(spark, BRIDGE_EDGES)
    state_df = spark.range(8)
    with graph.sender() as send:
        assert send(state_df, 8).count() == 2 * len(BRIDGE_EDGES)
        assert physical_plan(send(state_df, 8)).count("ENSURE_REQUIREMENTS") == 1


def test_bfs_on_long_chain_switches_to_in_task_search(spark, configure):
    """The star with a trailing chain exceeds the task edge limit, so its BFS continues with joins."""
    configure({TASK_EDGES: 400})
    pairs = [
        *SQUARE_EDGES,
        *pairwise(range(4, 300)),
        (500, 501),
        *((-1, -n) for n in range(5, 500)),
        *pairwise(range(-4, 0)),
    ]
    graph = brute.build_adjacency(pairs)
    roots = (2, 150, 500, -4)
    bfs = MultiSourceBFS.run(
        make_graph(spark, pairs),
        spark.createDataFrame(zip(roots), "id bigint"),
        hand_over_at=2,
    )
    assert len(bfs.levels) == 5
    expected = [(root, *brute.search(graph, root)) for root in roots]
    assert_same_rows(
        bfs.reached(),
        [
            (r, v, dist[v], float(n_paths[v]))
            for r, dist, n_paths in expected
            for v in dist
        ],
    )
    assert_same_rows(
        bfs.credits(),
        [(r, *edge, c) for r in roots for edge, c in brute.credits(graph, r).items()],
    )


@pytest.mark.parametrize(
    ("pairs", "communities", "modularity"),
    [
        (SQUARE_EDGES, [[1, 2, 3, 4]], 0),
        (
            TWO_NETWORK_EDGES,
            [[1, 2, 5, 6], [3, 4], [7, 8, 9, 11], [10, 13]],
            Fraction(73, 144),
        ),
        ([(1, 1)], [], None),
    ],
    ids=["all edges tie", "one cut for all networks", "no links"],
)
def test_best_partition(spark, pairs, communities, modularity):
    membership_df = DivisiveClustering.of(
        Networks.of(make_graph(spark, pairs))
    ).best_partition()
    assert collect_communities(membership_df) == communities
    assert all(row.modularity == float(modularity) for row in membership_df.collect())


def expected_modularity_curve(pairs):
    levels = list(brute.girvan_newman_partitions(brute.build_adjacency(pairs)))
    best_level = max(levels, key=lambda level: level[2])
    return [
        (len(level[0]), level[1], float(level[2]), level is best_level)
        for level in levels
    ]


def test_per_network_cuts_merge_in_global_order(spark):
    pairs = make_small_networks(300)
    assert_same_rows(
        DivisiveClustering.of(Networks.of(make_graph(spark, pairs))).curve(),
        expected_modularity_curve(pairs),
    )


def test_large_networks_are_split_before_in_task_clustering(spark, configure):
    """The first cut does not disconnect the ring with a chord, so a component is passed on with a removed edge."""
    configure({DIVISION_TASK_EDGES: 5})
    pairs = [*MIXED_EDGES, *pairwise([40, 41, 42, 43, 44, 45, 40]), (40, 42), (44, 46)]
    assert_same_rows(
        DivisiveClustering.of(Networks.of(make_graph(spark, pairs))).curve(),
        expected_modularity_curve(pairs),
    )


@pytest.mark.parametrize(
    "limits", [{}, {BRIDGE_TASK_EDGES: 8}], ids=["in tasks", "by joins"]
)
def test_bridges_match_brute_force(spark, configure, limits):
    configure(limits)
    pairs = make_small_networks(40)
    assert_same_rows(
        find_bridges(Networks.of(make_graph(spark, pairs))),
        brute.bridges(brute.build_adjacency(pairs)),
    )


def test_label_propagation_with_salted_hubs(spark, configure):
    configure(SALTED_JOIN_CONF)
    labels_df = propagate_labels(make_graph(spark, [*BRIDGE_EDGES, (8, 9), (20, 20)]))
    assert collect_communities(labels_df) == [[1, 2, 3], [4, 6], [5, 7], [8], [9], [20]]


def test_maximize_modularity_merges_communities_split_by_label_propagation(spark):
    membership_df = maximize_modularity(
        make_graph(spark, [*BRIDGE_EDGES, (8, 9), (20, 20)]), sweeps=0
    )
    assert collect_communities(membership_df) == [[1, 2, 3], [4, 5, 6, 7], [8, 9], [20]]


def make_dense_networks(n_networks, n_vertices):
    rand = random.Random(4).random
    pairs = [(a, b) for a in range(n_vertices) for b in range(a)]
    return [
        (100 * n + a, 100 * n + b)
        for n in range(n_networks)
        for a, b in pairs
        if rand() < 0.6
    ]


@pytest.fixture
def shared_cuts(monkeypatch):
    """Record the number of active edges in the large components for each cut that is scored across multiple tasks."""
    edge_counts = []
    original_cut = cutting._cut_in_slices
    monkeypatch.setattr(
        cutting,
        "_cut_in_slices",
        lambda large_components, rows: edge_counts.append(large_components.n_links)
        or original_cut(large_components, rows),
    )
    return edge_counts


def test_large_components_use_three_jobs_per_cut_without_driver_collect(
    spark, configure, monkeypatch, shared_cuts
):
    configure({DIVISION_TASK_EDGES: 17})
    monkeypatch.setattr("basketweave.operators.graphs.roots.MIN_TASK_COST", 1)
    monkeypatch.setattr("basketweave.operators.graphs.roots.SLICES_PER_CORE", 100)
    pairs = make_dense_networks(150, 9)
    networks = Networks.of(make_graph(spark, pairs))
    sc = spark.sparkContext
    sc.setJobGroup("shared cuts", "")
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(networks.links), action, None)
        clustering = DivisiveClustering.of(networks)
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert shared_cuts[0] > 100 * 17 and len(shared_cuts) > 5
    max_extra_jobs = math.log2(shared_cuts[0] / shared_cuts[-1])
    assert (
        len(sc.statusTracker().getJobIdsForGroup("shared cuts"))
        <= 3 * (len(shared_cuts) + 3) + max_extra_jobs
    )
    assert_same_rows(clustering.curve(), expected_modularity_curve(pairs))
    assert_same_rows(
        clustering.betweenness(),
        [(*e, s) for e, s in brute.betweenness(brute.build_adjacency(pairs)).items()],
    )


def test_component_moves_to_single_task_once_active_edges_fit(
    spark, configure, shared_cuts
):
    """The first cuts do not disconnect a dense network, so the component still contains all its original edges."""
    pairs = make_dense_networks(1, 14)
    configure({DIVISION_TASK_EDGES: len(pairs) - 2})
    assert_same_rows(
        DivisiveClustering.of(Networks.of(make_graph(spark, pairs))).curve(),
        expected_modularity_curve(pairs),
    )
    assert shared_cuts == [len(pairs), len(pairs) - 1]


def test_string_ids_work_across_all_three_execution_plans(
    spark, configure, shared_cuts
):
    configure({TASK_EDGES: 8, DIVISION_TASK_EDGES: 3})
    pairs = [
        *combinations("abc", 2),
        *pairwise("defgd"),
        ("a", "d"),
        ("b", "d"),
        ("x", "y"),
    ]
    clustering = DivisiveClustering.of(
        Networks.of(
            Graph.of(spark.createDataFrame(pairs, "src string, dst string").coalesce(1))
        )
    )
    assert shared_cuts and max(shared_cuts) <= 8
    assert_same_rows(clustering.curve(), expected_modularity_curve(pairs))
    assert_same_rows(
        clustering.betweenness(),
        [(*e, s) for e, s in brute.betweenness(brute.build_adjacency(pairs)).items()],
    )


def test_divide_counts_removed_edges_across_batches_without_degree_overflow():
    def make_batch(is_alive, *pairs):
        common_fields = {
            "network": 1,
            "n_edges": 6,
            "betweenness": 1.0,
            "turn": [-9.0],
            "is_alive": is_alive,
        }
        rows = [
            {"src": a, "dst": b, "src_degree": a << 40, "dst_degree": b << 40}
            | common_fields
            for a, b in pairs
        ]
        return pa.RecordBatch.from_pylist(rows)

    batches = [
        make_batch(True, (1, 2), (2, 3)),
        make_batch(True, (3, 4)),
        make_batch(False, (1, 3)),
        make_batch(False, (1, 4), (2, 4)),
    ]
    cuts = pa.Table.from_batches(pieces.divide(iter(batches)))
    assert cuts["n_parted"].to_pylist() == [1, 4, 1]
    assert cuts["square_drop"].to_pylist() == [
        2 * a * b << 80 for a, b in ((1, 2), (3, 7), (3, 4))
    ]


def test_large_components_in_same_hash_bucket_get_different_tasks(spark):
    large_components = [
        component
        for (component,) in spark.range(100).where("pmod(hash(id), 4) = 0").take(4)
    ]
    sizes = {
        component: 50 if component in large_components else 1
        for component in range(100)
    }
    edges_df = spark.createDataFrame(
        [(component,) for component, n in sizes.items() for _ in range(n)],
        "piece bigint",
    )
    assignments = collect_rows(assign_pieces_to_tasks(edges_df.coalesce(2), 4))
    tasks_by_component = brute.group_by_key(assignments)
    assert len(assignments) == sum(sizes.values())
    assert all(
        len(task_ids) == 1 and task_ids <= {0, 1, 2, 3}
        for task_ids in tasks_by_component.values()
    )
    assert set.union(
        *(tasks_by_component[component] for component in large_components)
    ) == {0, 1, 2, 3}


def test_bfs_exceeding_task_limit_skips_connected_components(
    spark, configure, monkeypatch
):
    configure({TASK_EDGES: 3})
    monkeypatch.setattr("basketweave.operators.graphs.paths.Networks", None)
    roots_df = spark.createDataFrame([(1,), (8,)], "id bigint")
    bfs = MultiSourceBFS.run(
        make_graph(spark, [*SQUARE_EDGES, (3, 5), (8, 9)]), roots_df, hand_over_at=2
    )
    expected_distances = [
        (1, 1, 0),
        (1, 2, 1),
        (1, 4, 1),
        (1, 3, 2),
        (1, 5, 3),
        (8, 8, 0),
        (8, 9, 1),
    ]
    assert_same_rows(bfs.reached().drop("n_paths"), expected_distances)
