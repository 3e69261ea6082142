from itertools import combinations, count, pairwise

import pytest

from basketweave.cli import main
from basketweave.jobs.graphs import build_hierarchy, cut_hierarchy
from basketweave.operators.graphs import cutting, divisive
from basketweave.operators.graphs.components import Networks
from basketweave.operators.graphs.divisive import DivisiveClustering
from basketweave.operators.graphs.hierarchy import Dendrogram, _iter_merges
from basketweave.operators.graphs.model import Graph
from basketweave.plans.limits import (
    DIVISION_SAVE_SECONDS,
    DIVISION_TASK_EDGES,
    TASK_EDGES,
)
from basketweave.queries import networks
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_rows, write_file
from tests.test_graphs import (
    BRIDGE_EDGES,
    MIXED_EDGES,
    SALTED_JOIN_CONF,
    make_graph,
    expected_modularity_curve,
    make_dense_networks,
    make_small_networks,
)


def brute_force_hierarchy(pairs):
    """Run Girvan-Newman sequentially and return the cut order rows, the tree rows and each community's vertices."""
    graph = {
        vertex: set(neighbors)
        for vertex, neighbors in brute.build_adjacency(pairs).items()
    }
    communities, initial_scores = brute.components(graph), brute.betweenness(graph)
    network_of = {
        vertex: min(component) for component in communities for vertex in component
    }
    cut_order = []
    tree = [
        (min(component), min(component), len(component), None, None, 0)
        for component in communities
    ]

    def find_top_edges(component):
        scores = {
            edge: float(f"{score:.9e}")
            for edge, score in brute.betweenness(graph, component).items()
        }
        max_score = max(scores.values())
        return max_score, [edge for edge, score in scores.items() if score == max_score]

    pending_cuts = {
        component: find_top_edges(component)
        for component in communities
        if len(component) > 1
    }
    for step in count(1):
        if not pending_cuts:
            return cut_order, tree, communities
        max_score = max(score for score, _ in pending_cuts.values())
        for component in [
            component
            for component, (score, _) in pending_cuts.items()
            if score == max_score
        ]:
            for a, b in pending_cuts.pop(component)[1]:
                graph[a].remove(b)
                graph[b].remove(a)
                cut_order.append((a, b, step, initial_scores[a, b], max_score))
            children = brute.components(graph, component)
            pending_cuts |= {
                child: find_top_edges(child) for child in children if len(child) > 1
            }
            if len(children) > 1:
                communities += children
                tree += [
                    (
                        network_of[min(child)],
                        min(child),
                        len(child),
                        min(component),
                        len(component),
                        step,
                    )
                    for child in children
                ]


def to_membership_rows(communities):
    return [
        (vertex, min(community), len(community))
        for community in communities
        for vertex in community
    ]


def largest_communities_within(communities, max_size):
    candidates = sorted(
        (community for community in communities if len(community) <= max_size), key=len
    )
    return to_membership_rows(
        set(
            {
                vertex: community for community in candidates for vertex in community
            }.values()
        )
    )


def write_edge_file(path, pairs):
    return write_file(path, (f"{a} {b}" for a, b in pairs))


def test_tied_edges_produce_multiple_children_per_parent():
    edges = [
        (1, 1, 3, 4, 5),
        (1, 1, 2, 2, 3),
        (1, 1, 2, 3, 4),
        (1, 1, 2, 1, 3),
        (1, 1, 1, 1, 2),
    ]
    expected = [
        (4, 1, 4, 2, 3),
        (5, 1, 4, 2, 3),
        (1, 1, 1, 5, 2),
        (2, 1, 1, 5, 2),
        (3, 1, 1, 5, 2),
        (4, 2, 1, 5, 2),
    ]
    assert_same_rows(_iter_merges(iter(edges)), expected)


def test_persisted_hierarchy_and_partitions_match_brute_force(spark, tmp_path):
    pairs = [*make_small_networks(60), (-1, -1), (1 << 40, 3)]
    cut_order, tree, communities = brute_force_hierarchy(pairs)
    clustering = DivisiveClustering.of(Networks.of(make_graph(spark, pairs)))
    hierarchy = Dendrogram.of(clustering).write(str(tmp_path))
    assert_same_rows(clustering.cut_order(), cut_order)
    assert_same_rows(hierarchy.tree, tree)

    levels = list(brute.girvan_newman_partitions(brute.build_adjacency(pairs)))
    steps = sorted({row[-1] for row in tree})
    assert_same_rows(
        hierarchy.levels,
        [
            (step, *point)
            for step, point in zip(steps, expected_modularity_curve(pairs))
        ],
    )
    assert_same_rows(
        hierarchy.best_partition(),
        to_membership_rows(max(levels, key=lambda level: level[2])[0]),
    )
    assert_same_rows(
        hierarchy.partition_into(len(levels[-2][0])), to_membership_rows(levels[-2][0])
    )
    assert_same_rows(
        hierarchy.partition_within(3), largest_communities_within(communities, 3)
    )


def test_components_exceeding_task_limit_are_split_with_salted_joins(spark, configure):
    """The first cut does not disconnect the ring with a chord, while the star splits into singletons in one cut."""
    pairs = [
        *pairwise("abcdefa"),
        ("a", "c"),
        ("e", "g"),
        *(("s", leaf) for leaf in "mnopqr"),
        ("x", "y"),
    ]
    clustering = DivisiveClustering.of(
        Networks.of(
            Graph.of(spark.createDataFrame(pairs, "src string, dst string").coalesce(1))
        )
    )
    configure({TASK_EDGES: 2, **SALTED_JOIN_CONF})
    assert_same_rows(Dendrogram.of(clustering).tree, brute_force_hierarchy(pairs)[1])


def test_incremental_run_recomputes_only_changed_networks(spark, tmp_path, monkeypatch):
    unchanged = [*BRIDGE_EDGES, (20, 20)]
    deleted = [(90, 91)]
    previous = [
        *pairwise([30, 31, 32, 33]),
        *combinations([40, 41, 42], 2),
        (50, 51),
        (52, 53),
        *deleted,
    ]
    rewired = [(30, 31), (31, 32), (31, 33)]
    pruned = [(40, 41), (41, 42)]
    merged = [*pairwise([50, 51, 52, 53])]
    changed = [*rewired, *pruned, *merged, (60, 61)]
    hierarchy_dir = str(tmp_path / "hierarchy")
    build_hierarchy(
        spark,
        write_edge_file(tmp_path / "monday.txt", unchanged + previous),
        hierarchy_dir,
    )

    recomputed_edges = []
    original_all_cuts = divisive.all_cuts

    def spy_all_cuts(selected_networks, state_path):
        recomputed_edges.extend(
            collect_rows(selected_networks.links.select("src", "dst"))
        )
        return original_all_cuts(selected_networks, state_path)

    monkeypatch.setattr(divisive, "all_cuts", spy_all_cuts)
    hierarchy = build_hierarchy(
        spark,
        write_edge_file(tmp_path / "tuesday.txt", unchanged + changed),
        hierarchy_dir,
    )
    assert sorted(recomputed_edges) == sorted(changed)
    assert_same_rows(hierarchy.tree, brute_force_hierarchy(unchanged + changed)[1])
    assert_same_rows(
        hierarchy.levels.drop("step"), expected_modularity_curve(unchanged + changed)
    )


def test_interrupted_clustering_resumes_from_last_checkpoint(
    spark, configure, tmp_path, monkeypatch
):
    """The star splits in the first cut and leaves the working set before the interrupt; the dense network needs more cuts."""
    dense_edges = make_dense_networks(1, 9)
    pairs = [*dense_edges, *((200, leaf) for leaf in range(201, 260)), (300, 301)]
    configure({DIVISION_TASK_EDGES: len(dense_edges) - 4, DIVISION_SAVE_SECONDS: 0})
    all_networks = Networks.of(make_graph(spark, pairs))
    active_edge_counts = []
    original_cut = cutting._cut_in_slices

    def interrupt_third_cut(large_components, rows):
        active_edge_counts.append(large_components.n_links)
        if len(active_edge_counts) == 3:
            raise InterruptedError
        return original_cut(large_components, rows)

    monkeypatch.setattr(cutting, "_cut_in_slices", interrupt_third_cut)
    with pytest.raises(InterruptedError):
        DivisiveClustering.of(all_networks, state_path=str(tmp_path))
    clustering = DivisiveClustering.of(all_networks, state_path=str(tmp_path))
    assert active_edge_counts[1] > active_edge_counts[2] == active_edge_counts[3]
    assert_same_rows(clustering.cut_order(), brute_force_hierarchy(pairs)[0])
    assert_same_rows(clustering.curve(), expected_modularity_curve(pairs))
    assert (
        cutting._open_progress_table(
            all_networks.links.filter("src < 100"), str(tmp_path)
        ).version
        == -1
    )


def test_cli_builds_and_cuts_hierarchy(spark, tmp_path):
    main(
        [
            "build-hierarchy",
            write_edge_file(tmp_path / "edges.txt", BRIDGE_EDGES),
            str(tmp_path / "hierarchy"),
        ]
    )
    main(
        [
            "cut-hierarchy",
            str(tmp_path / "hierarchy"),
            str(tmp_path / "out"),
            "--n-communities",
            "2",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "vertices")),
        to_membership_rows([{1, 2, 3}, {4, 5, 6, 7}]),
    )


def test_unchanged_graph_reuses_all_cuts(spark):
    all_networks = Networks.of(make_graph(spark, MIXED_EDGES))
    assert_same_rows(
        DivisiveClustering.of(
            all_networks, earlier=DivisiveClustering.of(all_networks).cuts
        ).curve(),
        expected_modularity_curve(MIXED_EDGES),
    )


@pytest.mark.parametrize("pairs", [[], [(7, 7)]], ids=["empty", "loop"])
def test_isolated_vertices_form_singleton_communities(spark, tmp_path, pairs):
    hierarchy_dir = str(tmp_path / "hierarchy")
    assert_same_rows(
        build_hierarchy(
            spark, write_edge_file(tmp_path / "edges.txt", pairs), hierarchy_dir
        ).tree,
        brute_force_hierarchy(pairs)[1],
    )
    assert collect_rows(cut_hierarchy(spark, hierarchy_dir, hierarchy_dir)) == [
        (vertex, vertex, 1) for vertex, _ in pairs
    ]


def test_rejects_invalid_cut_arguments(spark):
    with pytest.raises(ValueError, match="either"):
        cut_hierarchy(spark, "hierarchy", "output", n_communities=2, max_size=2)
    with pytest.raises(ValueError, match="positive"):
        Dendrogram(spark.range(0), spark.range(0)).partition_within(0)


def test_hierarchy_queries_match_brute_force(spark, data_dir):
    pairs = [
        (int(a), int(b)) for a, b in networks.canonical_edges(spark, data_dir).collect()
    ]
    cut_order, tree, communities = brute_force_hierarchy(pairs)
    assert_same_rows(networks.girvan_newman_cut_order(spark, data_dir), cut_order)
    assert_same_rows(networks.girvan_newman_dendrogram(spark, data_dir), tree)
    assert_same_rows(
        networks.girvan_newman_bounded_communities(spark, data_dir),
        largest_communities_within(communities, 12),
    )
