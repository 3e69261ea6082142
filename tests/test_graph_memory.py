"""Check per-task memory usage on synthetic graphs, and that lower memory limits do not change the results."""

import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from basketweave.operators.graphs import betweenness, blocks, roots
from basketweave.operators.graphs.components import Networks
from basketweave.operators.graphs.model import Graph
from basketweave.plans.limits import TASK_EDGES
from basketweave.plans.tasks import portable
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_rows


def make_hub_graph(n_vertices, seed=0):
    """Return the edges of a connected graph with a hub, many tied shortest paths and a trailing chain."""
    randrange = random.Random(seed).randrange
    pairs = [
        *pairwise(range(n_vertices + 5)),
        *((7, leaf) for leaf in range(0, n_vertices, 2)),
    ]
    pairs += [(randrange(n_vertices), randrange(n_vertices)) for _ in range(n_vertices)]
    return sorted({(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]})


def make_networks(spark, pairs, id_type="bigint"):
    return Networks.of(
        Graph.of(
            spark.createDataFrame(pairs, f"src {id_type}, dst {id_type}").coalesce(1)
        )
    )


def measure_peak_search_bytes(networks, n_roots, monkeypatch):
    """Return the peak NumPy and Arrow memory, in bytes, that any task uses while summing a block's edge credits."""

    def with_memory_tracking(task_fn):
        def wrapper(data):
            # Arrow imports pandas on its first conversion; trigger that now to exclude it from the measurement.
            pa.array(np.zeros(1))
            tracemalloc.start()
            baseline_bytes = pa.total_allocated_bytes()
            peak_arrow_bytes = 0
            result = task_fn(data)
            for batch in (
                result.to_batches() if isinstance(result, pa.Table) else result
            ):
                peak_arrow_bytes = max(
                    peak_arrow_bytes,
                    pa.total_allocated_bytes() - baseline_bytes,
                    batch.nbytes,
                )
            peak_bytes = float(peak_arrow_bytes + tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            report = pa.table(
                {"src": [0], "dst": [0], "credit": [peak_bytes], "squares": [0.0]}
            )
            return report if isinstance(data, pa.Table) else iter(report.to_batches())

        return portable(wrapper)

    with monkeypatch.context() as patch:
        patch.setattr("basketweave.plans.tasks.portable", with_memory_tracking)
        patch.setattr(roots, "portable", with_memory_tracking, raising=False)
        reports_df = betweenness._compute_edge_credits(
            networks, roots.RootSample(0, n_roots), tapered=True
        )
    return max(
        peak_bytes for (peak_bytes,) in collect_rows(reports_df.select("credit"))
    )


def make_ring_networks(spark, n_networks, n_vertices):
    """Build ring networks in which each vertex is connected to the vertices at offsets 1, 7, 49 and 343."""
    edges_df = spark.range(n_networks * n_vertices, numPartitions=2).selectExpr(
        f"id - id % {n_vertices} AS network",
        "id AS src",
        "explode(array(1, 7, 49, 343)) AS hop",
    )
    size_exprs = f"{n_vertices}L AS n_vertices", f"{4 * n_vertices}L AS n_edges"
    edges_df = edges_df.selectExpr(
        "network", *size_exprs, "src", f"network + (src + hop) % {n_vertices} AS dst"
    )
    return Networks(None, None, edges_df).with_links(edges_df)


def test_large_network_memory_per_edge_is_bounded(spark, monkeypatch):
    networks = make_ring_networks(spark, 1, 200_000)
    assert measure_peak_search_bytes(networks, 4, monkeypatch) < 50 * networks.n_links


def test_small_networks_are_searched_one_block_at_a_time(spark, configure, monkeypatch):
    configure({TASK_EDGES: 200_000})
    monkeypatch.setattr(roots, "task_count", lambda *_: 1)
    networks = make_ring_networks(spark, 50, 1_000)
    assert measure_peak_search_bytes(networks, 2, monkeypatch) < 75 * networks.n_links


@pytest.mark.parametrize("id_type", ["int", "bigint", "string"])
def test_large_and_small_networks_in_one_task_get_exact_scores(
    spark, configure, monkeypatch, id_type
):
    to_id = {
        "int": lambda v: v - 20,
        "bigint": lambda v: v << 33,
        "string": lambda v: "é" * (v % 3) + str(v),
    }[id_type]
    pairs = [
        *make_hub_graph(40),
        *((a + 100, b + 100) for a, b in make_hub_graph(30, 1)),
        (200, 201),
        (201, 202),
        (300, 300),
    ]
    pairs = [(to_id(a), to_id(b)) for a, b in pairs]
    networks = make_networks(spark, pairs, id_type)
    graph = brute.build_adjacency(pairs)
    estimates = collect_rows(
        betweenness.estimate_betweenness(networks, n_roots=16, tolerance=None)
    )
    configure({TASK_EDGES: 200, "spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(roots, "MIN_TASK_COST", 1)
    monkeypatch.setattr(roots, "task_count", lambda *_: 2)

    assert_same_rows(
        betweenness.estimate_betweenness(networks, n_roots=16, tolerance=None),
        estimates,
    )
    assert_same_rows(betweenness.vertex_centrality(networks), brute.centrality(graph))
    network_of = {
        vertex: min(component)
        for component in brute.components(graph)
        for vertex in component
    }
    scores_df = (
        betweenness.partial_edge_betweenness(networks)[0]
        .groupBy("network", "src", "dst")
        .sum("score")
    )
    assert_same_rows(
        scores_df,
        [
            (network_of[a], a, b, score)
            for (a, b), score in brute.betweenness(graph).items()
        ],
    )


@pytest.mark.parametrize("links_per_step", [1, 5, 64])
@pytest.mark.parametrize("n_roots", [0, 9])
def test_hub_traversal_in_bounded_chunks_preserves_credits(
    monkeypatch, links_per_step, n_roots
):
    monkeypatch.setattr(blocks, "LINKS_PER_STEP", links_per_step)
    src, dst = np.random.default_rng(0).permutation(make_hub_graph(60)).T
    edge_table = pa.table(
        {
            "src": src,
            "dst": dst,
            "src_is_root": src < n_roots,
            "dst_is_root": dst < n_roots,
        }
    )

    def sum_credits(block, max_chunk_size):
        credit, squares = np.zeros((2, block.n_links))
        for edge_indices, credits in block.credits(tapered=True):
            assert len(edge_indices) <= max_chunk_size
            np.add.at(credit, edge_indices, credits)
            np.add.at(squares, edge_indices, credits**2)
        batches = block.links_with("src", "dst", credit=credit, squares=squares)
        return [row for batch in batches for row in batch.to_pylist()]

    expected = sum_credits(blocks.SmallNetworks(iter(edge_table.to_batches())), np.inf)
    assert_same_rows(
        sum_credits(
            blocks.LargeNetwork(iter(edge_table.to_batches(3))), links_per_step
        ),
        expected,
    )
