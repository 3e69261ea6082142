"""Bridge detection: find the edges whose removal disconnects their endpoints.

Each edge gets a pseudo-random 128-bit hash. XORing the hashes of the incident edges over all vertices in a
subtree of a spanning tree cancels the internal edges and leaves those that cross its boundary. The edge from
the subtree to its parent is a bridge if the result equals its own hash (Pritchard and Thurimella, 2011).
There are no false negatives, and the false positive probability is 2^-128 per edge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.arrays import number_ends, label_components, sweeps
from basketweave.operators.graphs.components import Networks
from basketweave.operators.graphs.paths import MultiSourceBFS
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.limits import BRIDGE_TASK_EDGES, TASK_EDGES
from basketweave.plans.lineage import checkpoint, checkpoint_with_count, stage
from basketweave.plans.tasks import apply_per_task, task_count, get_sql_type

EDGE_HASH_COLUMNS = ("mark_a", "mark_b")


def _edge_hash_expr(salt: str, src_col: str, dst_col: str) -> str:
    return f"xxhash64('{salt}', least({src_col}, {dst_col}), greatest({src_col}, {dst_col}))"


def find_bridges(networks: Networks) -> DataFrame:
    """Return ``src, dst, src_side, dst_side, betweenness`` per bridge: each side's vertex count and their product."""
    max_task_edges = BRIDGE_TASK_EDGES.of(networks.links)
    subtrees = _aggregate_subtrees_in_tasks(networks, max_task_edges)
    if networks.largest > max_task_edges:
        subtrees = subtrees.unionByName(
            _aggregate_subtrees_by_joins(networks, max_task_edges)
        )
    bridges = subtrees.filter(
        " AND ".join(
            f"{name} = {_edge_hash_expr(name, 'id', 'parent')}"
            for name in EDGE_HASH_COLUMNS
        )
    )
    return bridges.selectExpr(
        "least(id, parent) AS src",
        "greatest(id, parent) AS dst",
        "IF(id < parent, n_below, n_vertices - n_below) AS src_side",
        "IF(id < parent, n_vertices - n_below, n_below) AS dst_side",
        "n_below * (n_vertices - n_below) AS betweenness",
    )


def _aggregate_subtrees_in_tasks(networks: Networks, max_task_edges: int) -> DataFrame:
    edges = networks.links
    id_type = get_sql_type(networks.links, "src")
    n_tasks = task_count(edges, networks.n_links / TASK_EDGES.of(edges))
    hashed_edges = edges.filter(f"n_edges <= {max_task_edges}").selectExpr(
        f"pmod(hash(network), {n_tasks}) AS task",
        "src",
        "dst",
        *(
            f"{_edge_hash_expr(name, 'src', 'dst')} AS {name}"
            for name in EDGE_HASH_COLUMNS
        ),
    )
    schema = f"id {id_type}, parent {id_type}, n_vertices bigint, n_below bigint, mark_a bigint, mark_b bigint"
    return apply_per_task(hashed_edges, n_tasks, _aggregate_block_subtrees, schema)


def _aggregate_block_subtrees(block: pa.Table) -> pa.Table:
    """Return the ``parent``, subtree size and XORed edge hashes of each non-root ``id`` in a spanning forest."""
    ids, src, dst = number_ends(block)
    labels = label_components(len(ids), src, dst)
    parent = np.full(len(ids), -1)
    subtree_size = np.ones(len(ids), np.int64)
    hashes = np.zeros((len(ids), len(EDGE_HASH_COLUMNS)), np.int64)
    for endpoint in (src, dst):
        np.bitwise_xor.at(
            hashes,
            endpoint,
            np.column_stack([block[name].to_numpy() for name in EDGE_HASH_COLUMNS]),
        )
    for bfs in sweeps(src, dst, labels, np.unique(labels)):
        for _, parents, children in reversed(bfs.levels):
            level_vertices, first_idx = np.unique(
                bfs.vertex[children], return_index=True
            )
            parent[level_vertices] = bfs.vertex[parents[first_idx]]
            np.add.at(
                subtree_size, parent[level_vertices], subtree_size[level_vertices]
            )
            np.bitwise_xor.at(hashes, parent[level_vertices], hashes[level_vertices])
    columns = {
        "id": ids,
        "parent": ids.take(np.maximum(parent, 0)),
        "n_vertices": subtree_size[labels],
        "n_below": subtree_size,
    }
    return pa.table(columns | dict(zip(EDGE_HASH_COLUMNS, hashes.T))).filter(
        parent >= 0
    )


def _aggregate_subtrees_by_joins(networks: Networks, max_task_edges: int) -> DataFrame:
    """Build a BFS tree for each large network and aggregate it bottom-up, one level at a time."""
    graph = networks.graph
    roots, n_roots = checkpoint_with_count(
        networks.components.filter(f"id = component AND n_edges > {max_task_edges}")
    )
    bfs = MultiSourceBFS.run(graph, roots, hand_over_at=None)
    vertex_hashes = (
        graph.arcs.filter("id != neighbor")
        .groupBy("id")
        .agg(
            *(
                F.expr(f"bit_xor({_edge_hash_expr(name, 'id', 'neighbor')}) AS {name}")
                for name in EDGE_HASH_COLUMNS
            )
        )
    )
    tree = (
        bfs.steps()
        .groupBy("root", F.expr("child AS id"), "dist")
        .agg(F.expr("min(parent) AS parent"))
    )
    tree = stage(
        tree.join(vertex_hashes, "id")
        .selectExpr("*", "1L AS n_below")
        .sortWithinPartitions("dist")
    )

    agg_exprs = [
        "max(root) AS root",
        "max(parent) AS parent",
        "sum(n_below) AS n_below",
    ]
    agg_exprs += [f"bit_xor({name}) AS {name}" for name in EDGE_HASH_COLUMNS]
    max_depth = len(bfs.levels) - 1
    levels = [tree.filter(f"dist = {max_depth}").drop("dist")]
    for dist in range(max_depth - 1, 0, -1):
        child_totals = levels[-1].selectExpr(
            "parent AS id", "n_below", *EDGE_HASH_COLUMNS
        )
        level_rows = tree.filter(f"dist = {dist}").unionByName(
            child_totals, allowMissingColumns=True
        )
        levels.append(checkpoint(level_rows.groupBy("id").agg(*map(F.expr, agg_exprs))))
    component_sizes = roots.selectExpr("id AS root", "n_vertices")
    return lookup_join(
        union_all(levels), component_sizes, ["root"], lookup_rows=n_roots
    ).drop("root")
