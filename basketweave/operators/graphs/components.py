"""Connected components by randomised contraction, and grouping of a graph's edges by component."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.arrays import number_ends, label_components
from basketweave.operators.graphs.model import Graph
from basketweave.plans.joins import lookup_join, with_group_totals
from basketweave.plans.limits import PARTITION_ROWS, TASK_EDGES
from basketweave.plans.lineage import (
    checkpoint,
    checkpoint_and_coalesce,
    checkpoint_with_metrics,
)
from basketweave.plans.tasks import portable, batches_to_tables, get_sql_type

# Block size as a fraction of a task's edge capacity. It can be small because merging never needs a whole network.
MERGED_BLOCK_SHARE = 0.05


def connected_components(edges: DataFrame, max_edges: float = math.inf) -> DataFrame:
    """Return ``id, component, n_vertices, n_edges``, labelling each component with its smallest vertex id.

    Self-loops are excluded from ``n_edges``.

    Each iteration assigns new pseudo-random vertex priorities, co-locates every vertex with its
    lower-priority neighbours, and merges the connected vertices within each block of edges. If a
    vertex gets several roots, they are connected in the next iteration. The edge count never grows,
    and each iteration is expected to eliminate a constant fraction of the vertices (Boegeholz, Brand
    and Todor, 2020), so the iteration count is logarithmic regardless of graph diameter. Any split of
    the edges into blocks is correct, so Spark may spread a high-degree vertex over several. Edges known
    to fit in one partition, from ``max_edges`` or an earlier iteration, are finished as a single block.
    """
    id_type = get_sql_type(edges, "src")
    merge_fn = portable(
        partial(_merge_blocks, max_edges=TASK_EDGES.of(edges) * MERGED_BLOCK_SHARE)
    )
    root_mappings = []
    for seed in count():
        hashed = edges.selectExpr(
            "src", "dst", f"xxhash64({seed}, src) AS a", f"xxhash64({seed}, dst) AS b"
        )
        oriented = hashed.selectExpr(
            "IF(a < b, dst, src) AS src",
            "IF(a < b, src, dst) AS dst",
            "least(a, b) AS priority",
        )
        partitioned = (
            oriented.coalesce(1)
            if max_edges <= PARTITION_ROWS.of(edges)
            else oriented.hint("rebalance", "src")
        )
        # Sort so that a retried task splits its partition into the same blocks and picks the same roots.
        sorted_edges = partitioned.sortWithinPartitions("src", "dst")
        merged = sorted_edges.mapInArrow(
            merge_fn, f"id {id_type}, root {id_type}, n_edges bigint"
        )
        vertex_roots, n_vertices, max_edges = checkpoint_and_coalesce(
            merged.groupBy("id").agg(
                F.expr("sort_array(collect_set(root)) AS roots"),
                F.expr("sum(n_edges) AS own"),
            ),
            "sum(size(roots) - 1)",
        )
        root_mappings.append(
            (vertex_roots.selectExpr("id", "roots[0] AS root", "own"), n_vertices)
        )
        if not max_edges:
            break
        edges = vertex_roots.selectExpr(
            "roots[0] AS src", "explode(slice(roots, 2, size(roots))) AS dst"
        ).distinct()

    labels, n_labels = root_mappings.pop()
    for vertex_roots, n_vertices in reversed(root_mappings):
        final_roots = labels.selectExpr("id AS root", "root AS last_root")
        resolved = lookup_join(
            vertex_roots, final_roots, ["root"], "left", lookup_rows=n_labels
        )
        labels = resolved.selectExpr("id", "coalesce(last_root, root) AS root", "own")
        n_labels = n_vertices
    agg_exprs = (
        "min(id) AS component",
        "count(*) AS n_vertices",
        "sum(own) AS n_edges",
    )
    labels = checkpoint(labels) if root_mappings else labels
    return with_group_totals(labels, "root", *agg_exprs, n_groups=n_labels).drop(
        "root", "own"
    )


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], max_edges: float
) -> Iterator[pa.RecordBatch]:
    """Yield each ``id``, its lowest-priority reachable ``root`` and its edge count per block of about ``max_edges``."""
    for block in batches_to_tables(batches, max_edges):
        ids, src, dst = number_ends(block.sort_by("priority"))
        root = ids.take(label_components(len(ids), src, dst))
        yield pa.record_batch(
            {
                "id": ids,
                "root": root,
                "n_edges": np.bincount(src[src != dst], minlength=len(ids)),
            }
        )


@dataclass(frozen=True)
class Networks:
    """The edges of ``graph`` in mutually disconnected groups (networks) that can be searched independently.

    ``links`` is a checkpoint of ``network, n_vertices, n_edges, src, dst``. ``largest`` is the
    maximum ``n_edges``, and ``search_cost`` is the number of edge visits needed to run a BFS from
    every vertex of the networks that fit in a task.
    """

    graph: Graph
    components: DataFrame
    links: DataFrame
    n_links: int = 0
    largest: int = 0
    search_cost: float = 0

    @classmethod
    def of(cls, graph: Graph, edges: DataFrame | None = None) -> Networks:
        """Group the edges of ``graph``, or only the given subset of ``edges``, by connected component."""
        edges = graph.edges if edges is None else edges
        components = connected_components(edges)
        links = graph.with_ends(
            edges.filter("src != dst"), components, ("src",)
        ).selectExpr(
            "src_component AS network",
            "src_n_vertices AS n_vertices",
            "src_n_edges AS n_edges",
            "src",
            "dst",
        )
        return cls(graph, components, links).with_links(links)

    def with_links(self, links: DataFrame) -> Networks:
        """Return a copy restricted to ``links``, with the same grouping and recomputed metrics."""
        cost_expr = f"sum(IF(n_edges <= {TASK_EDGES.of(links)}, n_vertices, 0D))"
        links, n_links, max_edges, search_cost = checkpoint_with_metrics(
            links.select(*self.links.columns), "count(*)", "max(n_edges)", cost_expr
        )
        return replace(
            self,
            links=links,
            n_links=n_links,
            largest=max_edges,
            search_cost=search_cost,
        )
