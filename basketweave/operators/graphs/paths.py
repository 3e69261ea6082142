"""Shortest paths in a graph of any size, using level-synchronous, join-based breadth-first search (BFS)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.arrays import bfs_from_marked_roots
from basketweave.operators.graphs.components import Networks
from basketweave.operators.graphs.model import Graph
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.limits import TASK_EDGES
from basketweave.plans.lineage import checkpoint, checkpoint_with_count
from basketweave.plans.tasks import portable, get_sql_type

# Social graphs are shallower than this, so a deeper search is assumed to be following a long chain.
CHAIN_DEPTH = 12


@dataclass
class MultiSourceBFS:
    """Breadth-first searches from several roots at once.

    Level ``d`` is a checkpoint of ``root, id, dist, parent, parent_paths`` with at most
    ``sizes[d]`` rows: one for each edge that ends a shortest path of length ``d``, with the number
    of shortest paths to ``parent``. Level 0 holds the roots, which have no parent. ``deep`` holds
    the same columns, plus edge credits, for the roots that fell back to a task-local search.
    """

    graph: Graph
    levels: list[DataFrame]
    sizes: list[int]
    deep: DataFrame | None = None

    @classmethod
    def run(
        cls, graph: Graph, roots: DataFrame, hand_over_at: int | None = CHAIN_DEPTH
    ) -> MultiSourceBFS:
        """Run BFS with no depth limit from each ``id`` in ``roots`` that exists in the graph.

        Each level is a Spark job. To avoid one job per vertex on a long chain, a search that
        reaches depth ``hand_over_at`` is rerun within a single task if its network fits in one.
        """
        valid_roots = (
            graph.arcs.join(roots.select("id"), "id", "left_semi")
            .select("id")
            .distinct()
        )
        null_parent = f"CAST(NULL AS {get_sql_type(valid_roots, 'id')}) AS parent"
        level, size = checkpoint_with_count(
            valid_roots.selectExpr(
                "id AS root", "id", "0 AS dist", null_parent, "1D AS parent_paths"
            )
        )
        bfs = cls(graph, [level], [size])
        with graph.sender() as send:
            while size:
                if len(bfs.levels) - 1 == hand_over_at:
                    bfs._hand_over()
                candidates = send(
                    _aggregate_by_vertex(bfs.levels[-1]), size
                ).selectExpr(
                    "root",
                    "neighbor AS id",
                    "dist + 1 AS dist",
                    "id AS parent",
                    "n_paths AS parent_paths",
                )
                # In an undirected graph, a previously visited neighbor must be in one of the last two levels.
                visited = union_all(bfs.levels[-2:]).select("root", "id").distinct()
                level, size = checkpoint_with_count(
                    bfs._join(candidates, visited, sum(bfs.sizes[-2:]), "left_anti")
                )
                if size:
                    bfs.levels.append(level)
                    bfs.sizes.append(size)
        return bfs

    def steps(self) -> DataFrame:
        """Return ``root, parent, child, dist`` for the edges on shortest paths."""
        return (
            self._rows()
            .filter("dist > 0")
            .selectExpr("root", "parent", "id AS child", "dist")
        )

    def reached(self) -> DataFrame:
        """Return ``root, id, dist, n_paths`` for every reachable vertex."""
        return _aggregate_by_vertex(self._rows())

    def with_parents(self) -> DataFrame:
        """Return ``root, id, dist, parents, n_paths`` for export, listing each vertex's shortest-path parents."""
        return _aggregate_by_vertex(
            self._rows(), "sort_array(collect_list(parent)) AS parents"
        )

    def credits(self, tapered: bool = False) -> DataFrame:
        """Return ``root, parent, child, credit``, the per-root contributions to edge betweenness.

        An edge's credit is the fraction of shortest paths that use it, summed over all targets.
        Starting from the deepest level, each vertex splits one unit of flow, plus the flow from its
        children, among its parents in proportion to their path counts.

        ``tapered`` applies linear scaling, weighting each path from 0 to 2 by the edge's position along
        it (Geisberger, Sanders and Schultes, 2008). The sum over all roots is unchanged, but sampling
        no longer overestimates the edges near the sampled roots.
        """
        demand, weight = ("1 / dist", "(2 * dist - 1)") if tapered else ("1", "1")
        flows = [self.levels[0].limit(0).withColumnRenamed("parent_paths", "flow")]
        for level, size in zip(self.levels[:0:-1], self.sizes[:0:-1]):
            totals = (
                level.selectExpr("root", "id", "parent_paths", "0D AS flow")
                .union(flows[-1].selectExpr("root", "parent", "0D", "flow"))
                .groupBy("root", "id")
                .agg(
                    F.expr("sum(parent_paths) AS n_paths"), F.expr("sum(flow) AS load")
                )
            )
            flow_expr = f"({demand} + load) * parent_paths / n_paths AS flow"
            flows.append(
                checkpoint(
                    self._join(level, totals, size).selectExpr(
                        "root", "id", "dist", "parent", flow_expr
                    )
                )
            )
        credits = union_all(flows).selectExpr(
            "root", "parent", "id AS child", f"flow * {weight} AS credit"
        )
        if self.deep is None:
            return credits
        return credits.union(
            self.deep.select(
                "root", "parent", "id", "tapered_credit" if tapered else "credit"
            )
        )

    def _rows(self) -> DataFrame:
        rows = union_all(self.levels)
        return (
            rows if self.deep is None else rows.union(self.deep.select(*rows.columns))
        )

    def _hand_over(self) -> None:
        """Switch each active root to a task-local BFS on a copy of its network, if the network fits in a task.

        A root that has already traversed more edges than a task can hold is ineligible, so connected
        components are computed only if at least one candidate remains.
        """
        edge_limit = TASK_EDGES.of(self.graph.edges)
        may_fit = F.expr(
            f"max(dist) = {len(self.levels) - 1} AND count(parent) <= {edge_limit} AS may_fit"
        )
        candidates, n_candidates = checkpoint_with_count(
            union_all(self.levels).groupBy("root").agg(may_fit).filter("may_fit")
        )
        if not n_candidates:
            return
        networks = Networks.of(self.graph)
        membership = networks.components.filter(f"n_edges <= {edge_limit}").selectExpr(
            "id AS root", "component AS network"
        )
        roots, n_roots = checkpoint_with_count(
            lookup_join(
                membership, candidates, ["root"], "left_semi", lookup_rows=n_candidates
            )
        )
        replicated_links = lookup_join(
            networks.links, roots, ["network"], lookup_rows=n_roots
        ).selectExpr(
            "root",
            "src",
            "dst",
            "src = root AS src_is_root",
            "dst = root AS dst_is_root",
        )
        id_fields = ", ".join(
            f"{name} {get_sql_type(roots, 'root')}" for name in ("root", "id", "parent")
        )
        schema = f"{id_fields}, dist int, parent_paths double, credit double, tapered_credit double"
        self.deep = replicated_links.groupBy("root").applyInArrow(
            portable(_run_local_bfs), schema
        )
        self.levels[1:] = [
            lookup_join(level, roots, ["root"], "left_anti", lookup_rows=n_roots)
            for level in self.levels[1:]
        ]

    def _join(
        self,
        path_edges: DataFrame,
        lookup: DataFrame,
        max_rows: int,
        how: str = "inner",
    ) -> DataFrame:
        return lookup_join(
            path_edges,
            lookup,
            ["root", "id"],
            how,
            lookup_rows=max_rows,
            hot=self.graph.hubs,
        )


def _aggregate_by_vertex(path_edges: DataFrame, *agg_exprs: str) -> DataFrame:
    return path_edges.groupBy("root", "id", "dist").agg(
        *map(F.expr, [*agg_exprs, "sum(parent_paths) AS n_paths"])
    )


def _run_local_bfs(block: pa.Table) -> pa.Table:
    ids, (bfs,) = bfs_from_marked_roots(block)
    _, parent, child = map(np.concatenate, zip(*reversed(bfs.levels)))
    return pa.table(
        {
            "root": pa.repeat(block["root"][0], len(child)),
            "id": ids.take(bfs.vertex[child]),
            "parent": ids.take(bfs.vertex[parent]),
            "dist": bfs.dist[child].astype(np.int32),
            "parent_paths": bfs.n_paths[parent],
            "credit": bfs.accumulate()[1],
            "tapered_credit": bfs.accumulate(tapered=True)[1],
        }
    )
