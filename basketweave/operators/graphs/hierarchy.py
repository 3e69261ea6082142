"""The dendrogram of a divisive clustering run: every intermediate community and its parent.

Clustering is expensive, but selecting a partition is cheap. A dendrogram has fewer than two rows per vertex and
does not need the edges, so it can be stored once and then cut at any level, or at a different depth per branch.

A community's id is its minimum vertex id. Communities with the same id are nested, so id and size form a unique key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from basketweave.operators.graphs.components import connected_components
from basketweave.operators.graphs.divisive import DivisiveClustering
from basketweave.operators.graphs.model import Graph, filter_edges_keep_vertices
from basketweave.plans.joins import union_all, with_group_totals
from basketweave.plans.limits import TASK_EDGES
from basketweave.plans.lineage import IterationCheckpointer, stage
from basketweave.plans.tasks import portable
from basketweave.sinks.reports import write_table

TREE_COLUMNS = (
    "network",
    "community",
    "community_size",
    "parent",
    "parent_size",
    "step",
)

BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Dendrogram:
    """A ``tree`` table with the ``TREE_COLUMNS``, and the ``levels`` table from ``DivisiveClustering.levels``.

    A community's ``step`` is the cut that split it from its parent. A whole network has step 0 and no
    parent. Tied links are cut together, so a parent has two or more children. The leaves are single vertices.
    """

    tree: DataFrame
    levels: DataFrame

    @classmethod
    def of(cls, clustering: DivisiveClustering) -> Dendrogram:
        """Build the dendrogram of a completed clustering run.

        A component that fits in one task is built bottom-up there by replaying its cuts in reverse. A larger one
        is split top-down with joins until its parts fit, in no more join rounds than the clustering itself used.
        """
        networks = clustering.networks
        edge_limit = TASK_EDGES.of(clustering.cuts)
        roots = networks.components.where("id = component").selectExpr(
            "id", "id", "n_vertices", "nullif(id, id)", "CAST(NULL AS BIGINT)", "0L"
        )
        tree_dfs = [roots.toDF(*TREE_COLUMNS)]
        links = clustering.numbered_cuts.selectExpr(
            "network",
            "network AS piece",
            "n_edges",
            "src",
            "dst",
            "step",
            "n_new > 0 AS splits",
        )
        small_dfs = []
        checkpointer = IterationCheckpointer()
        n_links = networks.n_links
        max_edges = networks.largest
        while max_edges > edge_limit:
            small_dfs.append(stage(links.where(f"n_edges <= {edge_limit}")))
            children, remaining = _compute_initial_splits(
                networks.graph,
                links.where(f"n_edges > {edge_limit}"),
                n_links // max(edge_limit, 1),
            )
            tree_dfs.append(stage(children))
            links, n_links, max_edges = checkpointer.stage_measured(
                remaining, "count(*)", "max(n_edges)"
            )

        local_links = union_all([links, *small_dfs]).select(
            "network", "piece", "step", "src", "dst"
        )
        sorted_links = local_links.repartition("piece").sortWithinPartitions(
            "piece", F.desc("step")
        )
        schema = tree_dfs[0].schema.toNullable()
        tree_dfs.append(
            sorted_links.mapInArrow(
                portable(partial(_build_subtree_rows, schema=to_arrow_schema(schema))),
                schema,
            )
        )
        return cls(union_all(tree_dfs), clustering.levels())

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Dendrogram:
        """Load a dendrogram saved by ``write``."""
        return cls(
            spark.read.parquet(f"{path}/tree"), spark.read.parquet(f"{path}/levels")
        )

    def write(self, path: str) -> Dendrogram:
        """Write both tables under ``path`` and return a dendrogram backed by the written files."""
        return Dendrogram(
            write_table(self.tree, f"{path}/tree"),
            write_table(self.levels, f"{path}/levels"),
        )

    def partition_after(self, step: int) -> DataFrame:
        """Return ``id, community, community_size`` for every vertex after applying the cuts through ``step``."""
        return self._undoing(f"step > {step:d}")

    def best_partition(self) -> DataFrame:
        """Return the earliest partition with maximum modularity. Without links, every vertex is a singleton."""
        return self._at_lowest("NOT is_best")

    def partition_into(self, n_communities: int) -> DataFrame:
        """Return the partition whose community count is closest to ``n_communities``, the earlier one on a tie."""
        return self._at_lowest(f"abs(n_communities - {n_communities:d})")

    def partition_within(self, max_size: int) -> DataFrame:
        """Return the coarsest partition whose communities have at most ``max_size`` vertices.

        Unlike cutting at a single level, this never splits a community just because another one is too large.
        """
        if max_size < 1:
            raise ValueError(f"max_size must be positive, not {max_size}")
        return self._undoing(f"parent_size <= {max_size:d}")

    def _at_lowest(self, cost_expr: str) -> DataFrame:
        level = self.levels.orderBy(F.expr(cost_expr), "step").first()
        return self.partition_after(level.step if level else 0)

    def _undoing(self, condition: str) -> DataFrame:
        """Merge singleton vertices into communities by reverting the splits that match a SQL condition."""
        # Each vertex first appears as a community id exactly once: as a whole network, or on splitting from a
        # community with a lower id.
        first_occurrences = self.tree.where("NOT community <=> parent")
        forest = first_occurrences.selectExpr(
            f"coalesce(IF({condition}, parent, NULL), community) AS src",
            "community AS dst",
        )
        return connected_components(forest).selectExpr(
            "id", "component AS community", "n_vertices AS community_size"
        )


def _compute_initial_splits(
    graph: Graph, links: DataFrame, max_components: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tree rows for each component's first split, and the links remaining in its children."""
    with_split = with_group_totals(
        links, "piece", "min(IF(splits, step, NULL)) AS split", n_groups=max_components
    )
    components = stage(
        connected_components(filter_edges_keep_vertices(with_split, "step > split"))
    )
    labelled = graph.with_ends(with_split, components)

    # Every child contains an endpoint of at least one link removed by the splitting cut.
    endpoints_expr = "stack(2, src_component, src_n_vertices, dst_component, dst_n_vertices) AS (community, community_size)"
    children = (
        labelled.where("step = split")
        .selectExpr("network", "piece AS parent", "step", endpoints_expr)
        .distinct()
    )
    tree_rows = with_group_totals(
        stage(children),
        "parent",
        "sum(community_size) AS parent_size",
        n_groups=max_components,
    )
    child_links = labelled.withColumns(
        {"piece": F.col("src_component"), "n_edges": F.col("src_n_edges")}
    )
    return tree_rows.select(*TREE_COLUMNS), child_links.where("step > split").select(
        *links.columns
    )


def _build_subtree_rows(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each component's subtree rows from ``network, piece, step, src, dst`` sorted by descending step."""
    links = (link for batch in batches for link in zip(*batch.to_pydict().values()))
    rows = (
        (network, *row)
        for (network, _), group in groupby(links, itemgetter(0, 1))
        for row in _iter_merges(group)
    )
    for chunk in batched(rows, BATCH_ROWS):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _iter_merges(links: Iterator[tuple]) -> Iterator[tuple]:
    """Restore one component's links step by step using union-find, yielding each community with its parent."""
    parents, sizes = {}, {}

    def find_root(vertex: object) -> object:
        while vertex in parents:
            parents[vertex] = parents.get(parents[vertex], parents[vertex])
            vertex = parents[vertex]
        return vertex

    for step, step_links in groupby(links, itemgetter(2)):
        children = {}
        for *_, src, dst in step_links:
            low, high = sorted((find_root(src), find_root(dst)))
            if low != high:
                for community in (low, high):
                    children.setdefault(community, sizes.get(community, 1))
                parents[high], sizes[low] = low, sizes.get(low, 1) + sizes.pop(high, 1)
        for community, community_size in children.items():
            yield community, community_size, find_root(community), sizes[
                find_root(community)
            ], step
