"""Distribute breadth-first searches from many roots across the cluster.

Searches from different roots are independent. A network that fits in one task is replicated to as
many tasks as its estimated cost requires, each searching from a slice of its vertices. A larger one
is searched with joins, one batch of roots at a time. The caller sums the partial results.

Each vertex is hashed to a deterministic bucket, and a sample of roots is a range of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from basketweave.operators.graphs.blocks import Batches, Block, search_blocks
from basketweave.operators.graphs.components import Networks
from basketweave.operators.graphs.model import Graph
from basketweave.operators.graphs.paths import MultiSourceBFS
from basketweave.plans.limits import TASK_EDGES
from basketweave.plans.lineage import checkpoint_with_metrics, new_scratch_path
from basketweave.plans.tasks import portable, task_count

LOTS = 2**48
ROOTS_PER_BATCH = 64
MIN_SLICE_ROOTS = 8
SLICES_PER_CORE = 8

# A network larger than this fraction of the per-task edge limit is loaded into memory on its own.
# Smaller networks are packed into shared blocks of about that size.
SHARED_BLOCK_SHARE = 0.05

# Cost in edge visits: the minimum that justifies a separate task, and the target maximum per task.
MIN_TASK_COST = 200_000
MAX_TASK_COST = 200_000_000


class RootSample(NamedTuple):
    """The roots that grow a per-network sample from about ``before`` to about ``after`` vertices; all by default."""

    before: float = 0
    after: float = math.inf

    @property
    def expected(self) -> str:
        """A SQL expression for the expected number of roots in a network of ``n_vertices``."""
        return f"(n_vertices * ({_sample_threshold_sql(self.after)} - {_sample_threshold_sql(self.before)}) / {LOTS}D)"

    def include(self, vertex_col: str) -> str:
        """Return a SQL predicate for whether ``vertex_col`` is in the sample. Requires an ``n_vertices`` column."""
        return f"({_sample_bucket_sql(vertex_col)} >= {_sample_threshold_sql(self.before)} AND {_sample_bucket_sql(vertex_col)} < {_sample_threshold_sql(self.after)})"

    def among(self, links: DataFrame) -> DataFrame:
        """Return ``network, n_vertices, id`` for the sampled roots among the endpoints of ``links``."""
        endpoints = links.selectExpr(
            "network", "n_vertices", "explode(array(src, dst)) AS id"
        )
        return endpoints.filter(self.include("id")).distinct()


def _sample_bucket_sql(vertex_col: str) -> str:
    return f"pmod(xxhash64({vertex_col}), {LOTS})"


def _sample_threshold_sql(n_roots: float) -> str:
    return f"({LOTS}D * least(1D, double('{n_roots}') / n_vertices))"


def compute_partial_sums(
    networks: Networks,
    roots: RootSample,
    schema: str,
    slice_fn: Callable[[Block], Batches],
    batch_fn: Callable[[MultiSourceBFS], DataFrame],
) -> DataFrame:
    """Union the results of ``slice_fn`` on blocks of small networks and ``batch_fn`` on searches of large ones."""
    edge_limit = TASK_EDGES.of(networks.links)
    slices, n_tasks = build_root_slices(networks, roots)
    partial_sums = apply_per_slice(slices.drop("network"), n_tasks, slice_fn, schema)
    if networks.largest <= edge_limit:
        return partial_sums

    large_links = networks.links.filter(f"n_edges > {edge_limit}")
    graph = Graph.of(large_links)
    scratch_path = new_scratch_path(partial_sums.sparkSession, "path-sums")
    batch_expr = f"{_sample_bucket_sql('id')} % greatest(1, CAST(round({roots.expected} / {ROOTS_PER_BATCH}) AS BIGINT)) AS batch"
    batches, max_batch_id = checkpoint_with_metrics(
        roots.among(large_links).selectExpr("id", batch_expr), "max(batch)"
    )
    for batch_id in range(max_batch_id + 1):
        bfs = MultiSourceBFS.run(
            graph, batches.filter(f"batch = {batch_id}"), hand_over_at=None
        )
        batch_fn(bfs).write.parquet(scratch_path, mode="append")
    return partial_sums.unionByName(
        partial_sums.sparkSession.read.schema(schema).parquet(scratch_path)
    )


def apply_per_slice(
    slices: DataFrame, n_tasks: int, slice_fn: Callable[[Block], Batches], schema: str
) -> DataFrame:
    """Apply ``slice_fn`` to each block from ``build_root_slices``. Each task processes its blocks sequentially."""
    partitioned = (
        slices.repartitionById(n_tasks, "task")
        .drop("task")
        .sortWithinPartitions("block")
    )
    return partitioned.mapInArrow(
        portable(partial(search_blocks, step=slice_fn)), schema
    )


def build_root_slices(networks: Networks, roots: RootSample) -> tuple[DataFrame, int]:
    """Replicate each small network once per slice of its roots, and return the links and the task count.

    Replicas of the same network are never assigned to the same ``task``.
    """
    edge_limit = TASK_EDGES.of(networks.links)
    links = networks.links.filter(f"n_edges <= {edge_limit}")
    total_cost = min(
        networks.search_cost, networks.n_links * min(roots.after, edge_limit)
    )
    slice_cost = max(
        MIN_TASK_COST,
        min(MAX_TASK_COST, total_cost / (SLICES_PER_CORE * task_count(links))),
    )
    n_replicated = total_cost / slice_cost * min(networks.largest, edge_limit)
    n_tasks = task_count(
        links,
        (networks.n_links + n_replicated) / edge_limit,
        total_cost / MAX_TASK_COST,
    )
    links_per_block = edge_limit * SHARED_BLOCK_SHARE
    links_per_task = min(networks.n_links, (networks.n_links + n_replicated) / n_tasks)
    n_blocks = 1 + int(links_per_task / max(links_per_block, 1))

    n_slices_expr = f"ceil({roots.expected} * least(n_edges / {slice_cost}D, 1 / {MIN_SLICE_ROOTS}))"
    with_slice_counts = links.selectExpr(
        "*", f"greatest(1, least({n_slices_expr}, {n_tasks})) AS n_slices"
    )
    block_hash = "xxhash64('block', network)"
    slices = with_slice_counts.selectExpr(
        "*", "explode(sequence(0L, n_slices - 1)) AS slice"
    ).selectExpr(
        f"CAST(pmod(hash(network) + slice, {n_tasks}) AS INT) AS task",
        f"IF(n_edges > {links_per_block}, ~shiftrightunsigned({block_hash}, 1), pmod({block_hash}, {n_blocks})) AS block",
        "network",
        "src",
        "dst",
        *(
            f"{roots.include(endpoint)} AND {_sample_bucket_sql(endpoint)} % n_slices = slice AS {endpoint}_is_root"
            for endpoint in ("src", "dst")
        ),
    )
    return slices, n_tasks
