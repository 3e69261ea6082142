"""Exact top-k inner-product search by branch and bound on vertically partitioned vectors (de Vries et al., 2002).

Scores are accumulated one block of dimensions at a time. The contribution of the remaining dimensions is bounded
by the product of the two vectors' remaining norms, so any pair that cannot reach its query's k-th best score
is pruned, and the remaining pairs are compacted before the next block is read.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from basketweave.llm.arrays import concat_ranges, find_runs
from basketweave.plans.limits import ConfigLimit
from basketweave.plans.lineage import checkpoint_and_coalesce
from basketweave.plans.ordering import top_k_per_group
from basketweave.plans.tasks import apply_per_task, task_count

# Number of vector components a task holds per side (queries or candidates). Each takes about 40 bytes of memory.
TILE_VALUES = ConfigLimit("searchTileValues", 2_000_000)

BLOCK_DIMENSIONS = 8
QUERIES_PER_SWEEP = 64
CANDIDATES_PER_SWEEP = 2_048

# Below this fraction of unpruned pairs, gathering them is cheaper than dense matrix multiplication.
SPARSE_SHARE = 1 / 32

# Bounds are widened by this fraction of the maximum possible score, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, *, skip_own_id: bool = True
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. Ranks start at 1, ties go to the smaller
    id, and a query gets fewer than ``k`` rows only if there are too few candidates. ``skip_own_id`` excludes
    the candidate with the query's own id. If both arrays hold integers, scores are exact bigints clamped
    to that type's range; otherwise they are doubles.

    Rows are dropped if their id or vector is null, or the vector contains a null or has a non-finite norm.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    Each pair of query and candidate blocks is processed in one task, so neither input has to fit in memory.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "bigint" if is_integral else "double"
    queries, n_queries, query_dim = _filter_valid_vectors(queries, element_type)
    candidates, n_candidates, candidate_dim = _filter_valid_vectors(
        candidates, element_type
    )

    vectors_per_tile = max(
        1, TILE_VALUES.of(queries) // max(query_dim, candidate_dim, k)
    )
    n_tile_cols = max(1, math.ceil(n_candidates / vectors_per_tile))
    n_tile_rows = max(
        1,
        math.ceil(n_queries / vectors_per_tile),
        min(n_queries // QUERIES_PER_SWEEP, task_count(queries) // n_tile_cols),
    )

    def assign_tiles(vectors: DataFrame, is_query: bool) -> DataFrame:
        n_buckets, n_other_buckets = (
            (n_tile_rows, n_tile_cols) if is_query else (n_tile_cols, n_tile_rows)
        )
        bucket = F.pmod(F.xxhash64("vec_id"), n_buckets)
        other_bucket = F.col("other")
        replicated = vectors.withColumn(
            "other",
            F.explode(F.sequence(F.lit(0), F.lit(n_other_buckets - 1).cast("bigint"))),
        )
        tile_id = (
            bucket * n_tile_cols + other_bucket
            if is_query
            else other_bucket * n_tile_cols + bucket
        )
        return replicated.select(
            "vec_id",
            "embedding",
            F.lit(is_query).alias("is_query"),
            tile_id.alias("block"),
        )

    n_tasks = min(
        n_tile_rows * n_tile_cols, task_count(queries, 4 * (n_tile_rows + n_tile_cols))
    )
    tiles = assign_tiles(queries, True).unionByName(assign_tiles(candidates, False))
    tile_top_k = apply_per_task(
        tiles.withColumn("task", (F.col("block") % n_tasks).cast("int")),
        n_tasks,
        partial(_search_tile, k=k, skip_own_id=skip_own_id),
        f"query_id bigint, vec_id bigint, score {element_type}",
    )
    ranked = top_k_per_group(
        tile_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, element_type: str
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their count and their maximum dimension."""
    typed = vectors.selectExpr(
        "CAST(vec_id AS BIGINT)", f"CAST(embedding AS ARRAY<{element_type}>)"
    )
    has_finite_norm = "aggregate(embedding, 0D, (mass, x) -> mass + CAST(x AS DOUBLE) * x) < double('inf')"
    deduplicated = (
        typed.filter(f"vec_id IS NOT NULL AND {has_finite_norm}")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return checkpoint_and_coalesce(deduplicated, "max(size(embedding))")


class _BlockedVectors(NamedTuple):
    """Vectors sorted by id. ``blocks[b]`` holds their dimension block b, and ``norms[b]`` their norms over blocks >= b."""

    ids: np.ndarray
    blocks: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_blocks: int) -> _BlockedVectors:
        table = table.sort_by("vec_id")
        values = pc.list_flatten(table["embedding"]).to_numpy()
        lengths = pc.list_value_length(table["embedding"])
        padded = np.zeros((len(table), n_blocks * BLOCK_DIMENSIONS), values.dtype)
        padded[np.arange(padded.shape[1]) < lengths.to_numpy()[:, None]] = values
        blocks = np.ascontiguousarray(
            padded.reshape(len(table), n_blocks, BLOCK_DIMENSIONS).swapaxes(0, 1)
        )
        squared_norms = [
            np.zeros(len(table)),
            *(np.square(block, dtype=float).sum(axis=1) for block in blocks[::-1]),
        ]
        return cls(
            table["vec_id"].to_numpy(),
            blocks,
            np.sqrt(np.cumsum(squared_norms, axis=0))[::-1],
        )

    def part(self, start: int, n: int) -> _BlockedVectors:
        rows = slice(start, start + n)
        return _BlockedVectors(
            self.ids[rows], self.blocks[:, rows], self.norms[:, rows]
        )


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    n_blocks = max(
        1,
        math.ceil(
            pc.max(pc.list_value_length(tile["embedding"])).as_py() / BLOCK_DIMENSIONS
        ),
    )
    queries = _BlockedVectors.of(tile.filter(tile["is_query"]), n_blocks)
    candidates = _BlockedVectors.of(tile.filter(pc.invert(tile["is_query"])), n_blocks)
    starts = range(0, max(len(queries.ids), 1), QUERIES_PER_SWEEP)
    return pa.concat_tables(
        _search_top_k(
            queries.part(start, QUERIES_PER_SWEEP), candidates, k, skip_own_id
        )
        for start in starts
    )


def _search_top_k(
    queries: _BlockedVectors, candidates: _BlockedVectors, k: int, skip_own_id: bool
) -> pa.Table:
    """Scan the candidates in batches of increasing size, pruning against each query's k-th best score so far."""
    query_idx = np.empty(0, np.int64)
    neighbour_ids = np.empty(0, np.int64)
    scores = np.empty(0, queries.blocks.dtype)
    thresholds = np.full(len(queries.ids), -np.inf)
    n_scanned = 0
    while n_scanned < len(candidates.ids):
        batch = candidates.part(
            n_scanned, min(max(2 * k, n_scanned), CANDIDATES_PER_SWEEP)
        )
        rows, cols = _prune_by_upper_bound(queries, batch, thresholds)
        if skip_own_id:
            is_not_self = queries.ids[rows] != batch.ids[cols]
            rows, cols = rows[is_not_self], cols[is_not_self]
        query_idx = np.append(query_idx, rows)
        neighbour_ids = np.append(neighbour_ids, batch.ids[cols])
        scores = np.append(scores, _exact_scores(queries, batch, rows, cols))
        order = np.lexsort([neighbour_ids, -scores, query_idx])
        ranks = concat_ranges(0, find_runs(query_idx[order])[1])
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        # Later candidates have larger ids and lose ties, so an integer score must beat the k-th best by at least 1.
        thresholds[query_idx[kth]] = scores[kth] + (
            1.0 if scores.dtype.kind == "i" else 0.0
        )
        query_idx = query_idx[top_k]
        neighbour_ids = neighbour_ids[top_k]
        scores = scores[top_k]
        n_scanned = n_scanned + len(batch.ids)
    return pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": neighbour_ids, "score": scores}
    )


def _prune_by_upper_bound(
    queries: _BlockedVectors, candidates: _BlockedVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs whose upper bound never falls below the query's threshold."""
    relaxed_thresholds = (
        thresholds - ROUNDING_TOLERANCE * queries.norms[0] * candidates.norms[0].max()
    )
    margins = np.repeat(-relaxed_thresholds[:, None], len(candidates.ids), axis=1)
    for n_blocks_read, (left, right) in enumerate(
        zip(queries.blocks, candidates.blocks), 1
    ):
        margins += left.astype(float) @ right.astype(float).T
        is_active = margins >= np.outer(
            -queries.norms[n_blocks_read], candidates.norms[n_blocks_read]
        )
        if np.count_nonzero(is_active) < SPARSE_SHARE * is_active.size:
            break
    rows, cols = np.divmod(np.flatnonzero(is_active), len(candidates.ids))
    margins = margins[rows, cols]
    for block in range(n_blocks_read, len(queries.blocks)):
        margins += np.einsum(
            "ij,ij->i",
            queries.blocks[block][rows],
            candidates.blocks[block][cols],
            dtype=float,
        )
        active = np.flatnonzero(
            margins
            >= -queries.norms[block + 1][rows] * candidates.norms[block + 1][cols]
        )
        rows = rows[active]
        cols = cols[active]
        margins = margins[active]
    return rows, cols


def _exact_scores(
    queries: _BlockedVectors,
    candidates: _BlockedVectors,
    rows: np.ndarray,
    cols: np.ndarray,
) -> np.ndarray:
    """Compute each pair's score in the vectors' dtype, using a summation order that is independent of the tiling."""

    def inner_products(dtype: np.dtype) -> np.ndarray:
        blocks = zip(queries.blocks, candidates.blocks)
        return sum(
            np.multiply(left[rows], right[cols], dtype=dtype) for left, right in blocks
        ).sum(axis=1)

    exact = inner_products(queries.blocks.dtype)
    int64_max = np.iinfo(np.int64).max
    if (
        exact.dtype.kind == "i"
        and queries.norms[0].max(initial=0) * candidates.norms[0].max() >= int64_max
    ):
        approx = inner_products(np.dtype(float))
        exact[approx >= int64_max], exact[approx <= -int64_max] = int64_max, -int64_max
    return exact
