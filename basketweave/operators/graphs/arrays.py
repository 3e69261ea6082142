"""NumPy helpers for processing one block of edges within a task. Spark assigns edges to blocks and bounds their size."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# BFS roots are batched to cover about this many edges, so that the arrays fit in the CPU cache.
EDGES_PER_BFS_BATCH = 200_000


def number_ends(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode vertex ids by first appearance, ``dst`` first, and return the ids and both endpoints' indices."""
    encoded = pa.concat_arrays(
        [*block["dst"].chunks, *block["src"].chunks]
    ).dictionary_encode()
    dst, src = np.split(encoded.indices.to_numpy().astype(np.int64), 2)
    return encoded.dictionary, src, dst


def label_components(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the smallest vertex index in its connected component."""
    labels = np.arange(n_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


class MultiSourceBfs(NamedTuple):
    """State of breadth-first searches from multiple roots. Each array cell represents a (root, vertex) pair.

    Each entry of ``levels`` holds the edges, parent cells and child cells of the shortest-path steps at that depth.
    """

    vertex: np.ndarray
    dist: np.ndarray
    n_paths: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def accumulate(
        self, tapered: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edge and credit of every step, deepest level first, and each cell's Brandes dependency."""
        dependency = np.zeros(len(self.vertex))
        edges = [np.empty(0, np.int64)]
        credits = [np.empty(0)]
        for dist, (edge, parent, child) in reversed(list(enumerate(self.levels, 1))):
            flow = (
                (dependency[child] + (1 / dist if tapered else 1))
                * self.n_paths[parent]
                / self.n_paths[child]
            )
            np.add.at(dependency, parent, flow)
            edges.append(edge)
            credits.append(flow * (2 * dist - 1) if tapered else flow)
        return np.concatenate(edges), np.concatenate(credits), dependency


def sweeps(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray, roots: np.ndarray
) -> Iterator[MultiSourceBfs]:
    """Run BFS from ``roots`` in batches, allocating each root a row with one cell per vertex in its component.

    ``labels`` gives each vertex's component. A component's vertices have the same order in every row, so each
    arc corresponds to a fixed offset between cells.
    """
    n_vertices = len(labels)
    by_component = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels, minlength=n_vertices)
    position = np.argsort(by_component)
    component_start = np.cumsum(sizes) - sizes
    tail = np.concatenate([src, dst])
    head = np.concatenate([dst, src])
    order = np.argsort(tail)
    degree = np.bincount(tail, minlength=n_vertices)
    cell_offset = (position[head] - position[tail])[order]
    arc_to_edge = order % len(src)
    first_arc = np.cumsum(degree) - degree

    cumulative_edges = np.cumsum(
        np.bincount(labels[src], minlength=n_vertices)[labels[roots]]
    )
    for batch in np.split(
        roots, np.flatnonzero(np.diff(cumulative_edges // EDGES_PER_BFS_BATCH)) + 1
    ):
        vertex = by_component[
            spans(component_start[labels[batch]], sizes[labels[batch]])
        ]
        unvisited = vertex != np.repeat(batch, sizes[labels[batch]])
        bfs = MultiSourceBfs(
            vertex, np.zeros(len(vertex), np.int64), 1.0 - unvisited, []
        )
        frontier = np.flatnonzero(~unvisited)
        last_step = np.empty(len(vertex), np.int64)
        while len(frontier):
            frontier_vertices = vertex[frontier]
            arcs = spans(first_arc[frontier_vertices], degree[frontier_vertices])
            parent = np.repeat(frontier, degree[frontier_vertices])
            child = parent + cell_offset[arcs]
            unvisited_idx = np.flatnonzero(unvisited[child])
            parent = parent[unvisited_idx]
            child = child[unvisited_idx]
            steps = np.arange(len(unvisited_idx))
            np.add.at(bfs.n_paths, child, bfs.n_paths[parent])
            bfs.levels.append((arc_to_edge[arcs[unvisited_idx]], parent, child))
            last_step[child] = steps
            frontier = child[last_step[child] == steps]
            unvisited[frontier], bfs.dist[frontier] = False, len(bfs.levels)
        yield bfs


def bfs_from_marked_roots(block: pa.Table) -> tuple[pa.Array, Iterator[MultiSourceBfs]]:
    """Return the block's vertex ids and the BFS batches from endpoints flagged by ``src_is_root`` or ``dst_is_root``."""
    ids, src, dst = number_ends(block)
    roots = np.union1d(
        src[block["src_is_root"].to_numpy()], dst[block["dst_is_root"].to_numpy()]
    )
    return ids, sweeps(src, dst, label_components(len(ids), src, dst), roots)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )
