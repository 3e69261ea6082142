"""In-memory edge storage that keeps a task's memory usage low, even for the largest network it can be assigned.

Small networks share a block and are searched from many roots at once. A large network is read and written in batches,
stored in 32-bit arrays, and searched from one root at a time in bounded chunks of edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from basketweave.operators.graphs.arrays import spans, bfs_from_marked_roots
from basketweave.plans.tasks import (
    release_freed_memory,
    group_sorted_batches,
    batches_to_tables,
)

# Chunk size for indexing, traversing and writing the edges of a large network.
LINKS_PER_STEP = 65_536

Batches = Iterator[pa.RecordBatch]


class SmallNetworks:
    """Complete networks stored in one edge table, with a BFS run from each flagged root."""

    def __init__(self, batches: Batches) -> None:
        self._links = pa.Table.from_batches(batches)
        self.n_links = len(self._links)
        self.ids, self._sweeps = bfs_from_marked_roots(self._links)

    def credits(self, tapered: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of edge indices and betweenness contributions for the shortest-path edges from the roots."""
        return (bfs.accumulate(tapered)[:2] for bfs in self._sweeps)

    def loads(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the vertices, their distances from a root and the load through them, for each batch of roots."""
        return ((bfs.vertex, bfs.dist, bfs.accumulate()[2]) for bfs in self._sweeps)

    def links_with(self, *names: str, **values: np.ndarray) -> Batches:
        """Return the selected edge columns with the per-edge ``values`` appended as new columns."""
        return iter(
            pa.table({name: self._links[name] for name in names} | values).to_batches()
        )


class LargeNetwork:
    """A single network with the ``SmallNetworks`` interface, using 8 bytes per edge and per vertex, excluding ids.

    Edges are indexed in ``src`` order, and ``_incoming`` lists those indices in ``dst`` order.
    ``_ends`` stores the XOR of each edge's endpoints, so either endpoint can be recovered from the other.
    """

    def __init__(self, batches: Batches) -> None:
        src, dst = self._read(batches)
        self.n_links = len(src)
        self._first_outgoing, src_order = _build_csr_index(src, len(self.ids))
        src ^= dst
        src[:] = src[src_order]
        dst[:] = dst[src_order]
        del src_order
        self._ends = src
        self._first_incoming, self._incoming = _build_csr_index(dst, len(self.ids))
        del dst
        release_freed_memory()

    def credits(self, tapered: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for root in self._roots:
            for dist, edge, _, _, flow in self._flows(root, tapered):
                yield edge, flow * (2 * dist - 1) if tapered else flow

    def loads(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        vertices = np.arange(len(self.ids), dtype=np.int32)
        for root in self._roots:
            distances = np.zeros(len(vertices), np.int64)
            load = np.zeros(len(vertices))
            for dist, _, parent, child, flow in self._flows(root, tapered=False):
                distances[child] = dist
                np.add.at(load, parent, flow)
            yield vertices, distances, load

    def links_with(self, *names: str, **values: np.ndarray) -> Batches:
        for src, edge in _iter_csr_entries(
            self._first_outgoing, np.arange(len(self.ids), dtype=np.int32)
        ):
            endpoints = {
                "src": self.ids.take(src),
                "dst": self.ids.take(self._ends[edge] ^ src),
            }
            columns = {
                name: endpoints.get(name)
                or pa.repeat(self._any_link[name][0], len(edge))
                for name in names
            }
            yield pa.record_batch(
                columns | {name: value[edge] for name, value in values.items()}
            )

    def _read(self, batches: Batches) -> tuple[np.ndarray, np.ndarray]:
        """Incrementally map vertex ids to dense indices, record the roots, and return the src and dst indices."""
        seen_ids, indices = None, np.empty(0, np.int32)
        src = bytearray()
        dst = bytearray()
        roots = indices
        for chunk in batches_to_tables(batches, LINKS_PER_STEP):
            chunk_ids, inverse = np.unique(
                _concat_columns(chunk, "src", "dst"), return_inverse=True
            )
            seen_ids = chunk_ids[:0] if seen_ids is None else seen_ids
            insert_pos = np.searchsorted(seen_ids, chunk_ids)
            is_new = insert_pos == np.searchsorted(seen_ids, chunk_ids, "right")
            indices = np.insert(
                indices, insert_pos[is_new], len(seen_ids) + np.arange(is_new.sum())
            )
            seen_ids = np.insert(seen_ids, insert_pos[is_new], chunk_ids[is_new])
            endpoints = indices[insert_pos + np.cumsum(is_new) - is_new][inverse]
            src += endpoints[: len(chunk)].tobytes()
            dst += endpoints[len(chunk) :].tobytes()
            roots = np.union1d(
                roots, endpoints[_concat_columns(chunk, "src_is_root", "dst_is_root")]
            )
        ids = np.empty_like(seen_ids)
        ids[indices] = seen_ids
        self.ids, self._roots, self._any_link = (
            pa.array(ids, chunk["src"].type),
            roots,
            chunk.take([0]),
        )
        return np.frombuffer(src, np.int32), np.frombuffer(dst, np.int32)

    def _links_at(
        self, vertices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(vertex, edge)`` index arrays for all edges incident to ``vertices``."""
        yield from _iter_csr_entries(self._first_outgoing, vertices)
        for vertex, position in _iter_csr_entries(self._first_incoming, vertices):
            yield vertex, self._incoming[position]

    def _search(
        self, root: int
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, list[np.ndarray]]]]:
        """Run a BFS and return the shortest-path counts, plus each level's frontier and forward-edge bitmasks."""
        n_paths = np.zeros(len(self.ids))
        unvisited = np.ones(len(self.ids), bool)
        frontier, n_paths[root], levels = np.array([root], np.int32), 1, []
        while len(frontier):
            unvisited[frontier], next_frontier, forward_masks = False, [], []
            for parent, edge in self._links_at(frontier):
                child = self._ends.take(edge) ^ parent
                is_forward = unvisited.take(child)
                forward_masks.append(np.packbits(is_forward))
                forward_idx = np.flatnonzero(is_forward)
                parent = parent[forward_idx]
                child = child[forward_idx]
                discovered = np.sort(child[n_paths.take(child) == 0])
                next_frontier.append(discovered[np.diff(discovered, prepend=-1) > 0])
                np.add.at(n_paths, child, n_paths.take(parent))
            levels.append((frontier, forward_masks))
            frontier = np.sort(np.concatenate(next_frontier))
        return n_paths, levels

    def _flows(
        self, root: int, tapered: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(dist, edge, parent, child, flow)`` for the shortest-path edges from ``root``, deepest first."""
        (n_paths, levels), load = self._search(root), np.zeros(len(self.ids))
        for dist, (frontier, forward_masks) in reversed(list(enumerate(levels, 1))):
            for (parent, edge), packed_mask in zip(
                self._links_at(frontier), forward_masks
            ):
                forward_idx = np.flatnonzero(np.unpackbits(packed_mask).view(bool))
                parent = parent[forward_idx]
                edge = edge[forward_idx]
                child = self._ends.take(edge) ^ parent
                flow = (
                    (load.take(child) + (1 / dist if tapered else 1))
                    * n_paths.take(parent)
                    / n_paths.take(child)
                )
                np.add.at(load, parent, flow)
                yield dist, edge, parent, child, flow


Block = SmallNetworks | LargeNetwork


def search_blocks(batches: Batches, step: Callable[[Block], Batches]) -> Batches:
    """Apply ``step`` to each ``block`` of a sorted partition. A negative block id denotes a single large network."""
    for (block_id,), block_batches in group_sorted_batches(batches, "block"):
        yield from step(
            LargeNetwork(block_batches)
            if block_id < 0
            else SmallNetworks(block_batches)
        )


def _concat_columns(links: pa.Table, *names: str) -> np.ndarray:
    return np.concatenate([links[name].to_numpy() for name in names])


def _build_csr_index(vertices: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Counting-sort the positions in ``vertices``; return CSR offsets for ``n`` vertices and the sorted positions."""
    offsets = np.zeros(n + 1, np.int32)
    indices = np.empty(len(vertices), np.int32)
    np.add.at(offsets[1:], vertices, np.int32(1))
    write_pos = np.cumsum(offsets, out=offsets).copy()
    for start in range(0, len(vertices), LINKS_PER_STEP):
        positions = start + np.argsort(vertices[start : start + LINKS_PER_STEP])
        unique_vertices, counts = np.unique(vertices[positions], return_counts=True)
        indices[spans(write_pos[unique_vertices], counts)] = positions
        write_pos[unique_vertices] += counts
    return offsets, indices


def _iter_csr_entries(
    offsets: np.ndarray, vertices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(vertex, CSR position)`` arrays of at most ``LINKS_PER_STEP`` entries, regardless of vertex degree."""
    for start in range(0, len(vertices), LINKS_PER_STEP):
        chunk = vertices[start : start + LINKS_PER_STEP]
        end_offsets = offsets.take(chunk + 1)
        cum_counts = np.cumsum(end_offsets - offsets.take(chunk))
        for low in range(0, cum_counts[-1], LINKS_PER_STEP):
            high = min(low + LINKS_PER_STEP, cum_counts[-1])
            window = slice(
                np.searchsorted(cum_counts, low, "right"),
                np.searchsorted(cum_counts, high) + 1,
            )
            counts = np.diff(np.minimum(cum_counts[window], high), prepend=low)
            positions = np.repeat(
                end_offsets[window] - cum_counts[window], counts
            ) + np.arange(low, high)
            yield np.repeat(chunk[window], counts), positions
