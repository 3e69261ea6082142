"""Exact Jaccard similarity between the candidates in each tile. Input rows include text and are sorted by ``tile``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.llm.arrays import (
    run_indices,
    concat_ranges,
    find_duplicate_hashes,
    find_runs,
    stable_argsort,
)
from basketweave.llm.signatures import PartEnum

Batches = Iterator[pa.RecordBatch]

# Number of equal-width buckets (rings) for the Jaccard distance to a pivot, which ranges from 0 to 1.
N_RINGS = 1_000


class ShingleOverlaps:
    """Shingle sets of ``texts``, stored as deltas from the majority set, which are sparse for near-duplicates."""

    def __init__(self, scheme: PartEnum, texts: pa.Array):
        shingles = scheme.shingles(texts)
        n_texts = len(texts)
        positions, doc_freq = find_duplicate_hashes(shingles.hashes)
        text_indices = shingles.text[positions]
        is_majority = 2 * doc_freq > n_texts
        is_missing = np.ones((is_majority.sum(), n_texts), bool)
        is_missing[
            run_indices(doc_freq[is_majority]),
            text_indices[np.repeat(is_majority, doc_freq)],
        ] = False

        self._threshold = scheme.threshold
        self._sizes = shingles.sizes
        self._n_usual = len(is_missing)
        self._n_lacking = is_missing.sum(axis=0)
        self._marked = np.append(
            text_indices[np.repeat(~is_majority, doc_freq)], np.nonzero(is_missing)[1]
        )
        self._n_marked = np.append(
            doc_freq[~is_majority], n_texts - doc_freq[is_majority]
        )
        self._first_marked = np.cumsum(self._n_marked) - self._n_marked
        deltas_by_text = run_indices(self._n_marked)[stable_argsort(self._marked)]
        self._marks_of = np.split(
            deltas_by_text, np.cumsum(np.bincount(self._marked, minlength=n_texts))[:-1]
        )

    def with_each(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes between the given text and every text, including itself."""
        deltas = self._marks_of[text_idx]
        postings = self._marked[
            concat_ranges(self._first_marked[deltas], self._n_marked[deltas])
        ]
        n_shared_deltas = np.bincount(postings, minlength=len(self._sizes))
        intersection = (
            self._n_usual
            - self._n_lacking[text_idx]
            - self._n_lacking
            + n_shared_deltas
        )
        intersection[text_idx] = self._sizes[text_idx]
        return intersection, self._sizes[text_idx] + self._sizes - intersection

    def similar_to(
        self, text_idx: int, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and similarities of the texts in ``mask`` that meet the threshold with the given text."""
        intersection, union = self.with_each(text_idx)
        neighbors = np.flatnonzero(
            mask
            & (
                intersection * self._threshold.denominator
                >= union * self._threshold.numerator
            )
        )
        return neighbors, intersection[neighbors] / union[neighbors]


def spanning_links(scheme: PartEnum, batches: Batches) -> Batches:
    """Yield ``src, dst, similarity`` edges that span the connected components within each tile.

    Texts with the same ``component`` are already connected. Texts connected to the tile's first text are
    skipped, because all remaining texts are compared against them anyway.
    """
    for tile in _rebatch_by_tile(batches):
        ids = tile["doc_id"].to_numpy()
        overlaps = ShingleOverlaps(scheme, tile["text"])
        labels = np.array(tile["component"])
        for text_idx in range(len(tile)):
            if text_idx and labels[text_idx] == labels[0]:
                continue
            neighbors, similarity = overlaps.similar_to(
                text_idx, labels != labels[text_idx]
            )
            if len(neighbors):
                neighbor_labels, first_indices = np.unique(
                    labels[neighbors], return_index=True
                )
                labels[np.isin(labels, neighbor_labels)] = labels[text_idx]
                yield _links(
                    ids[text_idx],
                    ids[neighbors[first_indices]],
                    similarity[first_indices],
                )


def pivot_rings(scheme: PartEnum, batches: Batches) -> Batches:
    """Yield ``cell, doc_id, weight, component, ring`` for ``is_own`` rows, using each tile's first text as the pivot."""
    for tile in _rebatch_by_tile(batches):
        intersection, union = ShingleOverlaps(scheme, tile["text"]).with_each(0)
        members = tile.select(["cell", "doc_id", "weight", "component"])
        yield members.append_column(
            "ring", pa.array(N_RINGS * (union - intersection) // union)
        ).filter(tile["is_own"])


def all_links(scheme: PartEnum, batches: Batches) -> Batches:
    """Yield ``src, dst, similarity`` for all similar pairs assigned to each tile."""
    for tile in _rebatch_by_tile(batches):
        ids = tile["doc_id"].to_numpy()
        for text_idx, neighbors, similarity in _score_tile_pairs(scheme, tile):
            yield _links(ids[text_idx], ids[neighbors], similarity)


def count_links(scheme: PartEnum, batches: Batches) -> Batches:
    """Yield ``doc_id, n_similar``, summing the ``n_copies`` of each text's neighbors over the pairs assigned to a tile."""
    for tile in _rebatch_by_tile(batches):
        n_copies = tile["n_copies"].to_numpy()
        n_similar = np.zeros(len(tile), np.int64)
        for text_idx, neighbors, _ in _score_tile_pairs(scheme, tile):
            n_similar[text_idx] += n_copies[neighbors].sum()
            n_similar[neighbors] += n_copies[text_idx]
        yield pa.record_batch({"doc_id": tile["doc_id"], "n_similar": n_similar})


def _score_tile_pairs(
    scheme: PartEnum, tile: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each text's index, its similar texts later in the tile and their similarities. Pairs are unique across tiles.

    A text in block ``own`` is compared with block ``other``, excluding texts that share one of its ``earlier_cells``.
    """
    overlaps = ShingleOverlaps(scheme, tile["text"])
    own_block = tile["own"].to_numpy()
    other_block = tile["other"].to_numpy()
    cells = tile["earlier_cells"].flatten().to_numpy()
    text_indices = pc.list_parent_indices(tile["earlier_cells"]).to_numpy()
    for text_idx in range(len(tile) - 1):
        mask = own_block == other_block[text_idx]
        mask[: text_idx + 1] = mask[
            text_indices[np.isin(cells, cells[text_indices == text_idx])]
        ] = False
        neighbors, similarity = overlaps.similar_to(text_idx, mask)
        if len(neighbors):
            yield text_idx, neighbors, similarity


def _links(
    doc_id: int, neighbor_ids: np.ndarray, similarity: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "src": np.minimum(doc_id, neighbor_ids),
            "dst": np.maximum(doc_id, neighbor_ids),
            "similarity": similarity,
        }
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        for start, length in zip(*find_runs(batch["tile"].to_numpy())):
            if buffer and buffer[0]["tile"][0] != batch["tile"][start]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, length))
    if buffer:
        yield pa.concat_batches(buffer)
