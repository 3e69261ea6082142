"""Subword segmentation lattices, laid out for vectorised dynamic programming over many words at once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from basketweave.llm.arrays import find_runs, stable_argsort
from basketweave.llm.text import TextBuffer, blocks

TOKENIZER_VARIABLE = "TOKENIZER_DIR"

# Input bytes per lattice. Bounded because a lattice has about three edges per byte.
LATTICE_BYTES = 1 << 17

# A task's word cache is cleared when its words or its results, respectively, exceed these sizes.
MEMO_BYTES, RESULT_BYTES = 8 << 20, 32 << 20

# Longer words are split into independent spans that can be processed in parallel.
LONG_WORD_BYTES = 64

NOT_A_BYTE = 256


def tokenizer_file(name: str) -> str:
    """Return the path of ``name`` in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_VARIABLE not in os.environ:
        raise RuntimeError(
            f"pass the path of a vocabulary, or set {TOKENIZER_VARIABLE} to the folder of {name}"
        )
    return os.path.join(os.environ[TOKENIZER_VARIABLE], name)


class LatticeStep(NamedTuple):
    """Edges that end at the same depth in their words, grouped by end node. ``heads`` holds the group offsets."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    heads: np.ndarray


class Lattice(NamedTuple):
    """A DAG whose nodes are offsets in ``words.data`` and whose edges are pieces, sorted by end, then start."""

    words: TextBuffer
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    @property
    def last_nodes(self) -> np.ndarray:
        return self.words.bounds[1:] - 1

    def in_stretches(self) -> tuple[Lattice, np.ndarray]:
        """Split long words into spans at every node that no edge crosses.

        Returns the split lattice and the index of each word's first span. Every segmentation passes
        through such a node, so a word's result can be computed from the results of its spans.
        """
        (data, bounds), lengths = self.words, np.diff(self.words.bounds)
        if lengths.max(initial=0) <= LONG_WORD_BYTES:
            return self, np.arange(len(bounds))
        n_opened, n_closed = (
            np.bincount(nodes, minlength=len(data))
            for nodes in (self.start + 1, self.end)
        )
        is_split = (np.cumsum(n_opened - n_closed) == 0) & np.repeat(
            lengths > LONG_WORD_BYTES, lengths
        )
        is_split[bounds[:-1]] = is_split[self.last_nodes] = False
        split_points = np.flatnonzero(is_split)
        new_index = np.cumsum(np.append(is_split, False) + 1) - 1
        spans = TextBuffer(
            np.insert(data, split_points, ord("\n")),
            new_index[np.union1d(bounds, split_points)],
        )
        split_lattice = Lattice(
            spans,
            new_index[self.start],
            new_index[self.end] - is_split[self.end],
            self.piece,
        )
        return split_lattice, np.searchsorted(spans.bounds, new_index[bounds])

    def steps(self, backwards: bool = False) -> Iterator[LatticeStep]:
        """Yield the edges level by level in topological order, or in reverse if ``backwards`` is set."""
        depth = (
            self.end
            - np.repeat(self.words.bounds[:-1], np.diff(self.words.bounds))[self.end]
        )
        order = stable_argsort(depth)
        start = self.start[order]
        end = self.end[order]
        piece = self.piece[order]
        offsets = np.append(find_runs(end)[0], len(end))
        levels = np.column_stack(find_runs(depth[order[offsets[:-1]]]))
        for first, n_nodes in levels[::-1] if backwards else levels:
            edges = slice(offsets[first], offsets[first + n_nodes])
            yield LatticeStep(
                start[edges],
                end[edges],
                piece[edges],
                offsets[first : first + n_nodes] - edges.start,
            )


@dataclass(frozen=True)
class PieceMatcher:
    """Finds all occurrences of all pieces in a single pass, using a lazily built Aho-Corasick automaton."""

    pieces: Sequence[bytes]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(self.pieces):
            automaton.add_word(piece.decode("latin-1"), piece_id)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.pieces])

    def lattice(self, strings: pa.Array) -> Lattice:
        words = TextBuffer.of(strings)
        symbols = words.data.astype("<u2")
        symbols[words.bounds[1:] - 1] = NOT_A_BYTE
        matches = self._automaton.iter(symbols.tobytes().decode("utf-16-le"))
        last_index, piece_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        return Lattice(
            words, last_index + 1 - self._lengths[piece_ids], last_index + 1, piece_ids
        )


@dataclass
class WordCache:
    """Per-task cache for ``solve``, which returns one numeric row per word and is called only on cache misses."""

    solve: Callable[[pa.Array], np.ndarray]
    known: pa.Array = field(default_factory=lambda: pa.array([], pa.large_binary()))

    @cached_property
    def _rows(self) -> np.ndarray:
        empty = self.solve(self.known[:0])
        return np.empty(
            (max(2, RESULT_BYTES // (empty.shape[1] * empty.itemsize)), empty.shape[1]),
            empty.dtype,
        )

    def columns(self, words: pa.Array) -> np.ndarray:
        """Return the results for ``words``, transposed to one array per result column."""
        return np.concatenate(
            [self._rows[:0], *(rows for _, rows in self._chunks(words))]
        ).T

    def sums(self, words: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """Sum the result rows of ``words`` between consecutive ``bounds`` without materialising all rows at once."""
        sums = np.zeros((len(bounds) - 1, self._rows.shape[1]), self._rows.dtype)
        for start, rows in self._chunks(words):
            chunk_bounds = np.clip(bounds - start, 0, len(rows))
            non_empty = np.flatnonzero(np.diff(chunk_bounds))
            sums[non_empty] += np.add.reduceat(rows, chunk_bounds[non_empty])
        return sums

    def _chunks(self, words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(words), chunk_size := len(self._rows) // 2):
            chunk = words.slice(start, chunk_size)
            n_cached = len(self.known)
            encoded = pa.concat_arrays([self.known, chunk]).dictionary_encode()
            if (
                len(encoded.dictionary) > len(self._rows)
                or self.known.nbytes > MEMO_BYTES
            ):
                n_cached, encoded = 0, chunk.dictionary_encode()
            self.known = encoded.dictionary
            for (block,) in blocks([self.known[n_cached:]], LATTICE_BYTES):
                self._rows[n_cached : n_cached + len(block)] = self.solve(block)
                n_cached += len(block)
            yield start, self._rows.take(
                encoded.indices.to_numpy()[-len(chunk) :], axis=0
            )
