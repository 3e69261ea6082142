"""Vectorised word splitting and hashing over size-bounded blocks of text stored as byte arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.arrays import mix_hash64, run_indices, concat_ranges, find_runs
from basketweave.plans.tasks import portable

# Target block size, exceeded by at most one text. Processing a block takes about 30 times this much memory.
BLOCK_BYTES = 3 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
INTERVALS_TYPE = "array<struct<start: bigint, end: bigint>>"

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def blocks(
    columns: Sequence[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[pa.Array]]:
    """Slice equal-length columns into blocks, sized by the texts in the first column. A text is never split."""
    lengths = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    for start, length in zip(
        *find_runs((np.cumsum(lengths, dtype=np.int64) - lengths) // block_bytes)
    ):
        yield [column.slice(start, length) for column in columns]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one block, unless the session already sets a batch size.

    Each batch is buffered several times off-heap on its way to Python, so the default size costs each
    task on the order of a hundred megabytes.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BLOCK_BYTES)


def apply_blockwise(
    step: Callable[..., dict],
    schema: str,
    *columns: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``step`` to each block of ``columns`` in an Arrow UDF, returning a struct column with the given ``schema``."""

    def process_batch(batch: Sequence[pa.Array]) -> pa.Array:
        results = [
            pa.record_batch(step(*block)) for block in blocks(batch, block_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(results).to_struct_array()

    configure_arrow_batch_size(SparkSession.active())
    portable_func = portable(process_batch)
    return F.arrow_udf(lambda *batch: portable_func(batch), schema)(*columns)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive ``bounds``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def list_array(n_rows: int, row_idx: np.ndarray, values: pa.Array) -> pa.Array:
    """Group ``values`` into one list per row by ``row_idx``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32), values
    )


def interval_array(
    n_rows: int, row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Build an array of type ``INTERVALS_TYPE``."""
    return list_array(
        n_rows, row_idx, pa.StructArray.from_arrays([start, end], ["start", "end"])
    )


class TextBuffer(NamedTuple):
    """The concatenated UTF-8 bytes of several texts, each terminated by a line feed, and their offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        empty, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, line_feed, null_handling="replace"
        )
        _, offsets, data = terminated.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        return cls(np.frombuffer(data, np.uint8, bounds[-1]), bounds)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in the inclusive ASCII range ``low`` to ``high``."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(
            self.data | self.between("A", "Z").view(np.uint8) * np.uint8(32),
            self.bounds,
        )

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Return the runs of bytes in ``word_mask`` (default: non-whitespace). The mask must exclude line feeds."""
        if word_mask is None:
            word_mask = ~self.between("\t", "\r") & (self.data != ord(" "))
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        return Words(self.data, edges, np.searchsorted(edges, self.bounds) // 2)


class Words(NamedTuple):
    """``edges`` holds alternating word start and end offsets in ``data``; ``bounds`` holds each text's word offset."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as binary strings."""
        with_separators = binary_array(self.data, np.append(self.edges, len(self.data)))
        return with_separators.take(np.arange(0, len(self.edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its 8-byte chunk hashes, each salted with the remaining length."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(start: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            return mix_hash64(
                mix_hash64(
                    uint64_view[start] & LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
                )
                + n_remaining.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offset = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + chunk_offset, lengths[word_idx] - chunk_offset
            ),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return run_indices(n_windows), concat_ranges(self.bounds[:-1], n_windows)


def rolling_hashes(
    hashes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int
) -> np.ndarray:
    """Compute Rabin-Karp hashes of the slices ``hashes[start:end]`` as polynomials in an odd ``base``, modulo 2^64.

    Each hash is the difference of two prefix sums, multiplied by a power of the base's modular inverse,
    so it takes constant time regardless of slice length.
    """
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
