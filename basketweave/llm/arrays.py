"""NumPy helpers for runs, ranges and hashes within a block of rows."""

from __future__ import annotations

import numpy as np

# Multipliers from the SplitMix64 finalizer.
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_to_range(hashes: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``[0, n)`` using their upper 32 bits."""
    return ((hashes >> 32).view(np.int64) * n) >> 32


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    offsets = np.flatnonzero(is_boundary)
    return offsets[:-1], np.diff(offsets)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``, which must start at 0 and end at ``len(values)``."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_runs(sorted_values)[0]]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative integers. Downcasting lets NumPy use radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def find_duplicate_hashes(
    hashes: np.ndarray, *tie_breakers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes, grouped by hash, and the size of each group.

    Equal hashes are ordered by ``tie_breakers``, then by index. Most hashes are unique, so they are
    filtered out first with a fast sort on the high bits, with the index packed into the low bits.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    prefix_matches = np.flatnonzero((packed[1:] ^ packed[:-1]) >> index_bits == 0)
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[prefix_matches] = is_candidate[prefix_matches + 1] = True
    indices = (packed[is_candidate] & ((1 << index_bits) - 1)).view(np.int64)
    indices = indices[
        np.lexsort([column[indices] for column in (*reversed(tie_breakers), hashes)])
    ]
    _, counts = find_runs(hashes[indices])
    return indices[np.repeat(counts > 1, counts)], counts[counts > 1]


def is_first(hashes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each hash."""
    indices, counts = find_duplicate_hashes(hashes)
    mask = np.ones(len(hashes), bool)
    mask[indices[concat_ranges(0, counts) > 0]] = False
    return mask


def merge_intervals(
    group_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals within each group. The result is sorted by group and start."""
    order = np.lexsort([start, group_id])
    group_id = group_id[order]
    start = start[order]
    end = end[order]
    group_offset = run_indices(find_runs(group_id)[1]) * (end.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(end + group_offset)
    first_idx = np.flatnonzero(
        start + group_offset > np.append(-1, running_max_end)[:-1]
    )
    return group_id[first_idx], start[first_idx], np.maximum.reduceat(end, first_idx)
