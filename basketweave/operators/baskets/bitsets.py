"""Final stage of itemset mining: a depth-first bitset search over projections that fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa


def finish_prefixes(block: pa.Table, max_size: int | None) -> pa.Table:
    """Return ``scope, itemset, support`` for every frequent proper extension of the block's prefixes."""
    block = block.sort_by([("node", "ascending"), ("weight", "descending")])
    node, weight, min_support = (
        block[c].to_numpy() for c in ("node", "weight", "min_support")
    )
    suffixes = block["items"].combine_chunks()
    encoded = suffixes.flatten().dictionary_encode()
    item_values, item_codes, row_idx = (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        suffixes.value_parent_indices().to_numpy(),
    )

    # Sort the entries into one run per (prefix, item). Each prefix is identified by the index of its first row.
    first_row = np.searchsorted(node, node)
    run_key = first_row[row_idx] * len(item_values) + item_codes
    order = np.argsort(run_key, kind="stable")
    row_idx, item_codes = row_idx[order], item_codes[order]
    run_starts = np.flatnonzero(np.diff(run_key[order], prepend=-1))
    support = np.add.reduceat(weight[row_idx], run_starts)
    runs = np.column_stack(
        [
            first_row[row_idx[run_starts]],
            run_starts,
            np.append(run_starts[1:], len(row_idx)),
            support,
        ]
    )

    prefix_rows, itemsets, supports = [], [], []
    for prefix_row, frequent_runs in groupby(
        runs[support >= min_support[row_idx[run_starts]]].tolist(),
        key=lambda run: run[0],
    ):
        extensions = sorted(
            (
                n,
                item_values[item_codes[start]],
                _to_bitset(row_idx[start:end] - prefix_row),
            )
            for _, start, end, n in frequent_runs
        )
        extra_weights = (
            weight[prefix_row : np.searchsorted(node, node[prefix_row], "right")] - 1
        )
        bit_planes = [
            _to_bitset(np.flatnonzero(extra_weights >> k & 1))
            for k in range(int(extra_weights[0]).bit_length())
        ]
        for itemset, n in _extend_prefix(
            block["prefix"][prefix_row].as_py(),
            extensions,
            bit_planes,
            int(min_support[prefix_row]),
            max_size,
        ):
            prefix_rows.append(prefix_row)
            itemsets.append(itemset)
            supports.append(n)
    return pa.table(
        {
            "scope": block["scope"].take(pa.array(prefix_rows, pa.int64())),
            "itemset": pa.array(itemsets, pa.list_(suffixes.type.value_type)),
            "support": pa.array(supports, pa.int64()),
        }
    )


def _to_bitset(positions: np.ndarray) -> int:
    return int.from_bytes(
        np.packbits(np.bincount(positions) > 0, bitorder="little").tobytes(), "little"
    )


def _extend_prefix(
    prefix: list,
    extensions: list[tuple],
    bit_planes: list[int],
    min_support: int,
    max_size: int | None,
) -> Iterator[tuple[list, int]]:
    """Recursively yield the frequent extensions of ``prefix`` and their supports by intersecting row bitsets.

    A row's weight is one plus the binary number encoded by its bits in ``bit_planes``.
    """
    for i, (support, item, bitset) in enumerate(extensions):
        itemset = [*prefix, item]
        yield itemset, support
        if len(itemset) == max_size:
            continue
        next_extensions = []
        for _, other_item, other_bitset in extensions[i + 1 :]:
            intersection = bitset & other_bitset
            joint_support = intersection.bit_count() + sum(
                (intersection & plane).bit_count() << k
                for k, plane in enumerate(bit_planes)
            )
            if joint_support >= min_support:
                next_extensions.append((joint_support, other_item, intersection))
        yield from _extend_prefix(
            itemset, next_extensions, bit_planes, min_support, max_size
        )
