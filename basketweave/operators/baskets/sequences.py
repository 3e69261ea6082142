"""Exact mining of sequential patterns of any length from customer purchase histories.

Patterns grow by one item per level (Srikant and Agrawal, 1996). The item either extends the last itemset
or starts a new one, and is only a candidate if the same extension is frequent for the pattern without its
first item. Frequent items are numbered from 1, and a pattern is encoded as a list of these ``codes``,
negated where the item extends the preceding itemset.

Histories are shuffled once, by customer, and stored as one row per time and frequent item. At each level,
tasks count the candidates in bitmaps of their own customers (Ayres et al., 2002), and Spark sums the partial
counts. This bounds skew: even a customer with a third of all purchases costs at most their number of
distinct times multiplied by the number of frequent items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets.mining import filter_by_support
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.joins import lookup_join, union_all
from basketweave.plans.limits import BROADCAST_ROWS, MINING_TASK_ENTRIES
from basketweave.plans.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_and_coalesce,
)
from basketweave.plans.ordering import with_global_row_number
from basketweave.plans.tasks import portable, group_sorted_batches, task_count

LANES_PER_WORD = 64

# Limits per block of histories: the number of baskets, and the total bitmap bits across all items.
BLOCK_BASKETS, BLOCK_BITS = 1 << 18, 1 << 29

# Candidates are counted in batches of up to this many bitmap words, so that each batch fits in the CPU cache.
WORDS_AT_ONCE = 1 << 17


def frequent_sequences(
    events: DataFrame,
    customer: str,
    time: str,
    item: str,
    support: Support | int,
    max_items: int | None = None,
) -> DataFrame:
    """Return ``pattern, n_steps, support`` for every sequence of itemsets that meets the minimum customer support.

    A basket is a customer's items at one ``time``, such as a day. A history contains a pattern if its itemsets
    are, in order, subsets of baskets with strictly increasing times. Each itemset is sorted, and single-itemset
    patterns are included. Rows with a null in any of the three columns are dropped, as are duplicates.
    """
    selected_events = events.selectExpr(
        f"`{customer}` AS customer", f"`{time}` AS time", f"`{item}` AS item"
    )
    rows, n_rows = checkpoint_with_count(selected_events.dropna().distinct())
    customer_baskets = Baskets.of(rows, "customer", "item")
    threshold = customer_baskets.threshold(support)
    items, n_items = checkpoint_and_coalesce(
        with_global_row_number(
            filter_by_support(customer_baskets.item_supports(), threshold),
            ["item"],
            "code",
        )
    )
    encoded_events = customer_baskets.join_on_item(
        rows, items.selectExpr("item", "CAST(code AS INT) AS code"), n_items
    )
    histories = _build_bitmap_layout(
        encoded_events, task_count(rows, n_rows / MINING_TASK_ENTRIES.of(rows)), n_items
    )

    patterns_by_level = [
        items.selectExpr("array(CAST(code AS INT)) AS codes", "support")
    ]
    all_extensions_expr = f"filter(sequence({-n_items}, {n_items}), code -> code > 0 OR -code > codes[0]) AS endings"
    candidates = patterns_by_level[0].selectExpr("codes", all_extensions_expr)
    for length in count(1):
        candidates, n_parents, n_entries = checkpoint_and_coalesce(
            candidates, "sum(size(codes) + size(endings))"
        )
        if not n_parents or length == max_items:
            break
        frequent, n_frequent = checkpoint_and_coalesce(
            filter_by_support(
                _count_supports(histories, candidates, n_entries), threshold
            )
        )
        patterns_by_level.append(frequent)
        candidates = _generate_candidates(frequent, n_frequent * (length + 1))
    return _decode_patterns(union_all(patterns_by_level), items, n_items)


def _build_bitmap_layout(
    encoded_events: DataFrame, n_tasks: int, n_items: int
) -> DataFrame:
    """Return a checkpoint of ``depth, block, lane, step, code``, sorted by depth and block within each partition.

    Each customer maps to a ``lane`` (bit position) and each of their baskets to a ``step``. Lanes in a block share
    a ``depth``, their step count rounded up to a power of two, so at most half of a bitmap is padding.
    """
    partitioned = encoded_events.withColumn(
        "task", F.expr(f"pmod(hash(customer), {n_tasks})")
    ).repartitionById(n_tasks, "task")
    n_lanes = (
        f"greatest({min(BLOCK_BASKETS, BLOCK_BITS // (n_items + 1))} div depth, 1)"
    )
    indexed = (
        partitioned.selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY task, customer ORDER BY time) - 1 AS step",
        )
        .selectExpr(
            "*",
            "shiftleft(1, INT(ceil(log2(1 + max(step) OVER (PARTITION BY task, customer))))) AS depth",
        )
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY task, depth ORDER BY customer) - 1 AS number",
        )
    )
    position_exprs = f"number div {n_lanes} AS block", f"number % {n_lanes} AS lane"
    return checkpoint(
        indexed.selectExpr(
            "depth", *position_exprs, "step", "code"
        ).sortWithinPartitions("depth", "block")
    )


def _generate_candidates(frequent: DataFrame, n_entries: int) -> DataFrame:
    """Pair each frequent pattern with the extensions (``endings``) frequent for its suffix, at most two per item."""
    by_prefix = frequent.groupBy(F.expr("slice(codes, 1, size(codes) - 1) AS shared"))
    extensions = by_prefix.agg(
        F.expr("sort_array(collect_list(element_at(codes, -1))) AS endings")
    )
    suffixes = frequent.selectExpr(
        "codes", "array_prepend(slice(codes, 3, size(codes)), abs(codes[1])) AS shared"
    )
    return lookup_join(suffixes, extensions, ["shared"], lookup_rows=n_entries).select(
        "codes", "endings"
    )


def _count_supports(
    histories: DataFrame, candidates: DataFrame, n_entries: int
) -> DataFrame:
    """Return ``codes, support`` for candidates that occur, sending them to tasks in chunks within the broadcast limit."""
    n_chunks = math.ceil(n_entries / max(BROADCAST_ROWS.of(histories), 1))

    def count_chunk(chunk: int) -> DataFrame:
        chunk_candidates = Candidates.of(
            candidates.filter(f"pmod(hash(codes), {n_chunks}) = {chunk}").toArrow()
        )
        count_partition = portable(
            partial(_count_partition_supports, candidates=chunk_candidates)
        )
        counts = histories.mapInArrow(count_partition, "codes array<int>, n bigint")
        return counts.groupBy("codes").agg(F.expr("sum(n) AS support"))

    return (
        count_chunk(0)
        if n_chunks == 1
        else union_all(checkpoint(count_chunk(chunk)) for chunk in range(n_chunks))
    )


def _decode_patterns(patterns: DataFrame, items: DataFrame, n_items: int) -> DataFrame:
    exploded = patterns.selectExpr(
        "*", "posexplode(codes) AS (place, signed)"
    ).selectExpr(
        "codes",
        "support",
        "abs(signed) AS code",
        "size(filter(slice(codes, 1, place + 1), code -> code > 0)) AS step",
    )
    decoded = lookup_join(
        exploded, items.select("code", "item"), ["code"], lookup_rows=n_items
    ).repartition("codes")
    itemsets = decoded.groupBy("codes", "support", "step").agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )
    sequences = itemsets.groupBy("codes", "support").agg(
        F.expr("sort_array(collect_list(struct(step, items))) AS steps")
    )
    return sequences.selectExpr(
        "steps.items AS pattern", "size(steps) AS n_steps", "support"
    )


class Candidates(NamedTuple):
    """Candidate patterns, where candidate ``i`` is row ``parent[i]`` of ``parents`` extended by ``ending[i]``."""

    parents: np.ndarray
    parent: np.ndarray
    ending: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Candidates:
        codes, extensions = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("codes", "endings")
        )
        parent_idx = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["endings"]).to_numpy()
        )
        return cls(
            codes.reshape(len(rows), len(codes) // max(len(rows), 1)),
            parent_idx,
            extensions,
        )

    def holders(self, bitmaps: np.ndarray) -> np.ndarray:
        """Count the lanes containing each candidate. ``bitmaps[step, item]`` marks the lanes with that item at that step."""
        counts = np.zeros(len(self.ending), np.int64)
        batch_size = max(1, WORDS_AT_ONCE // bitmaps[:, 0].size)
        for start in range(0, len(counts), batch_size):
            parent_idx = self.parent[start : start + batch_size]
            extensions = self.ending[start : start + batch_size]
            first_codes, *remaining_codes = self.parents[
                parent_idx[0] : parent_idx[-1] + 1
            ].T
            end_bitmaps = bitmaps.take(first_codes, axis=1)
            for codes in remaining_codes:
                end_bitmaps = _extend_pattern_ends(
                    end_bitmaps, np.arange(len(codes)), codes, bitmaps
                )
            matched_lanes = np.bitwise_or.reduce(
                _extend_pattern_ends(
                    end_bitmaps, parent_idx - parent_idx[0], extensions, bitmaps
                )
            )
            counts[start : start + batch_size] = np.bitwise_count(matched_lanes).sum(
                axis=1
            )
        return counts


def _extend_pattern_ends(
    end_bitmaps: np.ndarray,
    pattern_idx: np.ndarray,
    codes: np.ndarray,
    bitmaps: np.ndarray,
) -> np.ndarray:
    """Return bitmaps of the steps where each pattern can end once extended by its code, given its current ``end_bitmaps``."""
    later_steps = np.zeros_like(end_bitmaps)
    for step in range(1, len(end_bitmaps)):
        np.bitwise_or(
            later_steps[step - 1], end_bitmaps[step - 1], out=later_steps[step]
        )
    eligible_steps = np.concatenate([end_bitmaps, later_steps], axis=1).take(
        pattern_idx + end_bitmaps.shape[1] * (codes > 0), axis=1
    )
    return eligible_steps & bitmaps.take(np.abs(codes), axis=1)


def _count_partition_supports(
    batches: Iterator[pa.RecordBatch], candidates: Candidates
) -> Iterator[pa.RecordBatch]:
    n_codes = 1 + max(
        np.abs(codes).max(initial=0)
        for codes in (candidates.parents, candidates.ending)
    )
    counts = np.zeros(len(candidates.ending), np.int64)
    for _, block_batches in group_sorted_batches(batches, "depth", "block"):
        block = pa.Table.from_batches(block_batches)
        lane, step, code = (block[name].to_numpy() for name in ("lane", "step", "code"))
        word, bit_offset = np.divmod(lane, LANES_PER_WORD)
        bitmaps = np.zeros(
            (step.max() + 1, max(n_codes, code.max() + 1), word.max() + 1), np.uint64
        )
        np.bitwise_or.at(
            bitmaps, (step, code, word), np.uint64(1) << bit_offset.astype(np.uint64)
        )
        counts += candidates.holders(bitmaps)
    matched_idx = np.flatnonzero(counts)
    codes = np.column_stack(
        [
            candidates.parents[candidates.parent[matched_idx]],
            candidates.ending[matched_idx],
        ]
    )
    offsets = np.arange(len(matched_idx) + 1, dtype=np.int32) * codes.shape[1]
    yield pa.record_batch(
        {
            "codes": pa.ListArray.from_arrays(offsets, codes.ravel()),
            "n": counts[matched_idx],
        }
    )
