"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a word-level suffix array for every corpus shard it reads, then binary-searches it for
every suffix of every benchmark item. Words are compared exactly, not by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.arrays import (
    distinct,
    merge_intervals,
    run_indices,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from basketweave.llm.columns import document_key, unused_column_name, with_struct_fields
from basketweave.llm.lookup import look_up
from basketweave.llm.text import (
    BLOCK_BYTES,
    INTERVALS_TYPE,
    TextBuffer,
    Words,
    apply_blockwise,
    interval_array,
    list_array,
)
from basketweave.plans.joins import union_all
from basketweave.plans.limits import ConfigLimit
from basketweave.plans.lineage import checkpoint, checkpoint_with_metrics
from basketweave.plans.tasks import get_sql_type

# Bytes of benchmark text sent to every task at once. Larger benchmarks are split into parts of this size, one pass each.
BENCHMARK_BYTES = ConfigLimit("benchmarkBytes", 8 << 20)

# Sentinel that terminates every text and replaces words missing from the benchmark vocabulary. It never matches.
SEPARATOR_ID = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    *,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match each document's full ``text`` against the ``item_id, text`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's n-grams are
    its sequences of ``window`` consecutive words; a shorter item is a single n-gram. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram.
    - ``hits``: the matched words as maximal, zero-based, end-exclusive intervals.
    - ``item_ids``: sorted ids of the items with a matching n-gram. Items with a null id match but are not listed.
    - ``longest_match``: the longest interval found verbatim in one item (earliest on ties), or null without a hit.
    - ``contaminated``: whether the matched fraction of words is nonzero and at least ``min_share``.

    Items without words match nothing, and duplicate items count once. A shard holds about ``shard_bytes``
    of text, or one Arrow batch if that is smaller.
    """
    result_df, result_col = _search(docs, benchmark, window, shard_bytes)
    expanded_df = with_struct_fields(result_df, F.col(result_col))
    derived_cols = {
        "n_hit": _count_matched_words(F.col(result_col)),
        "contaminated": _is_contaminated(F.col(result_col), min_share),
    }
    return expanded_df.withColumns(derived_cols).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    *,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag as contaminated."""
    result_df, result_col = _search(docs, benchmark, window, shard_bytes)
    return result_df.filter(~_is_contaminated(F.col(result_col), min_share)).drop(
        result_col
    )


def _count_matched_words(result: Column) -> Column:
    return F.aggregate(
        result["hits"],
        F.lit(0).cast("bigint"),
        lambda acc, hit: acc + hit["end"] - hit["start"],
    )


def _is_contaminated(result: Column, min_share: float) -> Column:
    threshold = Fraction(str(min_share))
    n_hit = _count_matched_words(result)
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= result["n_words"] * threshold.numerator
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added ``n_words, hits, item_ids, longest_match`` struct column, and that column's name."""
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    items, n_bytes = checkpoint_with_metrics(
        benchmark.select("item_id", "text").filter("text != ''").distinct(),
        "sum(octet_length(text) + 8)",
    )
    n_parts = max(1, math.ceil(n_bytes / BENCHMARK_BYTES.of(docs)))
    schema = (
        f"n_words bigint, hits {INTERVALS_TYPE}, item_ids array<{get_sql_type(items, 'item_id')}>, "
        "longest_match struct<start: bigint, end: bigint>"
    )

    def search_part(part: int) -> Column:
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_parts) == part
        ).toArrow()
        return apply_blockwise(
            partial(_search_shard, _EncodedBenchmark.of(rows, window)),
            schema,
            "text",
            block_bytes=shard_bytes,
        )

    if n_parts == 1:
        result_col = unused_column_name(docs)
        return docs.withColumn(result_col, search_part(0)), result_col
    other_parts_df = union_all(
        checkpoint(
            docs.select(
                document_key().alias("key"), search_part(part).alias("part")
            ).filter("size(part.hits) > 0")
        )
        for part in range(1, n_parts)
    )
    grouped_df = other_parts_df.groupBy("key").agg(F.collect_set("part").alias("parts"))
    n_elements_expr = "sum(size(flatten(parts.hits)) + size(flatten(parts.item_ids)))"
    joined_df, lookup_col = look_up(
        docs, document_key(), *checkpoint_with_metrics(grouped_df, n_elements_expr)
    )
    result_col = unused_column_name(joined_df)
    parts = F.array_append(
        F.coalesce(F.col(lookup_col)["parts"], F.array()), F.col(result_col)
    )
    return (
        joined_df.withColumn(result_col, search_part(0))
        .withColumn(result_col, _merge_shard_results(parts))
        .drop(lookup_col),
        result_col,
    )


def _merge_shard_results(parts: Column) -> Column:
    """Merge a document's results for each benchmark part into a single result."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], hit["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(hit["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, hit)
        )

    hits = F.aggregate(
        F.sort_array(F.flatten(parts["hits"])),
        F.array().cast(INTERVALS_TYPE),
        merge_hit,
    )
    ranked_matches = F.transform(
        F.array_compact(parts["longest_match"]),
        lambda match: F.struct(match["start"] - match["end"], match.alias("match")),
    )
    return F.struct(
        parts[0]["n_words"].alias("n_words"),
        hits.alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(parts["item_ids"]))).alias("item_ids"),
        F.array_min(ranked_matches)["match"].alias("longest_match"),
    )


def _words(texts: pa.Array) -> Words:
    lower = TextBuffer.of(texts).lower()
    return lower.words(
        lower.between("a", "z") | lower.between("0", "9") | (lower.data >= 0x80)
    )


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode words as 1-based ``vocabulary`` indices, with a separator after each text."""
    word_ids = (
        pc.index_in(words.strings(), vocabulary).fill_null(SEPARATOR_ID - 1).to_numpy()
        + 1
    )
    return np.insert(word_ids, words.bounds[1:], SEPARATOR_ID)


class _EncodedBenchmark(NamedTuple):
    """Encoded benchmark words, each with its item's index in ``ids`` and the length of the n-gram it starts, or 0."""

    vocabulary: pa.Array
    ids: pa.Array
    words: np.ndarray
    item: np.ndarray
    window: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> _EncodedBenchmark:
        words = _words(rows["text"].combine_chunks())
        ids = rows["item_id"].unique().sort()
        vocabulary = words.strings().unique()
        row_indices = run_indices(words.counts + 1)
        ngram_lengths = np.minimum(words.counts, window)[row_indices]
        is_ngram_start = (
            concat_ranges(0, words.counts + 1) + ngram_lengths
            <= words.counts[row_indices]
        )
        item_indices = pc.index_in(rows["item_id"], ids).to_numpy()[row_indices]
        return cls(
            vocabulary,
            ids,
            _encode_words(words, vocabulary),
            item_indices,
            ngram_lengths * is_ngram_start,
        )


def _search_shard(items: _EncodedBenchmark, texts: pa.Array) -> dict:
    words = _words(texts)
    shard = _encode_words(words, items.vocabulary)
    text_indices = run_indices(words.counts + 1)
    suffix_array = _build_suffix_array(shard)
    word_offsets = concat_ranges(0, words.counts + 1)

    # Distinct ranges are disjoint at each length, so the number of ranges covering a suffix is its match length.
    coverage_deltas = np.zeros(len(suffix_array) + 1, np.int64)
    ngram_matches = [np.empty((4, 0), np.int64)]
    for length, (suffixes, low, high) in enumerate(
        _narrow_suffix_ranges(
            shard, suffix_array, items.words, items.window.max(initial=0)
        ),
        1,
    ):
        coverage_deltas[low] += 1
        coverage_deltas[high] -= 1
        is_full_ngram = items.window[suffixes] == length
        ngram_matches.append(
            np.stack([low, high, items.window[suffixes], items.item[suffixes]])[
                :, is_full_ngram
            ]
        )
    low, high, length, item_indices = np.unique(np.hstack(ngram_matches), axis=1)

    # Items can share an n-gram, so expand its occurrences once and deduplicate them by text before joining to items.
    run_starts, n_items = find_runs(low, high, length)
    n_occurrences = (high - low)[run_starts]
    hit_ngrams = run_indices(n_occurrences)
    ranks = concat_ranges(low[run_starts], n_occurrences)
    hit_texts = text_indices[suffix_array[ranks]]
    hit_starts = word_offsets[suffix_array[ranks]]
    match_lengths = np.cumsum(coverage_deltas)[ranks]
    pair_ngrams, pair_texts = np.divmod(
        distinct(hit_ngrams * len(texts) + hit_texts), len(texts)
    )
    text_item_pairs = distinct(
        np.repeat(pair_texts, n_items[pair_ngrams]) << 32
        | item_indices[concat_ranges(run_starts[pair_ngrams], n_items[pair_ngrams])]
    )
    item_ids = items.ids.take(text_item_pairs & 0xFFFFFFFF)

    sort_order = np.lexsort([hit_starts, -match_lengths, hit_texts])
    best_hits = sort_order[find_runs(hit_texts[sort_order])[0]]
    longest = np.zeros((2, len(texts)), np.int64)
    longest[:, hit_texts[best_hits]] = (
        hit_starts[best_hits],
        hit_starts[best_hits] + match_lengths[best_hits],
    )
    return {
        "n_words": words.counts,
        "hits": interval_array(
            len(texts),
            *merge_intervals(
                hit_texts, hit_starts, hit_starts + length[run_starts][hit_ngrams]
            ),
        ),
        "item_ids": list_array(
            len(texts),
            (text_item_pairs >> 32)[np.flatnonzero(item_ids.is_valid())],
            item_ids.drop_null(),
        ),
        "longest_match": pa.StructArray.from_arrays(
            longest, ["start", "end"], mask=pa.array(longest[1] == 0)
        ),
    }


def _build_suffix_array(shard: np.ndarray) -> np.ndarray:
    """Build the suffix array of the non-separator positions in ``shard`` by prefix doubling.

    Each separator has a unique rank below all words, so comparisons never run past one.
    """
    suffix_array = np.flatnonzero(shard)
    suffix_array = suffix_array[stable_argsort(shard[suffix_array])]
    rank = np.arange(len(shard))
    tied = np.arange(len(suffix_array))
    keys = shard[suffix_array]
    prefix_length = 1
    while len(tied):
        starts, lengths = find_runs(keys)
        rank[suffix_array[tied]] = len(shard) + np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        positions = suffix_array[tied]
        keys = rank[positions] << 31 | rank[positions + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied], keys, prefix_length = (
            positions[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array


def _narrow_suffix_ranges(
    shard: np.ndarray, suffix_array: np.ndarray, query: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each match length from 1 up, yield the ``query`` suffixes that still match and their ``suffix_array`` ranges.

    Beyond ``window`` words only the longest matches matter. At that length, a suffix is pruned if all its occurrences
    continue those of the preceding suffix, so a long verbatim match is scanned once rather than from every word.
    """

    def lower_bound(
        low: np.ndarray, high: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = shard[suffix_array[mid] + depth] < target[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low

    suffixes, depth = np.flatnonzero(query), 0
    low, high = np.searchsorted(
        shard[suffix_array], [query[suffixes], query[suffixes] + 1]
    )
    while len(
        matching := np.flatnonzero(
            (low < high) & (query[suffixes + depth] != SEPARATOR_ID)
        )
    ):
        suffixes, low, high, depth = (
            suffixes[matching],
            low[matching],
            high[matching],
            depth + 1,
        )
        yield suffixes, low, high
        n_occurrences = high - low
        low = lower_bound(low, high, query[suffixes + depth])
        high = lower_bound(low, high, query[suffixes + depth] + 1)
        if depth == window:
            redundant = (
                np.flatnonzero(
                    (np.diff(suffixes) == 1) & ((high - low)[:-1] == n_occurrences[1:])
                )
                + 1
            )
            high[redundant] = low[redundant]
