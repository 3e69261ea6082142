"""Remove passages that already appear in an earlier document, using Rabin-Karp hashes of word windows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.arrays import (
    merge_intervals,
    mix_hash64,
    run_indices,
    concat_ranges,
    find_duplicate_hashes,
    hash_to_range,
)
from basketweave.llm.buckets import (
    Buckets,
    Records,
    concat_records,
    choose_bucket_count,
)
from basketweave.llm.columns import document_key, with_struct_fields
from basketweave.llm.lookup import look_up
from basketweave.llm.text import (
    INTERVALS_TYPE,
    TextBuffer,
    Words,
    binary_array,
    apply_blockwise,
    interval_array,
    rolling_hashes,
)
from basketweave.llm.versions import TextVersions
from basketweave.plans.lineage import checkpoint_and_coalesce, checkpoint_with_metrics

# Two arbitrary odd bases. One hash is compared and the other selects the bucket, so the effective hash
# width grows with the corpus, and the false positive rate stays near one window in 10^13 at any size.
MATCH_BASE = 0x9E3779B97F4A7C15
BUCKET_BASE = 0xD6E8FEB86659FD93

TYPICAL_WORD_BYTES = 6
REMOVAL_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed {INTERVALS_TYPE}"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim against the input texts. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed``, the maximal zero-based, end-exclusive intervals of
    removed words. The remaining text keeps its spacing, and a null text stays null.

    Repeats within a document are kept unless they occur in an earlier document. Rows sharing a ``doc_id``
    are not deduplicated against each other, and each is evaluated on its own text. A row with a null id
    keeps its text and causes no removals elsewhere.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    doc_sizes = docs.select(
        document_key().alias("key"), F.octet_length("text").alias("n_bytes")
    )
    rows, _, n_bytes = checkpoint_and_coalesce(doc_sizes, "sum(n_bytes)")
    docs, text_id_col = TextVersions.of(rows).with_text_ids(docs, document_key())
    spans_by_text = _find_repeated_windows(
        docs, F.col(text_id_col), n_bytes, window
    ).groupBy(F.expr("struct(text_id AS doc_id) key"))
    spans, n_spans = checkpoint_with_metrics(
        spans_by_text.agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS stretches")
        ),
        "sum(size(stretches))",
    )
    joined, lookup_col = look_up(
        docs, F.struct(F.col(text_id_col).alias("doc_id")), spans, n_spans
    )
    removal_result = apply_blockwise(
        partial(_remove_spans, window=window),
        REMOVAL_SCHEMA,
        "text",
        F.col(lookup_col)["stretches"],
    )
    return with_struct_fields(joined, removal_result).drop(lookup_col, text_id_col)


def _find_repeated_windows(
    docs: DataFrame, text_id: Column, n_bytes: int, window: int
) -> DataFrame:
    """Return ``text_id, start, end`` spans in which every word starts a window found in an earlier document.

    Intermediate records are ``bucket, hash, doc_id, version, start, n_repeated``. The text id is encoded as
    ``doc_id ^ version``, so nearly all versions are 0. An unresolved window has ``n_repeated`` 0 and is
    bucketed by hash. A span of windows known to be repeated is bucketed by text id.
    """
    n_buckets = choose_bucket_count(docs, n_bytes / TYPICAL_WORD_BYTES)
    version = text_id.bitwiseXOR(F.expr("bigint(doc_id)"))
    build_records = partial(_build_window_records, window=window, n_buckets=n_buckets)
    by_hash = Buckets.of(
        docs,
        n_buckets,
        build_records,
        lambda records: concat_records(*_split_first_and_repeated(records, n_buckets)),
        [version],
    )
    by_text = by_hash.regroup(
        lambda records: _split_first_and_repeated(records, n_buckets)[1]
    )
    return by_text.reduce(
        _merge_repeated_spans, "text_id bigint, start bigint, end bigint"
    )


def _build_window_records(
    texts: pa.Array, ids: np.ndarray, versions: np.ndarray, window: int, n_buckets: int
) -> Records:
    words = TextBuffer.of(texts).words()
    hashes, (text_idx, first_word) = words.hashes(), words.windows(window)
    bucket = hash_to_range(
        rolling_hashes(hashes, first_word, first_word + window, BUCKET_BASE), n_buckets
    )
    match_hash = rolling_hashes(
        hashes, first_word, first_word + window, MATCH_BASE
    ).view(np.int64)
    return (
        bucket,
        match_hash,
        ids[text_idx],
        versions[text_idx],
        first_word - words.bounds[text_idx],
        np.zeros(len(first_word), np.int64),
    )


def _split_first_and_repeated(
    records: Records, n_buckets: int
) -> tuple[Records, Records]:
    """Split records into first occurrences, which remain unresolved, and repeated spans.

    A first occurrence is a hash's first window in each text with that hash's smallest ``doc_id``. Later windows
    with the same hash in such a text are dropped here; ``_remove_spans`` gives them the same outcome as the first.
    """
    bucket, match_hash, doc_id, version, start, n_repeated = records
    is_unresolved = n_repeated == 0
    is_repeated = n_repeated > 0
    hashes = (match_hash + bucket).view(np.uint64)
    indices, counts = find_duplicate_hashes(
        *(column[is_unresolved] for column in (hashes, doc_id, version, start))
    )
    indices = np.flatnonzero(is_unresolved)[indices]
    earliest = np.repeat(indices[np.cumsum(counts) - counts], counts)
    is_repeated[indices] = doc_id[indices] > doc_id[earliest]
    is_first_in_text = (indices == earliest) | (
        version[indices] != np.roll(version[indices], 1)
    )
    is_unresolved[indices] = is_first_in_text & ~is_repeated[indices]

    text_id = doc_id[is_repeated] ^ version[is_repeated]
    span_start = start[is_repeated]
    text_id, span_start, span_end = merge_intervals(
        text_id, span_start, span_start + np.maximum(n_repeated[is_repeated], 1)
    )
    repeated = (
        hash_to_range(mix_hash64(text_id), n_buckets),
        np.zeros_like(text_id),
        text_id,
        np.zeros_like(text_id),
        span_start,
        span_end - span_start,
    )
    return [column[is_unresolved] for column in records], repeated


def _merge_repeated_spans(records: Records) -> pa.Table:
    _, _, text_id, _, start, n_repeated = records
    return pa.table(
        list(merge_intervals(text_id, start, start + n_repeated)),
        ["text_id", "start", "end"],
    )


def _remove_spans(texts: pa.Array, stretches: pa.Array, window: int) -> dict:
    buffer = TextBuffer.of(texts)
    words = buffer.words()
    affected_rows = np.flatnonzero(stretches.is_valid())
    text_idx, start, end = _removed_intervals(
        texts.take(affected_rows), stretches.take(affected_rows), window
    )
    text_idx = affected_rows[text_idx]
    cleaned_texts = _drop_word_intervals(buffer, words, text_idx, start, end).cast(
        texts.type, safe=False
    )
    return {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, texts),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, end - start, len(texts)).astype(np.int64),
        "removed": interval_array(len(texts), text_idx, start, end),
    }


def _removed_intervals(
    texts: pa.Array, stretches: pa.Array, window: int
) -> tuple[np.ndarray, ...]:
    """Return the maximal intervals covered by the windows in ``stretches`` and their duplicates in the same text."""
    words = TextBuffer.of(texts).words()
    text_idx, first_word = words.windows(window)
    span_text_idx, (start, end) = (
        pc.list_parent_indices(stretches).to_numpy(),
        stretches.flatten().flatten(),
    )
    lengths = np.maximum(
        np.minimum(end.to_numpy(), words.counts[span_text_idx]) - start.to_numpy(), 0
    )
    is_repeated = np.zeros(words.bounds[-1], bool)
    is_repeated[
        concat_ranges(words.bounds[span_text_idx] + start.to_numpy(), lengths)
    ] = True
    is_repeated = is_repeated[first_word]

    indices, counts = find_duplicate_hashes(
        rolling_hashes(words.hashes(), first_word, first_word + window, MATCH_BASE)
        + mix_hash64(text_idx)
    )
    is_repeated[indices] = np.repeat(
        np.bincount(run_indices(counts), is_repeated[indices]) > 0, counts
    )
    start = (first_word - words.bounds[text_idx])[is_repeated]
    return merge_intervals(text_idx[is_repeated], start, start + window)


def _drop_word_intervals(
    buffer: TextBuffer,
    words: Words,
    text_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.Array:
    """Return the texts with the given word intervals and their trailing whitespace removed."""
    line_feeds = buffer.bounds[1:] - 1
    first_byte = words.starts[words.bounds[text_idx] + start]
    next_word_start = np.append(words.starts, len(buffer.data))[
        words.bounds[text_idx] + end
    ]
    lengths = np.minimum(next_word_start, line_feeds[text_idx]) - first_byte
    keep_mask = np.ones(len(buffer.data), bool)
    keep_mask[concat_ranges(first_byte, lengths)] = keep_mask[line_feeds] = False
    n_dropped = np.bincount(text_idx, lengths, len(line_feeds)).astype(np.int64) + 1
    return binary_array(
        buffer.data[keep_mask], buffer.bounds - np.append(0, np.cumsum(n_dropped))
    )
