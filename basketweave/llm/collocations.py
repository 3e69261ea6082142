"""Find frequent phrases in a corpus and rank them by lift (observed versus expected co-occurrence of their parts).

A corpus has several n-grams per word and nearly all of them are rare, so they are not shuffled as text:

1. Materialize the texts in single-language blocks.
2. Compute a Rabin-Karp fingerprint for every n-gram in a block. N-grams with the same fingerprint and words
   collapse into one record: a truncated fingerprint, a count, and a pointer to one occurrence.
3. Shuffle to sum the counts per fingerprint, then route the pointers of frequent ones back to their blocks.
4. Decode only those phrases and recount them by text. A hash collision can therefore make a rare phrase
   a candidate, but never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.numbers import EXACT_INTEGER
from basketweave.llm.arrays import (
    distinct,
    mix_hash64,
    concat_ranges,
    find_runs,
    hash_to_range,
    stable_argsort,
)
from basketweave.llm.buckets import (
    Buckets,
    Records,
    concat_records,
    choose_bucket_count,
)
from basketweave.llm.text import (
    TextBuffer,
    Words,
    blocks,
    rolling_hashes,
    configure_arrow_batch_size,
)
from basketweave.plans.joins import HotKeys, lookup_join, with_group_totals
from basketweave.plans.lineage import stage_measured
from basketweave.plans.ordering import with_global_row_number
from basketweave.plans.tasks import portable, group_sorted_batches, task_count

UNDETERMINED = "und"

# Phrases never span a break character. Both breaks and spaces delimit words.
BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
IS_BREAK, IS_GAP = (
    np.isin(np.arange(256), list(characters))
    for characters in (BREAKS, BREAKS + SPACES)
)

BASE = 0x9E3779B97F4A7C15

# Fingerprint bits used as the key within a bucket, sized for a few possible values per record.
KEY_BITS = 22

# Sentinel key for records that are already known to be frequent.
SETTLED = -1

# Target block size (a block ends at the next break) and approximate number of n-grams packed per shuffle batch.
BLOCK_BYTES, PACKED_NGRAMS = 2 << 20, 1_000_000

# Every decoding task emits the common phrases again, so tasks are large: ``TASK_WORDS`` words each, about
# 128 MB of shuffle data. A task aggregates its buffered phrase counts whenever they exceed ``TALLY_BYTES``.
TASK_WORDS, TALLY_BYTES = 32_000_000, 32 << 20

BLOCK_SCHEMA = "lang string, n_words bigint, n_ngrams bigint, text binary"
POINTER_SCHEMA = "block bigint, pointers array<int>, counts array<int>"
PHRASE_SCHEMA = "lang string, phrase string, n bigint"


@dataclass(frozen=True)
class FrequentPhrases:
    """``frequent`` has ``n_frequent`` rows of ``lang, phrase, n``, including unigrams. ``totals`` has ``lang, n``."""

    frequent: DataFrame
    n_frequent: int
    totals: DataFrame

    @classmethod
    def find(
        cls, docs: DataFrame, min_count: int = 100, max_words: int = 5
    ) -> FrequentPhrases:
        """Compute exact per-``lang`` counts of phrases with up to ``max_words`` words and at least ``min_count`` occurrences.

        ASCII letters are lowercased. A phrase is a sequence of consecutive words between two ``BREAKS``, joined
        by single spaces. Overlapping occurrences and those in duplicate rows are all counted. A null language
        becomes ``und``. Null and empty texts are ignored, and only ``text`` and ``lang`` are read.
        """
        if min_count < 1 or max_words < 1:
            raise ValueError(
                f"min_count and max_words must be positive, not {min_count} and {max_words}"
            )
        configure_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            "text", F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
        )
        text_blocks = texts.mapInArrow(
            portable(partial(_split_into_blocks, max_words=max_words)), BLOCK_SCHEMA
        )
        staged_blocks, n_words, n_ngrams = stage_measured(
            text_blocks.withColumn("block", F.monotonically_increasing_id()),
            "sum(n_words)",
            "sum(n_ngrams)",
        )

        n_buckets = choose_bucket_count(staged_blocks, n_ngrams)
        records = Buckets.of_batches(
            staged_blocks.select(
                "block", F.xxhash64("lang").alias("seed"), "n_ngrams", "text"
            ),
            n_buckets,
            partial(
                _fingerprint_batch,
                max_words=max_words,
                n_buckets=n_buckets,
                key_bits=KEY_BITS,
            ),
            partial(_redistribute_hot_keys, min_count=min_count),
        )
        pointers = records.reduce(
            partial(_frequent_pointers, min_count=min_count), POINTER_SCHEMA
        )

        decode_input = staged_blocks.select("block", "lang", "text").unionByName(
            pointers, allowMissingColumns=True
        )
        by_block = decode_input.repartition(
            task_count(staged_blocks, n_words / TASK_WORDS), "block"
        ).sortWithinPartitions("block")
        partial_counts = by_block.mapInArrow(
            portable(partial(_aggregate_phrase_counts, max_words=max_words)),
            PHRASE_SCHEMA,
        )
        frequent = (
            partial_counts.groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count)
        )
        return cls(
            *stage_measured(frequent, "count(*)"),
            staged_blocks.groupBy("lang").agg(F.sum("n_words").alias("n")),
        )

    def collocations(self, nested_percent: int = 100) -> DataFrame:
        """Return ``lang, phrase, a, l, r, n, score`` for each frequent phrase of two or more words.

        ``a`` is the phrase count and ``n`` is the word count of its language. Each two-way split has left and right
        counts ``l`` and ``r`` and scores ``floor(1000 * a * n / (l * r))`` in exact arithmetic. The lowest-scoring
        split is used, with ties going to the first. A phrase is excluded if it is nested in a longer frequent
        phrase that accounts for at least ``nested_percent`` percent of its occurrences.
        """
        phrases = self.frequent.selectExpr(
            "lang", "phrase", "n AS a", "size(split(phrase, ' ')) AS n_words"
        )
        # Extending a phrase never increases its count, so it is enough to check phrases one word longer.
        subphrase_expr = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
        subphrases = phrases.filter("n_words > 2").selectExpr(
            "lang", f"{subphrase_expr} AS phrase", "a"
        )
        nested_counts = subphrases.groupBy("lang", "phrase").agg(
            F.max("a").alias("nested")
        )
        candidates = phrases.filter("n_words > 1").join(
            nested_counts, ["lang", "phrase"], "left"
        )
        non_nested = candidates.filter(
            f"nested IS NULL OR 100 * nested < {nested_percent:d} * a"
        )

        split_expr = "array(substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - n_words))"
        parts = non_nested.selectExpr(
            "*", "explode(sequence(1, n_words - 1)) AS k"
        ).selectExpr(
            "lang", "phrase", "a", "k", f"posexplode({split_expr}) AS (side, part)"
        )
        join_keys = ["lang", "part"]
        part_counts = lookup_join(
            parts,
            self.frequent.toDF(*join_keys, "f"),
            join_keys,
            hot=self._hot_parts(join_keys),
        )
        splits = part_counts.groupBy("lang", "phrase", "a", "k").agg(
            F.expr("max(IF(side = 0, f, 0)) AS l"),
            F.expr("max(IF(side = 1, f, 0)) AS r"),
        )
        totals, n_languages = stage_measured(self.totals, "count(*)")
        score_expr = f"(CAST(a AS {EXACT_INTEGER}) * n * 1000) div (CAST(l AS {EXACT_INTEGER}) * r) AS score"
        scored = lookup_join(
            splits, totals, ["lang"], lookup_rows=n_languages
        ).selectExpr("*", score_expr)
        min_splits = scored.groupBy("lang", "phrase", "a", "n").agg(
            F.expr("min(struct(score, k, l, r)) AS cut")
        )
        return min_splits.select(
            "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
        )

    def strongest(self, k: int, nested_percent: int = 100) -> DataFrame:
        """Return the top ``k`` collocations per language with their ``rank``, by score, count, then phrase byte order."""
        collocations, n_rows = stage_measured(
            self.collocations(nested_percent), "count(*)"
        )
        numbered = with_global_row_number(
            collocations, ["lang", F.desc("score"), F.desc("a"), "phrase"], "position"
        )
        with_lang_start = with_group_totals(
            numbered, "lang", "min(position) AS first", n_groups=n_rows
        )
        ranked = with_lang_start.selectExpr(
            "lang", "position - first + 1 AS rank", *collocations.columns[1:]
        )
        return ranked.filter(F.col("rank") <= k)

    def _hot_parts(self, join_keys: list[str]) -> HotKeys:
        """Find hot join keys among the first and last words of phrases. Longer parts cannot be more frequent."""
        boundary_words_expr = "explode(array(substring_index(phrase, ' ', 1), substring_index(phrase, ' ', -1)))"
        return HotKeys(
            self.frequent.selectExpr("lang", boundary_words_expr).toDF(*join_keys),
            join_keys,
            2 * self.n_frequent,
        )


def _words(data: np.ndarray) -> tuple[Words, np.ndarray]:
    """Return a block's words and, for each, the number of words left before the next break (including itself)."""
    segment_offsets = np.append(0, np.flatnonzero(IS_BREAK[data]) + 1)
    words = TextBuffer(data, segment_offsets).words(~IS_GAP[data])
    return words, np.repeat(words.bounds[1:], words.counts) - np.arange(
        words.bounds[-1]
    )


def _decompress_text(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(text.as_py()), np.uint8)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``BLOCK_SCHEMA`` rows. Very long texts are split at breaks, so no phrase is lost."""
    for texts, langs in (block for batch in batches for block in blocks(batch.columns)):
        for lang in langs.unique():
            data = TextBuffer.of(texts.filter(pc.equal(langs, lang))).lower().data
            starts = np.append(0, np.flatnonzero(IS_BREAK[data[:-1]]) + 1)
            for chunk in np.split(
                data, starts[find_runs(starts // BLOCK_BYTES)[0][1:]]
            ):
                _, words_left = _words(chunk)
                row = (
                    lang.as_py(),
                    len(words_left),
                    np.minimum(words_left, max_words).sum(),
                    zstandard.compress(chunk, 1),
                )
                yield pa.record_batch(
                    [[value] for value in row], ["lang", "n_words", "n_ngrams", "text"]
                )


def _fingerprint_batch(
    batch: pa.RecordBatch, max_words: int, n_buckets: int, key_bits: int
) -> Iterator[Records]:
    """Yield ``bucket, key, block, pointer, count`` records, batching small blocks together."""

    def fingerprint_block(
        block: pa.Scalar, seed: pa.Scalar, text: pa.Scalar
    ) -> Records:
        fingerprints, pointers, counts = _distinct_ngrams(
            _decompress_text(text), seed.as_py(), max_words
        )
        truncated = (
            fingerprints // np.uint64((1 << 64) // (n_buckets << key_bits) + 1)
        ).view(np.int64)
        return (
            truncated >> key_bits,
            truncated & (1 << key_bits) - 1,
            np.full(len(truncated), block.as_py()),
            pointers,
            counts,
        )

    batch = batch.filter(pc.field("n_ngrams") > 0)
    sizes = batch["n_ngrams"].to_numpy()
    for start, length in zip(
        *find_runs((np.cumsum(sizes) - sizes // 2) // PACKED_NGRAMS)
    ):
        chunk = batch.slice(start, length)
        yield concat_records(
            *map(fingerprint_block, chunk["block"], chunk["seed"], chunk["text"])
        )


def _distinct_ngrams(
    data: np.ndarray, seed: int, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint, a pointer and the count of each distinct n-gram in a block, ordered by fingerprint.

    A pointer is encoded as ``first_word_index * max_words + (ngram_length - 1)``.
    """
    words, words_left = _words(data)
    ngrams_per_word = np.minimum(words_left, max_words)
    start = np.repeat(np.arange(len(words_left)), ngrams_per_word)
    length = concat_ranges(1, ngrams_per_word)
    fingerprints = mix_hash64(
        rolling_hashes(words.hashes(), start, start + length, BASE)
        + np.uint64(seed % (1 << 64))
    )

    pointer_bits = (len(words_left) * max_words).bit_length()
    packed = np.sort(
        fingerprints >> pointer_bits << pointer_bits
        | (start * max_words + length - 1).view(np.uint64)
    )
    pointers = (packed & (1 << pointer_bits) - 1).view(np.int64)
    candidates = np.flatnonzero((packed[1:] ^ packed[:-1]) >> pointer_bits == 0)
    is_first = np.ones(len(pointers), bool)
    is_first[candidates + 1] = ~_have_same_words(
        words, pointers[candidates], pointers[candidates + 1], max_words
    )

    run_starts = np.flatnonzero(is_first)
    first_word, n_extra_words = np.divmod(pointers[run_starts], max_words)
    ngram_idx = (np.cumsum(ngrams_per_word) - ngrams_per_word)[
        first_word
    ] + n_extra_words
    return (
        fingerprints[ngram_idx],
        pointers[run_starts],
        np.diff(run_starts, append=len(pointers)),
    )


def _have_same_words(
    words: Words, left: np.ndarray, right: np.ndarray, max_words: int
) -> np.ndarray:
    codes = words.strings().dictionary_encode().indices.to_numpy()
    (left_start, left_extra), (right_start, right_extra) = np.divmod(
        left, max_words
    ), np.divmod(right, max_words)
    is_same = left_extra == right_extra
    for offset in range(max_words):
        idx = np.flatnonzero(is_same & (left_extra >= offset))
        is_same[idx] = (
            codes[left_start[idx] + offset] == codes[right_start[idx] + offset]
        )
    return is_same


def _redistribute_hot_keys(records: Records, min_count: int) -> Records:
    """Between shuffle hops, spread the records of already frequent fingerprints across the buckets in ``records``.

    One placeholder record without a pointer replaces them under the original key, so no bucket grows with the corpus.
    """
    bucket, key, block, pointer, count = records
    _, first_idx, group_idx = np.unique(
        bucket << 32 | key + 1, return_index=True, return_inverse=True
    )
    is_hot = (np.bincount(group_idx, count) >= min_count) & (key[first_idx] != SETTLED)
    hot_idx = first_idx[is_hot]
    is_hot_record = is_hot[group_idx]
    target_buckets = distinct(bucket)
    placeholders = (
        bucket[hot_idx],
        key[hot_idx],
        *np.repeat([[0], [-1], [min_count]], len(hot_idx), axis=1),
    )
    new_bucket = target_buckets[
        hash_to_range(
            mix_hash64(mix_hash64(block) + pointer.view(np.uint64)), len(target_buckets)
        )
    ]
    reassigned = (
        np.where(is_hot_record, new_bucket, bucket),
        np.where(is_hot_record, SETTLED, key),
        block,
        pointer,
        count,
    )
    return concat_records(
        [column[~is_hot_record | (pointer >= 0)] for column in reassigned], placeholders
    )


def _frequent_pointers(records: Records, min_count: int) -> pa.Table:
    _, key, block, pointer, count = records
    is_frequent = (np.bincount(key - SETTLED, count) >= min_count)[key - SETTLED] | (
        key == SETTLED
    )
    frequent_idx = np.flatnonzero(is_frequent & (pointer >= 0))
    frequent_idx = frequent_idx[stable_argsort(block[frequent_idx])]
    run_starts, _ = find_runs(block[frequent_idx])
    offsets = np.append(run_starts, len(frequent_idx)).astype(np.int32)
    pointers, counts = (
        pa.ListArray.from_arrays(offsets, pa.array(column[frequent_idx], pa.int32()))
        for column in (pointer, count)
    )
    return pa.table(
        {
            "block": block[frequent_idx[run_starts]],
            "pointers": pointers,
            "counts": counts,
        }
    )


def _aggregate_phrase_counts(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Sum phrase counts across a task's blocks. Flush early if the buffer is over half full after aggregation."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "phrase"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"})

    buffer = []
    for _, rows in group_sorted_batches(batches, "block"):
        buffer.append(_decode_phrases(pa.Table.from_batches(rows), max_words))
        if sum(table.nbytes for table in buffer) > TALLY_BYTES:
            buffer = [sum_counts(buffer)]
            if 2 * buffer[0].nbytes > TALLY_BYTES:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_counts(buffer).to_batches()


def _decode_phrases(rows: pa.Table, max_words: int) -> pa.Table:
    """Decode a block's text row and pointer rows into ``lang, phrase, n``."""
    (lang,), (text,) = rows["lang"].drop_null(), rows["text"].drop_null()
    words, _ = _words(_decompress_text(text))
    pointers, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("pointers", "counts")
    )
    start, n_extra_words = np.divmod(pointers, max_words)
    offsets = np.append(0, np.cumsum(n_extra_words + 1)).astype(np.int32)
    word_lists = pa.ListArray.from_arrays(
        offsets,
        words.strings().take(concat_ranges(start, n_extra_words + 1)).cast(pa.binary()),
    )
    phrases = pc.binary_join(word_lists, b" ").view(pa.string())
    return pa.table(
        {
            "lang": pa.repeat(lang, len(phrases)),
            "phrase": phrases,
            "n": counts.astype(np.int64),
        }
    )
