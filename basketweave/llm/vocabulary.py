"""Exact token counts for a corpus, stored in a table, with the most frequent tokens available to every task.

A text is tokenized into its words, with ASCII letters lowercased, followed by one end-of-text token, which is
represented by the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.arrays import mix_hash64, hash_to_range
from basketweave.llm.text import TextBuffer, Words, blocks, configure_arrow_batch_size
from basketweave.plans.lineage import stage
from basketweave.plans.tasks import portable

# Number of suffix buckets. Words are hashed by their last two bytes, a good signal of language and part of speech.
N_SUFFIXES = 256

# Longer words are excluded from the frequent words sent to every task, which bounds that table's size in bytes.
MAX_COMMON_BYTES = 64


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a block of texts: ``codes`` index ``words``, and ``bounds`` holds text offsets."""

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        lowercased = TextBuffer.of(texts).lower()
        words = lowercased.words()
        edges = np.insert(
            words.edges,
            np.repeat(2 * words.bounds[1:], 2),
            np.repeat(lowercased.bounds[1:] - 1, 2),
        )
        bounds = words.bounds + np.arange(len(words.bounds))
        encoded = Words(words.data, edges, bounds).strings().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def endings(self) -> np.ndarray:
        """Return the suffix bucket of each distinct word."""
        _, offsets_buffer, data_buffer = self.words.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(self.words) + 1)
        padded = np.append(
            np.zeros(2, np.uint8),
            np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]),
        )
        last_byte, prev_byte = (
            padded[offsets[1:] + 2 - i] * (np.diff(offsets) >= i) for i in (1, 2)
        )
        return hash_to_range(
            mix_hash64(prev_byte.astype(np.int64) << 8 | last_byte), N_SUFFIXES
        )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized ``counts`` table of ``word, ending, n``, with word and token totals per suffix bucket."""

    counts: DataFrame
    words_by_ending: np.ndarray
    tokens_by_ending: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> Vocabulary:
        """Count the tokens of every full ``text``, pre-aggregating per block and per task before the shuffle."""
        configure_arrow_batch_size(docs.sparkSession)
        block_counts = docs.select("text").mapInArrow(
            portable(_count_blocks), "word binary, ending bigint, n bigint"
        )
        counts = stage(
            block_counts.groupBy("word").agg(
                F.max("ending").alias("ending"), F.sum("n").alias("n")
            )
        )
        return cls.of_counts(counts)

    @classmethod
    def of_counts(cls, counts: DataFrame) -> Vocabulary:
        """Build a vocabulary from an already materialized ``counts`` table."""
        totals = np.zeros((2, N_SUFFIXES), np.int64)
        for bucket, *bucket_totals in (
            counts.groupBy("ending").agg(F.count("*"), F.sum("n")).collect()
        ):
            totals[:, bucket] = bucket_totals
        return cls(counts, *totals)

    @property
    def n_words(self) -> int:
        return int(self.words_by_ending.sum())

    @property
    def n_tokens(self) -> int:
        return int(self.tokens_by_ending.sum())

    def commonest(self, limit: int) -> pa.Table:
        """Return the rows of the ``limit`` most frequent words by descending count, breaking ties by byte order.

        The cutoff count is computed first, to avoid collecting the top ``limit`` rows of every task.
        """
        short_words = self.counts.filter(F.length("word") <= MAX_COMMON_BYTES)
        histogram = (
            short_words.groupBy("n").count().orderBy(F.desc("n")).limit(limit).toArrow()
        )
        n_words = histogram["count"].to_numpy()
        top_counts = histogram["n"].to_numpy()[np.cumsum(n_words) - n_words < limit]
        frequent_words = short_words.filter(
            F.col("n") >= int(top_counts.min(initial=self.n_tokens))
        )
        return frequent_words.orderBy(F.desc("n"), "word").limit(limit).toArrow()


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (texts,) in blocks(batch.columns):
            tokens = Tokens.of(texts)
            words = tokens.words.cast(pa.binary())
            yield pa.record_batch(
                {
                    "word": words,
                    "ending": tokens.endings(),
                    "n": np.bincount(tokens.codes),
                }
            )
