"""Language identification with one unigram model of subword pieces per language.

A word's probability is marginalised over all its segmentations into pieces (the forward algorithm), so no
single tokenization biases the comparison. The vocabulary is fixed; only probabilities are learned.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.columns import unused_column_name, with_struct_fields
from basketweave.llm.lattice import (
    LATTICE_BYTES,
    Lattice,
    PieceMatcher,
    WordCache,
    tokenizer_file,
)
from basketweave.llm.text import TextBuffer, Words, blocks, apply_blockwise
from basketweave.plans.lineage import checkpoint_and_coalesce
from basketweave.plans.ordering import top_k_per_group
from basketweave.plans.tasks import portable

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Number of languages scored in one forward pass over a lattice.
LANGUAGES_PER_BATCH = 16

# Fraction of each language's probability mass spread uniformly over all pieces, including unseen ones.
SMOOTHING = 0.01


def read_byte_pieces(path: str | None = None) -> list[bytes]:
    """Read the pieces from a byte-level rank file with one base64-encoded piece and its rank per line."""
    with open(path or tokenizer_file(VOCABULARY_FILE), "rb") as lines:
        return [
            piece
            for line in lines
            if (piece := base64.b64decode(line.partition(b" ")[0]))
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``uses`` holds each language's indices into ``pieces`` and their probabilities."""

    languages: Sequence[str]
    pieces: Sequence[bytes]
    uses: Sequence[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: Sequence[bytes] | None = None,
        *,
        max_documents: int = 5_000,
        n_rounds: int = 3,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns with ``n_rounds`` of expectation-maximisation.

        Each language contributes at most ``max_documents`` distinct, untruncated texts, sampled by hash. Rows
        with a null language or no letters are ignored. All 256 single bytes are added to ``pieces``.
        """
        base_pieces = read_byte_pieces() if pieces is None else pieces
        pieces = list(
            dict.fromkeys([*base_pieces, *(bytes([byte]) for byte in range(256))])
        )
        languages, sample = _sample_by_language(docs, max_documents)
        partial_counts = sample.mapInArrow(
            portable(_count_words), "language int, word binary, n bigint"
        )
        words, _ = checkpoint_and_coalesce(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )

        model = cls(languages, pieces, [])
        for _ in range(n_rounds if languages else 0):
            expected_df = words.mapInArrow(
                portable(model._expected_uses),
                "piece bigint, language int, uses double",
            )
            totals = expected_df.groupBy("language", "piece").sum("uses").toArrow()
            language_ids, ids, raw_counts = (
                column.to_numpy() for column in totals.columns
            )
            rows_by_language = np.split(
                np.lexsort([ids, language_ids]),
                np.cumsum(np.bincount(language_ids))[:-1],
            )
            # Round so that the model does not depend on Spark's floating-point summation order.
            counts = raw_counts.round(4)
            nonzero = (rows[counts[rows] > 0] for rows in rows_by_language)
            model = cls(
                languages,
                pieces,
                [
                    (ids[i].astype(np.int32), counts[i] / counts[i].sum())
                    for i in nonzero
                ],
            )
        return model

    @property
    def log_probabilities(self) -> np.ndarray:
        """Log-probability matrix with one row per piece and one column per language."""
        return self._table(range(len(self.languages)))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior probability ``score``.

        The candidates include a uniform background model, so a text in an unknown language scores near 0.
        Case, digits and ASCII punctuation are ignored, and ties are broken by language name. A text with
        no letters, or any text if no language was learned, is labelled ``und`` with score 0.
        """
        return with_struct_fields(docs, self._prediction())

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows in a learned language that score at least ``min_score``; fill null ``lang`` with the prediction.

        A model with no languages would drop every row, so it raises ``ValueError`` if any text contains a letter.
        """
        if (
            not self.languages
            and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty()
        ):
            raise ValueError(
                "no language was learned: some documents with letters need a lang"
            )
        temp_col = unused_column_name(docs)
        # Wrap the prediction in a generator so it is evaluated once, although both the filter and the output use it.
        scored_df = docs.withColumn(
            temp_col, F.explode_outer(F.array(self._prediction()))
        )
        pred = F.col(temp_col)
        recognised_df = scored_df.filter(
            (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
        )
        if "lang" in docs.columns:
            recognised_df = recognised_df.withColumn(
                "lang", F.coalesce("lang", pred["lang_pred"])
            )
        return recognised_df.drop(temp_col)

    def _table(self, language_ids: Sequence[int]) -> np.ndarray:
        """Return piece log-probabilities for the given languages; uniform for a language with no entry in ``uses``."""
        table = np.full((len(self.pieces), len(language_ids)), 1 / len(self.pieces))
        for column, language_id in zip(table.T, language_ids):
            if language_id < len(self.uses):
                piece_ids, probs = self.uses[language_id]
                column *= SMOOTHING
                column[piece_ids] += (1 - SMOOTHING) * probs
        return np.log(table)

    def _prediction(self) -> Column:
        cache = WordCache(partial(self._score_words, PieceMatcher(self.pieces)))
        return apply_blockwise(
            partial(self._predict_block, cache),
            "lang_pred string, score double",
            F.make_valid_utf8("text"),
        )

    def _predict_block(self, cache: WordCache, texts: pa.Array) -> dict:
        words = _words(texts)
        scores = cache.sums(words.strings(), words.bounds)
        is_scorable = (scores[:, -1] < 0) & bool(self.languages)
        best = np.where(
            is_scorable,
            scores[:, : max(len(self.languages), 1)].argmax(axis=1),
            len(self.languages),
        )
        posterior = np.exp(
            scores[np.arange(len(best)), best] - np.logaddexp.reduce(scores, axis=1)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best),
            "score": posterior * is_scorable,
        }

    def _score_words(self, matcher: PieceMatcher, words: pa.Array) -> np.ndarray:
        """Return each word's log-probability under every language, then the uniform model; 0 if it has no letters."""
        lattice, span_offsets, has_letter = _build_lattice(matcher, words)
        language_batches = batched(range(len(self.languages) + 1), LANGUAGES_PER_BATCH)
        span_scores = (
            _forward(lattice, self._table(ids))[lattice.last_nodes]
            for ids in language_batches
        )
        return (
            np.hstack(
                [np.add.reduceat(scores, span_offsets[:-1]) for scores in span_scores]
            )
            * has_letter[:, None]
        )

    def _expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """E-step: yield expected piece counts per language from word counts, summing over all segmentations."""
        matcher = PieceMatcher(self.pieces)
        for language, batch in _split_by_language(batches):
            log_probs = self._table([language])[:, 0]
            expected = np.zeros(len(self.pieces))
            for words, counts in blocks([batch["word"], batch["n"]], LATTICE_BYTES):
                lattice, span_offsets, has_letter = _build_lattice(matcher, words)
                log_alpha = _forward(lattice, log_probs)
                node_counts = np.zeros_like(log_alpha)
                node_counts[lattice.last_nodes] = np.repeat(
                    counts.to_numpy() * has_letter, np.diff(span_offsets)
                )
                for start, end, piece, _ in lattice.steps(backwards=True):
                    edge_counts = node_counts[end] * np.exp(
                        log_alpha[start] + log_probs[piece] - log_alpha[end]
                    )
                    node_counts[start] += edge_counts
                    np.add.at(expected, piece, edge_counts)
            ids = np.flatnonzero(expected)
            yield pa.record_batch(
                {
                    "piece": ids,
                    "language": np.full(len(ids), language, "i4"),
                    "uses": expected[ids],
                }
            )


def _forward(lattice: Lattice, log_probs: np.ndarray) -> np.ndarray:
    """Return each node's forward log-probability, summed over all segmentations of the word prefix ending there."""
    log_alpha = np.zeros((len(lattice.words.data), *log_probs.shape[1:]))
    for start, end, piece, offsets in lattice.steps():
        log_alpha[end[offsets]] = np.logaddexp.reduceat(
            log_alpha.take(start, 0) + log_probs.take(piece, 0), offsets
        )
    return log_alpha


def _words(texts: pa.Array) -> Words:
    lower = TextBuffer.of(texts).lower()
    return lower.words(lower.between("a", "z") | (lower.data >= 0x80))


def _build_lattice(
    matcher: PieceMatcher, words: pa.Array
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return the lattice and span offsets from ``in_stretches``, plus a mask of the words that contain a letter.

    Words are lowercased and prefixed with a space, as they would be in running text.
    """
    lower = pc.utf8_lower(words.cast(pa.string()))
    has_letter = pc.match_substring_regex(lower, r"\pL").to_numpy(zero_copy_only=False)
    return (
        *matcher.lattice(pc.binary_join_element_wise("", lower, " ")).in_stretches(),
        has_letter,
    )


def _sample_by_language(
    docs: DataFrame, max_documents: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted language names and each language's lowest-hash texts as ``language`` (index) and ``text``."""
    labelled = docs.select(
        "lang",
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64("text").alias("draw"),
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sampled = top_k_per_group(
        labelled.select("lang", "draw").distinct(),
        ["lang"],
        ["draw"],
        max_documents,
        "place",
    )
    max_hashes = sorted(sampled.groupBy("lang").max("draw").collect())
    languages = [name for name, _ in max_hashes]
    lang_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    threshold = F.get(
        F.lit([max_hash for _, max_hash in max_hashes]).cast("array<bigint>"), lang_id
    )
    return (
        languages,
        labelled.filter(F.col("draw") <= threshold)
        .select(lang_id.alias("language"), "text")
        .distinct(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for (texts,) in blocks([batch["text"]]):
            words, counts = (
                _words(texts).strings().cast(pa.binary()).value_counts().flatten()
            )
            yield pa.record_batch(
                {
                    "language": np.full(len(counts), language, np.int32),
                    "word": words,
                    "n": counts,
                }
            )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))
