"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.arrays import (
    is_first,
    mix_hash64,
    run_indices,
    run_sums,
    find_runs,
)
from basketweave.llm.columns import with_struct_fields
from basketweave.llm.text import TextBuffer, apply_blockwise

# Size features are log-transformed and ratio features arcsine-square-root-transformed to stabilise their variances.
SIZE_FEATURES = ("words", "bytes_per_word", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "punctuated_words",
    "short_words",
    "letterless_words",
    "word_variety",
    "commonest_word",
    "doubled_words",
    "words_in_repeated_lines",
)
STATISTICS = (*SIZE_FEATURES, *RATIO_FEATURES)

# Sentence punctuation, and the remaining printable non-alphanumeric ASCII characters.
PUNCTUATION = b".,;:?"
SYMBOLS = b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~"

SHORT_WORD_BYTES = 3

# Keeps the covariance matrix invertible when a feature is constant in the training data.
MIN_VARIANCE = 1e-4


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the transformed ``STATISTICS`` features of the full ``text``; all 0 if it has no words."""
    return with_struct_fields(
        docs, apply_blockwise(_compute_statistics, "statistics array<double>", "text")
    )


class Gaussian(NamedTuple):
    """Parameters of one class: mean, lower Cholesky factor of the covariance, and prior (fraction of training rows)."""

    mean: np.ndarray
    cholesky: np.ndarray
    prior: float

    def log_density(self) -> str:
        """Return SQL for log(prior * density) at ``statistics``, up to a constant shared by all classes."""
        whitening = np.linalg.inv(self.cholesky)
        whitened = (
            " + ".join(
                [
                    f"{-offset}D",
                    *(
                        f"{weight}D * statistics[{j}]"
                        for j, weight in enumerate(row[: i + 1])
                    ),
                ]
            )
            for i, (row, offset) in enumerate(zip(whitening, whitening @ self.mean))
        )
        mahalanobis = " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)
        return f"({math.log(self.prior) - np.log(self.cholesky.diagonal()).sum()}D - ({mahalanobis}) / 2)"


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier. ``classes`` is ``(bad, good)``, or empty if the training data lacked either class."""

    classes: tuple[Gaussian, ...]
    good_share: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str = "quality",
        *,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
    ) -> QualityModel:
        """Fit on the ``statistics`` of all rows whose ``label`` is 0 or 1, using a single aggregation.

        Each class covariance is blended with the pooled covariance with weight ``pooling``,
        then shrunk towards the diagonal of the pooled covariance with weight ``shrinkage``.
        """
        d = len(STATISTICS)
        upper = np.triu_indices(len(STATISTICS))
        terms = [f"statistics[{i}]" for i in range(d)] + [
            f"statistics[{i}] * statistics[{j}]" for i, j in zip(*upper)
        ]
        labelled = df.select(F.col(label).cast("double").alias("label"), "statistics")
        grouped = labelled.filter("label IN (0, 1) AND statistics IS NOT NULL").groupBy(
            "label"
        )
        totals = sorted(
            grouped.agg(
                F.count("*"), F.expr(f"array({', '.join(f'sum({t})' for t in terms)})")
            ).collect()
        )

        n_rows = sum(n for _, n, _ in totals)
        good_share = (sum(value * n for value, n, _ in totals) + 1) / (n_rows + 2)
        if len(totals) < 2:
            return cls((), good_share)
        moments = []
        for _, n, sums in totals:
            mean, products = np.array(sums[:d]) / n, np.zeros((d, d))
            products[upper] = products.T[upper] = sums[d:]
            moments.append((mean, products / n - np.outer(mean, mean), n / n_rows))
        pooled = sum(prior * covariance for _, covariance, prior in moments)
        ridge = np.diag(shrinkage * pooled.diagonal() + MIN_VARIANCE)

        def regularised_cholesky(covariance: np.ndarray) -> np.ndarray:
            return np.linalg.cholesky(
                (1 - shrinkage) * ((1 - pooling) * covariance + pooling * pooled)
                + ridge
            )

        return cls(
            tuple(
                Gaussian(mean, regularised_cholesky(covariance), prior)
                for mean, covariance, prior in moments
            ),
            good_share,
        )

    def predict(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability of label 1 given ``statistics``, and ``predicted``: 1 if ``score >= threshold``.

        Texts with no words score 0. If training lacked a class, all other texts get the smoothed prior of label 1.
        """
        score = F.lit(self.good_share)
        if self.classes:
            bad, good = self.classes
            score = F.expr(f"1 / (1 + exp({bad.log_density()} - {good.log_density()}))")
        scored = df.withColumn(
            "score", F.when(F.col("statistics")[0] > 0, score).otherwise(0.0)
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_byte_mask(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


def _compute_statistics(texts: pa.Array) -> dict:
    buffer = TextBuffer.of(texts)
    words = buffer.words()
    text_idx = run_indices(words.counts)
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = run_sums(lengths, words.bounds)

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), buffer.bounds)
        ) / np.maximum(n_bytes, 1)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return run_sums(mask, words.bounds) / n_words

    # Pack the text index into the bits above the word hash, so one sort gives the word frequencies of every text.
    hashes = words.hashes()
    word_keys = text_idx << 36 | (hashes >> 28).view(np.int64)
    run_starts, word_freqs = find_runs(np.sort(word_keys))
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, text_idx[run_starts], word_freqs)

    is_line_start = np.zeros(len(text_idx) + 1, bool)
    is_line_start[0] = is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(buffer.data == ord("\n")))
    ] = True
    line_bounds = np.flatnonzero(is_line_start)
    line_text_idx = text_idx[line_bounds[:-1]]
    is_repeated_line = ~is_first(
        run_sums(hashes, line_bounds) + mix_hash64(line_text_idx)
    )

    is_capital = buffer.between("A", "Z")
    is_letter = is_capital | buffer.between("a", "z") | (buffer.data >= 0x80)
    sizes = {
        "words": words.counts,
        "bytes_per_word": n_bytes / n_words,
        "words_per_line": words.counts
        / np.maximum(np.bincount(line_text_idx, minlength=len(texts)), 1),
    }
    ratios = {
        "capitals": byte_ratio(is_capital),
        "digits": byte_ratio(buffer.between("0", "9")),
        "symbols": byte_ratio(_build_byte_mask(SYMBOLS)[buffer.data]),
        "punctuated_words": word_ratio(
            _build_byte_mask(PUNCTUATION)[buffer.data[words.ends - 1]]
        ),
        "short_words": word_ratio(lengths <= SHORT_WORD_BYTES),
        "letterless_words": word_ratio(
            ~np.logical_or.reduceat(is_letter, words.starts)
        ),
        "word_variety": np.log1p(
            np.bincount(text_idx[run_starts], minlength=len(texts))
        )
        / np.log1p(n_words),
        "commonest_word": np.maximum(max_word_freq - 1, 0) / n_words,
        "doubled_words": word_ratio(np.diff(word_keys, prepend=-1) == 0),
        "words_in_repeated_lines": word_ratio(
            np.repeat(is_repeated_line, np.diff(line_bounds))
        ),
    }
    columns = [np.log1p(sizes[name]) for name in SIZE_FEATURES] + [
        np.arcsin(np.sqrt(ratios[name])) for name in RATIO_FEATURES
    ]
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
    return {
        "statistics": pa.ListArray.from_arrays(
            offsets, np.column_stack(columns).ravel()
        )
    }
