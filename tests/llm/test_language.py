import math
import random
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketweave.llm import lattice
from basketweave.llm.language import SMOOTHING, LanguageModel, _sample_by_language
from basketweave.llm.queries import document_languages
from basketweave.llm.recipe import is_held_out, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)
from tests.support import physical_plan

SCHEMA = "text string, lang string"
PIECES = [b"ab", b"ba", b" a", b"aba", b"bb", "é".encode()]
TRAINING_ROWS = [
    ("abab aba, ABA", "x"),
    ("abab aba, ABA", "x"),
    ("bba éb bb", "y"),
    ("aaa", None),
    (None, "z"),
    ("12 …", "z"),
]


def segmentations(word: bytes, pieces) -> list[list[bytes]]:
    if not word:
        return [[]]
    return [
        [p, *rest]
        for p in pieces
        if word.startswith(p)
        for rest in segmentations(word[len(p) :], pieces)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_df(spark, TRAINING_ROWS, SCHEMA), PIECES, n_rounds=2)


def test_training_matches_brute_force_expectation_maximisation(model):
    assert model.languages == ["x", "y"]
    piece_probs = dict.fromkeys(model.pieces, 1 / len(model.pieces))
    for _ in range(2):
        expected_counts = Counter()
        for word in (b" abab", b" aba", b" aba"):
            word_segmentations = segmentations(word, model.pieces)
            weights = [
                math.prod(map(piece_probs.get, segmentation))
                for segmentation in word_segmentations
            ]
            for segmentation, weight in zip(word_segmentations, weights):
                for piece in segmentation:
                    expected_counts[piece] += weight / sum(weights)
        piece_probs = {
            p: (1 - SMOOTHING) * expected_counts[p] / expected_counts.total()
            + SMOOTHING / len(piece_probs)
            for p in piece_probs
        }
    assert np.exp(model.log_probabilities[:, 0]) == pytest.approx(
        list(piece_probs.values()), abs=1e-4
    )


def test_score_sums_over_all_segmentations(spark, model):
    distributions = [
        *np.exp(model.log_probabilities.T),
        np.full(len(model.pieces), 1 / len(model.pieces)),
    ]
    likelihoods = [
        math.prod(
            sum(
                math.prod(
                    piece_probs[model.pieces.index(piece)] for piece in segmentation
                )
                for segmentation in segmentations(word, model.pieces)
            )
            for word in (b" abba", " é".encode())
        )
        for piece_probs in distributions
    ]
    row = model.predict(make_df(spark, [(1, "Abba, 7 É!")])).first()
    assert row.lang_pred == model.languages[np.argmax(likelihoods[:2])]
    assert row.score == pytest.approx(max(likelihoods[:2]) / sum(likelihoods), rel=1e-9)


def test_edge_case_rows_get_valid_predictions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "😀 … ½", "aba", "aba"]
    docs = with_clashing_columns(
        make_df(spark, [(None, text) for text in texts])
    ).withColumn("score", F.lit("old"))
    rows = model.predict(docs).collect()
    assert [row.text for row in rows] == texts
    assert_clashing_columns_preserved(rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (model.languages if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )
    recognised_df = model.keep_recognised(docs)
    assert recognised_df.columns == docs.columns and [
        row.text for row in recognised_df.collect()
    ] == ["aba", "aba"]


def test_untrained_model_predicts_undetermined(spark):
    empty_df = make_df(spark, [], SCHEMA)
    untrained = LanguageModel.fit(empty_df, PIECES)
    assert untrained.predict(empty_df).collect() == []
    assert untrained.predict(make_df(spark, [(1, "aba"), (2, None)])).collect() == [
        (1, "aba", "und", 0),
        (2, None, "und", 0),
    ]


def test_keep_recognised_fills_missing_labels_and_rejects_untrained_model(spark, model):
    docs = make_df(spark, [("aba", None), ("aba", "given"), ("12", None)], SCHEMA)
    assert [row.lang for row in model.keep_recognised(docs).collect()] == ["x", "given"]
    assert physical_plan(model.keep_recognised(docs)).count("ArrowEvalPython") == 1
    untrained = LanguageModel([], model.pieces, [])
    assert untrained.keep_recognised(docs.filter("text = '12'")).collect() == []
    with pytest.raises(ValueError, match="no language was learned"):
        untrained.keep_recognised(docs)


def test_supports_hundreds_of_languages_and_breaks_ties_by_order(spark):
    words = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    docs = make_df(
        spark,
        [*((f"{word} " * 5, word) for word in words), ("aaa " * 5, "twin")],
        SCHEMA,
    )
    rows = (
        LanguageModel.fit(docs, [f" {word}".encode() for word in words], n_rounds=1)
        .predict(docs)
        .collect()
    )
    assert [row.lang_pred for row in rows] == [*words, "aaa"]


def test_word_cache_memory_is_bounded_with_wide_rows(monkeypatch):
    monkeypatch.setattr(lattice, "RESULT_BYTES", 1 << 20)
    cache = lattice.WordCache(
        lambda words: np.tile(np.array(words.to_pylist(), float)[:, None], 200)
    )
    words = pa.array([str(n % 30_000) for n in range(40_000)], pa.large_binary())
    tracemalloc.start()
    sums = cache.sums(words, np.array([0, 0, 30_000, 40_000]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        sums[:, -1].tolist() == [0, sum(range(30_000)), sum(range(10_000))]
        and peak_bytes < 4 << 20
    )


def test_chunking_long_word_bounds_steps_and_preserves_score(model, monkeypatch):
    words = pa.array(
        ["ab", "".join(random.Random(1).choices("ab漢é", k=3_000)), "ba"],
        pa.large_binary(),
    )
    matcher = lattice.PieceMatcher(model.pieces)
    assert len(list(matcher.lattice(words).in_stretches()[0].steps())) < 30
    chunked_scores = model._score_words(matcher, words)
    monkeypatch.setattr(lattice, "LONG_WORD_BYTES", 10**6)
    assert chunked_scores == pytest.approx(
        model._score_words(matcher, words), rel=1e-12
    )


def test_training_sample_is_capped_per_language(spark):
    rows = [(f"text {i}", "many") for i in range(50)] + [("copy", "few")] * 50
    languages, sample_df = _sample_by_language(make_df(spark, rows, SCHEMA), 10)
    assert Counter(languages[row.language] for row in sample_df.collect()) == {
        "many": 10,
        "few": 1,
    }


def test_held_out_accuracy_without_label_leakage(spark, corpus_dir, tmp_path):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(is_held_out(), "leaked").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        document_languages(spark, str(tmp_path))
        .join(docs.dropna(), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    assert "leaked" not in {row.lang_pred for row in rows}
