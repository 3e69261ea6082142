import numpy as np
import pytest
from pyspark.sql import functions as F

from basketweave.llm.quality import (
    MIN_VARIANCE,
    RATIO_FEATURES,
    SIZE_FEATURES,
    STATISTICS,
    QualityModel,
    with_statistics,
)
from basketweave.llm.queries import quality_scores
from basketweave.llm.recipe import is_held_out, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_df,
    split,
    with_clashing_columns,
)

SCHEMA = "statistics array<double>, quality int"


def test_statistics_match_hand_computed_values(spark):
    values = np.array(
        with_statistics(make_df(spark, [(1, "Go go go now.\n42 ##\n\n42 ##")]))
        .first()
        .statistics
    )
    assert np.expm1(values[: len(SIZE_FEATURES)]) == pytest.approx([8, 18 / 8, 8 / 3])
    assert dict(
        zip(RATIO_FEATURES, np.sin(values[len(SIZE_FEATURES) :]) ** 2)
    ) == pytest.approx(
        {
            "capitals": 1 / 18,
            "digits": 4 / 18,
            "symbols": 4 / 18,
            "punctuated_words": 1 / 8,
            "short_words": 7 / 8,
            "letterless_words": 4 / 8,
            "word_variety": np.log(6) / np.log(9),
            "commonest_word": 1 / 8,
            "doubled_words": 1 / 8,
            "words_in_repeated_lines": 2 / 8,
        }
    )


def test_scores_match_reference_gaussian_posterior(spark):
    rng = np.random.default_rng(3)
    n_features = len(STATISTICS)
    samples = [
        9
        + rng.normal(size=(n, n_features))
        @ (np.eye(n_features) + 0.1 * rng.normal(size=(n_features, n_features)))
        for n in (40, 80)
    ]
    rows = [(x.tolist(), label) for label, sample in enumerate(samples) for x in sample]
    invalid_rows = [([50.0] * n_features, None), ([50.0] * n_features, 2), (None, 1)]
    model = QualityModel.fit(
        make_df(spark, rows + invalid_rows, SCHEMA), pooling=0.2, shrinkage=0.1
    )

    covariances = [np.cov(sample.T, bias=True) for sample in samples]
    densities = []
    pooled_cov = np.average(covariances, axis=0, weights=[40, 80])
    for sample, class_cov in zip(samples, covariances):
        covariance = 0.9 * (0.8 * class_cov + 0.2 * pooled_cov) + np.diag(
            0.1 * pooled_cov.diagonal() + MIN_VARIANCE
        )
        centred = np.vstack(samples) - sample.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            len(sample) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scored_rows = model.predict(make_df(spark, rows, SCHEMA), threshold=0.3).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        densities[1] / sum(densities)
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)


@pytest.mark.parametrize("label", ["doc_id % 2", "1", "NULL"])
def test_edge_case_rows_and_missing_classes_get_valid_scores(spark, label):
    docs = with_clashing_columns(
        make_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")])
    )
    features_df = with_statistics(
        docs.selectExpr("*", f"CAST({label} AS INT) AS quality", "'old' AS score")
    )
    rows = QualityModel.fit(features_df).predict(features_df).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert_clashing_columns_preserved(rows)
    assert all(
        0 <= row.score <= bool(split(row.text)) and np.isfinite(row.statistics).all()
        for row in rows
    )


def test_handles_empty_input_and_null_text(spark):
    empty_df = with_statistics(make_df(spark, [], "text string, quality int"))
    assert QualityModel.fit(empty_df).predict(empty_df).collect() == []
    assert with_statistics(make_df(spark, [(1, None)])).first().statistics == [0] * len(
        STATISTICS
    )


def test_held_out_accuracy_without_label_leakage(spark, corpus_dir, tmp_path):
    labels = read_corpus_table(spark, corpus_dir, "labels")
    read_corpus_table(spark, corpus_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_scores = dict(
        quality_scores(spark, corpus_dir).select("doc_id", "score").collect()
    )
    rows = (
        quality_scores(spark, str(tmp_path))
        .join(labels.dropna(), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [baseline_scores[row.doc_id] for row in rows]
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )
