import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from basketweave.plans.lineage import IterationCheckpointer
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_df,
    split,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Syllables for two synthetic test languages.
SYLLABLES = {
    "north": ["th", "er", "ing", "st", "ou"],
    "south": ["ción", "ra", "que", "do", "mi"],
}


def test_each_stage_removes_only_expected_rows(spark, tmp_path, monkeypatch):
    rng = random.Random(13)

    def make_text(lang: str, n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words)
        )

    clean_rows = [
        (i, make_text(lang, 120), lang, rng.choice(["a", "b", None]), None)
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    benchmark_text = make_text("north", 20)
    bad_rows = [
        (100, None),
        (101, "12 34 !!"),
        (106, ""),
        (102, "Это совсем другой язык"),
        (103, clean_rows[0][1]),
        (104, clean_rows[2][1].upper() + " thou"),
        (105, f"{make_text('north', 100)} {benchmark_text}"),
    ]
    rows = [
        *clean_rows,
        clean_rows[1],
        (None, make_text("north", 20_000), None, "a", 0),
    ]
    rows += [(*row, None, "a", 0) for row in bad_rows]
    docs = with_clashing_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "'old' AS shard"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    outputs = []
    original_stage = IterationCheckpointer.stage

    def spy_stage(checkpointer, df):
        staged_df = original_stage(checkpointer, df)
        if "n_chars" in df.columns:
            outputs.append(
                (
                    staged_df.dtypes,
                    staged_df.collect(),
                    Path(urlparse(staged_df.inputFiles()[0]).path),
                )
            )
        return staged_df

    monkeypatch.setattr(IterationCheckpointer, "stage", spy_stage)
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [*docs.columns, "slot"]
    schemas, (recognised, deduplicated, decontaminated, mixed, sharded), files = zip(
        *outputs
    )
    assert all(dtypes == docs.dtypes for dtypes in schemas[:-1])
    assert [file.exists() for file in files] == [False, False, False, False, True]

    expected_ids = {*range(len(clean_rows)), None}
    assert {row.doc_id for row in recognised} == expected_ids | {103, 104, 105}
    assert {row.doc_id for row in deduplicated} == expected_ids | {105} and len(
        deduplicated
    ) == len(expected_ids) + 1
    assert {row.doc_id for row in decontaminated} == expected_ids
    n_before, n_after = (
        sum(len(split(row.text)) for row in stage_rows)
        for stage_rows in (decontaminated, mixed)
    )
    assert n_after == pytest.approx(1.5 * n_before, abs=1.5)
    assert sorted(row.text for row in sharded) == sorted(row.text for row in mixed)
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)
    assert_clashing_columns_preserved(sharded)


def test_empty_input_passes_through_every_stage(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.columns[-2:] == ["shard", "slot"] and sharded_df.isEmpty()
