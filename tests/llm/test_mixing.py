import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from basketweave.llm.mixing import MixPlan, _random_sort_key
from basketweave.llm.queries import source_mix
from basketweave.llm.recipe import plan_mix, read_corpus_table
from basketweave.plans.limits import BROADCAST_ROWS, PARTITION_ROWS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_df,
    random_words,
    split,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def count_words_by(rows, key: str, count_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[key]] += count_fn(row)
    return totals


def exact_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        rate = (Fraction(3, 2) * sizes.total() - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        over_cap = {
            source: 2 * size
            for source, size in sizes.items()
            if weights[source] * rate > 2 * size
        }
        if over_cap == capped:
            return {
                source: weight * rate for source, weight in weights.items()
            } | capped
        capped = over_cap


def assert_targets_are_met(rows) -> None:
    sizes = count_words_by(rows, "source", lambda row: row.size)
    sampled_words = count_words_by(rows, "source", lambda row: row.taken)
    targets = exact_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            float(targets[row.source])
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )
    assert (
        max(
            count_words_by(
                rows, "source", lambda row: bool(row.size and row.taken % row.size)
            ).values()
        )
        == 1
    )


def test_query_meets_every_word_count_target(spark, corpus_dir):
    rows = (
        source_mix(spark, corpus_dir)
        .join(read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "full")
        .collect()
    )
    assert all(row.size == len(split(row.text)) for row in rows)
    assert_targets_are_met(rows)


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark, configure):
    rng = random.Random(12)
    sources = ["hot"] * 12 + ["a", "B", "", None, "￿", "😀", "😀", "😀"]
    input_rows = [
        (i, "\n".join(random_words(rng, rng.randrange(300))), rng.choice(sources))
        for i in range(600)
    ]
    input_rows += [
        (1_000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [input_rows[0], (None, "x y", "a"), (-1, "", "mute")]
    mix = plan_mix(with_clashing_columns(make_df(spark, input_rows, SCHEMA)))
    allocations = mix.allotments().collect()
    mixed_rows = mix.documents().collect()
    assert len(allocations) == len(input_rows)
    assert_targets_are_met(allocations)
    assert_clashing_columns_preserved(mixed_rows)
    assert count_words_by(
        mixed_rows, "doc_id", lambda row: len(split(row.text))
    ) == count_words_by(allocations, "doc_id", lambda row: row.taken)
    texts_by_id = {doc_id: text for doc_id, text, _ in input_rows}
    assert all(
        row.text and texts_by_id[row.doc_id].startswith(row.text) for row in mixed_rows
    )

    configure(
        {
            BROADCAST_ROWS: 0,
            PARTITION_ROWS: 2,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert Counter(
        plan_mix(make_df(spark, input_rows[::-1], SCHEMA)).allotments().collect()
    ) == Counter(allocations)


def test_unreachable_budget_is_capped_at_max_epochs(spark):
    docs = make_df(spark, [(1, "a b", "x"), (2, "c d e", "y")], SCHEMA)
    mix = MixPlan.plan(
        docs, F.when(F.col("source") == "x", 1), share=10, max_epochs=2.5
    )
    assert sorted(row.text for row in mix.documents().collect()) == ["a", "a b", "a b"]


def test_empty_input_returns_no_rows(spark):
    mix = plan_mix(make_df(spark, [], SCHEMA))
    assert mix.allotments().collect() == mix.documents().collect() == []


def test_sampled_word_counts_match_sequential_allocation_per_source(spark):
    rng = random.Random(9)
    rows = [
        (
            i,
            " ".join(random_words(rng, rng.randrange(30))),
            rng.choice(["a", "a", "b", "c", None]),
        )
        for i in range(200)
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, source string")
    allocations = (
        plan_mix(docs)
        .allotments()
        .join(docs.select("doc_id", _random_sort_key(0).alias("draw")), "doc_id")
        .collect()
    )
    expected_counts = Counter()
    for source, target in {(row.source, row.target) for row in allocations}:
        remaining = int(target + 0.5)
        for row in cycle(
            sorted(
                (row for row in allocations if row.source == source),
                key=lambda row: row.draw,
            )
        ):
            expected_counts[row.doc_id] += min(row.size, remaining)
            if (remaining := remaining - row.size) <= 0:
                break
    assert {row.doc_id: row.taken for row in allocations} == {
        doc_id: expected_counts[doc_id] for doc_id, _, _ in rows
    }
