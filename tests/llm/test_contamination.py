import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm.contamination import (
    BENCHMARK_BYTES,
    _narrow_suffix_ranges,
    _build_suffix_array,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_clashing_columns_preserved,
    make_df,
    to_intervals,
    random_words,
    with_clashing_columns,
)
from tests.support import physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
WINDOW = 4


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    matches = []
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        width = min(WINDOW, len(item))
        for i in range(len(item) - width + 1 if item and set(item) & set(words) else 0):
            for j in (
                j
                for j in range(len(words))
                if words[j : j + width] == item[i : i + width]
            ):
                hit_positions.update(range(j, j + width))
                item_ids.add(item_id)
                matches += [
                    (-n, j, j + n)
                    for n in range(len(item) - i + 1)
                    if words[j : j + n] == item[i : i + n]
                ]
    longest_match = min(matches)[1:] if matches else None
    return (
        len(words),
        len(hit_positions),
        to_intervals(hit_positions),
        sorted(item_ids - {None}),
        longest_match,
        bool(hit_positions) and 2 * len(hit_positions) >= len(words),
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted_up_to_first_sentinel(words):
    shard = [*words, 0]
    suffix_array = _build_suffix_array(np.array(shard)).tolist()
    suffixes = [shard[start : shard.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == np.flatnonzero(
        shard
    ).tolist() and suffixes == sorted(suffixes)


@pytest.mark.parametrize("limits", [{}, {BENCHMARK_BYTES: 300}], ids=["whole", "parts"])
def test_contamination_matches_brute_force(spark, configure, limits):
    configure(limits)
    rng = random.Random(5)
    items = list(
        enumerate(" ".join(random_words(rng, rng.randint(3, 12), 4)) for _ in range(15))
    )
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (None, "One"),
        (23, "again " * 6),
        (24, "😀😀-漢字かな"),
    ]
    texts = [
        rng.choice([" ", ", ", "_"])
        .join(random_words(rng, rng.randrange(50), 5))
        .title()
        for _ in range(120)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0]), (None, items[2][1])]
    docs = with_clashing_columns(make_df(spark, rows)).selectExpr("*", "'old' AS hits")
    actual = find_contamination(
        docs, make_df(spark, items, ITEM_SCHEMA), WINDOW, 0.5, shard_bytes=2_000
    ).collect()
    assert len(actual) == len(rows)
    assert_clashing_columns_preserved(actual)
    for row in actual:
        result = (
            row.n_words,
            row.n_hit,
            row.hits,
            row.item_ids,
            row.longest_match,
            row.contaminated,
        )
        assert result == brute_force_contamination(row.text, items)


def test_threshold_is_inclusive_and_corpus_is_not_shuffled(spark):
    docs = make_df(
        spark, [(1, "leak " + "x " * 19), (2, "leak " + "x " * 20), (3, None)]
    )
    clean_docs = drop_contaminated(docs, make_df(spark, [(1, "leak")], ITEM_SCHEMA))
    assert (
        "Exchange" not in physical_plan(clean_docs)
        and physical_plan(clean_docs).count("ArrowEvalPython") == 1
    )
    assert clean_docs.columns == docs.columns and [
        row.doc_id for row in clean_docs.collect()
    ] == [2, 3]


def test_empty_tables(spark):
    assert drop_contaminated(
        make_df(spark, [(1, "a b")]), make_df(spark, [], ITEM_SCHEMA)
    ).collect() == [(1, "a b")]
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_long_verbatim_match_is_scanned_once():
    item = np.append(np.arange(1, 3_001), 0)
    shard = np.concatenate([item, item[1_000:], item])
    suffix_counts = [
        len(suffixes)
        for suffixes, _, _ in _narrow_suffix_ranges(
            shard, _build_suffix_array(shard), item, 13
        )
    ]
    assert len(suffix_counts) == 3_000 and max(suffix_counts[13:]) == 2
