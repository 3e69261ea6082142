import random

import numpy as np
import pyarrow as pa
import pytest

from basketweave.llm.buckets import BUCKET_FAN_OUT
from basketweave.llm.substrings import (
    _build_window_records,
    _split_first_and_repeated,
    remove_repeated_passages,
)
from basketweave.plans.limits import BROADCAST_ROWS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_df,
    to_intervals,
    random_words,
    split,
    with_clashing_columns,
)

WINDOW = 5


def windows(text):
    words = split(text)
    return [tuple(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1)]


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_ROWS: 40}, {BUCKET_FAN_OUT: 3, BROADCAST_ROWS: 0}],
    ids=["direct", "sifted", "hops"],
)
def test_removal_matches_brute_force(spark, configure, settings):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20, **settings})
    rng = random.Random(1)
    texts = (
        [" ".join(random_words(rng, rng.randrange(40), 5)) for _ in range(150)]
        + EDGE_CASE_TEXTS * 2
        + ["a b c d e f"] * 70
    )
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    rows += [*rows[:3], (None, texts[0]), (None, "a b c d e f")]
    rows += [(doc_id, f"new start {text}") for doc_id, text in rows[:60]]
    rng.shuffle(rows)
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for window in windows(text):
            first_doc_by_window.setdefault(window, doc_id)

    docs = with_clashing_columns(make_df(spark, rows)).selectExpr(
        "*", "text AS before", "'old' AS n_words"
    )
    result = remove_repeated_passages(docs, WINDOW).collect()
    assert len(result) == len(rows)
    assert_clashing_columns_preserved(result)
    for row in result:
        starts = [
            i
            for i, w in enumerate(windows(row.before))
            if row.doc_id is not None and first_doc_by_window[w] < row.doc_id
        ]
        removed, words = {i + j for i in starts for j in range(WINDOW)}, split(
            row.before
        )
        assert (row.n_words, row.n_removed, row.removed) == (
            len(words),
            len(removed),
            to_intervals(removed),
        )
        assert split(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row.text == row.before


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_df(spark, [(1, "b c d"), (2, " a\n\nb\tc  d\ne  f\n")])
    assert (
        remove_repeated_passages(docs, 3).filter("doc_id = 2").first().text
        == " a\n\ne  f\n"
    )


def test_hot_window_is_deduplicated_within_block():
    records = _build_window_records(
        pa.array(["spam " * 100] * 500),
        np.arange(500),
        np.zeros(500, np.int64),
        WINDOW,
        7,
    )
    first_occurrences, repeated = _split_first_and_repeated(records, 7)
    assert (len(first_occurrences[0]), len(repeated[0])) == (1, 499)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []
