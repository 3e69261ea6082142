import random
import re
from collections import Counter

import numpy as np
import pytest

from basketweave.llm import collocations
from basketweave.llm.buckets import BUCKET_FAN_OUT, BUCKET_RECORDS
from basketweave.llm.collocations import FrequentPhrases
from basketweave.plans.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

SCHEMA = "lang string, text string"


def corpus():
    rng = random.Random(1)
    fragments = [
        "a",
        "B",
        "c",
        "é",
        "É",
        "new york",
        "New\tYork  city",
        "ad hoc",
        "to be or not to be",
    ]
    fragments += [".", ",", "?\n", "x:y"]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)]
    return [
        (rng.choice(["en", "en", "fr", "und", None, ""]), text)
        for text in [*texts, *texts[:20], *EDGE_CASE_TEXTS]
    ]


def count_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^ \t]+", segment)
            spans = (
                (i, i + n)
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
            counts.update(
                ("und" if lang is None else lang, " ".join(words[start:end]))
                for start, end in spans
            )
    return counts


def top_collocations(counts, min_count, k, nested_percent):
    ranked = []
    for lang in {lang for lang, _ in counts}:
        freqs = {
            phrase: n
            for (phrase_lang, phrase), n in counts.items()
            if phrase_lang == lang
        }
        n_words = sum(count for phrase, count in freqs.items() if " " not in phrase)
        candidates, rows = {
            phrase: freq
            for phrase, freq in freqs.items()
            if " " in phrase and freq >= min_count
        }, []
        for phrase, freq in candidates.items():
            if any(
                f" {phrase} " in f" {other} "
                and other != phrase
                and 100 * other_freq >= nested_percent * freq
                for other, other_freq in candidates.items()
            ):
                continue
            splits = [
                (freqs[phrase[:pos]], freqs[phrase[pos + 1 :]])
                for pos, char in enumerate(phrase)
                if char == " "
            ]
            score, _, split = min(
                (1000 * freq * n_words // (split[0] * split[1]), i, split)
                for i, split in enumerate(splits)
            )
            rows.append((phrase, freq, *split, n_words, score))
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(rows[:k], 1)]
    return ranked


def test_collocations_match_brute_force_on_edge_cases(spark, configure):
    rows = corpus()
    phrases = FrequentPhrases.find(
        with_clashing_columns(make_df(spark, rows, SCHEMA)), min_count=4
    )
    counts = count_ngrams(rows, 5)
    assert_same_rows(
        phrases.frequent, [(*key, n) for key, n in counts.items() if n >= 4]
    )
    assert_same_rows(phrases.strongest(2_000), top_collocations(counts, 4, 2_000, 100))
    configure({BROADCAST_ROWS: 0, HOT_KEY_ROWS: 50})
    assert_same_rows(
        phrases.strongest(25, nested_percent=60), top_collocations(counts, 4, 25, 60)
    )


@pytest.mark.parametrize(
    "collide", [False, True], ids=["several hops", "colliding fingerprints"]
)
def test_counts_stay_exact_across_small_blocks(spark, configure, monkeypatch, collide):
    """A hash base of 1 forces collisions: all permutations of the same words share a fingerprint."""
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 700)
    monkeypatch.setattr(collocations, "TALLY_BYTES", 50_000)
    if collide:
        monkeypatch.setattr(collocations, "BASE", 1)
        monkeypatch.setattr(collocations, "KEY_BITS", 3)
    else:
        configure({BUCKET_FAN_OUT: 3, BUCKET_RECORDS: 5_000})
    rows = corpus()
    actual = FrequentPhrases.find(
        make_df(spark, rows, SCHEMA), min_count=6, max_words=3
    ).frequent
    assert_same_rows(
        actual, [(*key, n) for key, n in count_ngrams(rows, 3).items() if n >= 6]
    )


def test_hot_key_is_redistributed_between_shuffle_rounds():
    bucket = np.append(np.zeros(3_000, np.int64), np.arange(10))
    key = np.append(np.zeros(3_000, np.int64), np.full(10, 7))
    positions = np.arange(len(bucket))
    bucket, key, _, pointer, _ = collocations._redistribute_hot_keys(
        [bucket, key, positions, positions, np.ones_like(positions)], 100
    )
    assert np.bincount(bucket).max() < 400
    assert sorted(pointer) == [-1, *positions] and sum(key == 7) == 10


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**13 + 1
    left = 3 * 10**13 + 7
    right = 2 * 10**13 + 3
    n_words = 9 * 10**15 + 11
    frequent = make_df(
        spark,
        [("en", "p q", freq), ("en", "p", left), ("en", "q", right)],
        collocations.PHRASE_SCHEMA,
    )
    phrases = FrequentPhrases(
        frequent, 3, make_df(spark, [("en", n_words)], "lang string, n bigint")
    )
    assert collect_rows(phrases.collocations()) == [
        (
            "en",
            "p q",
            freq,
            left,
            right,
            n_words,
            1000 * freq * n_words // (left * right),
        )
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("en", ""), ("en", " ., ")]],
    ids=["no rows", "no words"],
)
def test_input_without_words_has_no_collocations(spark, rows):
    assert (
        FrequentPhrases.find(make_df(spark, rows, SCHEMA), min_count=1)
        .strongest(5)
        .count()
        == 0
    )
