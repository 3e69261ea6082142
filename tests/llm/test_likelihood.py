import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from basketweave.llm import queries
from basketweave.llm.likelihood import COMMON_WORDS, MarkovLanguageModel
from basketweave.llm.markov import HmmParameters, TimeMajorSequences
from basketweave.llm.recipe import read_corpus_table
from basketweave.llm.vocabulary import N_SUFFIXES, Tokens
from basketweave.plans.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_clashing_columns_preserved,
    make_df,
    split,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def tokenize_text(text):
    return [*split(ascii_lower(text)), ""]


def expected_base_score(text, counts):
    total = counts.total() + 0.1 * (len(counts) + 1)
    tokens = tokenize_text(text)
    score = math.fsum(math.log10((counts[token] + 0.1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def get_word_ending(word):
    tokens = Tokens.of(pa.array([word]))
    return tokens.endings()[tokens.codes[0]]


def make_emission_fn(model, counts):
    """Return a function giving a word's per-state emission probabilities from the HMM and reference counts."""
    frequent_words = [
        word.decode() for word in model.lexicon.words.to_pylist()[: model.lexicon.n_own]
    ]
    suffix_totals = np.full(N_SUFFIXES, 0.1)
    for word in counts.keys() - frequent_words:
        suffix_totals[get_word_ending(word)] += counts[word] + 0.1

    def emission_fn(word):
        if word in frequent_words:
            return model.chain.emission[frequent_words.index(word)]
        return (
            model.chain.emission[len(frequent_words) + get_word_ending(word)]
            * (counts[word] + 0.1)
            / suffix_totals[get_word_ending(word)]
        )

    return emission_fn


def score_in_log_space(chain, emission_fn, text):
    tokens = tokenize_text(text)
    log_emissions = {word: np.log(emission_fn(word)) for word in set(tokens)}
    alpha = np.log(chain.initial) + log_emissions[tokens[0]]
    for word in tokens[1:]:
        alpha = (
            np.logaddexp.reduce(alpha[:, None] + np.log(chain.transition), axis=0)
            + log_emissions[word]
        )
    return float(np.logaddexp.reduce(alpha) / math.log(10))


def make_sentences(rng, n):
    """Generate synthetic texts with a repeating article-noun-verb pattern."""
    word_classes = [
        ["The", "a"],
        [f"noun{i}" for i in range(20)],
        [f"verb{i}s" for i in range(10)],
    ]
    return [
        " ".join(
            rng.choice(words)
            for _ in range(rng.randint(1, 6))
            for words in word_classes
        )
        for _ in range(n)
    ]


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    chain = HmmParameters(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )
    sequences = [rng.integers(4, size=n) for n in (3, 1, 6, 3, 5)]
    expected_counts = [np.zeros_like(param) for param in chain]
    log_likelihoods = []
    for symbols in sequences:
        paths = list(product(range(3), repeat=len(symbols)))
        weights = [
            chain.initial[path[0]]
            * chain.transition[path[:-1], path[1:]].prod()
            * chain.emission[symbols, path].prod()
            for path in paths
        ]
        log_likelihoods.append(math.log(sum(weights)))
        for path, posterior in zip(paths, np.divide(weights, sum(weights))):
            expected_counts[0][path[0]] += posterior
            for transition in pairwise(path):
                expected_counts[1][transition] += posterior
            np.add.at(expected_counts[2], (symbols, path), posterior)

    batch = TimeMajorSequences.of(
        np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    )
    assert chain.log_likelihoods(batch) == pytest.approx(log_likelihoods, rel=1e-12)
    for actual, expected in zip(
        chain.expected_counts(batch), [*expected_counts, sum(log_likelihoods)]
    ):
        assert actual == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(
    "limits",
    [{}, {COMMON_WORDS: 12, BROADCAST_ROWS: 0, HOT_KEY_ROWS: 500}],
    ids=["sent", "joined"],
)
def test_scores_match_reference_forward_pass_on_edge_cases(spark, configure, limits):
    configure(limits)
    training_texts = [
        *make_sentences(random.Random(2), 40),
        *EDGE_CASE_TEXTS[:-1],
        "again",
        "one",
    ]
    texts = [
        *training_texts[30:],
        EDGE_CASE_TEXTS[-1],
        "never SEEN before",
        "never SEEN before",
    ]
    model = MarkovLanguageModel.fit(
        make_df(spark, enumerate(training_texts)), n_states=3, n_passes=2, n_symbols=8
    )
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    assert (model.vocabulary.n_words, model.vocabulary.n_tokens) == (
        len(counts),
        counts.total(),
    )

    rows = [(i % 5 or None, text) for i, text in enumerate(texts)]
    emission_fn = make_emission_fn(model, counts)
    scored_df = model.score(
        with_clashing_columns(make_df(spark, rows)).withColumnsRenamed({"end": "score"})
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
        [
            (
                i,
                *expected_base_score(text, counts),
                score_in_log_space(model.chain, emission_fn, text),
            )
            for i, text in rows
        ],
    )
    oov_by_suffix = {
        get_word_ending(word): word
        for word in (f"new{a:c}{b:c}" for a in range(33, 127) for b in range(33, 127))
    }
    assert sum(map(emission_fn, [*counts, *oov_by_suffix.values()])) == pytest.approx(
        np.ones(3)
    )


def test_training_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(3)
    docs = make_df(spark, enumerate(make_sentences(rng, 2_000)))
    model = MarkovLanguageModel.fit(docs, n_states=6, n_passes=16)
    assert all(before < after for before, after in pairwise(model.progress))
    assert MarkovLanguageModel.fit(docs.repartition(5), 6, 2).progress == pytest.approx(
        model.progress[:2], rel=1e-6
    )

    text = " ".join(make_sentences(rng, 1))
    pair_df = make_df(spark, enumerate([text, " ".join(sorted(text.split()))]))
    fluent, scrambled = model.score(pair_df).sort("doc_id").collect()
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert fluent.score > fluent.base_score > scrambled.score
    assert fluent.perplexity == pytest.approx(10 ** (-fluent.score / fluent.n_tokens))


def test_handles_empty_input_and_clashing_columns(spark):
    model = MarkovLanguageModel.fit(make_df(spark, []))
    assert model.score(make_df(spark, [])).count() == 0
    (row,) = model.score(
        with_clashing_columns(make_df(spark, [(1, "two words")]))
    ).collect()
    assert_clashing_columns_preserved([row])
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(N_SUFFIXES))

    blank_df = make_df(spark, [(1, None), (2, "")])
    assert [
        row.n_known
        for row in MarkovLanguageModel.fit(blank_df, n_passes=1)
        .score(blank_df)
        .collect()
    ] == [1, 1]


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir
):
    texts = dict(
        read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(
        token
        for i, text in texts.items()
        if not held_out[i]
        for token in tokenize_text(text)
    )
    rows = queries.text_likelihoods(spark, corpus_dir).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                row.held_out,
                row.train_tokens,
                row.n_tokens,
                row.n_known,
                row.base_score,
            )
            for row in rows
        ],
        [
            (i, held_out[i], counts.total(), *expected_base_score(text, counts))
            for i, text in texts.items()
        ],
    )
    gains = [(row.score - row.base_score, row.n_tokens) for row in rows if row.held_out]
    assert sum(gain for gain, _ in gains) > 0.1 * sum(n_tokens for _, n_tokens in gains)


@pytest.mark.parametrize(
    "texts", [["a b a c", "b a d e f", "x y x", None], []], ids=["trained", "untrained"]
)
def test_write_read_round_trip_preserves_scores(spark, configure, tmp_path, texts):
    model = MarkovLanguageModel.fit(
        make_df(spark, list(enumerate(texts))), n_states=3, n_passes=2, n_symbols=3
    )
    model.write(str(tmp_path / "model"))
    configure({COMMON_WORDS: 4})
    restored = MarkovLanguageModel.read(spark, str(tmp_path / "model"))
    docs = make_df(spark, [(1, "a f unseen b"), (2, None), (3, "x y")])
    assert restored.progress == model.progress
    assert_same_rows(restored.score(docs), model.score(docs).collect())
