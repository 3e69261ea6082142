"""Score texts by their exact probability under a hidden Markov language model trained on the corpus.

The hidden states emit symbols. Each of the most frequent words has a dedicated symbol. Any other word is
emitted as its suffix symbol, weighted by the word's share of that symbol's tokens. This keeps the HMM
small enough to send to every task, while the model still uses the count of every word in the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.arrays import run_sums
from basketweave.llm.columns import unused_column_name
from basketweave.llm.lookup import look_up
from basketweave.llm.markov import HmmParameters, ExpectedCounts, TimeMajorSequences
from basketweave.llm.text import binary_array, blocks, apply_blockwise
from basketweave.llm.vocabulary import N_SUFFIXES, Tokens, Vocabulary
from basketweave.plans.joins import HotKeys, lookup_join
from basketweave.plans.limits import ConfigLimit
from basketweave.plans.lineage import stage_measured
from basketweave.plans.tasks import portable, task_count

# Number of frequent words sent to every task with their counts. All other counts are fetched with a join.
COMMON_WORDS = ConfigLimit("commonWords", 200_000)

# Additive smoothing: the pseudocount added to every word, including out-of-vocabulary words.
SMOOTHING = 0.1

SYMBOL = np.dtype("<u2")

# Approximate number of state probabilities per training block, and of symbols per training task.
BLOCK_CELLS, TASK_SYMBOLS = 8_000_000, 20_000_000

SCORED_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, rare_words array<binary>"
STATE_SCHEMA = "state int, initial double, transition array<double>, emission array<double>, progress array<double>"


class Lexicon(NamedTuple):
    """The most frequent ``words`` and their ``counts``. The first ``n_own`` words have dedicated symbols.

    ``ending_mass`` is the total smoothed count of the words mapped to each suffix symbol, including one unknown word.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    ending_mass: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, n_symbols: int) -> Lexicon:
        common = vocabulary.commonest(
            max(n_symbols, COMMON_WORDS.of(vocabulary.counts))
        )
        top = common.slice(0, n_symbols)
        top_mass = np.bincount(
            top["ending"].to_numpy(), top["n"].to_numpy() + SMOOTHING, N_SUFFIXES
        )
        mass = (
            vocabulary.tokens_by_ending
            + SMOOTHING * (vocabulary.words_by_ending + 1)
            - top_mass
        )
        return cls(
            common["word"].combine_chunks().cast(pa.large_binary()),
            common["n"].to_numpy(),
            len(top),
            mass,
        )

    def rates(self) -> np.ndarray:
        """Return the relative frequency of each symbol."""
        mass = np.append(self.counts[: self.n_own], self.ending_mass)
        return mass / mass.sum()

    def ranks(self, tokens: Tokens) -> np.ndarray:
        """Return each distinct word's index in ``words``, or ``len(words)`` if it is absent."""
        return (
            pc.index_in(tokens.words, self.words).fill_null(len(self.words)).to_numpy()
        )

    def symbols(self, ranks: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        return np.where(ranks < self.n_own, ranks, self.n_own + suffixes).astype(SYMBOL)


@dataclass(frozen=True)
class MarkovLanguageModel:
    """A fitted HMM language model. ``progress`` is the mean log10 probability per training symbol before each pass."""

    vocabulary: Vocabulary
    lexicon: Lexicon
    chain: HmmParameters
    progress: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_states: int = 16,
        n_passes: int = 5,
        n_symbols: int = 8_192,
        seed: int = 0,
    ) -> MarkovLanguageModel:
        """Count every token in ``text`` and train the HMM with ``n_passes`` of Baum-Welch over the full corpus.

        The texts are checkpointed once, at two bytes per token. In each pass, every task pre-aggregates its
        expected counts and Spark sums them, so each task shuffles only as much data as the HMM has parameters.
        Duplicate rows are counted every time. With empty input, all symbols are equally likely.
        """
        if n_states < 1 or not 0 <= n_symbols <= np.iinfo(SYMBOL).max + 1 - N_SUFFIXES:
            raise ValueError(f"cannot fit {n_states} states to {n_symbols} symbols")
        vocabulary = Vocabulary.of(docs)
        lexicon = Lexicon.of(vocabulary, n_symbols)
        if not vocabulary.n_tokens:
            return cls(
                vocabulary,
                lexicon,
                HmmParameters(np.ones(1), np.ones((1, 1)), lexicon.rates()[:, None]),
                (),
            )
        sequences = _checkpoint_sequences(
            docs, lexicon._replace(words=lexicon.words.take(np.arange(lexicon.n_own)))
        )
        chain = HmmParameters.first_guess(lexicon.rates(), n_states, seed)
        history = []
        for _ in range(n_passes):
            counts = _expected_counts(sequences, chain)
            chain = HmmParameters.from_counts(counts, lexicon.rates())
            history.append(
                counts.log_likelihood.item() / math.log(10) / vocabulary.n_tokens
            )
        return cls(vocabulary, lexicon, chain, tuple(history))

    def write(self, path: str) -> None:
        """Save the model to a new directory, with word counts in ``counts`` and one row per state in ``states``."""
        counts, (initial, transition, emission) = self.vocabulary.counts, self.chain
        state_params = zip(initial.tolist(), transition.tolist(), emission.T.tolist())
        states = [
            (state, *values, list(self.progress))
            for state, values in enumerate(state_params)
        ]
        counts.write.parquet(f"{path}/counts")
        counts.sparkSession.createDataFrame(states, STATE_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/states")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> MarkovLanguageModel:
        """Load a model saved by ``write``. It produces identical scores, so later crawls can be compared."""
        rows = spark.read.schema(STATE_SCHEMA).parquet(f"{path}/states").collect()
        _, initial, transition, emission, progress = zip(*sorted(rows))
        chain = HmmParameters(
            np.array(initial), np.array(transition), np.column_stack(emission)
        )
        vocabulary = Vocabulary.of_counts(spark.read.parquet(f"{path}/counts"))
        return cls(
            vocabulary,
            Lexicon.of(vocabulary, len(chain.emission) - N_SUFFIXES),
            chain,
            tuple(progress[0]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return every row with ``text`` replaced by ``n_tokens, n_known, base_score, score, perplexity``.

        ``score`` is the log10 probability of the full text, including the end-of-text token, and ``perplexity``
        is per token. ``base_score`` is the log10 probability under the smoothed unigram counts alone, and
        ``n_known`` counts the tokens seen in training. A null or empty text has only the end-of-text token.
        A row's result depends only on its text, so ids may be null or duplicated.
        """
        vocabulary = self.vocabulary
        temp_col = unused_column_name(docs)
        total_mass = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1)
        score_fn = partial(
            _score_block, lexicon=self.lexicon, chain=self.chain, total_mass=total_mass
        )
        keyed_scores = F.struct(
            apply_blockwise(score_fn, SCORED_SCHEMA, "text").alias("part"),
            F.monotonically_increasing_id().alias("key"),
        )
        scored_df, n_rows, n_rare = stage_measured(
            docs.withColumn(temp_col, keyed_scores).drop("text"),
            "count(*)",
            f"sum(size({temp_col}.part.rare_words))",
        )

        # Rare words were scored as unknown above. Those that have a count add the same correction to both scores.
        rare = scored_df.select(
            f"{temp_col}.key", F.explode(f"{temp_col}.part.rare_words").alias("word")
        )
        known = lookup_join(
            rare,
            vocabulary.counts.drop("ending"),
            ["word"],
            hot=HotKeys(rare, ["word"], n_rare),
        )
        corrections = known.groupBy("key").agg(
            F.count("*").alias("n_known"),
            F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
        )
        pruned_df = scored_df.withColumn(
            temp_col, F.col(temp_col).dropFields("part.rare_words")
        )
        joined_df, match_col = look_up(
            pruned_df, F.col(temp_col)["key"], corrections, n_rows, one_to_one=True
        )

        raw_scores = F.col(temp_col)["part"]
        n_known, correction = (
            F.coalesce(F.col(match_col)[name], F.lit(0)) for name in ("n_known", "gain")
        )
        output_columns = {
            "n_tokens": raw_scores["n_tokens"],
            "n_known": raw_scores["n_known"] + n_known,
            "base_score": raw_scores["base_score"] + correction,
            "score": raw_scores["score"] + correction,
            "perplexity": F.pow(
                10, -(raw_scores["score"] + correction) / raw_scores["n_tokens"]
            ),
        }
        return joined_df.withColumns(output_columns).drop(temp_col, match_col)


def _checkpoint_sequences(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as ``symbols`` and checkpoint the result.

    Partitions are sorted by sequence length so that few time steps in a block are nearly empty.
    """

    def encode(texts: pa.Array) -> dict:
        tokens = Tokens.of(texts)
        symbols = lexicon.symbols(lexicon.ranks(tokens), tokens.endings())[tokens.codes]
        return {
            "symbols": binary_array(
                symbols.view(np.uint8), SYMBOL.itemsize * tokens.bounds
            ).cast(pa.binary())
        }

    encoded = docs.select(
        apply_blockwise(encode, "symbols binary", "text")["symbols"].alias("symbols")
    )
    staged, n_bytes = stage_measured(
        encoded.sortWithinPartitions(F.length("symbols")), "sum(length(symbols))"
    )
    return staged.coalesce(task_count(staged, n_bytes / SYMBOL.itemsize / TASK_SYMBOLS))


def _expected_counts(sequences: DataFrame, chain: HmmParameters) -> ExpectedCounts:
    """Run one Baum-Welch E-step. Each task emits its counts as a single flattened sparse vector."""
    block_bytes = BLOCK_CELLS // len(chain.initial) * SYMBOL.itemsize

    def count_block(symbols: pa.Array) -> ExpectedCounts:
        lengths = pc.binary_length(symbols).to_numpy() // SYMBOL.itemsize
        return chain.expected_counts(
            TimeMajorSequences.of(
                np.frombuffer(b"".join(symbols.to_pylist()), SYMBOL), lengths
            )
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counts = (
            count_block(*block)
            for batch in batches
            for block in blocks(batch.columns, block_bytes)
        )
        flat = np.concatenate(
            reduce(ExpectedCounts.plus, block_counts, zeros), axis=None
        )
        yield pa.record_batch({"cell": np.flatnonzero(flat), "n": flat[flat != 0]})

    zeros = ExpectedCounts(*map(np.zeros_like, chain), np.zeros(1))
    totals = (
        sequences.mapInArrow(portable(count_partition), "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    ends = np.cumsum([array.size for array in zeros])
    flat = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), ends[-1])
    return ExpectedCounts(
        *(
            values.reshape(array.shape)
            for values, array in zip(np.split(flat, ends[:-1]), zeros)
        )
    )


def _score_block(
    texts: pa.Array, lexicon: Lexicon, chain: HmmParameters, total_mass: float
) -> dict:
    """Compute the ``SCORED_SCHEMA`` columns. Words not in the lexicon (``rare_words``) are scored as unknown."""
    tokens = Tokens.of(texts)
    ranks = lexicon.ranks(tokens)
    suffixes = tokens.endings()
    n_tokens = np.diff(tokens.bounds)
    mass = np.append(lexicon.counts, 0)[ranks] + SMOOTHING
    prob_given_symbol = np.where(
        ranks < lexicon.n_own, 1, mass / lexicon.ending_mass[suffixes]
    )
    log_probs = chain.log_likelihoods(
        TimeMajorSequences.of(lexicon.symbols(ranks, suffixes)[tokens.codes], n_tokens)
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return run_sums(word_values[tokens.codes], tokens.bounds)

    rare = np.flatnonzero((ranks == len(lexicon.words))[tokens.codes])
    rare_bounds = np.searchsorted(rare, tokens.bounds).astype(np.int32)
    return {
        "n_tokens": n_tokens,
        "n_known": n_tokens - np.diff(rare_bounds),
        "base_score": sum_per_text(np.log10(mass / total_mass)),
        "score": log_probs / math.log(10) + sum_per_text(np.log10(prob_given_symbol)),
        "rare_words": pa.ListArray.from_arrays(
            rare_bounds, tokens.words.take(tokens.codes[rare]).cast(pa.binary())
        ),
    }
