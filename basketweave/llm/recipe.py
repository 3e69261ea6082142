"""Settings and helpers shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.language import LanguageModel
from basketweave.llm.mixing import MixPlan
from basketweave.sources.tables import table_path

N_FOLDS = 5
N_SHARDS = 16

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE, MAX_EPOCHS = 1.5, 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(n_folds: int = N_FOLDS) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, one of ``n_folds``. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the documents outside the holdout set."""
    return LanguageModel.fit(docs.filter(~is_held_out()))


def plan_mix(docs: DataFrame) -> MixPlan:
    """Plan a data mix of 1.5x the corpus word count, weighted by ``SOURCE_WEIGHTS``, with at most 2 epochs per source."""
    weight = F.get(F.lit(SOURCE_WEIGHTS), F.col("source_rank") % len(SOURCE_WEIGHTS))
    return MixPlan.plan(docs, weight, MIX_SHARE, MAX_EPOCHS)
