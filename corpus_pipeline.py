"""Build training shards from raw documents: filter by language, deduplicate, decontaminate, mix and shard.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Run them all with
``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT``, which writes Parquet files partitioned by shard.

Every stage processes texts of any length without truncation, returns empty output for empty input, and passes
extra columns through regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.contamination import drop_contaminated
from basketweave.llm.jaccard import NearDuplicates
from basketweave.llm.recipe import N_SHARDS, fit_languages, plan_mix, read_corpus_table
from basketweave.llm.sharding import assign_shards
from basketweave.plans.lineage import IterationCheckpointer
from basketweave.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts unlikely to be in any language labelled in ``sf_dir``, and fill in null ``lang`` values.

    Texts that are null, empty or have no letters are dropped. Duplicate rows are kept or dropped together, and
    ties between languages are broken by name. Raises an error if there are letters but no training labels.
    """
    return fit_languages(read_corpus_table(spark, sf_dir, "documents")).keep_recognised(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster connected by a Jaccard similarity of at least 0.8 on 5-word shingles.

    The document with the lowest ID is kept, and duplicate rows are reduced to one. Texts without words and
    rows with a null ID never match another document.
    """
    return NearDuplicates.find(docs, width=5, threshold=0.8).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark in ``sf_dir``.

    Only the text is checked, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its exact target word count, truncating at most once per source.

    ``n_chars`` is recomputed for every row. Null is treated as a separate source, duplicate rows count
    individually, and texts without words are dropped. Sampling follows hash order, so it is deterministic.
    """
    return (
        plan_mix(docs)
        .documents()
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to 16 shuffled shards of nearly equal byte size, adding or overwriting ``shard`` and ``slot``.

    Identical texts share a shard if they fit. Every row gets a slot, including duplicates and null texts.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output replaces the previous one on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage_fn in STAGES:
        docs = checkpointer.stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    sharded_docs = run(build_session(), args.data_dir)
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
