"""Queries that run the corpus operators on the tables in a data directory, with checksums for comparing runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.alignment import Aligner, LinkCounts
from basketweave.llm.collocations import FrequentPhrases
from basketweave.llm.contamination import find_contamination
from basketweave.llm.jaccard import NearDuplicates
from basketweave.llm.likelihood import MarkovLanguageModel
from basketweave.llm.personal_data import PII_PATTERNS, PersonalDataScan
from basketweave.llm.quality import QualityModel, with_statistics
from basketweave.llm.recipe import (
    N_SHARDS,
    fit_languages,
    is_held_out,
    plan_mix,
    read_corpus_table,
)
from basketweave.llm.search import nearest_neighbours
from basketweave.llm.sharding import assign_shards, text_digest, text_size
from basketweave.llm.substrings import remove_repeated_passages
from basketweave.llm.tokens import UnigramTokenizer
from basketweave.plans.lineage import stage


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        fit_languages(docs)
        .predict(docs)
        .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    single_spaced = F.trim(F.regexp_replace("text", r"\s\s++|[\x09-\x0D]", " "))
    digest = F.sha2(F.coalesce(single_spaced, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on labels outside the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    features = stage(with_statistics(docs).select("doc_id", "statistics"))
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
        .distinct()
    )
    scored = QualityModel.fit(features.join(labels, "doc_id")).predict(
        features, threshold=0.3
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the unigram tokenizer with the default SentencePiece vocabulary."""
    return (
        UnigramTokenizer.load()
        .count(read_corpus_table(spark, data_dir, "documents"))
        .select("doc_id", "n_tokens")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of the validated base spans."""
    annotated = PersonalDataScan.find(
        read_corpus_table(spark, data_dir, "documents")
    ).annotated()
    base_spans = "filter(spans, span -> span.origin = 'base')"

    def format_spans(spans: str) -> Column:
        return F.expr(
            f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    counts = [
        F.expr(
            f"CAST(size(filter({base_spans}, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        )
        for kind in PII_PATTERNS
    ]
    return annotated.select(
        "doc_id",
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with benchmark items, flagging it if at least 5% of its words overlap."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=13, min_share=0.05).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(longest_match.end - longest_match.start, 0) AS longest_match_words",
        "longest_match.start AS longest_match_start",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size, co-locating identical texts."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return assign_shards(
        doc_metadata, N_SHARDS, size=F.col("size"), group=F.col("digest")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose sets of 4-word shingles have a Jaccard similarity of at least 0.85."""
    return NearDuplicates.find(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).groups()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with values quantised to steps of 1/64."""
    quantised_sql = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(64 * CAST(x AS DOUBLE)), NULL))"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantised_sql} AS embedding"
    )
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the default data mix, along with its source's size and target."""
    return (
        plan_mix(read_corpus_table(spark, data_dir, "documents"))
        .allotments()
        .drop("source")
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models fitted on 90% of documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(10)
    model = MarkovLanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's alignment between the two default tokenizers and the corpus frequency of its links."""
    summaries = Aligner.load().summarize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    hashed = summaries.withColumn(
        "groups_sha256", F.expr("IF(n_groups > 0, sha2(groups, 256), '')")
    )
    with_link_counts = LinkCounts.of(hashed.drop("text", "groups")).annotated()
    return with_link_counts.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of 2 to 5 words that occur at least 100 times."""
    return FrequentPhrases.find(
        read_corpus_table(spark, data_dir, "documents"), min_count=100, max_words=5
    ).strongest(2_000)
