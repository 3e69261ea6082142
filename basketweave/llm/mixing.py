"""Mix sources to target weights with word-level precision.

Each source is repeated for as many full epochs as fit its budget. To fill the remainder, its documents are
range-sorted by hash and the source is cut off where the running sum of their sizes reaches the budget.
Only ids and sizes are sorted; the texts are then selected using a single cutoff per source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.columns import unused_column_name
from basketweave.llm.text import WORD_PATTERN
from basketweave.plans.joins import no_hot_keys, lookup_join
from basketweave.plans.lineage import checkpoint_and_coalesce
from basketweave.plans.ordering import with_running_sums


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for ``docs``: the document ``sizes``, plus a budget and cutoff for each of the ``sources``."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    n_sources: int
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight: Column,
        share: float = 1.0,
        max_epochs: float = 4,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate ``share`` times the total word count across ``source`` values, in proportion to ``weight``.

        ``weight`` is an expression over ``source``, ``source_size`` (its word count) and ``source_rank`` (its
        zero-based rank by name). A null source counts as a source and sorts last. A null or negative weight is
        treated as 0. Each target is capped at ``max_epochs`` times the source size; any excess is redistributed
        by weight to sources below their cap. Words are split on ASCII whitespace, and sampling is deterministic
        for a given ``seed``.

        Rows with the same ``source``, ``doc_id`` and ``text`` are treated identically. If the cutoff falls on
        such duplicates, the remaining words are split evenly between them, rounded down.
        """
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        )
        sizes, _ = checkpoint_and_coalesce(
            docs.select(
                "doc_id",
                "source",
                _random_sort_key(seed).alias("draw"),
                size.alias("size"),
            )
        )
        totals, _ = checkpoint_and_coalesce(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        ranked = with_running_sums(
            totals,
            [F.asc_nulls_last("source")],
            {"n": "1", "source_end": "source_size"},
        )
        weighted = ranked.withColumn(
            "source_rank", F.col("n").cast("int") - 1
        ).withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        sources, n_sources, n_words = checkpoint_and_coalesce(
            weighted, "sum(source_size)"
        )
        budgets = _with_targets(sources, share * n_words, max_epochs).selectExpr(
            "struct(source) AS origin",
            "source_size",
            "target",
            "CAST(round(target) AS BIGINT) DIV greatest(source_size, 1) AS n_epochs",
            "CAST(round(target) AS BIGINT) % greatest(source_size, 1) AS remainder",
            "CAST(source_end AS BIGINT) - source_size AS source_start",
        )
        cutoffs = _compute_cutoffs(sizes, budgets, n_sources)
        plans = lookup_join(
            budgets,
            cutoffs,
            ["origin"],
            "left",
            lookup_rows=n_sources,
            hot=no_hot_keys(budgets),
        )
        return cls(
            docs,
            sizes,
            *checkpoint_and_coalesce(plans.drop("remainder", "source_start")),
            seed,
        )

    def allotments(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, taken`` per row; ``taken`` sums words over all epochs."""
        keyed = self.sizes.withColumn("origin", F.struct("source"))
        joined = lookup_join(
            keyed, self.sources, ["origin"], lookup_rows=self.n_sources
        )
        taken = "n_epochs * size + CASE WHEN draw < cut_draw THEN size WHEN draw = cut_draw THEN cut_words ELSE 0 END"
        return joined.selectExpr(
            "doc_id", "source", "size", "source_size", "target", f"{taken} AS taken"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the schema of ``docs``, repeating each row once per epoch that samples it.

        The row at the cutoff has its ``text`` truncated to the words that fit. Rows with no words are dropped.
        """
        key_col = unused_column_name(self.docs)
        keyed = self.docs.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
            key_col, F.struct("source")
        )
        plan_col = unused_column_name(keyed)
        plans = self.sources.select(
            F.col("origin").alias(key_col), F.struct("*").alias(plan_col)
        )
        joined = lookup_join(keyed, plans, [key_col], lookup_rows=self.n_sources)

        plan = F.col(plan_col)
        sort_key = _random_sort_key(self.seed)
        epoch_col = unused_column_name(joined)
        at_cutoff = sort_key == plan["cut_draw"]
        in_remainder = F.coalesce(
            (sort_key < plan["cut_draw"]) | at_cutoff & (plan["cut_words"] > 0),
            F.lit(False),
        )
        n_copies = plan["n_epochs"].cast("int") + in_remainder.cast("int")
        repeated = joined.withColumn(
            epoch_col,
            F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))),
        )
        is_truncated = (
            (F.col(epoch_col) == plan["n_epochs"]) & plan["is_inside"] & at_cutoff
        )
        prefix = F.regexp_substr(
            "text", F.format_string(r"^(?:\s*+\S++){%d}+", plan["cut_words"])
        )
        return repeated.withColumn(
            "text", F.when(is_truncated, prefix).otherwise(F.col("text"))
        ).drop(key_col, plan_col, epoch_col)


def _random_sort_key(seed: int) -> Column:
    """Return a deterministic pseudo-random key for ordering the rows within a source."""
    return F.struct(F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash"), "doc_id")


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by allocating ``budget`` by weight, redistributing until no further source reaches its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * rate >= cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * rate))
        rate = max(rate, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_cutoffs(sizes: DataFrame, budgets: DataFrame, n_sources: int) -> DataFrame:
    """For each source with a remainder, find the sort key that exhausts it and the words to take per row there."""
    totals = (
        sizes.filter("size > 0")
        .groupBy("source", "draw")
        .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    )
    cumsums = with_running_sums(
        totals, [F.asc_nulls_last("source"), "draw"], {"end": "words"}
    )
    joined = lookup_join(
        cumsums.withColumn("origin", F.struct("source")),
        budgets,
        ["origin"],
        lookup_rows=n_sources,
    )
    with_remaining = joined.withColumn(
        "wanted", F.expr("source_start + remainder - (CAST(end AS BIGINT) - words)")
    )
    return with_remaining.filter("wanted BETWEEN 1 AND words").selectExpr(
        "origin",
        "draw AS cut_draw",
        "wanted DIV n AS cut_words",
        "wanted < words AS is_inside",
    )
