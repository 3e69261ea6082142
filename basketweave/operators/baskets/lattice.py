"""Derive candidates, association rules and closed itemsets by relating each k-itemset to its (k-1)-subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.text import quoted_tuple
from basketweave.plans.joins import lookup_join, tiled_join, with_group_totals
from basketweave.plans.limits import WIDE_BASKET_ITEMS
from basketweave.plans.lineage import checkpoint, checkpoint_with_metrics
from basketweave.plans.ordering import with_global_row_number


def _leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per ``item``, with the remaining items in ``rest``."""
    return itemsets.selectExpr("*", "explode(itemset) AS item").selectExpr(
        "*", "array_remove(itemset, item) AS rest"
    )


def sort_itemsets(itemsets: DataFrame) -> DataFrame:
    """Sort itemsets for reporting, by size and then by formatted ``text``, and add ``itemset_rank``."""
    return with_global_row_number(
        checkpoint(itemsets).withColumn("text", quoted_tuple("itemset")),
        ["size", "text"],
        "itemset_rank",
    )


def next_candidates(itemsets: DataFrame) -> DataFrame:
    """Return ``itemset, n_subsets`` for each (k+1)-itemset that is the union of two input k-itemsets.

    ``n_subsets`` is the number of its k-subsets present in the input. Itemsets are self-joined on their
    shared items, so every match is a candidate and the cost scales with the size of the output.
    """
    itemsets, n_entries = checkpoint_with_metrics(
        itemsets.select("itemset"), "sum(size(itemset))"
    )
    subsets = with_group_totals(
        _leave_one_out_subsets(itemsets).select("rest", "item"),
        "rest",
        f"ceil(count(*) / {WIDE_BASKET_ITEMS.of(itemsets)}) AS tiles",
        n_groups=n_entries,
    )
    matches = tiled_join(
        subsets, subsets.withColumnRenamed("item", "other"), "rest", "tiles"
    ).filter("item < other")
    # A candidate with n subsets in the input produces n(n - 1) / 2 matches; solve for n.
    return matches.groupBy(
        F.expr("sort_array(concat(rest, array(item, other))) AS itemset")
    ).agg(F.expr("CAST(round((1 + sqrt(1 + 8 * count(*))) / 2) AS INT) AS n_subsets"))


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Derive ``antecedent, consequent, support, confidence, lift`` from a complete table of frequent itemsets."""
    itemsets, n_entries = checkpoint_with_metrics(itemsets, "sum(size)")
    rules = _leave_one_out_subsets(itemsets.filter("size > 1")).selectExpr(
        "rest AS antecedent", "item AS consequent", "support"
    )
    antecedents = itemsets.selectExpr(
        "itemset AS antecedent", "support AS n_antecedent"
    )
    consequents = itemsets.filter("size = 1").selectExpr(
        "itemset[0] AS consequent", "support AS n_consequent"
    )
    rules = lookup_join(rules, antecedents, ["antecedent"], lookup_rows=n_entries)
    confident_rules = rules.selectExpr(
        "*", "support / n_antecedent AS confidence"
    ).filter(f"confidence >= {min_confidence}D")
    return lookup_join(
        confident_rules, consequents, ["consequent"], lookup_rows=n_entries
    ).selectExpr(
        "antecedent",
        "consequent",
        "support",
        "confidence",
        f"confidence / (n_consequent / {n_baskets:d}L) AS lift",
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return frequent itemsets with no superset of equal support; ``is_maximal`` flags those with no frequent superset.

    Support is anti-monotone, so both checks only need supersets with one more item. Each itemset emits
    its support for itself and its immediate subsets, and a single aggregation compares the values.
    """
    emitted_supports = itemsets.selectExpr(
        "support",
        "size AS from_size",
        "explode(array_append(transform(itemset, x -> array_remove(itemset, x)), itemset)) AS itemset",
    )
    max_supports = emitted_supports.groupBy("itemset").agg(
        F.expr("max(IF(from_size = size(itemset), support, NULL)) AS support"),
        F.expr("max(IF(from_size > size(itemset), support, 0)) AS best_superset"),
    )
    return max_supports.filter("best_superset < support").selectExpr(
        "itemset", "size(itemset) AS size", "support", "best_superset = 0 AS is_maximal"
    )
