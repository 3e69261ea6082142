"""Item recommendations for baskets, based on co-occurrence in historical baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets.lattice import association_rules
from basketweave.operators.baskets.mining import frequent_itemsets
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_count
from basketweave.plans.ordering import top_k_per_group, with_global_row_number

RULE_SUPPORT = Support(count=3, share=0.0005)
RULE_CONFIDENCE = 0.05
RULE_LIFT = 2.0

# Smooth rule confidence as if this many more baskets contained the antecedent without the consequent.
RULE_CONFIDENCE_SMOOTHING = 5


def recommend_items(history: Baskets, baskets: Baskets, k: int) -> DataFrame:
    """Return ``basket, suggested``: up to ``k`` items from ``history`` not already in the basket, best first.

    An item's score is the greater of its relative support in ``history`` and the highest smoothed
    confidence of any pair rule whose antecedent is in the basket. A basket of ``n`` items is missing at
    least ``k`` of the ``n + k`` most popular items, so only those are needed as popularity candidates.
    """
    n_baskets = max(history.n_baskets, 1)
    pair_rules = association_rules(
        frequent_itemsets(history, RULE_SUPPORT, max_size=2), n_baskets, RULE_CONFIDENCE
    )
    rules, n_rules = checkpoint_with_count(
        pair_rules.filter(f"lift >= {RULE_LIFT}").selectExpr(
            "antecedent[0] AS item",
            "consequent",
            f"support / (support / confidence + {RULE_CONFIDENCE_SMOOTHING}) AS score",
        )
    )
    rule_candidates = baskets.join_on_item(baskets.rows, rules, n_rules)

    supports, n_items = checkpoint_with_count(history.item_supports())
    ranked_items = with_global_row_number(
        supports, [F.desc("support"), "item"], "place"
    )
    candidate_ranks = baskets.sizes.selectExpr(
        "basket", f"explode(sequence(1L, least(n_items + {k:d}, {n_items}))) AS place"
    )
    popularity_candidates = lookup_join(
        candidate_ranks, ranked_items, ["place"], lookup_rows=n_items
    )

    candidates = (
        rule_candidates.selectExpr(
            "basket", "consequent AS item", "score", "false AS is_owned"
        )
        .union(
            popularity_candidates.selectExpr(
                "basket", "item", f"support / {n_baskets}", "false"
            )
        )
        .union(baskets.rows.selectExpr("basket", "item", "0D", "true"))
        .groupBy("basket", "item")
        .agg(F.expr("max(score) AS score"), F.expr("max(is_owned) AS is_owned"))
    )
    top_items = top_k_per_group(
        candidates.filter("NOT is_owned"),
        ["basket"],
        [F.desc("score"), "item"],
        k,
        "place",
    )
    return top_items.groupBy("basket").agg(
        F.expr("sort_array(collect_list(struct(place, item))).item AS suggested")
    )


def backtest_recommendations(
    history: Baskets, test_baskets: Baskets, k: int = 5
) -> DataFrame:
    """Return ``basket, hidden, suggested``, holding out each test basket's maximum item and recommending from the rest."""
    max_item_per_basket = test_baskets.rows.groupBy("basket").agg(
        F.expr("max(item) AS hidden"), F.expr("count(*) AS n_items")
    )
    holdout, n_holdout = checkpoint_with_count(
        max_item_per_basket.filter("n_items > 1").drop("n_items")
    )
    input_rows = (
        test_baskets.join_on_basket(test_baskets.rows, holdout, n_holdout, within=())
        .filter("item != hidden")
        .drop("hidden")
    )
    recommendations = holdout.join(
        recommend_items(history, Baskets(*checkpoint_with_count(input_rows)), k),
        "basket",
        "left",
    )
    return recommendations.withColumn(
        "suggested", F.expr("coalesce(suggested, array())")
    )
