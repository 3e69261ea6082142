"""Check whether association rules mined in one period still hold in another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets.containment import count_itemsets
from basketweave.operators.baskets.lattice import association_rules
from basketweave.operators.baskets.mining import frequent_itemsets
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint, checkpoint_with_metrics


def recount_rules(
    rules: DataFrame,
    test_baskets: Baskets,
    support: Support | int,
    min_confidence: float,
) -> DataFrame:
    """Add ``later_support, later_confidence, holds`` to rules with a sorted ``antecedent`` and a ``consequent``.

    Only the rules' own itemsets are counted, in a single pass, so a rule that is no longer frequent still
    gets its exact support. If no basket contains the antecedent, the confidence is null and the rule does not hold.
    """
    enriched_rules, n_entries = checkpoint_with_metrics(
        rules.withColumn(
            "_whole", F.expr("sort_array(array_append(antecedent, consequent))")
        ),
        "sum(2 * size(_whole))",
    )
    counts = checkpoint(
        count_itemsets(
            test_baskets,
            enriched_rules.selectExpr("explode(array(antecedent, _whole)) AS itemset"),
        )
    )
    for join_key, count_col in (
        ("antecedent", "_n_antecedent"),
        ("_whole", "later_support"),
    ):
        enriched_rules = lookup_join(
            enriched_rules,
            counts.toDF(join_key, count_col),
            [join_key],
            "left",
            lookup_rows=n_entries,
        )
    scored_rules = enriched_rules.fillna(0, ["later_support"]).selectExpr(
        "*", "later_support / _n_antecedent AS later_confidence"
    )
    holds_expr = f"later_support >= {test_baskets.threshold(support)} AND later_confidence >= {min_confidence}D AS holds"
    return scored_rules.select(
        *rules.columns, "later_support", "later_confidence", F.expr(holds_expr)
    )


def backtest(
    train_baskets: Baskets,
    test_baskets: Baskets,
    support: Support | int,
    min_confidence: float,
) -> DataFrame:
    """Mine rules with ``support`` and ``confidence`` from ``train_baskets`` and evaluate them on ``test_baskets``."""
    rules = association_rules(
        frequent_itemsets(train_baskets, support),
        train_baskets.n_baskets,
        min_confidence,
    )
    return recount_rules(rules.drop("lift"), test_baskets, support, min_confidence)
