"""Frequent itemsets per basket segment (scope), such as a store area or a month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets.containment import baskets_containing
from basketweave.operators.baskets.mining import SupportThresholds, mine_scopes
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_count


def _compute_scope_thresholds(baskets: Baskets, support: Support) -> SupportThresholds:
    basket_counts = baskets.sizes.groupBy("scope").agg(F.expr("count(*) AS n_baskets"))
    return SupportThresholds(
        *checkpoint_with_count(
            basket_counts.withColumn("min_support", support.among_column("n_baskets"))
        )
    )


def itemsets_per_scope(baskets: Baskets, support: Support) -> DataFrame:
    """Return ``scope, itemset, size, support, n_baskets``, deriving each scope's threshold from its own basket count."""
    thresholds = _compute_scope_thresholds(baskets, support)
    itemsets = mine_scopes(baskets, thresholds).drop("rarest")
    return lookup_join(
        itemsets,
        thresholds.table.drop("min_support"),
        ["scope"],
        lookup_rows=thresholds.n_scopes,
    )


def itemsets_across_scopes(baskets: Baskets, support: Support) -> DataFrame:
    """Return ``itemset, scope, support, n_baskets, is_frequent`` in every scope for itemsets frequent in any scope.

    The result has a row per itemset and scope, with missing supports filled with zero. It is intended
    for a small number of scopes, such as months.
    """
    thresholds = _compute_scope_thresholds(baskets, support)
    support_counts = (
        baskets_containing(baskets, mine_scopes(baskets, thresholds))
        .groupBy("itemset", "scope")
        .count()
    )
    support_maps = support_counts.groupBy("itemset").agg(
        F.expr("map_from_entries(collect_list(struct(scope, count))) AS supports")
    )
    scopes = thresholds.table.selectExpr(
        "collect_list(struct(scope, n_baskets, min_support))"
    ).scalar()
    itemset_scopes = support_maps.withColumn("scopes", scopes).selectExpr(
        "itemset", "supports", "inline(scopes)"
    )
    return itemset_scopes.selectExpr(
        "itemset",
        "scope",
        "coalesce(supports[scope], 0) AS support",
        "n_baskets",
        "coalesce(supports[scope], 0) >= min_support AS is_frequent",
    )
