"""Find items that co-occur in baskets more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketweave.operators.baskets.mining import frequent_itemsets
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_metrics


def find_affinity_pairs(
    baskets: Baskets, support: Support | int, min_lift: float
) -> DataFrame:
    """Return ``src, dst`` for frequent pairs with a lift of at least ``min_lift``, compared without rounding."""
    itemsets, n_items = checkpoint_with_metrics(
        frequent_itemsets(baskets, support, max_size=2), "sum(IF(size = 1, 1, 0))"
    )
    pairs = itemsets.filter("size = 2").selectExpr(
        "itemset[0] AS src", "get(itemset, 1) AS dst", "support"
    )
    for side in ("src", "dst"):
        item_supports = itemsets.filter("size = 1").selectExpr(
            f"itemset[0] AS {side}", f"support AS n_{side}"
        )
        pairs = lookup_join(pairs, item_supports, [side], lookup_rows=n_items)
    return pairs.filter(
        f"support * {baskets.n_baskets}BD >= {min_lift}BD * n_src * n_dst"
    ).select("src", "dst")
