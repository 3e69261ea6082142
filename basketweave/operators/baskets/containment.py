"""Find the baskets that contain given itemsets without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_metrics

# Checks for an itemset's first items are unrolled, so the generated code short-circuits on the first missing item.
UNROLLED_ITEMS = 8
CONTAINS_ITEMSET_EXPR = " AND ".join(
    [
        *(
            f"(size(itemset) <= {i} OR array_contains(items, get(itemset, {i})))"
            for i in range(UNROLLED_ITEMS)
        ),
        f"(size(itemset) <= {UNROLLED_ITEMS} OR size(array_except(itemset, items)) = 0)",
    ]
)


def baskets_containing(baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    """Return ``scope, basket, itemset`` for each basket that contains a sorted, deduplicated ``itemset``.

    Each itemset is only checked against the baskets that contain its rarest item, which is computed
    unless ``itemsets`` has a ``rarest`` column. Baskets too wide for an array are instead joined on
    every item, and the matches are counted.
    """
    has_rarest_col = "rarest" in itemsets.columns
    keyed_itemsets, n_entries = checkpoint_with_metrics(
        itemsets.groupBy("itemset").agg(
            F.expr(f"min({'rarest' if has_rarest_col else 'get(itemset, 0)'}) AS item")
        ),
        "sum(size(itemset))",
    )
    itemset_items = keyed_itemsets.selectExpr("itemset", "explode(itemset) AS item")
    relevant_rows = baskets.join_on_item(
        baskets.rows, itemset_items.select("item").distinct(), n_entries, "left_semi"
    )
    if not has_rarest_col:
        item_supports = relevant_rows.groupBy("item").agg(F.expr("count(*) AS support"))
        items_with_support = lookup_join(
            itemset_items, item_supports, ["item"], "left", lookup_rows=n_entries
        )
        keyed_itemsets = items_with_support.groupBy("itemset").agg(
            F.expr("min(struct(support, item)).item AS item")
        )

    def match_by_array(df: DataFrame) -> DataFrame:
        item_lists = df.groupBy("scope", "basket").agg(
            F.expr("sort_array(collect_list(item)) AS items")
        )
        candidates = baskets.join_on_item(
            item_lists.selectExpr("*", "explode(items) AS item"),
            keyed_itemsets,
            n_entries,
        )
        return candidates.filter(CONTAINS_ITEMSET_EXPR).select(
            "scope", "basket", "itemset"
        )

    def match_by_item(df: DataFrame) -> DataFrame:
        matched_items = baskets.join_on_item(df, itemset_items, n_entries)
        return (
            matched_items.groupBy("scope", "basket", "itemset")
            .count()
            .filter("count = size(itemset)")
            .drop("count")
        )

    wide_baskets, n_wide = baskets.wide()
    if not n_wide:
        return match_by_array(relevant_rows)
    narrow_rows, wide_rows = (
        baskets.join_on_basket(relevant_rows, wide_baskets, n_wide, how)
        for how in ("left_anti", "left_semi")
    )
    return match_by_array(narrow_rows).unionByName(match_by_item(wide_rows))


def count_itemsets(baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    """Return ``itemset, support`` for each distinct itemset across all scopes, omitting those that never occur."""
    return (
        baskets_containing(baskets, itemsets)
        .groupBy("itemset")
        .agg(F.expr("count(*) AS support"))
    )


def get_bundle_itemsets(bundles: DataFrame) -> DataFrame:
    """Return ``bundle_id, itemset`` with each bundle's distinct non-null ``product_ids``, dropping empty bundles."""
    itemsets = bundles.selectExpr(
        "bundle_id", "sort_array(array_distinct(array_compact(product_ids))) AS itemset"
    )
    return itemsets.filter("size(itemset) > 0")


def match_bundles(baskets: Baskets, bundles: DataFrame) -> DataFrame:
    """Return ``bundle_id, basket_id, n_other`` for each basket containing a full bundle and ``n_other`` other items."""
    itemsets, n_entries = checkpoint_with_metrics(
        get_bundle_itemsets(bundles), "sum(size(itemset))"
    )
    baskets_with_size = baskets.join_on_basket(
        baskets_containing(baskets, itemsets), baskets.sizes, baskets.n_baskets
    )
    matches = lookup_join(
        baskets_with_size, itemsets, ["itemset"], lookup_rows=n_entries
    )
    return matches.selectExpr(
        "bundle_id",
        "basket AS basket_id",
        "CAST(n_items - size(itemset) AS INT) AS n_other",
    )


def count_bundles(
    baskets: Baskets, bundles: DataFrame, support: Support | int
) -> DataFrame:
    """Return ``itemset, n_bundles, support, is_frequent`` for each distinct bundle itemset found in any basket."""
    itemsets = (
        get_bundle_itemsets(bundles)
        .groupBy("itemset")
        .agg(F.expr("count(*) AS n_bundles"))
    )
    itemset_counts = itemsets.join(count_itemsets(baskets, itemsets), "itemset")
    return itemset_counts.withColumn(
        "is_frequent", F.expr(f"support >= {baskets.threshold(support)}")
    )
