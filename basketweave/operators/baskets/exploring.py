"""Exploratory basket analysis: top-k itemsets without a support threshold, and a cheap sampled preview with one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave.operators.baskets.mining import frequent_itemsets
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_metrics

# A preview is as precise as a count of this many random occurrences: a 5% relative standard error at the threshold.
PREVIEW_SAMPLE_SUPPORT = 400


def top_itemsets(baskets: Baskets, k: int) -> DataFrame:
    """Return the top ``k`` itemsets of two or more items, with ``itemset_rank`` by support, then size, then items.

    An itemset never outranks the pairs it contains, so the top ``k`` pairs are found first. A larger
    itemset can only qualify by outranking the last of them, which limits the search to those pairs' items.
    """
    sort_cols = [F.desc("support"), "size", "itemset"]
    top_items = baskets.item_supports().orderBy(F.desc("support")).limit(k)
    threshold = top_items.agg(F.min("support")).first()[0] or 1
    while True:
        pairs = frequent_itemsets(baskets, threshold, max_size=2).filter("size = 2")
        pairs, n_pairs, min_pair_support = checkpoint_with_metrics(
            pairs.orderBy(*sort_cols).limit(k), "count(*)", "min(support)"
        )
        if n_pairs == k or threshold == 1:
            break
        threshold = math.ceil(threshold / 3)

    paired_items = pairs.selectExpr("explode(itemset) AS item")
    filtered_rows = lookup_join(
        baskets.rows, paired_items, ["item"], "left_semi", lookup_rows=2 * n_pairs
    )
    candidates = frequent_itemsets(
        Baskets(filtered_rows, baskets.max_rows),
        min_pair_support + 1 if n_pairs == k else 1,
    )
    top_k = (
        pairs.unionByName(candidates.filter("size > 2")).orderBy(*sort_cols).limit(k)
    )
    return top_k.select(
        F.row_number()
        .over(Window.partitionBy(F.lit(0)).orderBy(*sort_cols))
        .alias("itemset_rank"),
        "*",
    )


def preview_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    support: Support,
    hits: int = PREVIEW_SAMPLE_SUPPORT,
) -> DataFrame:
    """Estimate ``itemset, size, support`` from a sample of whole baskets, selected by hashing the basket key.

    With a sampling rate of ``hits / (hits + threshold)``, a support at the threshold has a relative standard
    error of ``1 / sqrt(hits)`` regardless of input size. Sampling happens before any shuffle.
    """
    sample_rate = hits / (
        hits + support.among(df.select(F.approx_count_distinct(basket_col)).first()[0])
    )
    sample_df = df.filter(
        f"pmod(xxhash64(`{basket_col}`), {2**53}) < {int(sample_rate * 2**53)}"
    )
    itemsets = frequent_itemsets(
        Baskets.of(sample_df, basket_col, item_col),
        Support(math.ceil(sample_rate * support.count), support.share),
    )
    return itemsets.withColumn(
        "support", F.expr(f"CAST(round(support / {sample_rate}D) AS BIGINT)")
    )
