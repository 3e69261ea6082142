"""Find pairs of baskets with many items in common, such as users who visited the same businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets.model import Baskets
from basketweave.plans.joins import lookup_join, tiled_join
from basketweave.plans.limits import WIDE_BASKET_ITEMS
from basketweave.plans.lineage import checkpoint, checkpoint_with_count
from basketweave.plans.ordering import top_k_per_group

MAX_TILES = 256


def find_overlapping_baskets(baskets: Baskets, min_common: int) -> DataFrame:
    """Return exact ``src, dst, n_common`` for all pairs ``src < dst`` that share at least ``min_common`` items.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each basket is split into a suffix of
    its most popular items, fewer than ``min_common``, and a prefix of the rest. Baskets are self-joined
    on prefix items only, so every qualifying pair still matches but a ubiquitous item generates no
    candidates. Suffix items are then looked up for the candidates that could still qualify.
    """
    if min_common < 1:
        raise ValueError(f"min_common must be positive, not {min_common}")
    hot_item_threshold = WIDE_BASKET_ITEMS.of(baskets.rows)
    eligible_baskets = baskets.sizes.filter(f"n_items >= {min_common:d}")
    eligible_rows = baskets.join_on_basket(
        baskets.rows, eligible_baskets, baskets.n_baskets, "left_semi"
    ).drop("scope")
    shared_items = (
        eligible_rows.groupBy("item")
        .agg(F.expr("count(*) AS popularity"))
        .filter("popularity > 1")
    )
    rows, n_rows = checkpoint_with_count(
        baskets.join_on_item(eligible_rows, shared_items, baskets.max_rows // 2)
    )

    # A suffix one item shorter than allowed requires most pairs to match twice, which prunes chance matches.
    popular_items = top_k_per_group(
        rows, ["basket"], [F.desc("popularity"), "item"], min_common - 1, "place"
    )
    suffix_items, n_suffix_items = checkpoint_with_count(
        popular_items.filter(
            f"place < {min_common - 1} OR popularity > {hot_item_threshold}"
        ).select("basket", "item")
    )
    suffix_lists = suffix_items.groupBy("basket").agg(
        F.expr("collect_list(item) AS held")
    )
    prefix_items = baskets.join_on_basket(
        rows, suffix_lists, n_suffix_items, "left", within=()
    )
    prefix_items = prefix_items.filter(
        "array_contains(held, item) IS NOT TRUE"
    ).selectExpr(
        "item",
        f"least(ceil(popularity / {hot_item_threshold}), {MAX_TILES}) AS tiles",
        "basket",
        "IF(held IS NULL, 0, size(held))",
    )
    left, right = (
        prefix_items.toDF("item", "tiles", side, f"{side}_held")
        for side in ("src", "dst")
    )
    candidates = checkpoint(
        tiled_join(left, right, "item", "tiles")
        .filter("src < dst")
        .groupBy("src", "dst")
        .agg(
            F.expr("count(*) AS n_met"),
            F.expr("max(greatest(src_held, dst_held)) AS n_open"),
        )
        .filter(f"n_met + n_open >= {min_common}")
    )

    # Both suffixes follow the same global item order, so one side's suffix matches are a superset of the other's.
    candidate_sides = candidates.selectExpr(
        "src", "dst", "n_met", "explode(array(src, dst)) AS basket"
    )
    suffix_probes = baskets.join_on_basket(
        candidate_sides, suffix_items, n_suffix_items, within=()
    ).selectExpr("src", "dst", "n_met", "item", "IF(basket = src, dst, src) AS basket")
    suffix_matches = lookup_join(
        suffix_probes, rows, ["basket", "item"], "left_semi", lookup_rows=n_rows
    )
    return (
        candidates.unionByName(suffix_matches, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            F.expr(
                "max(n_met) + greatest(count_if(basket = src), count_if(basket = dst)) AS n_common"
            )
        )
        .filter(f"n_common >= {min_common}")
    )
