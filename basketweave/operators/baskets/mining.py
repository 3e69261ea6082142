"""Mine exact frequent itemsets of any size by prefix growth.

Each level finds the frequent extensions of every prefix, regroups the baskets without the infrequent
items, and projects every basket onto each extended prefix: the prefix plus one item, followed by the
basket's remaining items. Items are ordered by ascending support, so a very popular item, such as one
in a third of all baskets, sorts last and gets no projection of its own.

A prefix whose projection fits in a task is mined locally in that task. Larger ones go through another
level of aggregations and joins, so the size of a task never depends on the number of baskets.

Projection is quadratic in basket size, so wide baskets stay as one row per item. A frequent pair either
occurs in a narrow basket, and is then looked up in the wide ones with a join, or consists of items that
are frequent within the wide baskets alone. Only those items are paired, using a tiled self-join.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets.bitsets import finish_prefixes
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.joins import (
    lookup_join,
    tiled_join,
    union_all,
    with_group_totals,
)
from basketweave.plans.limits import MINING_TASK_ENTRIES, WIDE_BASKET_ITEMS
from basketweave.plans.lineage import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    stage,
)
from basketweave.plans.tasks import apply_per_task, task_count, get_sql_type

# Each task processes its prefixes in several blocks, in case hash partitioning assigns it several of the largest.
BLOCKS_PER_FULL_TASK = 8

# Grouping key that uniquely identifies a basket under a given prefix.
PROJECTION_KEY = ("scope", "prefix", "min_support", "basket", "weight")


class SupportThresholds(NamedTuple):
    """Per-scope support thresholds: a ``table`` of ``scope, min_support`` and its row count."""

    table: DataFrame
    n_scopes: int


def frequent_items(baskets: Baskets, support: Support | int) -> DataFrame:
    """Return ``item, support`` for the individual items that meet the support threshold."""
    return filter_by_support(baskets.item_supports(), baskets.threshold(support))


def filter_by_support(df: DataFrame, min_support: int) -> DataFrame:
    """Keep the rows whose ``support`` is at least ``min_support``."""
    return df.filter(f"support >= {min_support:d}")


def frequent_itemsets(
    baskets: Baskets, support: Support | int, max_size: int | None = None
) -> DataFrame:
    """Return ``itemset, size, support`` for every itemset that meets the support threshold; each itemset is sorted."""
    return mine_scopes(baskets, baskets.threshold(support), max_size).drop(
        "scope", "rarest"
    )


def apriori(
    baskets: Baskets, support: Support | int, max_size: int | None = None
) -> DataFrame:
    """Compute ``frequent_itemsets`` with every level run as a Spark job, for executors without Python."""
    return mine_scopes(
        baskets, baskets.threshold(support), max_size, finish_in_tasks=False
    ).drop("scope", "rarest")


def mine_scopes(
    baskets: Baskets,
    threshold: int | SupportThresholds,
    max_size: int | None = None,
    finish_in_tasks: bool = True,
) -> DataFrame:
    """Return ``scope, itemset, size, support, rarest``: each scope's frequent itemsets and their rarest items.

    ``threshold`` is either a single minimum support for all scopes or a table with one per scope.
    """
    empty_prefix_expr = (
        f"CAST(array() AS array<{get_sql_type(baskets.rows, 'item')}>) AS prefix"
    )
    entries = baskets.rows.selectExpr(
        "scope", empty_prefix_expr, "basket", "item", "1L AS weight"
    )
    itemset_dfs = []
    n_wide = baskets.census.n_wide
    for size in count(1):
        extensions, n_extensions = checkpoint_with_count(
            _find_frequent_extensions(entries, threshold)
        )
        itemset_dfs.append(
            extensions.selectExpr(
                "scope", "array_append(prefix, item) AS itemset", "support"
            )
        )
        if n_extensions < 2 or size == max_size:
            break
        frequent_entries = baskets.join_on_item(
            entries, extensions, n_extensions, within=["scope", "prefix"]
        )
        projections, n_entries, n_wide = _project_baskets(
            frequent_entries, n_extensions, may_be_wide=n_wide > 0
        )
        if finish_in_tasks and n_entries <= MINING_TASK_ENTRIES.of(entries):
            itemset_dfs.append(_finish(projections, n_entries, max_size))
            break
        projections = _merge_duplicate_projections(projections)
        if finish_in_tasks:
            small_projections, n_entries, projections = _split_by_size(projections)
            itemset_dfs.append(_finish(small_projections, n_entries, max_size))
            if projections is None:
                break
        entries = projections.selectExpr(
            "scope", "prefix", "basket", "explode(items) AS item", "weight"
        )
    return union_all(itemset_dfs).selectExpr(
        "scope",
        "sort_array(itemset) AS itemset",
        "size(itemset) AS size",
        "support",
        "itemset[0] AS rarest",
    )


def _with_threshold(rows: DataFrame, threshold: int | SupportThresholds) -> DataFrame:
    if isinstance(threshold, SupportThresholds):
        scope_thresholds = threshold.table.select("scope", "min_support")
        return lookup_join(
            rows, scope_thresholds, ["scope"], lookup_rows=threshold.n_scopes
        )
    return rows.withColumn("min_support", F.expr(f"{threshold:d}L"))


def _find_frequent_extensions(
    entries: DataFrame, threshold: int | SupportThresholds
) -> DataFrame:
    candidates = entries.groupBy("scope", "prefix", "item").agg(
        F.expr("sum(weight) AS support")
    )
    extensions = _with_threshold(candidates, threshold).filter("support >= min_support")
    return extensions.withColumn("node", F.monotonically_increasing_id())


def _project_baskets(
    frequent_entries: DataFrame, n_nodes: int, may_be_wide: bool
) -> tuple[DataFrame, int, int]:
    """Project baskets into one row per basket and extended prefix (``node``), with the items that follow it.

    Return the projections, their total number of items and the number of wide baskets.
    """
    max_width = WIDE_BASKET_ITEMS.of(frequent_entries)
    n_wide = 0
    if may_be_wide:
        tile_counts = frequent_entries.groupBy("scope", "basket").agg(
            F.expr(f"ceil(count(*) / {max_width}) AS tiles")
        )
        wide_baskets, n_wide = checkpoint_with_count(tile_counts.filter("tiles > 1"))
    if not n_wide:
        projections, n_entries = _project_item_lists(frequent_entries)
        return projections.drop("later_nodes"), n_entries, 0
    entries_with_tiles = lookup_join(
        frequent_entries, wide_baskets, ["scope", "basket"], "left", lookup_rows=n_wide
    )
    narrow_projections, n_narrow_entries = _project_item_lists(
        entries_with_tiles.filter("tiles IS NULL")
    )
    wide_projections, n_wide_entries = checkpoint_with_metrics(
        _project_wide_baskets(
            entries_with_tiles.filter("tiles > 1"), narrow_projections, n_nodes
        ),
        "sum(size(items))",
    )
    return (
        narrow_projections.drop("later_nodes").unionByName(wide_projections),
        n_narrow_entries + n_wide_entries,
        n_wide,
    )


def _project_item_lists(frequent_entries: DataFrame) -> tuple[DataFrame, int]:
    item_lists = frequent_entries.groupBy(*PROJECTION_KEY).agg(
        F.expr("sort_array(collect_list(struct(support, node, item))) AS kept")
    )
    multi_item_lists, n_entries = checkpoint_with_metrics(
        item_lists.filter("size(kept) > 1").selectExpr(
            "* EXCEPT (basket, kept)", "kept.node AS nodes", "kept.item AS items"
        ),
        "sum(size(items) * (size(items) - 1L) div 2)",
    )
    exploded_nodes = multi_item_lists.selectExpr(
        "*", "posexplode(slice(nodes, 1, size(nodes) - 1)) AS (pos, node)"
    )
    projections = exploded_nodes.selectExpr(
        "scope",
        "node",
        "array_append(prefix, items[pos]) AS prefix",
        "min_support",
        "slice(items, pos + 2, size(items)) AS items",
        "slice(nodes, pos + 2, size(nodes)) AS later_nodes",
        "weight",
    )
    return projections, n_entries


def _project_wide_baskets(
    wide_entries: DataFrame, narrow_projections: DataFrame, n_nodes: int
) -> DataFrame:
    """Project the wide baskets, pruning items that cannot be frequent together with the prefix."""
    entries_with_totals = with_group_totals(
        wide_entries, "node", "sum(weight) AS n_holders", n_groups=n_nodes
    )
    entries = stage(
        entries_with_totals.selectExpr(
            "*",
            "struct(support, node, item) AS own",
            "struct(n_holders, node) AS spread",
        )
    )
    symmetric_pairs_expr = (
        "inline(array(struct(node, partner), struct(partner AS node, node AS partner)))"
    )
    narrow_pairs = (
        narrow_projections.selectExpr("node", "explode(later_nodes) AS partner")
        .distinct()
        .selectExpr(symmetric_pairs_expr)
    )

    # Probe each pair only in the wide baskets containing its less frequent item, which number fewer than the threshold.
    candidates = lookup_join(
        narrow_pairs, entries.filter("n_holders < min_support"), ["node"]
    )
    partners = entries.selectExpr(
        "basket", "node AS partner", "own AS other", "spread AS other_spread"
    )
    matched_pairs = candidates.join(partners, ["basket", "partner"]).filter(
        "spread < other_spread"
    )

    frequent_entries = entries.filter("n_holders >= min_support").withColumn(
        "holder", F.struct("scope", "basket")
    )
    self_joined_pairs = tiled_join(
        frequent_entries,
        frequent_entries.selectExpr("holder", "tiles", "own AS other"),
        "holder",
        "tiles",
    )
    pairs = union_all(
        df.selectExpr(
            *PROJECTION_KEY,
            "least(own, other) AS head",
            "greatest(own, other) AS later",
        )
        for df in (matched_pairs, self_joined_pairs.filter("own < other"))
    )
    suffixes = pairs.groupBy(*PROJECTION_KEY, "head").agg(
        F.expr("sort_array(collect_list(later)).item AS items")
    )
    return suffixes.selectExpr(
        "scope",
        "head.node",
        "array_append(prefix, head.item) AS prefix",
        "min_support",
        "items",
        "weight",
    )


def _merge_duplicate_projections(projections: DataFrame) -> DataFrame:
    """Deduplicate projections by summing their weights; duplicates become more common as the basket count grows."""
    grouped = projections.groupBy(
        *(name for name in projections.columns if name != "weight")
    )
    return stage(
        grouped.agg(F.expr("sum(weight) AS weight")).withColumn(
            "basket", F.monotonically_increasing_id()
        )
    )


def _split_by_size(projections: DataFrame) -> tuple[DataFrame, int, DataFrame | None]:
    """Return the projections that fit in a task, their total entry count, and the larger projections or ``None``."""
    is_large = f"n > {MINING_TASK_ENTRIES.of(projections)}"
    node_sizes, n_large, n_small_entries = checkpoint_with_metrics(
        projections.groupBy("node").agg(F.expr("sum(size(items)) AS n")),
        f"sum(IF({is_large}, 1, 0))",
        f"sum(IF({is_large}, 0, n))",
    )
    if not n_large:
        return projections, n_small_entries, None
    small_projections, large_projections = (
        lookup_join(
            projections, node_sizes.filter(is_large), ["node"], how, lookup_rows=n_large
        )
        for how in ("left_anti", "left_semi")
    )
    return small_projections, n_small_entries, large_projections


def _finish(projections: DataFrame, n_entries: int, max_size: int | None) -> DataFrame:
    load = n_entries / MINING_TASK_ENTRIES.of(projections)
    n_tasks = task_count(projections, load)
    n_blocks = 1 + int(BLOCKS_PER_FULL_TASK * load / n_tasks)
    schema = f"scope {get_sql_type(projections, 'scope')}, itemset {get_sql_type(projections, 'prefix')}, support bigint"
    assigned_projections = projections.selectExpr(
        "*",
        f"pmod(hash(node), {n_tasks}) AS task",
        f"pmod(xxhash64(node), {n_blocks}) AS block",
    )
    return apply_per_task(
        assigned_projections,
        n_tasks,
        partial(finish_prefixes, max_size=max_size),
        schema,
    )
