"""Assign documents to equal-sized shards, co-locating linked documents with balanced label propagation.

Linked documents start in random shards. Each iteration moves them to the shard that holds most of their
neighbours, subject to that shard's quota (Ugander and Backstrom, 2013). After that, a group that fits in
a shard is treated as one unit: it is assigned to the shard holding most of it, and is relocated as a whole
if that shard is over capacity. Unlinked documents do not affect the edge cut, so they are assigned last to
balance the shards. Only a few aggregates per shard are collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.columns import unused_column_name
from basketweave.llm.lookup import look_up
from basketweave.plans.joins import HotKeys, no_hot_keys, lookup_join, union_all
from basketweave.plans.lineage import (
    IterationCheckpointer,
    checkpoint_and_coalesce,
    coalesce_by_row_count,
    stage,
)
from basketweave.plans.ordering import with_global_row_number, with_running_sums

QUOTA_PASSES = 200


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for a terminator, so null and empty texts have nonzero size."""
    return F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0)) + 1


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def assign_shards(
    docs: DataFrame,
    n_shards: int = 16,
    links: DataFrame | None = None,
    *,
    size: Column | None = None,
    group: Column | None = None,
    min_gain: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's zero-based position in a pseudo-random order of its shard.

    Rows with the same non-null ``group`` (by default, the same text) are linked, as are the ``src, dst``
    pairs of ``doc_id`` values in ``links``. Null, unknown and duplicate links are ignored.

    Iteration continues while each pass reduces the number of cut links by more than the fraction ``min_gain``.

    Each shard's total ``size`` (by default ``text_size``) is within about one row of the mean. Balance
    takes priority: a group is split if it is larger than a shard, or if no shard has enough capacity left.
    The latter affects fewer groups than there are shards. A null size counts as 1. Every row gets a unique
    slot, including duplicate rows and rows without an id, and the result is independent of input row order.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    metadata_col = unused_column_name(docs)
    metadata = F.struct(
        (text_digest() if group is None else group).alias("group"),
        "doc_id",
        F.greatest(
            (text_size() if size is None else size).cast("bigint"), F.lit(1)
        ).alias("size"),
        F.monotonically_increasing_id().alias("key"),
    )
    docs = stage(docs.withColumn(metadata_col, metadata))
    rows = docs.select(f"{metadata_col}.*")
    n_nodes, total_size = rows.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    nodes = coalesce_by_row_count(
        with_global_row_number(
            coalesce_by_row_count(rows, n_nodes),
            ["group", "doc_id", "size", "key"],
            "node",
        ),
        n_nodes,
    )

    capacity = total_size / n_shards
    nodes = _with_hubs(nodes, n_nodes, capacity)
    linked, n_linked = _propagate_shard_labels(
        nodes, n_nodes, links, n_shards, capacity, min_gain
    )
    unit_shards = _assign_linked_units(linked, n_shards, capacity)
    node_shards = lookup_join(
        nodes.drop("hub", "doc_id"), unit_shards, ["unit"], "left", lookup_rows=n_linked
    )
    assigned = node_shards.filter("shard IS NOT NULL")
    unassigned = node_shards.filter("shard IS NULL").drop("shard")
    balanced = _balance_remaining_rows(
        unassigned,
        _sum_by_shard(assigned, F.col("size"), n_shards),
        large=total_size / max(n_nodes, 1),
    )
    slots = _assign_slots(assigned.unionByName(balanced), n_shards)

    joined, lookup_col = look_up(
        docs, F.col(metadata_col)["key"], slots, n_nodes, one_to_one=True
    )
    return joined.withColumns(
        {name: F.col(lookup_col)[name] for name in ("shard", "slot")}
    ).drop(metadata_col, lookup_col)


def _lookup_by_shard(values: Sequence[float], shard_col: str) -> Column:
    return F.get(F.lit(list(values)), F.col(shard_col))


def _sum_by_shard(df: DataFrame, value: Column, n_shards: int) -> list[int]:
    totals = dict(df.groupBy("shard").agg(F.sum(value)).collect())
    return [totals.get(shard, 0) for shard in range(n_shards)]


def _with_hubs(nodes: DataFrame, n_nodes: int, capacity: float) -> DataFrame:
    """Replace ``group`` with ``hub`` (its first node) and ``unit`` (the hub if the group fits in a shard, else the node)."""
    groups = nodes.filter("group IS NOT NULL").groupBy("group")
    group_stats = groups.agg(
        F.min("node").alias("hub"), F.sum("size").alias("bulk"), F.count("*").alias("n")
    )
    hubs, n_hubs = checkpoint_and_coalesce(group_stats.filter("n > 1").drop("n"))
    members = lookup_join(
        nodes,
        hubs,
        ["group"],
        "left",
        lookup_rows=n_hubs,
        hot=HotKeys(nodes, ["group"], n_nodes),
    )
    with_units = members.withColumn(
        "unit", F.expr(f"IF(bulk <= {capacity}D, hub, node)")
    )
    return checkpoint_and_coalesce(with_units.drop("group", "bulk"))[0]


def _build_directed_edges(
    nodes: DataFrame, n_nodes: int, links: DataFrame | None
) -> DataFrame:
    """Return ``node, neighbour`` edges in both directions. Each group forms a star around its hub, not a clique."""
    edges = nodes.selectExpr("node", "hub AS neighbour")
    if links is not None:
        first_nodes = nodes.groupBy("doc_id").agg(F.min("node"))
        links = links.select("src", "dst").distinct()
        for join_key, node_col in (("src", "a"), ("dst", "b")):
            links = lookup_join(
                links,
                first_nodes.toDF(join_key, node_col),
                [join_key],
                lookup_rows=n_nodes,
            )
        edges = edges.unionByName(
            links.selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
        ).distinct()
    both_directions = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return edges.filter("node != neighbour").selectExpr(both_directions)


def _propagate_shard_labels(
    nodes: DataFrame,
    n_nodes: int,
    links: DataFrame | None,
    n_shards: int,
    capacity: float,
    min_gain: float,
) -> tuple[DataFrame, int]:
    """Return the linked nodes as ``node, unit, size, shard, n_near`` (same-shard neighbours), and their count."""
    edges, n_edges = checkpoint_and_coalesce(
        _build_directed_edges(nodes, n_nodes, links)
    )
    hot_keys = HotKeys(edges, ["neighbour"], n_edges)
    n_linked = min(n_nodes, n_edges)
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    initial_state = lookup_join(
        nodes, degrees, ["node"], lookup_rows=n_linked, hot=no_hot_keys(nodes)
    ).selectExpr(
        "node",
        "unit",
        "size",
        "degree",
        f"INT(pmod(xxhash64(node), {n_shards:d})) AS shard",
        "0L AS n_near",
    )
    state, n_linked = checkpoint_and_coalesce(initial_state)
    full_shards = set()
    checkpointer = IterationCheckpointer()
    n_cut = math.inf
    for iteration in count() if n_edges else ():
        ranked = state.withColumn("rank", _node_priority(iteration, full_shards))
        prev_n_cut = n_cut
        proposals, n_cut = checkpointer.stage_measured(
            _propose_moves(ranked, edges, hot_keys, n_linked), "sum(degree - n_near)"
        )
        proposals = coalesce_by_row_count(proposals, n_linked)
        if not 0 < n_cut < prev_n_cut * (1 - min_gain):
            return proposals, n_linked
        loads, demand, deferred_targets = [0] * n_shards, {}, set()
        for shard, target, is_deferred, size in (
            proposals.groupBy("shard", "target", "waits").sum("size").collect()
        ):
            loads[shard] += size
            if is_deferred:
                deferred_targets.add(target)
            elif target is not None:
                demand[shard, target] = size
        quotas = _compute_quotas(loads, demand, capacity)
        full_shards |= quotas.keys()
        state = _apply_moves(proposals, demand, quotas, n_shards)
        if deferred_targets <= full_shards and all(
            quotas.get(target) == 0 for _, target in demand
        ):
            break
    return state, n_linked


def _node_priority(iteration: int, full_shards: Collection[int]) -> Column:
    """Return a strict node ordering for one iteration. Nodes only move towards higher ranks, so two never swap.

    Nodes in full shards rank lowest, since other nodes could not join them. Hubs rank highest in the first
    iteration, which co-locates a star in one step. Later iterations re-randomise the order so any node can move.
    """
    return F.struct(
        (~F.col("shard").isin(list(full_shards))).alias("has_room"),
        (F.col("degree") if iteration == 0 else F.lit(0)).alias("degree"),
        F.xxhash64(F.lit(iteration), "node").alias("draw"),
        "node",
    )


def _propose_moves(
    state: DataFrame, edges: DataFrame, hot_keys: HotKeys, n_linked: int
) -> DataFrame:
    """Add each node's ``target`` shard, if any, that cuts ``gain`` fewer links. ``waits`` marks deferred moves."""
    neighbours = state.selectExpr(
        "node AS neighbour", "shard AS target", "rank AS leader"
    )
    labelled_edges = lookup_join(
        edges, neighbours, ["neighbour"], lookup_rows=n_linked, hot=hot_keys
    )
    neighbour_counts = labelled_edges.groupBy("node", "target").agg(
        F.count("*").alias("n"), F.max("leader").alias("leader")
    )
    candidates = lookup_join(
        neighbour_counts,
        state.drop("n_near"),
        ["node"],
        lookup_rows=n_linked,
        hot=no_hot_keys(neighbour_counts),
    )
    best_candidates = candidates.groupBy(
        "node", "unit", "size", "degree", "shard", "rank"
    ).agg(
        F.expr("sum(IF(target = shard, n, 0)) AS n_near"),
        F.expr("max(struct(n, leader, target)) AS best"),
    )
    proposal_columns = {
        "target": F.expr("IF(best.n > n_near, best.target, NULL)"),
        "gain": F.expr("best.n - n_near"),
        "leader": F.col("best.leader"),
        "waits": F.expr("best.n > n_near AND best.leader < rank"),
    }
    return best_candidates.withColumns(proposal_columns).drop("best", "rank")


def _compute_quotas(
    loads: Sequence[int], demand: Mapping[tuple[int, int], int], capacity: float
) -> dict[int, int]:
    """Return the size each oversubscribed shard can accept: its free capacity plus its outflow.

    Outflow depends on the other shards' quotas, so the acceptance rates are lowered until they converge.
    """
    demand_by_target = Counter()
    for (_, target), size in demand.items():
        demand_by_target[target] += size
    rates = dict.fromkeys(demand_by_target, 1.0)
    for _ in range(QUOTA_PASSES):
        free_capacity = [capacity - load for load in loads]
        for (shard, target), size in sorted(demand.items()):
            free_capacity[shard] += rates[target] * size
        prev_rates, rates = rates, {
            target: min(1.0, max(0.0, free_capacity[target] / size))
            for target, size in demand_by_target.items()
        }
        if rates == prev_rates:
            break
    return {
        target: int(rate * demand_by_target[target])
        for target, rate in rates.items()
        if rate < 1
    }


def _apply_moves(
    proposals: DataFrame,
    demand: Mapping[tuple[int, int], int],
    quotas: Mapping[int, int],
    n_shards: int,
) -> DataFrame:
    """Apply the proposed moves. Under a quota, prioritise the highest gains, then moves towards small hubs."""
    is_requested = F.col("target").isNotNull() & ~F.col("waits")
    is_quota_limited = is_requested & F.col("target").isin(list(quotas))
    decisions = proposals.filter(~is_quota_limited).withColumn("moves", is_requested)
    if quotas:
        queued_sizes = [0] * n_shards
        for (_, target), size in demand.items():
            queued_sizes[target] += size if target in quotas else 0
        limits = [
            offset + quotas.get(shard, 0)
            for shard, offset in enumerate(accumulate(queued_sizes, initial=0))
        ]
        cumulative = with_running_sums(
            proposals.filter(is_quota_limited),
            ["target", F.desc("gain"), "leader", "node"],
            {"end": "size"},
        )
        decisions = decisions.unionByName(
            cumulative.withColumn(
                "moves", F.col("end") <= _lookup_by_shard(limits, "target")
            ).drop("end")
        )
    return decisions.selectExpr(
        "node",
        "unit",
        "size",
        "degree",
        "IF(moves, target, shard) AS shard",
        "n_near + IF(moves, gain, 0) AS n_near",
    )


def _assign_linked_units(
    linked: DataFrame, n_shards: int, capacity: float
) -> DataFrame:
    """Return ``unit, shard`` for the linked units that fit. Over-capacity shards evict their least connected units."""
    unit_shard_stats = linked.groupBy("unit", "shard").agg(
        F.expr("sum(size) AS size"),
        F.expr("sum(n_near) AS near"),
        F.expr("count(*) AS n"),
    )
    units, _ = checkpoint_and_coalesce(
        unit_shard_stats.groupBy("unit").agg(
            F.expr("max(struct(size, shard)).shard AS shard"),
            F.expr("sum(size) AS size"),
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(near) - 2 * (sum(n) - 1) AS n_outer_links"),
        )
    )
    loads = _sum_by_shard(units, F.col("size"), n_shards)
    if max(loads) <= capacity:
        return units.select("unit", "shard")
    limits = [offset + capacity for offset in accumulate(loads, initial=0)]
    cumulative = with_running_sums(
        units,
        ["shard", F.desc("n_outer_links"), F.desc("size"), "unit"],
        {"end": "size"},
    )
    fits_in_shard = F.expr("end - size / n_rows / 2") <= _lookup_by_shard(
        limits, "shard"
    )
    flagged, _ = checkpoint_and_coalesce(cumulative.withColumn("stays", fits_in_shard))
    free_capacity = [
        max(capacity - load, 0.0)
        for load in _sum_by_shard(flagged.filter("stays"), F.col("size"), n_shards)
    ]
    reassigned = _bin_pack_units(
        flagged.filter("NOT stays AND n_rows > 1").select("unit", "size"), free_capacity
    )
    return flagged.filter("stays").select("unit", "shard").union(reassigned)


def _bin_pack_units(units: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Pack units sequentially into shards with the given free ``capacities`` and return ``unit, shard``.

    At most one unit straddles each shard boundary. Those units are assigned, largest first, to the shard
    with the most remaining capacity, or get a null shard if they do not fit there.
    """
    bounds = F.lit(list(accumulate(capacities)))
    first_shard = F.size(F.filter(bounds, lambda bound: bound <= F.expr("end - size")))
    last_shard = F.size(F.filter(bounds, lambda bound: bound < F.col("end")))
    cumulative = with_running_sums(units, [F.desc("size"), "unit"], {"end": "size"})
    packed, _ = checkpoint_and_coalesce(
        cumulative.withColumn(
            "shard",
            F.when(
                (first_shard == last_shard) & (last_shard < len(capacities)), last_shard
            ),
        )
    )
    remaining = [
        capacity - load
        for capacity, load in zip(
            capacities, _sum_by_shard(packed, F.col("size"), len(capacities))
        )
    ]
    map_entries = []
    for unit, size in (
        packed.filter("shard IS NULL")
        .orderBy("end")
        .select("unit", "size")
        .take(len(capacities))
    ):
        if size <= max(remaining):
            map_entries += [unit, remaining.index(max(remaining))]
            remaining[map_entries[-1]] -= size
    fallback_shard = F.try_element_at(
        F.create_map(*map(F.lit, map_entries)).cast("map<bigint, int>"), F.col("unit")
    )
    return packed.select("unit", F.coalesce("shard", fallback_shard).alias("shard"))


def _balance_remaining_rows(
    unassigned: DataFrame, loads: Sequence[int], large: float
) -> DataFrame:
    """Assign each row a ``shard`` to balance the loads. Rows up to size ``large`` go last, to offset the larger ones."""
    is_small = F.col("size") <= large
    cumulative, _, *batch_sizes = checkpoint_and_coalesce(
        with_running_sums(
            unassigned, [is_small, F.xxhash64("unit"), "node"], {"end": "size"}
        ),
        *(
            f"sum(IF(size {comparison} {large}D, size, 0))"
            for comparison in (">", "<=")
        ),
    )
    batches, assigned_size = [], 0
    for is_small_batch, batch_size in zip((False, True), batch_sizes):
        if batches:
            loads = [
                load + added
                for load, added in zip(
                    loads, _sum_by_shard(batches[0], F.col("size"), len(loads))
                )
            ]
        target_load = min(
            (batch_size + load_sum) / n
            for n, load_sum in enumerate(accumulate(sorted(loads)), 1)
        )
        bounds = list(
            accumulate(
                (max(target_load - load, 0.0) for load in loads[:-1]),
                initial=float(assigned_size),
            )
        )
        preceding_bounds = F.filter(
            F.lit(bounds), lambda bound: bound <= F.expr("end - size / 2")
        )
        batches.append(
            cumulative.filter(is_small == is_small_batch)
            .withColumn("shard", F.size(preceding_bounds) - 1)
            .drop("end")
        )
        assigned_size += batch_size
    return union_all(batches)


def _assign_slots(assigned: DataFrame, n_shards: int) -> DataFrame:
    assigned, n_rows = checkpoint_and_coalesce(assigned)
    shard_offsets = list(
        accumulate(_sum_by_shard(assigned, F.lit(1), n_shards), initial=1)
    )
    numbered = coalesce_by_row_count(
        with_global_row_number(
            assigned, ["shard", F.xxhash64("shard", "node"), "node"], "position"
        ),
        n_rows,
    )
    return numbered.select(
        "key",
        "shard",
        (F.col("position") - _lookup_by_shard(shard_offsets, "shard")).alias("slot"),
    )
