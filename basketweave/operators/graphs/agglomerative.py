"""Modularity-based community detection for graphs too large for divisive methods, after Blondel et al. (2008).

Label propagation provides the initial partition. Vertices then move to better neighbouring communities,
communities are split into connected components, and finally whole communities are merged. No phase lowers
modularity, and gains are compared as exact integers (modularity times 2m^2), so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.communities import (
    count_edges_between,
    summarize_partition,
)
from basketweave.operators.graphs.components import connected_components
from basketweave.operators.graphs.model import Graph, filter_edges_keep_vertices
from basketweave.operators.graphs.propagation import propagate_labels
from basketweave.plans.joins import HotKeys, lookup_join, with_group_totals
from basketweave.plans.lineage import (
    IterationCheckpointer,
    checkpoint,
    checkpoint_with_metrics,
    stage,
)

VOLUME_TYPE = "DECIMAL(18, 0)"


def maximize_modularity(
    graph: Graph, sweeps: int = 2, tolerance: float = 0.001
) -> DataFrame:
    """Return ``id, community, modularity``. Each community is connected and labelled by its smallest vertex id.

    Merging any two of the resulting communities raises modularity by at most ``tolerance``.
    """
    partition = propagate_labels(graph, loops_vote=False)
    if graph.n_links and sweeps:
        refined = _move_vertices(graph, partition, sweeps)
        old_modularity, new_modularity = (
            summarize_partition(graph, df).first().modularity
            for df in (partition, refined)
        )
        partition = refined if new_modularity > old_modularity else partition
    intra_community = filter_edges_keep_vertices(
        graph.with_ends(graph.edges, partition), "src_community = dst_community"
    )
    components = stage(
        connected_components(intra_community).selectExpr("id", "component AS community")
    )
    merged, modularity = _merge_communities(graph, components, tolerance)
    with_min_id = with_group_totals(
        merged, "community", "min(id) AS smallest", n_groups=graph.max_vertices
    )
    return with_min_id.selectExpr("id", "smallest AS community").withColumn(
        "modularity", F.lit(modularity).cast("double")
    )


def _move_vertices(graph: Graph, partition: DataFrame, sweeps: int) -> DataFrame:
    """Move vertices to their best community, alternating halves because neighbours moving at once could swap."""
    checkpointer = IterationCheckpointer()
    state = checkpointer.stage(partition.join(graph.degrees(), "id"))
    for sweep in range(sweeps):
        volumes = state.groupBy("community").agg(
            F.expr(f"CAST(sum(degree) AS {VOLUME_TYPE}) AS volume")
        )
        messages = graph.send(state.drop("degree")).filter(
            f"id != neighbor AND pmod(hash(neighbor), 2) = {sweep % 2}"
        )
        candidates = (
            messages.selectExpr("neighbor AS id", "community", "1 AS n")
            .union(state.selectExpr("id", "community", "0"))
            .groupBy("id", "community")
            .agg(F.expr("sum(n) AS n_links"))
        )
        current_assignments = state.withColumnRenamed("community", "home")
        hot_communities = HotKeys(state, ["community"], graph.max_vertices)
        candidates = lookup_join(
            candidates,
            volumes,
            ["community"],
            lookup_rows=graph.max_vertices,
            hot=hot_communities,
        )
        candidates = lookup_join(
            candidates,
            current_assignments,
            ["id"],
            lookup_rows=graph.max_vertices,
            hot=graph.hubs,
        )
        gain_expr = f"{2 * graph.n_links}BD * n_links - degree * (volume - IF(community = home, degree, 0))"
        best_community = F.expr(
            f"min(struct(-({gain_expr}), community != home, community)).community AS community"
        )
        state = checkpointer.stage(
            candidates.groupBy("id", "degree").agg(best_community)
        )
    return state.select("id", "community")


def _merge_communities(
    graph: Graph, partition: DataFrame, tolerance: float
) -> tuple[DataFrame, float | None]:
    """Contract the community graph until the total gain of all proposed merges is at most ``tolerance``.

    Returns the partition and its modularity.
    """
    checkpointer = IterationCheckpointer()
    links = checkpointer.stage(
        count_edges_between(graph, graph.links, partition).toDF("a", "b", "n_edges")
    )
    m = graph.n_links
    max_communities = graph.max_vertices
    merge_history = []
    while True:
        proposals, max_communities, total_gain, internal_degree, sum_squared_volumes = (
            checkpoint_with_metrics(
                _propose_merges(links, m, max_communities),
                "count(*)",
                "sum(IF(follows, gain, 0))",
                "sum(own)",
                "sum(volume * volume)",
            )
        )
        if total_gain <= tolerance * 2 * m * m:
            break
        merges = stage(_select_safe_merges(proposals, max_communities))
        merge_history.append((merges, max_communities))
        for endpoint in "ab":
            links = _relabel(links, endpoint, merges, max_communities)
        by_pair = links.groupBy(
            F.expr("least(a, b) AS a"), F.expr("greatest(a, b) AS b")
        )
        links = checkpointer.stage(by_pair.agg(F.expr("sum(n_edges) AS n_edges")))
    modularity = (
        (2 * m * internal_degree - int(sum_squared_volumes)) / (4 * m * m)
        if m
        else None
    )
    return _apply_moves(partition, merge_history), modularity


def _apply_moves(
    partition: DataFrame, merge_history: list[tuple[DataFrame, int]]
) -> DataFrame:
    """Compose the merge mappings, smallest first, so that the vertex table is joined only once."""
    if not merge_history:
        return partition
    (mapping, max_communities), checkpointer = (
        merge_history[-1],
        IterationCheckpointer(),
    )
    for merges, max_communities in reversed(merge_history[:-1]):
        mapping = checkpointer.stage(
            _relabel(merges, "leader", mapping, max_communities).unionByName(mapping)
        )
    return checkpoint(_relabel(partition, "community", mapping, max_communities))


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, max_communities: int
) -> DataFrame:
    lookup = mapping.selectExpr(f"community AS {column}", "leader AS _leader")
    joined = lookup_join(df, lookup, [column], "left", lookup_rows=max_communities)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _propose_merges(links: DataFrame, m: int, max_communities: int) -> DataFrame:
    """Return each community's total degree (``volume``), internal degree (``own``) and best merge target (``leader``).

    ``follows`` is true if the merge has a positive gain and the target is the larger of the two communities.
    """
    arcs = links.selectExpr("stack(2, a, b, b, a) AS (community, leader)", "n_edges")
    volumes = arcs.groupBy("community").agg(
        F.expr(f"CAST(sum(n_edges) AS {VOLUME_TYPE}) AS volume")
    )
    arcs = lookup_join(arcs, volumes, ["community"], lookup_rows=max_communities)
    arcs = lookup_join(
        arcs,
        volumes.toDF("leader", "leader_volume"),
        ["leader"],
        lookup_rows=max_communities,
    )
    gain_expr = (
        f"IF(community = leader, 0, {2 * m}BD * n_edges - volume * leader_volume)"
    )
    # Both endpoints use the same tie-breaker, so both select the globally best merge.
    proposal_expr = f"struct({gain_expr} AS gain, least(community, leader), greatest(community, leader), leader, leader_volume)"
    internal_degree = F.expr("sum(IF(community = leader, n_edges, 0)) AS own")
    best_proposals = arcs.groupBy("community", "volume").agg(
        internal_degree, F.expr(f"max({proposal_expr}) AS best")
    )
    is_target_larger = "best.leader_volume > volume OR (best.leader_volume = volume AND best.leader < community)"
    should_merge = f"best.gain > 0 AND ({is_target_larger}) AS follows"
    return best_proposals.selectExpr(
        "community", "volume", "own", "best.leader", "best.gain", should_merge
    )


def _select_safe_merges(proposals: DataFrame, max_communities: int) -> DataFrame:
    """Return ``community, leader`` for merges that are guaranteed to raise modularity when applied together.

    A target (``leader``) must not itself be merging into another community. It accepts its highest-gain
    proposal, plus any other whose gain exceeds the penalty for joining all the target's other proposers.
    """
    stable_targets = proposals.filter("NOT follows").selectExpr("community AS leader")
    eligible = lookup_join(
        proposals.filter("follows"),
        stable_targets,
        ["leader"],
        "left_semi",
        lookup_rows=max_communities,
    )
    agg_exprs = (
        "sum(volume) AS all_volume",
        "max(struct(gain, community)).community AS favourite",
    )
    with_totals = with_group_totals(
        eligible, "leader", *agg_exprs, n_groups=max_communities
    )
    return with_totals.filter(
        "community = favourite OR gain > volume * (all_volume - volume)"
    ).select("community", "leader")
