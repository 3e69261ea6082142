"""Exact k-core decomposition by lowering upper bounds to convergence (Montresor, De Pellegrini and Miorandi, 2013)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.components import connected_components
from basketweave.operators.graphs.model import Graph
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import IterationCheckpointer, stage

SWEEPS_PER_STAGE, STAGES_PER_COLLAPSE = 4, 2


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``id, core_number``: the largest k such that the vertex belongs to a subgraph of minimum degree k.

    Bounds are initialised to the vertex degrees. Each sweep sets a bound to the largest k for which k neighbours
    have a bound of at least k. Sweeps alone would propagate along a chain one vertex at a time, so entire
    chains are periodically decremented in one step. Self-loops are ignored.
    """
    checkpointer = IterationCheckpointer()
    bounds, bound_sum = checkpointer.stage_measured(
        graph.degrees().toDF("id", "bound"), "sum(bound)"
    )
    with graph.sender() as send:
        for iteration in count(1):
            for _ in range(SWEEPS_PER_STAGE):
                bounds = _sweep(send(bounds))
            previous_sum = bound_sum
            bounds, bound_sum = checkpointer.stage_measured(bounds, "sum(bound)")
            if bound_sum == previous_sum:
                return bounds.selectExpr("id", "CAST(bound AS INT) AS core_number")
            if iteration % STAGES_PER_COLLAPSE == 0:
                bounds = _cascade_bound_decrements(graph, bounds)


def _sweep(sent: DataFrame) -> DataFrame:
    """Set each vertex's bound to the h-index of its neighbours' bounds.

    Messages are pre-aggregated by bound. A graph has few distinct bounds, so window partitions stay
    small even for high-degree vertices.
    """
    bound_counts = sent.groupBy("neighbor", "bound").agg(
        F.expr("count_if(id != neighbor) AS n")
    )
    support_expr = "sum(n) OVER (PARTITION BY neighbor ORDER BY bound DESC)"
    candidates = bound_counts.selectExpr(
        "neighbor", f"least(bound, {support_expr}) AS k"
    )
    return (
        candidates.groupBy("neighbor")
        .agg(F.expr("max(k) AS bound"))
        .withColumnRenamed("neighbor", "id")
    )


def _cascade_bound_decrements(graph: Graph, bounds: DataFrame) -> DataFrame:
    """Decrement every bound that transitively depends on a bound that must decrease.

    A vertex's support is the number of neighbours with an equal or higher bound. It is critical if its support
    does not exceed its bound, and must then be decremented whenever a neighbour with the same bound is. A connected
    component of critical vertices with equal bounds is therefore decremented if any member already lacks support.
    """
    arcs = graph.with_ends(graph.links, bounds).selectExpr(
        "stack(2, src, src_bound, dst_bound, dst, dst_bound, src_bound) AS (id, bound, other)"
    )
    support = arcs.groupBy("id", "bound").agg(
        F.expr("count_if(other >= bound) AS n_backers")
    )
    critical = stage(support.filter("n_backers <= bound"))
    components = connected_components(
        graph.with_ends(graph.links, critical).filter("src_bound = dst_bound")
    )
    unsupported = (
        components.join(critical.filter("n_backers < bound"), "id")
        .select("component")
        .distinct()
    )
    to_decrement = lookup_join(
        components,
        unsupported,
        ["component"],
        "left_semi",
        lookup_rows=graph.max_vertices,
    )
    with_decrements = bounds.join(
        to_decrement.selectExpr("id", "1 AS fall"), "id", "left"
    )
    return with_decrements.selectExpr("id", "bound - coalesce(fall, 0) AS bound")
