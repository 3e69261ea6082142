"""Approximate k-hop neighborhood sizes with HyperANF (Boldi, Rosa and Vigna, 2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.model import Graph
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import IterationCheckpointer

# 2^11 registers: about 1 KB per vertex and a standard error of 2.3%.
REACH_SKETCH_BITS = 11


def estimate_reach(graph: Graph, max_hops: int = 3) -> DataFrame:
    """Return ``id, hops, n_reached`` for 1 to ``max_hops`` hops, counting the vertex itself. One hop is exact.

    Each vertex keeps a HyperLogLog sketch of its reachable set and merges its neighbors' sketches
    once per hop, so paths through high-degree vertices add no extra cost.
    """
    sketches = graph.arcs.groupBy("id").agg(
        F.expr("array(1 + count_if(id != neighbor)) AS counts"),
        F.expr(
            f"hll_union(hll_sketch_agg(xxhash64(id), {REACH_SKETCH_BITS}),"
            f" hll_sketch_agg(xxhash64(neighbor), {REACH_SKETCH_BITS})) AS sketch"
        ),
    )
    checkpointer = IterationCheckpointer()
    for _ in range(1, max_hops):
        sketches = checkpointer.stage(sketches)
        messages = lookup_join(
            graph.arcs, sketches.drop("counts"), ["id"], hot=graph.hubs
        )
        merged = (
            sketches.union(messages.selectExpr("neighbor", "NULL", "sketch"))
            .groupBy("id")
            .agg(
                F.expr("max(counts) AS counts"),
                F.expr("hll_union_agg(sketch) AS sketch"),
            )
        )
        counts_expr = "array_append(counts, greatest(hll_sketch_estimate(sketch), array_max(counts)))"
        sketches = merged.selectExpr("id", f"{counts_expr} AS counts", "sketch")
    return sketches.selectExpr("id", "posexplode(counts)").selectExpr(
        "id", "pos + 1 AS hops", "col AS n_reached"
    )
