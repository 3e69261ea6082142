"""PageRank (Brin and Page, 1998) on an undirected graph, with a proven bound on every vertex's relative error."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.model import Graph
from basketweave.plans.lineage import IterationCheckpointer


def pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.0005
) -> DataFrame:
    """Return ``id, pagerank`` with a relative error of at most ``tolerance``. The exact scores sum to 1.

    A vertex distributes its score evenly among its neighbors, or among all vertices if it has none.
    Self-loops are ignored. Scores are computed in units of the teleport term that every vertex
    receives, so an isolated vertex scores exactly 1 and needs no global aggregation.

    No iteration increases the maximum degree-normalized error. The latest degree-normalized change
    therefore bounds every vertex's error, and iteration stops once that bound meets the tolerance.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            f"expected a damping below 1 and a positive tolerance, not {damping} and {tolerance}"
        )
    checkpointer = IterationCheckpointer()
    degrees, n_vertices, n_isolated = checkpointer.stage_measured(
        graph.degrees(), "count(*)", "sum(IF(degree = 0, 1, 0))"
    )
    mean_flow = (
        damping / (1 - damping) * (n_vertices - n_isolated) / max(2 * graph.n_links, 1)
    )
    initial_score = f"1 + {mean_flow}D * degree AS score"
    scores = degrees.selectExpr(
        "id", "greatest(degree, 1) AS degree", initial_score, "0D AS last"
    )
    with graph.sender() as send:
        for weight in _chebyshev_weights(damping):
            messages = send(scores.selectExpr("id", "score / degree AS flow")).filter(
                "id != neighbor"
            )
            inflow = messages.groupBy(F.col("neighbor").alias("id")).agg(
                F.expr("sum(flow) AS flow")
            )
            updated = scores.join(inflow, "id", "left").selectExpr(
                "*", f"1 + {damping}D * coalesce(flow, 0) AS step"
            )
            updated, max_delta, min_flow = checkpointer.stage_measured(
                updated.drop("flow"),
                "max(abs(step - score) / degree)",
                "min(step / degree)",
            )
            if max_delta * damping / (1 - damping) <= min_flow * tolerance / (
                1 + tolerance
            ):
                break
            scores = updated.selectExpr(
                "id",
                "degree",
                f"last + {weight}D * (step - last) AS score",
                "score AS last",
            )
    scale = (1 - damping) / (n_vertices - damping * n_isolated) if n_vertices else 0
    return updated.selectExpr("id", f"step * {scale}D AS pagerank")


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield the Chebyshev acceleration weight for each iteration (Golub and Varga, 1961).

    At a damping factor of 0.85, this saves more than two thirds of the iterations.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
