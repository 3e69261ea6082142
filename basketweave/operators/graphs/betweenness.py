"""Betweenness and other shortest-path centrality measures (Brandes, 2001)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.numbers import significant
from basketweave.operators.graphs.blocks import Batches, Block
from basketweave.operators.graphs.components import Networks
from basketweave.operators.graphs.model import with_text_ids
from basketweave.operators.graphs.paths import MultiSourceBFS
from basketweave.operators.graphs.roots import (
    RootSample,
    compute_partial_sums,
    apply_per_slice,
    build_root_slices,
)
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_count, checkpoint_with_metrics
from basketweave.plans.ordering import with_global_row_number
from basketweave.plans.tasks import get_sql_type

# Fraction of a network's estimates allowed to exceed the tolerance, and the significant digits kept in estimates.
MAX_UNCONVERGED_FRACTION = 0.005
ESTIMATE_DIGITS = 7


def _compute_edge_credits(
    networks: Networks, roots: RootSample, tapered: bool, squared: bool = False
) -> DataFrame:
    """Return ``src, dst, credit, squares``: partial sums of credits and squared credits, to be aggregated per edge.

    The squares use as much memory as the credits, so they are 0 unless ``squared`` is set.
    """

    def aggregate_slice(block: Block) -> Batches:
        credit = np.zeros(block.n_links)
        squares = (
            np.zeros(block.n_links) if squared else np.broadcast_to(0.0, block.n_links)
        )
        for edges, credits in block.credits(tapered):
            np.add.at(credit, edges, credits)
            if squared:
                np.add.at(squares, edges, credits**2)
        return block.links_with("src", "dst", credit=credit, squares=squares)

    def aggregate_batch(bfs: MultiSourceBFS) -> DataFrame:
        by_edge = bfs.credits(tapered).groupBy(
            F.expr("least(parent, child) AS src"),
            F.expr("greatest(parent, child) AS dst"),
        )
        squares_expr = "sum(credit * credit)" if squared else "0D"
        return by_edge.agg(
            F.expr("sum(credit) AS credit"), F.expr(f"{squares_expr} AS squares")
        )

    id_type = get_sql_type(networks.links, "src")
    schema = f"src {id_type}, dst {id_type}, credit double, squares double"
    return compute_partial_sums(
        networks, roots, schema, aggregate_slice, aggregate_batch
    )


def edge_betweenness(networks: Networks) -> DataFrame:
    """Return ``src, dst, betweenness``: the fraction of shortest paths using an edge, summed over unordered connected pairs."""
    partial_sums = _compute_edge_credits(networks, RootSample(), tapered=False)
    return partial_sums.groupBy("src", "dst").agg(
        F.expr("sum(credit) / 2 AS betweenness")
    )


def partial_edge_betweenness(networks: Networks) -> tuple[DataFrame, int]:
    """Return partial betweenness sums as ``network, src, dst, score``, and an upper bound on their number per edge.

    Each network must fit in a single task.
    """

    def aggregate_slice(block: Block) -> Batches:
        score = np.zeros(block.n_links)
        for edges, credits in block.credits():
            np.add.at(score, edges, credits)
        score /= 2
        return block.links_with("network", "src", "dst", score=score)

    (slices, n_tasks), id_type = build_root_slices(
        networks, RootSample()
    ), get_sql_type(networks.links, "src")
    schema = f"network {id_type}, src {id_type}, dst {id_type}, score double"
    return apply_per_slice(slices, n_tasks, aggregate_slice, schema), n_tasks


def estimate_betweenness(
    networks: Networks, n_roots: int = 64, tolerance: float | None = 0.03
) -> DataFrame:
    """Estimate ``src, dst, betweenness`` from a deterministic sample of about ``n_roots`` roots per network.

    A network's sample size is quadrupled until, for 99.5% of its edges, three standard errors are within
    ``tolerance`` times its number of vertex pairs. If ``tolerance`` is None, only the initial sample is used.
    """
    totals = networks.links.selectExpr(
        "*", "0D AS credit", "0D AS squares", "0L AS n_roots"
    )
    roots = RootSample(0, n_roots)
    unconverged = networks
    while True:
        root_counts = (
            roots.among(unconverged.links)
            .groupBy("network")
            .agg(F.expr("count(*) AS more_roots"))
        )
        new_credits = _compute_edge_credits(
            unconverged, roots, tapered=True, squared=tolerance is not None
        ).groupBy("src", "dst")
        new_credits = new_credits.agg(
            F.expr("sum(credit) AS more_credit"), F.expr("sum(squares) AS more_squares")
        )
        with_root_counts = lookup_join(
            totals, root_counts, ["network"], "left", lookup_rows=unconverged.n_links
        )
        totals = with_root_counts.join(new_credits, ["src", "dst"], "left").selectExpr(
            *networks.links.columns,
            "credit + coalesce(more_credit, 0) AS credit",
            "squares + coalesce(more_squares, 0) AS squares",
            "n_roots + coalesce(more_roots, 0) AS n_roots",
        )
        if tolerance is None:
            break
        totals, unconverged = _find_unconverged_networks(networks, totals, tolerance)
        if unconverged is None:
            break
        roots = RootSample(roots.after, 4 * roots.after)
    estimates = totals.selectExpr(
        "src", "dst", "credit * n_vertices / (2 * greatest(n_roots, 1)) AS betweenness"
    )
    return estimates.withColumn(
        "betweenness", significant("betweenness", ESTIMATE_DIGITS)
    )


def _find_unconverged_networks(
    networks: Networks, totals: DataFrame, tolerance: float
) -> tuple[DataFrame, Networks | None]:
    """Return the checkpointed running totals and the networks that need more roots, or None if all have converged."""
    variance_expr = "greatest(squares / n_roots - pow(credit / n_roots, 2), 0) / n_roots * (1 - n_roots / n_vertices)"
    is_unconverged = f"IF(n_roots < 2, 1, IF(3 * sqrt({variance_expr}) > {tolerance}D * (n_vertices - 1), 1, 0))"
    totals, unconverged_fraction_sum = checkpoint_with_metrics(
        totals, f"sum({is_unconverged} / n_edges)"
    )
    if unconverged_fraction_sum <= MAX_UNCONVERGED_FRACTION:
        return totals, None
    unconverged = (
        totals.groupBy("network")
        .agg(F.expr(f"avg({is_unconverged}) AS share"))
        .filter(f"share > {MAX_UNCONVERGED_FRACTION}")
    )
    unconverged, n_unconverged = checkpoint_with_count(unconverged)
    if not n_unconverged:
        return totals, None
    return totals, networks.with_links(
        lookup_join(
            totals, unconverged, ["network"], "left_semi", lookup_rows=n_unconverged
        )
    )


def vertex_centrality(networks: Networks) -> DataFrame:
    """Compute exact ``id, n_reachable, betweenness, closeness, eccentricity`` for every vertex."""

    def aggregate_slice(block: Block) -> Batches:
        ids = block.ids
        load, (farness, max_dist) = np.zeros(len(ids)), np.zeros(
            (2, len(ids)), np.int64
        )
        for vertex, dist, dependency in block.loads():
            np.add.at(load, vertex, dependency * (dist > 0))
            np.add.at(farness, vertex, dist)
            np.maximum.at(max_dist, vertex, dist)
        yield pa.record_batch(
            {"id": ids, "load": load, "farness": farness, "farthest": max_dist}
        )

    def aggregate_batch(bfs: MultiSourceBFS) -> DataFrame:
        dependencies = (
            bfs.credits()
            .filter("parent != root")
            .selectExpr("parent AS id", "credit", "0L AS dist")
        )
        contributions = dependencies.union(bfs.reached().selectExpr("id", "0D", "dist"))
        return contributions.groupBy("id").agg(
            F.expr("sum(credit) AS load"),
            F.expr("sum(dist) AS farness"),
            F.expr("max(dist) AS farthest"),
        )

    schema = f"id {get_sql_type(networks.links, 'src')}, load double, farness bigint, farthest bigint"
    partial_sums = compute_partial_sums(
        networks, RootSample(), schema, aggregate_slice, aggregate_batch
    )
    return (
        partial_sums.unionByName(
            networks.components.select("id", "n_vertices"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.expr("max(n_vertices) - 1 AS n_reachable"),
            F.expr("coalesce(sum(load) / 2, 0) AS betweenness"),
            F.expr("(max(n_vertices) - 1) / sum(farness) AS closeness"),
            F.expr("CAST(coalesce(max(farthest), 0) AS INT) AS eccentricity"),
        )
    )


def rank_edges(scores: DataFrame) -> DataFrame:
    """Convert vertex ids to strings and add ``edge_rank``, ordering by betweenness descending and then by id."""
    return with_global_row_number(
        with_text_ids(scores),
        [significant("betweenness").desc(), "src", "dst"],
        "edge_rank",
    )


def flag_max_score(df: DataFrame, score_col: str) -> DataFrame:
    """Add ``is_highest``, which is true for every row tied for the maximum of ``score_col``."""
    rounded, max_score = checkpoint_with_metrics(
        df.withColumn("_rounded", significant(score_col)), "max(_rounded)"
    )
    return rounded.withColumn("is_highest", F.col("_rounded") == max_score).drop(
        "_rounded"
    )
