"""Exact top-k link prediction by common neighbours, without enumerating pairs of a hub's neighbours.

Pairs that share a non-hub neighbour are counted directly, and their shared hubs are added. Any other
pair shares only hubs, so its count follows from the two vertices' *hub sets* (the ``circle`` column): the
hubs adjacent to each. Vertices with the same hub set rank such candidates identically, so each hub set gets
one candidate list, long enough to leave each of its vertices k results after known pairs are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.model import Graph, canonicalize_edges
from basketweave.plans.joins import HotKeys, lookup_join, tiled_join, with_group_totals
from basketweave.plans.limits import HUB_DEGREE
from basketweave.plans.lineage import stage, stage_measured
from basketweave.plans.ordering import top_k_per_group, with_global_row_number

# Candidate lists are joined in pages of this many entries.
PAGE_SIZE = 32


def suggest_links(
    graph: Graph, k: int = 10, former: DataFrame | None = None
) -> DataFrame:
    """Return each vertex's top ``k`` candidates as ``id, place, other, n_mutual``, by common neighbours and then id.

    A candidate shares at least one neighbour with the vertex, and is neither linked to it nor paired with it
    in the ``src, dst`` of ``former``. Self-loops are ignored, and vertices without candidates are omitted.
    """
    edges = (
        graph.links
        if former is None
        else graph.links.union(canonicalize_edges(former)).distinct()
    )
    known_pairs = stage(edges.selectExpr("stack(2, src, dst, dst, src) AS (id, other)"))
    hub_threshold = HUB_DEGREE.of(known_pairs)
    hubs, n_hubs = stage_measured(
        graph.degrees().filter(f"degree > {hub_threshold}").select("id"), "count(*)"
    )
    non_hub_arcs, hub_arcs = (
        lookup_join(
            graph.arcs.filter("id != neighbor"),
            hubs,
            ["id"],
            how,
            lookup_rows=n_hubs,
            hot=graph.hubs,
        )
        for how in ("left_anti", "left_semi")
    )
    adjacency_lists = non_hub_arcs.groupBy("id").agg(
        F.expr("collect_list(neighbor) AS ids")
    )
    wedges = adjacency_lists.selectExpr("ids", "explode(ids) AS id").selectExpr(
        "id", "explode(ids) AS other"
    )
    pair_counts = (
        wedges.filter("id < other")
        .groupBy("id", "other")
        .agg(F.expr("count(*) AS n_mutual"))
    )
    symmetric_exprs = ("stack(2, id, other, other, id) AS (id, other)", "n_mutual")
    if n_hubs:
        hub_sets, n_entries = _build_hub_sets(hub_arcs, known_pairs, k)
        pair_counts = _add_shared_hub_counts(
            pair_counts, hub_sets, n_entries
        ).selectExpr(*symmetric_exprs)
        candidates = pair_counts.union(
            _find_candidates_via_hubs(hub_sets, n_entries, hub_threshold)
        ).groupBy("id", "other")
        candidates = candidates.agg(F.expr("max(n_mutual) AS n_mutual"))
    else:
        candidates = pair_counts.selectExpr(*symmetric_exprs)
    new_candidates = candidates.join(known_pairs, ["id", "other"], "left_anti")
    top_candidates = top_k_per_group(
        new_candidates, ["id"], [F.desc("n_mutual"), "other"], k, "place"
    )
    return top_candidates.select("id", "place", "other", "n_mutual")


def _build_hub_sets(
    hub_arcs: DataFrame, known_pairs: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return ``id, circle, need`` for each neighbour of a hub, and the total size of all hub sets.

    ``need`` is the list length that leaves ``k`` candidates after excluding the vertex and its known pairs.
    """
    hub_sets = (
        hub_arcs.groupBy("neighbor")
        .agg(F.expr("sort_array(collect_list(id)) AS circle"))
        .toDF("id", "circle")
    )
    required_lengths = known_pairs.groupBy("id").agg(
        F.expr(f"count(*) + {k + 1:d} AS need")
    )
    return stage_measured(hub_sets.join(required_lengths, "id"), "sum(size(circle))")


def _add_shared_hub_counts(
    pair_counts: DataFrame, hub_sets: DataFrame, n_entries: int
) -> DataFrame:
    for endpoint in ("id", "other"):
        endpoint_hubs = hub_sets.selectExpr(
            f"id AS {endpoint}", f"circle AS {endpoint}_circle"
        )
        pair_counts = lookup_join(
            pair_counts, endpoint_hubs, [endpoint], "left", lookup_rows=n_entries
        )
    shared_hubs_sql = (
        "coalesce(array_size(array_intersect(id_circle, other_circle)), 0)"
    )
    return pair_counts.withColumn("n_mutual", F.expr(f"n_mutual + {shared_hubs_sql}"))


def _find_candidates_via_hubs(
    hub_sets: DataFrame, n_entries: int, tile_rows: int
) -> DataFrame:
    """Return ``id, other, n_mutual`` for each vertex's top ``need`` candidates, counting only shared hubs."""
    distinct_sets = hub_sets.groupBy("circle").agg(
        F.expr("max(need) AS need"), F.expr("count(*) AS size")
    )
    tiles_sql = f"ceil(count(*) / {max(tile_rows, 1)}) AS tiles"
    by_hub = stage(
        with_group_totals(
            distinct_sets.withColumn("hub", F.explode("circle")),
            "hub",
            tiles_sql,
            n_groups=n_entries,
        )
    )
    other_sets = by_hub.selectExpr("hub", "tiles", "circle AS list", "size")
    set_pairs = tiled_join(by_hub.drop("size"), other_sets, "hub", "tiles").groupBy(
        "circle", "list"
    )
    overlaps = set_pairs.agg(
        F.expr("count(*) AS n_mutual"), F.expr("max(least(need, size)) AS need")
    )

    set_candidates = _join_top_entries(
        overlaps, hub_sets.selectExpr("circle AS list", "id AS other"), ["other"]
    )
    candidate_lists = set_candidates.selectExpr("circle AS list", "other", "n_mutual")
    candidates = _join_top_entries(
        hub_sets.withColumnRenamed("circle", "list"),
        candidate_lists,
        [F.desc("n_mutual"), "other"],
    )
    return candidates.filter("id != other").select("id", "other", "n_mutual")


def _join_top_entries(
    requests: DataFrame, entries: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Join each request to the first ``need`` ``entries`` of its ``list``. No list has to fit in a single task."""
    entries, n_elements = stage_measured(entries, "sum(size(list))")
    numbered = with_global_row_number(entries, ["list", *order], "position")
    with_start = with_group_totals(
        numbered, "list", "min(position) AS start", n_groups=n_elements
    )
    pages = with_start.selectExpr(
        *entries.columns,
        "position - start AS place",
        f"(position - start) div {PAGE_SIZE} AS page",
    )
    page_requests, n_requests = stage_measured(
        requests.withColumn(
            "page", F.expr(f"explode(sequence(0L, (need - 1) div {PAGE_SIZE}))")
        ),
        "count(*)",
    )
    on = ["list", "page"]
    return lookup_join(
        page_requests,
        pages,
        on,
        lookup_rows=n_elements,
        hot=HotKeys(page_requests, on, n_requests),
    ).filter("place < need")
