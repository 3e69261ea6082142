"""Temporal graphs built from link and unlink events: current edge state, yearly snapshots and community tracking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave.operators.graphs.model import Graph
from basketweave.operators.graphs.propagation import DEFAULT_ROUNDS, propagate_labels
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_count, checkpoint_with_metrics


def compute_edge_states(events: DataFrame, *group_exprs: str) -> DataFrame:
    """Return ``src, dst, is_active`` for each pair in ``events``, also grouped by the SQL ``group_exprs``.

    An event has a ``member_id``, a ``friend_id``, and either ``linked_at`` or ``ended_at``. Events without a
    timestamp or without two different ids are ignored. A pair is active if its latest ``linked_at`` is later
    than every ``ended_at``.
    """
    valid_events = events.filter(
        "member_id != friend_id AND coalesce(linked_at, ended_at) IS NOT NULL"
    )
    keys = (
        "least(member_id, friend_id) AS src",
        "greatest(member_id, friend_id) AS dst",
        *group_exprs,
    )
    is_active = (
        "coalesce(max(linked_at) > max(ended_at), max(ended_at) IS NULL) AS is_active"
    )
    return valid_events.groupBy(*map(F.expr, keys)).agg(F.expr(is_active))


@dataclass(frozen=True)
class YearlySnapshots:
    """Year-end snapshots for each of ``years``, stored in one ``graph`` whose ids are ``year, member`` structs.

    No edge connects two years, so a single run of a graph algorithm processes every snapshot independently.
    """

    years: list[int]
    graph: Graph

    @classmethod
    def yearly(cls, events: DataFrame) -> YearlySnapshots:
        """Build one snapshot for each year in which ``compute_edge_states`` finds a valid event."""
        states, years = checkpoint_with_metrics(
            compute_edge_states(events, "year(coalesce(linked_at, ended_at)) AS since"),
            "collect_set(since)",
        )
        years = sorted(years or ())
        # Forward-fill each pair's state until the next year in which it has events.
        intervals = states.withColumn(
            "until",
            F.lead("since").over(Window.partitionBy("src", "dst").orderBy("since")),
        )
        covered_years = F.filter(
            F.lit(years).cast("array<int>"),
            lambda year: (year >= F.col("since"))
            & F.coalesce(year < F.col("until"), F.lit(True)),
        )
        links = intervals.filter("is_active").withColumn(
            "year", F.explode(covered_years)
        )
        endpoint_exprs = (
            f"struct(year, {endpoint} AS member) AS {endpoint}"
            for endpoint in ("src", "dst")
        )
        return cls(years, Graph.of(links.selectExpr(*endpoint_exprs)))

    def trace_communities(self, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
        """Run label propagation on each snapshot and match its communities to those of the previous snapshot.

        Returns ``year, community, size, n_new, predecessor, n_shared, overlap``. ``n_new`` counts members absent
        from the previous snapshot. ``predecessor`` is the previous community that shares the most members
        (``n_shared``), with ties broken by smallest id, and ``overlap`` is the Jaccard similarity of the two.
        If no members are shared, ``predecessor`` is null and ``n_shared`` and ``overlap`` are 0.
        """
        labels = propagate_labels(self.graph, rounds)
        labels = labels.selectExpr(
            "id.year", "id.member", "community.member AS community"
        )
        years = F.lit(self.years).cast("array<int>")
        next_year = F.get(years, F.array_position(years, F.col("year")).cast("int"))
        previous = labels.select(
            next_year.alias("year"), "member", F.col("community").alias("predecessor")
        )

        transitions = (
            labels.join(previous, ["year", "member"], "left")
            .groupBy("year", "community", "predecessor")
            .count()
        )
        communities = transitions.groupBy("year", "community").agg(
            F.expr("sum(count) AS size"),
            F.expr("sum(IF(predecessor IS NULL, count, 0)) AS n_new"),
            F.expr(
                "min(IF(predecessor IS NULL, NULL, struct(-count, predecessor))).predecessor AS predecessor"
            ),
            F.expr("max(IF(predecessor IS NULL, 0, count)) AS n_shared"),
        )
        communities, n_communities = checkpoint_with_count(communities)
        sizes = communities.select(next_year, "community", "size").toDF(
            "year", "predecessor", "size_before"
        )
        return lookup_join(
            communities,
            sizes,
            ["year", "predecessor"],
            "left",
            lookup_rows=n_communities,
        ).selectExpr(
            *communities.columns,
            "coalesce(n_shared / (size + size_before - n_shared), 0) AS overlap",
        )
