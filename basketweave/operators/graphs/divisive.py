"""Divisive clustering (Girvan and Newman, 2002): build the hierarchy of graph partitions and select the best one."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketweave.functions.numbers import EXACT_INTEGER
from basketweave.operators.graphs.betweenness import edge_betweenness, flag_max_score
from basketweave.operators.graphs.components import Networks, connected_components
from basketweave.operators.graphs.cutting import UNCUT, all_cuts
from basketweave.operators.graphs.model import filter_edges_keep_vertices
from basketweave.plans.joins import lookup_join, with_group_totals
from basketweave.plans.lineage import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    stage,
)
from basketweave.plans.ordering import with_global_row_number, with_running_sums

# A turn array can have one element per cut of its piece, so its hash is used as a fixed-size join key.
TURN_KEY = "unhex(sha2(CAST(turn AS STRING), 256))"


def remove_max_betweenness_edges(networks: Networks) -> DataFrame:
    """Return ``src, dst, score_before, is_removed, score_after`` for one cut, rescoring only affected networks."""
    scored = flag_max_score(
        networks.links.join(edge_betweenness(networks), ["src", "dst"]), "betweenness"
    )
    affected_networks = scored.filter("is_highest").select("network").distinct()
    remaining_edges = lookup_join(
        scored.filter("NOT is_highest"),
        affected_networks,
        ["network"],
        "left_semi",
        lookup_rows=networks.n_links,
    )
    rescored = edge_betweenness(networks.with_links(remaining_edges)).withColumnRenamed(
        "betweenness", "rescored"
    )
    return scored.join(rescored, ["src", "dst"], "left").selectExpr(
        "src",
        "dst",
        "betweenness AS score_before",
        "is_highest AS is_removed",
        "IF(is_highest, NULL, coalesce(rescored, betweenness)) AS score_after",
    )


def _compute_cuts_incrementally(
    networks: Networks, earlier: DataFrame, state_path: str | None
) -> DataFrame:
    """Reuse the ``earlier`` cuts of unchanged networks and recompute the rest.

    A network is unchanged if its edge count is the same and all its current edges appear in ``earlier``.
    """
    join_keys = ["network", "n_edges", "src", "dst"]
    matched = stage(earlier.join(networks.links, join_keys, "left_semi"))
    with_match_counts = with_group_totals(
        matched, "network", "count(*) AS n_matched", n_groups=networks.n_links
    )
    reused_cuts = with_match_counts.filter("n_matched = n_edges").drop("n_matched")
    return all_cuts(
        networks.with_links(networks.links.join(reused_cuts, join_keys, "left_anti")),
        state_path,
    ).unionByName(reused_cuts)


@dataclass(frozen=True)
class DivisiveClustering:
    """A clustering result: the ``cuts`` (see ``all_cuts``) and the sum of the networks' squared degree sums.

    Modularity scaled by 4m^2 is an integer that changes by ``square_drop - 4m * n_parted`` with each
    cut, so partitions with equal modularity tie exactly. The partition after a given turn consists of
    the connected components of the edges that are cut later.
    """

    networks: Networks
    cuts: DataFrame
    uncut_squares: int

    @classmethod
    def of(
        cls,
        networks: Networks,
        earlier: DataFrame | None = None,
        state_path: str | None = None,
    ) -> DivisiveClustering:
        """Run divisive clustering on all networks until no edges remain.

        ``earlier`` may contain the ``cuts`` of another graph, such as the previous day's. A network's cuts depend
        only on its own edges, so a network with identical edges reuses them instead of recomputing them.
        If ``state_path`` is set, a run interrupted partway through a large network resumes from its saved state.
        """
        cuts = (
            all_cuts(networks, state_path)
            if earlier is None
            else _compute_cuts_incrementally(networks, earlier, state_path)
        )
        cuts, uncut_squares = checkpoint_with_metrics(
            cuts, f"sum(CAST(4 * n_edges AS {EXACT_INTEGER}))"
        )
        return cls(networks, cuts, int(uncut_squares))

    @property
    def numbered_cuts(self) -> DataFrame:
        """The ``cuts`` with a ``step`` column: the 1-based rank of their turn in the global removal order."""
        return self._with_step(self.cuts)

    def cut_order(self) -> DataFrame:
        """Return ``src, dst, step`` for every edge, with its betweenness in the original graph and at removal."""
        score_exprs = (
            "betweenness AS first_betweenness",
            "-element_at(turn, -1) AS last_betweenness",
        )
        return self.numbered_cuts.selectExpr("src", "dst", "step", *score_exprs)

    def betweenness(self) -> DataFrame:
        """Return ``src, dst, betweenness`` for the original graph, as computed for each network's first cut."""
        return self.cuts.select("src", "dst", "betweenness")

    def curve(self) -> DataFrame:
        """Return ``n_communities, n_edges, modularity, is_best`` for each global partition that still has edges."""
        return self._points().drop("turn")

    def levels(self) -> DataFrame:
        """Return the modularity ``curve`` with the ``step`` that produces each partition (0 for the original graph)."""
        return self._with_step(self._points()).select(
            "step", "n_communities", "n_edges", "modularity", "is_best"
        )

    def best_partition(self) -> DataFrame:
        """Return ``id, community, community_size, modularity`` for the earliest partition with maximum modularity.

        A graph with no edges other than self-loops has no modularity curve, so the result is empty.
        """
        return self._partition(self._states().orderBy(F.desc("score"), "turn").first())

    def partition_into(self, n_communities: int) -> DataFrame:
        """Like ``best_partition``, but select the partition closest to ``n_communities``, the earlier one on ties."""
        count_diff = F.abs(F.col("n_communities") - n_communities)
        return self._partition(
            self._counted(self._states()).orderBy(count_diff, "turn").first()
        )

    def best_per_network(self) -> DataFrame:
        """Return ``id, network, community, modularity``, dividing and scoring each network as a separate graph.

        Only vertices with an edge to another vertex are included.
        """
        turn_gains = (
            self.cuts.filter("n_new > 0")
            .groupBy("network", "n_edges", "turn")
            .agg(
                F.expr(
                    f"sum(square_drop) - CAST(4 * n_edges AS {EXACT_INTEGER}) * sum(n_parted) AS gain"
                )
            )
        )
        running_totals = with_running_sums(
            turn_gains, ["network", "turn"], {"total": "gain"}
        )
        peaks = running_totals.groupBy("network", "n_edges").agg(
            F.expr("min(struct(-total, turn)).turn AS peak"),
            F.expr("max(total) - min_by(total - gain, turn) AS score"),
        )
        best_turns, n_networks = checkpoint_with_count(
            peaks.selectExpr(
                "network",
                f"IF(score > 0, peak, {UNCUT}) AS best_turn",
                "CAST(greatest(score, 0) AS DOUBLE) / (4D * n_edges * n_edges) AS modularity",
            )
        )
        cuts = lookup_join(self.cuts, best_turns, ["network"], lookup_rows=n_networks)
        communities = connected_components(
            filter_edges_keep_vertices(cuts, "turn > best_turn")
        ).selectExpr("id", "component AS community")
        memberships = communities.join(
            self.networks.components.selectExpr("id", "component AS network"), "id"
        )
        scored = lookup_join(
            memberships, best_turns, ["network"], lookup_rows=n_networks
        )
        return scored.select("id", "network", "community", "modularity")

    @cached_property
    def _steps(self) -> tuple[DataFrame, int]:
        numbered_turns = with_global_row_number(
            self.cuts.select("turn").distinct(), ["turn"], "step"
        )
        return checkpoint_with_count(
            numbered_turns.selectExpr(f"{TURN_KEY} AS turn_key", "step")
        )

    def _with_step(self, rows: DataFrame) -> DataFrame:
        (steps, n_steps), keyed_rows = self._steps, rows.withColumn(
            "turn_key", F.expr(TURN_KEY)
        )
        return (
            lookup_join(keyed_rows, steps, ["turn_key"], "left", lookup_rows=n_steps)
            .fillna({"step": 0})
            .drop("turn_key")
        )

    def _points(self) -> DataFrame:
        states = self._states()
        is_best = (
            F.col("turn")
            == states.selectExpr("min(struct(-score, turn)).turn").scalar()
        )
        return self._counted(states).select(
            "turn", "n_communities", "n_edges", "modularity", is_best.alias("is_best")
        )

    def _partition(self, state: Row | None) -> DataFrame:
        turn, modularity = (state.turn, state.modularity) if state else ([], None)
        is_cut_later = f"turn > CAST(array({', '.join(f'{score!r}D' for score in turn)}) AS array<double>)"
        edges = filter_edges_keep_vertices(self.cuts, is_cut_later).union(
            self.networks.graph.edges.filter("src = dst")
        )
        components = connected_components(edges if state else edges.limit(0))
        communities = components.selectExpr(
            "id", "component AS community", "n_vertices AS community_size"
        )
        return communities.withColumn("modularity", F.lit(modularity).cast("double"))

    def _counted(self, states: DataFrame) -> DataFrame:
        n_initial_components = self.networks.components.selectExpr(
            "count_if(id = component)"
        ).scalar()
        return states.withColumn(
            "n_communities", (n_initial_components + F.col("n_added")).cast("bigint")
        )

    def _states(self) -> DataFrame:
        """Return the initial state and the state after each turn that splits a piece and leaves at least one edge."""
        m = self.networks.n_links
        turn_stats = self.cuts.groupBy("turn").agg(
            F.expr("count(*) AS n_cut"),
            F.expr("sum(n_new) AS n_new"),
            F.expr(f"sum(square_drop) - {4 * m}BD * sum(n_parted) AS gain"),
        )
        initial_score = 4 * m * m - self.uncut_squares
        initial_state = turn_stats.sparkSession.range(0, 1, 1, 1).selectExpr(
            UNCUT, "0L", "0L", f"{initial_score}BD"
        )
        sum_columns = {"n_gone": "n_cut", "n_added": "n_new", "score": "gain"}
        running_totals = with_running_sums(
            turn_stats.union(initial_state), ["turn"], sum_columns
        )
        return running_totals.filter(
            f"(n_new > 0 OR n_cut = 0) AND n_gone < {m}"
        ).selectExpr(
            "turn",
            "n_added",
            f"CAST({m} - n_gone AS BIGINT) AS n_edges",
            "score",
            f"CAST(score AS DOUBLE) / {4 * m * m}D AS modularity",
        )
