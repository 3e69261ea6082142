"""Social graph analytics jobs over Parquet tables of friendship and unfriending events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators.graphs.agreement import compare_clusterings
from basketweave.operators.graphs.cores import core_numbers
from basketweave.operators.graphs.evolution import YearlySnapshots, compute_edge_states
from basketweave.operators.graphs.model import Graph
from basketweave.operators.graphs.pagerank import pagerank
from basketweave.operators.graphs.propagation import propagate_labels
from basketweave.operators.graphs.suggesting import suggest_links
from basketweave.operators.graphs.triangles import Triangles
from basketweave.plans.lineage import checkpoint
from basketweave.sinks.reports import write_table
from basketweave.sources.tables import read_with_schema


def _read_friendship_graph(spark: SparkSession, friendship_path: str) -> Graph:
    return Graph.of(
        read_with_schema(spark, friendship_path, "friendships"),
        "member_id",
        "friend_id",
    )


def _read_friendship_events(
    spark: SparkSession, friendship_path: str, unfriending_path: str
) -> DataFrame:
    unfriendings = read_with_schema(spark, unfriending_path, "unfriendings")
    return read_with_schema(spark, friendship_path, "friendships").unionByName(
        unfriendings, allowMissingColumns=True
    )


def trace_communities(
    spark: SparkSession, friendship_path: str, unfriending_path: str, output_path: str
) -> DataFrame:
    """Write the communities in each year-end snapshot of the graph, along with their predecessors."""
    evolution = YearlySnapshots.yearly(
        _read_friendship_events(spark, friendship_path, unfriending_path)
    ).trace_communities()
    return write_table(
        evolution.withColumnRenamed("year", "snapshot_year"), f"{output_path}/evolution"
    )


def compare_with_clubs(
    spark: SparkSession, friendship_path: str, member_path: str, output_path: str
) -> DataFrame:
    """Write the agreement between label propagation communities and the members' declared clubs."""
    clubs = read_with_schema(spark, member_path, "members").selectExpr(
        "member_id AS id", "club_id AS label"
    )
    agreement = compare_clusterings(
        propagate_labels(_read_friendship_graph(spark, friendship_path)), clubs
    )
    return write_table(
        agreement.withColumnRenamed("top_label", "top_club"), f"{output_path}/agreement"
    )


def find_overlapping_communities(
    spark: SparkSession, friendship_path: str, output_path: str
) -> DataFrame:
    """Write the communities formed by adjacent friendship triangles. A member can belong to several."""
    memberships = Triangles.of(
        _read_friendship_graph(spark, friendship_path)
    ).communities()
    return write_table(
        memberships.withColumnRenamed("id", "member_id"), f"{output_path}/memberships"
    )


def introduce_members(
    spark: SparkSession,
    friendship_path: str,
    unfriending_path: str,
    output_path: str,
    top: int = 10,
) -> DataFrame:
    """Write each member's top friend suggestions, ranked by mutual friend count. Former friends are excluded."""
    edges = checkpoint(
        compute_edge_states(
            _read_friendship_events(spark, friendship_path, unfriending_path)
        )
    )
    suggestions = suggest_links(
        Graph.of(edges.filter("is_active")), top, former=edges.filter("NOT is_active")
    )
    output_df = suggestions.toDF(
        "member_id", "suggestion_rank", "suggested_id", "n_mutual"
    )
    return write_table(output_df, f"{output_path}/suggestions")


def measure_cohesion(
    spark: SparkSession, friendship_path: str, output_path: str
) -> DataFrame:
    """Write each member's degree, triangle count, clustering coefficient and core number."""
    graph = _read_friendship_graph(spark, friendship_path)
    metrics = Triangles.of(graph).clustering().join(core_numbers(graph), "id")
    return write_table(
        metrics.withColumnRenamed("id", "member_id"), f"{output_path}/cohesion"
    )


def rank_members(
    spark: SparkSession, friendship_path: str, output_path: str, damping: float = 0.85
) -> DataFrame:
    """Write each member's PageRank score."""
    scores = pagerank(_read_friendship_graph(spark, friendship_path), damping)
    return write_table(
        scores.withColumnRenamed("id", "member_id"), f"{output_path}/pagerank"
    )
