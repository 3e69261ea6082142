"""Edge betweenness and community detection queries over an edge list with many connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.jobs import graphs as jobs
from basketweave.operators.graphs import betweenness, communities
from basketweave.operators.graphs.components import Networks, connected_components
from basketweave.operators.graphs.divisive import (
    DivisiveClustering,
    remove_max_betweenness_edges,
)
from basketweave.operators.graphs.model import (
    Graph,
    canonicalize_edges,
    get_vertices,
    with_text_ids,
)
from basketweave.operators.graphs.propagation import propagate_labels
from basketweave.plans.joins import union_all
from basketweave.plans.lineage import checkpoint, new_scratch_path
from basketweave.sinks.reports import (
    format_betweenness_lines,
    format_community_lines,
    write_lines,
)
from basketweave.sources.formats import parse_edges
from basketweave.sources.tables import read_table, table_path

WANTED_COMMUNITY_SIZE = 8
LARGEST_COMMUNITY_SIZE = 12


def _read_edges(
    spark: SparkSession, data_dir: str, numeric_ids: bool = True
) -> DataFrame:
    return (
        parse_edges(read_table(spark, data_dir, "edge_lines"), numeric_ids)
        .filter("is_valid")
        .select("src", "dst")
    )


def _load_networks(spark: SparkSession, data_dir: str) -> Networks:
    return Networks.of(Graph.of(_read_edges(spark, data_dir)))


def _load_string_id_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(_read_edges(spark, data_dir, numeric_ids=False))


def _write_and_read_lines(lines_df: DataFrame, name: str) -> DataFrame:
    path = new_scratch_path(lines_df.sparkSession, name)
    write_lines(lines_df, path)
    return lines_df.sparkSession.read.text(path).toDF("line")


def label_propagation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities after five label propagation iterations, and write them one per line."""
    return jobs.find_label_communities(
        spark,
        table_path(data_dir, "edge_lines"),
        new_scratch_path(spark, "communities"),
    )


def edge_betweenness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges ranked by exact betweenness, and write them one per line."""
    return jobs.score_edges(
        spark,
        table_path(data_dir, "edge_lines"),
        new_scratch_path(spark, "betweenness"),
    )


def girvan_newman_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-modularity Girvan-Newman communities, and write them with the original graph's betweenness."""
    output_dir = new_scratch_path(spark, "divisive")
    return jobs.find_divisive_communities(
        spark, table_path(data_dir, "edge_lines"), output_dir, output_dir
    )


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the integer edges and cast their IDs to strings, lexicographically smaller endpoint first."""
    return with_text_ids(canonicalize_edges(_read_edges(spark, data_dir)).distinct())


def vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertex IDs as raw strings."""
    return get_vertices(_read_edges(spark, data_dir, numeric_ids=False))


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge in both directions, deduplicated."""
    return _load_string_id_graph(spark, data_dir).arcs.toDF("src", "dst")


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's distinct neighbors and degree."""
    return _load_string_id_graph(spark, data_dir).adjacency()


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's label after five label propagation iterations."""
    return propagate_labels(_load_string_id_graph(spark, data_dir))


def group_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and sorted members of each connected component."""
    components = connected_components(_read_edges(spark, data_dir))
    return communities.list_members(
        components.withColumnRenamed("component", "community")
    )


def sort_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the connected components, ordered by size and then by first member."""
    return communities.number_communities(group_communities(spark, data_dir))


def sink_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the connected components one per line and read them back."""
    return _write_and_read_lines(
        format_community_lines(sort_communities(spark, data_dir)), "networks"
    )


def modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline modularity for any clustering, treating each connected component as one community."""
    graph = Graph.of(_read_edges(spark, data_dir))
    baseline_partition = checkpoint(
        connected_components(graph.edges).withColumnRenamed("component", "community")
    )
    return communities.summarize_partition(graph, baseline_partition)


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness of each edge, using integer vertex IDs."""
    return betweenness.edge_betweenness(_load_networks(spark, data_dir))


def rank_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edges by betweenness."""
    return betweenness.rank_edges(edge_betweenness(spark, data_dir))


def sink_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked edges one per line and read them back."""
    return _write_and_read_lines(
        format_betweenness_lines(rank_edges(spark, data_dir)), "edge-ranking"
    )


def filter_max_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges tied for the highest betweenness."""
    flagged_edges = betweenness.flag_max_score(
        edge_betweenness(spark, data_dir), "betweenness"
    )
    return flagged_edges.filter("is_highest").drop("is_highest")


def vertex_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's betweenness, closeness and eccentricity within its connected component."""
    return betweenness.vertex_centrality(
        _load_networks(spark, data_dir)
    ).withColumnRenamed("id", "vertex")


def girvan_newman_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's betweenness before and after removing the highest-betweenness edges."""
    return with_text_ids(remove_max_betweenness_edges(_load_networks(spark, data_dir)))


def girvan_newman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's community in the highest-modularity partition of one Girvan-Newman run over all components."""
    return DivisiveClustering.of(_load_networks(spark, data_dir)).best_partition()


def girvan_newman_cut_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's community at the Girvan-Newman step where the mean community size is about eight."""
    networks = _load_networks(spark, data_dir)
    return DivisiveClustering.of(networks).partition_into(
        networks.components.count() // WANTED_COMMUNITY_SIZE
    )


def girvan_newman_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return modularity by number of communities over the full Girvan-Newman run."""
    return DivisiveClustering.of(_load_networks(spark, data_dir)).curve()


def girvan_newman_cut_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Girvan-Newman step that removes each edge, with its betweenness initially and at removal."""
    return DivisiveClustering.of(_load_networks(spark, data_dir)).cut_order()


def girvan_newman_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every community in the Girvan-Newman dendrogram, with its parent and the step at which it split off."""
    return jobs.build_hierarchy(
        spark, table_path(data_dir, "edge_lines"), new_scratch_path(spark, "hierarchy")
    ).tree


def girvan_newman_bounded_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the stored dendrogram to return each vertex's largest community of at most twelve members."""
    hierarchy_dir = new_scratch_path(spark, "hierarchy")
    jobs.build_hierarchy(spark, table_path(data_dir, "edge_lines"), hierarchy_dir)
    return jobs.cut_hierarchy(
        spark, hierarchy_dir, hierarchy_dir, max_size=LARGEST_COMMUNITY_SIZE
    )


def girvan_newman_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's community, running Girvan-Newman on each connected component independently."""
    graph = Graph.of(_read_edges(spark, data_dir))
    return jobs.divide_with_resume(
        graph, new_scratch_path(spark, "networks")
    ).withColumnRenamed("id", "vertex")


def community_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label propagation and Girvan-Newman by community count, largest community size and modularity."""
    graph = Graph.of(with_text_ids(_read_edges(spark, data_dir)))
    partitions = {
        "label_propagation": propagate_labels(graph, loops_vote=False),
        "girvan_newman": checkpoint(
            DivisiveClustering.of(Networks.of(graph)).best_partition()
        ),
    }
    summaries = union_all(
        communities.summarize_partition(graph, partition).selectExpr(
            f"'{name}' AS approach", "* EXCEPT (inner_edges)"
        )
        for name, partition in partitions.items()
    )
    return summaries.filter("modularity IS NOT NULL")
