"""Community detection and betweenness reports on edge lists, including resumable long-running jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators.graphs.betweenness import edge_betweenness, rank_edges
from basketweave.operators.graphs.communities import (
    list_members,
    number_communities,
    with_community_size,
)
from basketweave.operators.graphs.components import Networks
from basketweave.operators.graphs.divisive import DivisiveClustering
from basketweave.operators.graphs.hierarchy import Dendrogram
from basketweave.operators.graphs.model import Graph, get_vertices
from basketweave.operators.graphs.propagation import (
    DEFAULT_ROUNDS,
    update_labels,
    build_initial_votes,
    propagate_labels,
)
from basketweave.plans.joins import lookup_join
from basketweave.plans.limits import DIVISION_TASK_EDGES
from basketweave.plans.tasks import task_count
from basketweave.sinks.quarantine import get_valid_rows
from basketweave.sinks.reports import (
    format_betweenness_lines,
    format_community_lines,
    write_lines,
    write_table,
)
from basketweave.sinks.versioned import VersionedTable
from basketweave.sources.formats import parse_edges
from basketweave.sources.lines import read_feed

WAVE_EDGES_PER_CORE = 500_000


def _read_graph(
    spark: SparkSession,
    edge_path: str,
    output_path: str,
    numeric_ids: bool,
    strict: bool,
) -> Graph:
    parsed = read_feed(spark, edge_path, lambda lines: parse_edges(lines, numeric_ids))
    return Graph.of(get_valid_rows(parsed, f"{output_path}/quarantine", strict))


def find_label_communities(
    spark: SparkSession, edge_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Run five rounds of label propagation on an edge list with string IDs and write the communities."""
    graph = _read_graph(spark, edge_path, output_path, numeric_ids=False, strict=strict)
    communities = number_communities(list_members(propagate_labels(graph)))
    write_lines(format_community_lines(communities, ", "), f"{output_path}/communities")
    return communities


def score_edges(
    spark: SparkSession, edge_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Write the edges of an integer edge list in descending order of exact betweenness."""
    graph = _read_graph(spark, edge_path, output_path, numeric_ids=True, strict=strict)
    return _write_betweenness(edge_betweenness(Networks.of(graph)), output_path)


def find_divisive_communities(
    spark: SparkSession,
    edge_path: str,
    betweenness_path: str,
    community_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write edge betweenness and the highest-modularity Girvan-Newman communities for an integer edge list."""
    clustering = DivisiveClustering.of(
        Networks.of(
            _read_graph(
                spark, edge_path, community_path, numeric_ids=True, strict=strict
            )
        )
    )
    _write_betweenness(clustering.betweenness(), betweenness_path)
    communities = number_communities(
        list_members(clustering.best_partition(), "modularity")
    )
    write_lines(
        format_community_lines(communities, ","), f"{community_path}/communities"
    )
    return communities


def build_hierarchy(
    spark: SparkSession, edge_path: str, output_path: str, strict: bool = False
) -> Dendrogram:
    """Write the Girvan-Newman dendrogram of an integer edge list. Reruns recompute only changed components."""
    components = Networks.of(
        _read_graph(spark, edge_path, output_path, numeric_ids=True, strict=strict)
    )
    cuts_table = VersionedTable(spark, f"{output_path}/cuts")
    previous_cuts = cuts_table.read() if cuts_table.version >= 0 else None
    clustering = DivisiveClustering.of(
        components, previous_cuts, state_path=f"{output_path}/progress"
    )
    cuts_table.replace(clustering.cuts)
    return Dendrogram.of(clustering).write(output_path)


def cut_hierarchy(
    spark: SparkSession,
    hierarchy_path: str,
    output_path: str,
    n_communities: int = 0,
    max_size: int = 0,
) -> DataFrame:
    """Cut a stored dendrogram by community count, max size or modularity (default); write each vertex's community."""
    if n_communities and max_size:
        raise ValueError("choose either n_communities or max_size")
    dendrogram = Dendrogram.read(spark, hierarchy_path)
    if max_size:
        assignments = dendrogram.partition_within(max_size)
    elif n_communities:
        assignments = dendrogram.partition_into(n_communities)
    else:
        assignments = dendrogram.best_partition()
    return write_table(assignments, f"{output_path}/vertices")


def label_vertices(
    spark: SparkSession,
    edge_path: str,
    state_path: str,
    output_path: str,
    strict: bool = False,
) -> None:
    """Write each vertex's label propagation community, resuming from the last saved round after a restart."""
    graph = _read_graph(spark, edge_path, output_path, numeric_ids=True, strict=strict)
    label_with_resume(graph, state_path).write.parquet(
        f"{output_path}/vertices", mode="overwrite"
    )


def divide_networks(
    spark: SparkSession,
    edge_path: str,
    state_path: str,
    output_path: str,
    wave_edges: int = 0,
    strict: bool = False,
) -> None:
    """Write each vertex's Girvan-Newman community within its connected component. Restarts skip finished components."""
    graph = _read_graph(spark, edge_path, output_path, numeric_ids=True, strict=strict)
    divide_with_resume(graph, state_path, wave_edges).write.parquet(
        f"{output_path}/vertices", mode="overwrite"
    )


def _write_betweenness(scores: DataFrame, output_path: str) -> DataFrame:
    ranked = rank_edges(scores)
    write_lines(format_betweenness_lines(ranked), f"{output_path}/betweenness")
    return ranked


def _open_progress_table(
    graph: Graph, state_path: str, job_name: str
) -> VersionedTable:
    """Open a job's progress table. Its path includes the graph fingerprint, so changed input starts from scratch."""
    return VersionedTable(
        graph.edges.sparkSession,
        f"{state_path}/{job_name}-{graph.fingerprint % 2**64:016x}",
        ["id"],
    )


def label_with_resume(
    graph: Graph, state_path: str, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Run label propagation, saving each completed round. Return ``id, community, community_size, is_settled``."""
    if rounds < 1:
        raise ValueError(f"rounds must be positive, not {rounds}")
    labels_table = _open_progress_table(graph, state_path, "labels")
    with graph.sender() as send_messages:
        for round_num in range(max(labels_table.version, 0) + 1, rounds + 1):
            labels_table.replace(
                update_labels(
                    send_messages(labels_table.read())
                    if round_num > 1
                    else build_initial_votes(graph)
                ),
                round_num,
            )
    previous_labels = (
        labels_table.read(rounds - 1)
        if rounds > 1
        else get_vertices(graph.edges).selectExpr("id", "id AS label")
    )
    assignments = with_community_size(
        graph, labels_table.read(rounds).withColumnRenamed("label", "community")
    )
    return assignments.join(previous_labels, "id").selectExpr(
        "id", "community", "community_size", "community = label AS is_settled"
    )


def divide_with_resume(
    graph: Graph, state_path: str, edges_per_wave: int | None = None
) -> DataFrame:
    """Find the best Girvan-Newman partition of each connected component. Return ``id, network, community, modularity``.

    Components are processed in batches of about ``edges_per_wave`` edges (a few minutes of work by default),
    and each completed batch is committed to a table. Components too large for a single task run last so that
    they do not block the others. A restarted run processes only the components missing from the table, and
    resumes the large ones from their last saved cut.
    """
    results_table = _open_progress_table(graph, state_path, "communities")
    components = Networks.of(graph)
    if results_table.version >= 0:
        completed_ids = results_table.read().filter("id = network").select("network")
        components = components.with_links(
            lookup_join(components.links, completed_ids, ["network"], "left_anti")
        )
        if not components.n_links:
            return results_table.read()

    max_task_edges = DIVISION_TASK_EDGES.of(graph.edges)
    n_small_batches = max(
        1,
        math.ceil(
            components.n_links
            / (edges_per_wave or WAVE_EDGES_PER_CORE * task_count(graph.edges))
        ),
    )
    batch_filters = [
        f"n_edges <= {max_task_edges} AND pmod(xxhash64(network), {n_small_batches}) = {batch_id}"
        for batch_id in range(n_small_batches)
    ]
    if components.largest > max_task_edges:
        batch_filters.append(f"n_edges > {max_task_edges}")
    for batch_filter in batch_filters:
        batch = (
            components
            if len(batch_filters) == 1
            else components.with_links(components.links.filter(batch_filter))
        )
        assignments = DivisiveClustering.of(
            batch, state_path=state_path
        ).best_per_network()
        if results_table.version < 0:
            assignments = assignments.union(
                components.components.filter("n_edges = 0").selectExpr(
                    "id", "id", "id", "NULL"
                )
            )
        results_table.append(assignments)
    return results_table.read()
