"""Queries over the social graph, which is mostly one giant component, and over basket co-occurrence graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.jobs import social
from basketweave.jobs.graphs import label_with_resume
from basketweave.operators.baskets.affinity import find_affinity_pairs
from basketweave.operators.baskets.model import Baskets
from basketweave.operators.baskets.overlap import find_overlapping_baskets
from basketweave.operators.graphs import communities, components
from basketweave.operators.graphs.agglomerative import maximize_modularity
from basketweave.operators.graphs.betweenness import estimate_betweenness
from basketweave.operators.graphs.bridges import find_bridges
from basketweave.operators.graphs.components import Networks
from basketweave.operators.graphs.divisive import DivisiveClustering
from basketweave.operators.graphs.model import Graph, canonicalize_edges, get_vertices
from basketweave.operators.graphs.paths import MultiSourceBFS
from basketweave.operators.graphs.propagation import infer_labels, propagate_labels
from basketweave.operators.graphs.reach import estimate_reach
from basketweave.operators.graphs.thinning import split_largest_component
from basketweave.plans.lineage import checkpoint, new_scratch_path
from basketweave.queries.baskets import PURCHASE_SUPPORT
from basketweave.queries.inputs import read_purchase_baskets, read_visit_pairs
from basketweave.sources.tables import read_table, table_path

MIN_SHARED_REVIEWS = 7
MIN_SHARED_VISITS = 4
MIN_PRODUCT_LIFT = 2

# Hold out every fifth member's club label so that predictions can be validated against it.
HAS_KNOWN_CLUB = "(club_id IS NOT NULL AND member_id % 5 != 0)"


def _load_friendship_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(
        read_table(spark, data_dir, "friendships"), "member_id", "friend_id"
    )


def _run_landmark_bfs(spark: SparkSession, data_dir: str) -> MultiSourceBFS:
    landmarks = (
        read_table(spark, data_dir, "members")
        .filter("is_landmark")
        .selectExpr("member_id AS id")
    )
    return MultiSourceBFS.run(_load_friendship_graph(spark, data_dir), landmarks)


def _rename_id_to_member_id(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("id", "member_id")


def _get_job_paths(
    spark: SparkSession, data_dir: str, *further_tables: str
) -> list[str]:
    """Return the input paths for ``friendships`` and any additional tables, followed by a new output path."""
    return [
        *(table_path(data_dir, name) for name in ("friendships", *further_tables)),
        new_scratch_path(spark, "social"),
    ]


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's distinct friends and degree."""
    return _rename_id_to_member_id(_load_friendship_graph(spark, data_dir).adjacency())


def remove_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all ended friendships and return each member's remaining friends and removed edge count."""
    unfriendings = read_table(spark, data_dir, "unfriendings")
    return _rename_id_to_member_id(
        _load_friendship_graph(spark, data_dir).adjacency_without(
            unfriendings, "member_id", "friend_id"
        )
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's connected component and its size."""
    edges = canonicalize_edges(
        read_table(spark, data_dir, "friendships"), "member_id", "friend_id"
    )
    return components.connected_components(edges).selectExpr(
        "id AS member_id", "component", "n_vertices AS component_size"
    )


def bfs_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each landmark's shortest-path DAG, with the distance to each edge's child vertex."""
    return _run_landmark_bfs(spark, data_dir).steps()


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and shortest-path count from each landmark to every reachable member."""
    return _run_landmark_bfs(spark, data_dir).reached()


def landmark_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, shortest-path parents and path count from each landmark to every reachable member."""
    return _rename_id_to_member_id(
        _run_landmark_bfs(spark, data_dir).with_parents()
    ).withColumnRenamed("root", "root_id")


def landmark_edge_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's credit per landmark: its betweenness contribution from that landmark's shortest paths."""
    return (
        _run_landmark_bfs(spark, data_dir)
        .credits()
        .toDF("root_id", "parent_id", "child_id", "credit")
    )


def edge_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landmark's credits keyed by undirected edge, so they can be aggregated into betweenness."""
    credits = _run_landmark_bfs(spark, data_dir).credits()
    return credits.selectExpr(
        "root",
        "least(parent, child) AS src",
        "greatest(parent, child) AS dst",
        "credit",
    )


def bridge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridges (edges whose removal disconnects a component) and their exact betweenness."""
    return find_bridges(Networks.of(_load_friendship_graph(spark, data_dir)))


def approx_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness of each friendship edge, sampling BFS roots in large components."""
    return estimate_betweenness(Networks.of(_load_friendship_graph(spark, data_dir)))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of members reachable from each member within one, two and three hops."""
    return _rename_id_to_member_id(
        estimate_reach(_load_friendship_graph(spark, data_dir))
    )


def label_propagation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's community after five label propagation iterations, checkpointing each iteration."""
    return _rename_id_to_member_id(
        label_with_resume(
            _load_friendship_graph(spark, data_dir), new_scratch_path(spark, "labels")
        )
    )


def community_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the friendship edges within and between label propagation communities."""
    graph = _load_friendship_graph(spark, data_dir)
    return communities.shrink_to_communities(graph, propagate_labels(graph))


def club_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each declared club's modularity contribution, treating members without a club as one extra group."""
    graph = _load_friendship_graph(spark, data_dir)
    clubs = read_table(spark, data_dir, "members").selectExpr(
        "member_id AS id", "club_id AS community"
    )
    partition = checkpoint(get_vertices(graph.edges).join(clubs, "id", "left"))
    return communities.score_communities(graph, partition).withColumnRenamed(
        "community", "club_id"
    )


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected, high-modularity communities through local vertex moves and community merges."""
    return _rename_id_to_member_id(
        maximize_modularity(_load_friendship_graph(spark, data_dir))
    )


def girvan_newman_large_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's community after splitting the giant component by approximate betweenness."""
    return _rename_id_to_member_id(
        split_largest_component(_load_friendship_graph(spark, data_dir))
    )


def infer_member_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each missing or held-out club label from the clubs of the member's friends."""
    members = read_table(spark, data_dir, "members")
    seed_labels = members.filter(HAS_KNOWN_CLUB).selectExpr(
        "member_id AS id", "club_id AS label"
    )
    predictions = infer_labels(
        _load_friendship_graph(spark, data_dir), seed_labels
    ).toDF("member_id", "predicted_club")
    return (
        members.filter(f"NOT {HAS_KNOWN_CLUB}")
        .select("member_id")
        .join(predictions, "member_id", "left")
    )


def community_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities in each year-end snapshot of the graph, each matched to its predecessor."""
    return social.trace_communities(
        spark, *_get_job_paths(spark, data_dir, "unfriendings")
    )


def community_club_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's most common declared club and the overall agreement between communities and clubs."""
    return social.compare_with_clubs(spark, *_get_job_paths(spark, data_dir, "members"))


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each triangle-based (clique percolation) community and each member's community count."""
    return social.find_overlapping_communities(spark, *_get_job_paths(spark, data_dir))


def suggest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's top ten friend suggestions, ranked by current mutual friend count."""
    return social.introduce_members(
        spark, *_get_job_paths(spark, data_dir, "unfriendings")
    )


def member_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's triangle count, clustering coefficient and core number to distinguish core from periphery."""
    return social.measure_cohesion(spark, *_get_job_paths(spark, data_dir))


def member_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's PageRank as a measure of influence."""
    return social.rank_members(spark, *_get_job_paths(spark, data_dir))


def co_reviewer_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users who reviewed at least seven of the same businesses."""
    review_baskets = Baskets.of(
        read_table(spark, data_dir, "reviews"), "user_id", "business_id"
    )
    return find_overlapping_baskets(review_baskets, MIN_SHARED_REVIEWS)


def co_visitor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run label propagation on the graph that links users who visited at least four of the same businesses."""
    visit_baskets = Baskets.of(
        read_visit_pairs(spark, data_dir), "user_id", "business_id"
    )
    graph = Graph.of(find_overlapping_baskets(visit_baskets, MIN_SHARED_VISITS))
    user_communities = graph.degrees().join(
        communities.with_community_size(graph, propagate_labels(graph)), "id"
    )
    return user_communities.selectExpr(
        "id AS user_id", "degree", "community", "community_size"
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products for shelf placement by running Girvan-Newman on co-purchase pairs with a minimum lift of 2."""
    graph = Graph.of(
        find_affinity_pairs(
            read_purchase_baskets(spark, data_dir), PURCHASE_SUPPORT, MIN_PRODUCT_LIFT
        )
    )
    partition = DivisiveClustering.of(Networks.of(graph)).best_partition()
    return partition.selectExpr("id AS product_id", "community", "community_size")
