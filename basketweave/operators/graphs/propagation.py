"""Community detection by synchronous label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.components import connected_components
from basketweave.operators.graphs.model import Graph
from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint

DEFAULT_ROUNDS = 5
ROUNDS_PER_CHECKPOINT = 5

# Vote weight of a neighbor with an inferred label. Known labels have weight 1.
INFERRED_LABEL_WEIGHT = 0.5


def select_top_label(votes: DataFrame, key_col: str = "id") -> DataFrame:
    """Return the ``label`` with the highest total ``weight`` per ``key_col``, breaking ties by smallest label.

    Both steps use partial aggregation, so a high-degree vertex's votes are never collected in a single task.
    """
    label_weights = votes.groupBy(key_col, "label").agg(F.expr("sum(weight) AS weight"))
    return label_weights.groupBy(key_col).agg(
        F.expr("min(struct(-weight, label)).label AS label")
    )


def build_initial_votes(graph: Graph) -> DataFrame:
    """Return the first-round messages, skipping the ``graph.send`` join because each label is its vertex's id."""
    return graph.inboxes.selectExpr("*", "id AS label")


def update_labels(messages: DataFrame, loops_vote: bool = True) -> DataFrame:
    """Return ``id, label``, assigning each vertex the most frequent label in its incoming messages.

    If ``loops_vote`` is false, self-loops vote with zero weight, so isolated vertices keep their labels.
    """
    return select_top_label(
        messages.selectExpr(
            "neighbor AS id", "label", f"IF(id = neighbor, {loops_vote:d}, 1) AS weight"
        )
    )


def propagate_labels(
    graph: Graph, rounds: int = DEFAULT_ROUNDS, loops_vote: bool = True
) -> DataFrame:
    """Run exactly ``rounds`` rounds of label propagation and return a checkpoint of ``id, community``.

    Several rounds share one query plan, so Spark shuffles the edges once and reuses that exchange.
    """
    if rounds < 1:
        raise ValueError(f"rounds must be positive, not {rounds}")
    labels = update_labels(build_initial_votes(graph), loops_vote)
    for completed_rounds in range(1, rounds):
        if completed_rounds % ROUNDS_PER_CHECKPOINT == 0:
            labels = checkpoint(labels)
        labels = update_labels(graph.send(labels), loops_vote)
    return checkpoint(labels.withColumnRenamed("label", "community"))


def infer_labels(graph: Graph, known_labels: DataFrame, rounds: int = 2) -> DataFrame:
    """Infer ``id, label`` for the unlabelled vertices of each component that has at least one known label.

    Each vertex takes the weighted plurality label of its neighbors, with inferred labels voting from the
    second round onward. Vertices not reached fall back to the most frequent known label in their component.
    """
    known_labels = checkpoint(known_labels.selectExpr("id", "label", "1D AS weight"))
    inferred = known_labels.limit(0).drop("weight")
    for _ in range(rounds):
        voters = known_labels.union(
            inferred.withColumn("weight", F.lit(INFERRED_LABEL_WEIGHT))
        )
        votes = (
            graph.send(voters)
            .filter("id != neighbor")
            .selectExpr("neighbor AS id", "label", "weight")
        )
        inferred = checkpoint(
            select_top_label(votes).join(known_labels, "id", "left_anti")
        )

    vertices = checkpoint(
        connected_components(graph.edges)
        .select("id", "component")
        .join(known_labels, "id", "left")
    )
    fallback_labels = select_top_label(
        vertices.filter("label IS NOT NULL"), "component"
    ).withColumnRenamed("label", "usual")
    unlabelled = vertices.filter("label IS NULL").select("id", "component")
    reachable = lookup_join(
        unlabelled, fallback_labels, ["component"], lookup_rows=graph.max_vertices
    )
    return reachable.join(inferred, "id", "left").selectExpr(
        "id", "coalesce(label, usual) AS label"
    )
