"""Streaming jobs that incrementally maintain vertex degrees and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.graphs.components import connected_components
from basketweave.operators.graphs.model import Graph, canonicalize_edges
from basketweave.plans.joins import HotKeys, lookup_join, union_all
from basketweave.plans.lineage import (
    IterationCheckpointer,
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from basketweave.sinks.versioned import VersionedTable
from basketweave.sources.formats import parse_edges
from basketweave.streaming.job import StreamJob
from basketweave.streaming.state import KeyedState

COMPONENT_TOTAL_COLUMNS = ("component", "n_vertices", "n_links")


def union_link_events(
    friendships_df: DataFrame, unfriendings_df: DataFrame
) -> DataFrame:
    """Union friendship and unfriending events into one stream, where each row has ``linked_at`` or ``ended_at``."""
    return friendships_df.unionByName(unfriendings_df, allowMissingColumns=True)


class FriendDegrees(StreamJob):
    """Maintain each linked pair's ``is_active`` status, and derive member degrees, from ``union_link_events``.

    Events may arrive out of order. Only a pair's latest ``linked_at`` and latest ``ended_at`` matter,
    and the pair is inactive if they are equal.
    """

    keys = ("src", "dst")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        events_by_pair = stream_df.filter("member_id != friend_id").groupBy(
            F.expr("least(member_id, friend_id) AS src"),
            F.expr("greatest(member_id, friend_id) AS dst"),
        )
        latest_df = events_by_pair.agg(
            F.expr("max(linked_at) AS linked_at"), F.expr("max(ended_at) AS ended_at")
        )
        linked_df = latest_df.filter("linked_at IS NOT NULL")
        return linked_df.selectExpr(
            "*", "coalesce(linked_at > ended_at, true) AS is_active"
        )

    def active_edges(self) -> DataFrame:
        """Return ``src, dst`` for all currently active friendships."""
        return self.table.read().filter("is_active").select(*self.keys)

    def result(self) -> DataFrame:
        endpoints_df = self.table.read().selectExpr(
            "explode(array(src, dst)) AS member_id", "is_active"
        )
        return endpoints_df.groupBy("member_id").agg(
            F.expr("count_if(is_active) AS degree"),
            F.expr("count_if(NOT is_active) AS n_ended"),
        )


class IncrementalComponents(StreamJob):
    """Maintain connected components and their vertex and edge counts from edge-list lines, using union-find.

    ``vertices`` has one row per vertex, with the ``label`` of the component it first joined. ``table`` maps
    each label to the ``parent`` it was merged into; a root label is its own parent and holds the component's
    id and totals. Union by size keeps the tree depth at most logarithmic, and a merge rewrites one row per
    component regardless of its vertex count.

    Each batch reads only the previous batch's changes from the stored tables. Previously seen edges and
    parent pointers are kept in Spark's state store, and connected components are computed only on the
    small contracted graph of new edges between components.
    """

    keys = ("label",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.vertices = VersionedTable(spark, f"{path}/vertices", ["id"])
        self.forest = KeyedState(f"{path}/forest", "label")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return canonicalize_edges(
            parse_edges(stream_df).filter("is_valid")
        ).dropDuplicates()

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_graph = Graph.of(batch_df)
        if self.table.version >= batch_id:
            return
        endpoints_df = self._with_roots(
            batch_graph.arcs.groupBy("id").agg(
                F.expr("count_if(id < neighbor) AS n_added")
            ),
            batch_id,
        )
        roots_df, n_roots = checkpoint_with_count(
            endpoints_df.groupBy("label").agg(
                F.expr("every(parent IS NULL) AS is_new"),
                F.expr("coalesce(max(component), label) AS component"),
                F.expr("coalesce(max(n_vertices), 1) AS n_vertices"),
                F.expr("coalesce(max(n_links), 0) + sum(n_added) AS n_links"),
            )
        )
        root_edges_df = batch_graph.with_ends(
            batch_graph.edges, endpoints_df.select("id", "label")
        ).select("src_label", "dst_label")
        root_components_df = connected_components(
            root_edges_df.toDF("src", "dst"), batch_graph.n_edges
        )
        assigned_roots_df = checkpoint(
            roots_df.join(
                root_components_df.selectExpr("id AS label", "component AS whole"),
                "label",
            )
        )
        component_totals_df = assigned_roots_df.groupBy("whole").agg(
            F.expr("min(struct(is_new, -n_vertices, label)).label AS parent"),
            F.expr("min(component) AS component"),
            F.expr("sum(n_vertices) AS n_vertices"),
            F.expr("sum(n_links) AS n_links"),
        )
        merged_df = lookup_join(
            assigned_roots_df.select("whole", "label", "is_new"),
            component_totals_df,
            ["whole"],
            lookup_rows=n_roots,
        )
        self.vertices.append(
            merged_df.filter("is_new").selectExpr("label AS id", "parent AS label"),
            batch_id,
        )
        total_exprs = (
            f"IF(label = parent, {name}, NULL) AS {name}"
            for name in COMPONENT_TOTAL_COLUMNS
        )
        super().commit(
            merged_df.filter("NOT is_new OR label = parent").selectExpr(
                "label", "parent", *total_exprs
            ),
            batch_id,
        )

    def close(self) -> None:
        self.forest.close()

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter("label = parent")
            .select(*COMPONENT_TOTAL_COLUMNS)
            .withColumnRenamed("n_links", "n_edges")
        )

    def memberships(self) -> DataFrame:
        """Return ``id, component`` for every vertex, using pointer jumping to halve the tree depth with each join."""
        version = self.table.version
        checkpointer = IterationCheckpointer()
        n_changed = 1
        labels_df = self.table.read(version).select("label", "parent", "component")
        while n_changed:
            parents_df = labels_df.toDF("parent", "grandparent", "component")
            joined_df = lookup_join(labels_df.drop("component"), parents_df, ["parent"])
            joined_df, n_changed = checkpointer.stage_measured(
                joined_df, "sum(IF(parent = grandparent, 0, 1))"
            )
            labels_df = joined_df.selectExpr(
                "label", "grandparent AS parent", "component"
            )
        return lookup_join(self.vertices.read(version), labels_df, ["label"]).select(
            "id", "component"
        )

    def _with_roots(self, endpoints_df: DataFrame, batch_id: int) -> DataFrame:
        """Join each ``id`` to the row of its root label. A new vertex is its own label, with a null parent."""
        pending_df = endpoints_df.withColumn("label", F.col("id"))
        if not batch_id:
            return checkpoint(
                pending_df.withColumns(
                    dict.fromkeys(
                        ("parent", *COMPONENT_TOTAL_COLUMNS), F.lit(None).cast("bigint")
                    )
                )
            )
        vertex_parents_df = (
            self.vertices.changes(batch_id - 1)
            .filter("id != label")
            .toDF("label", "parent")
        )
        self.forest.put(
            self.table.changes(batch_id - 1).unionByName(
                vertex_parents_df, allowMissingColumns=True
            ),
            batch_id - 1,
        )

        (pending_df, n_pending), resolved_dfs = checkpoint_with_count(pending_df), []
        while n_pending or not resolved_dfs:
            state_df = self.forest.get(pending_df)
            hot_keys = HotKeys(pending_df, ["label"], n_pending)
            joined_df = lookup_join(
                pending_df,
                state_df,
                ["label"],
                "left",
                lookup_rows=n_pending,
                hot=hot_keys,
            )
            joined_df, n_pending = checkpoint_with_metrics(
                joined_df, "sum(IF(parent != label, 1, 0))"
            )
            resolved_dfs.append(joined_df.filter("parent IS NULL OR parent = label"))
            pending_df = joined_df.filter("parent != label").selectExpr(
                *endpoints_df.columns, "parent AS label"
            )
        return union_all(resolved_dfs)
