"""An undirected graph represented as an edge DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.plans.joins import HotKeys, lookup_join
from basketweave.plans.limits import BROADCAST_ROWS
from basketweave.plans.lineage import checkpoint_with_metrics

EDGES_PER_MESSAGE_PARTITION = 20_000


def canonicalize_edges(
    pairs: DataFrame, src_col: str = "src", dst_col: str = "dst"
) -> DataFrame:
    """Return ``src, dst`` with the smaller id first, dropping pairs with a null id. Duplicates are kept."""
    return pairs.dropna(subset=[src_col, dst_col]).selectExpr(
        f"least(`{src_col}`, `{dst_col}`) AS src",
        f"greatest(`{src_col}`, `{dst_col}`) AS dst",
    )


def with_text_ids(edges: DataFrame) -> DataFrame:
    """Cast both ids to strings and put the lexicographically smaller one first."""
    string_ids = "CAST(src AS STRING), CAST(dst AS STRING)"
    return edges.withColumns(
        {
            "src": F.expr(f"least({string_ids})"),
            "dst": F.expr(f"greatest({string_ids})"),
        }
    )


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def filter_edges_keep_vertices(edges: DataFrame, condition: str) -> DataFrame:
    """Filter edges by a SQL condition, replacing each rejected edge with self-loops so no vertex is lost."""
    self_loops = "array(struct(src, src AS dst), struct(dst AS src, dst))"
    return edges.selectExpr(
        f"inline(IF({condition}, array(struct(src, dst)), {self_loops}))"
    )


@dataclass(frozen=True)
class Graph:
    """Deduplicated, checkpointed ``edges`` with ``src <= dst``. Ids are integers or strings.

    There is no vertex table, so self-loops are kept to preserve isolated vertices. A *link* is an edge
    that is not a self-loop. ``fingerprint`` is an order-independent hash of the edge set.
    """

    edges: DataFrame
    n_edges: int
    n_links: int
    fingerprint: int

    @classmethod
    def of(cls, pairs: DataFrame, src_col: str = "src", dst_col: str = "dst") -> Graph:
        """Build a graph from id pairs, dropping null ids and deduplicating repeated or reversed pairs."""
        edges = canonicalize_edges(pairs, src_col, dst_col).distinct()
        return cls(
            *checkpoint_with_metrics(
                edges,
                "count(*)",
                "sum(IF(src = dst, 0, 1))",
                "bit_xor(xxhash64(src, dst))",
            )
        )

    @property
    def links(self) -> DataFrame:
        return self.edges.filter("src != dst")

    @property
    def max_vertices(self) -> int:
        return self.n_edges + self.n_links

    @cached_property
    def arcs(self) -> DataFrame:
        """Directed edges as ``id, neighbor``: each link in both directions, and each self-loop once."""
        forward = "struct(src AS id, dst AS neighbor)"
        reverse = "struct(dst AS id, src AS neighbor)"
        return self.edges.selectExpr(
            f"inline(IF(src = dst, array({forward}), array({forward}, {reverse})))"
        )

    @cached_property
    def hubs(self) -> HotKeys:
        """High-degree vertices that need salting to avoid join skew. Computed once for all joins on this graph."""
        return HotKeys(self.arcs, ["id"], self.n_edges)

    def degrees(self) -> DataFrame:
        """Return ``id, degree`` for every vertex, excluding self-loops from the count."""
        return self.arcs.groupBy("id").agg(F.expr("count_if(id != neighbor) AS degree"))

    def adjacency(self) -> DataFrame:
        """Return ``id, neighbors, degree`` for export. A self-loop makes a vertex its own neighbor."""
        adjacency_lists = self.arcs.groupBy("id").agg(
            F.expr("sort_array(collect_list(neighbor)) AS neighbors")
        )
        return adjacency_lists.selectExpr(
            "*", "CAST(size(neighbors) AS BIGINT) AS degree"
        )

    def adjacency_without(
        self, removed: DataFrame, src_col: str = "src", dst_col: str = "dst"
    ) -> DataFrame:
        """Return ``id, neighbors, n_removed`` for every vertex, excluding self-loops and the ``removed`` pairs."""
        cut_edges = (
            canonicalize_edges(removed, src_col, dst_col)
            .distinct()
            .withColumn("is_cut", F.lit(True))
        )
        arcs = self.edges.join(cut_edges, ["src", "dst"], "left").selectExpr(
            "is_cut", "stack(2, src, dst, dst, src) AS (id, neighbor)"
        )
        return arcs.groupBy("id").agg(
            F.expr(
                "sort_array(collect_list(IF(id != neighbor AND is_cut IS NULL, neighbor, NULL))) AS neighbors"
            ),
            F.expr("count_if(id != neighbor AND is_cut) AS n_removed"),
        )

    @cached_property
    def inboxes(self) -> DataFrame:
        """The ``arcs``, partitioned by ``neighbor`` if the vertex state is small enough to broadcast.

        Messages can then be aggregated by recipient without a shuffle.
        """
        if self.max_vertices > BROADCAST_ROWS.of(self.edges):
            # Spark infers this filter only for some joins, and exchange reuse requires identical plans.
            return self.arcs.filter("id IS NOT NULL AND neighbor IS NOT NULL")
        return self.arcs.repartition(
            1 + self.n_edges // EDGES_PER_MESSAGE_PARTITION, "neighbor"
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Join the per-vertex ``state`` to the arcs on ``id``, producing one message per ``neighbor``."""
        return lookup_join(
            self.inboxes, state, ["id"], lookup_rows=self.max_vertices, hot=self.hubs
        )

    @contextmanager
    def sender(self) -> Iterator[Callable[..., DataFrame]]:
        """Yield a ``send`` function for iterative jobs. Pass it ``max_rows`` if the state has several rows per vertex.

        The first time a state is too large to broadcast, the arcs are salted, partitioned, sorted and cached.
        After that, only the state is shuffled. Lost partitions are recomputed from the checkpoint.
        """
        is_salted = bool(self.hubs.pieces)
        join_keys = ["id", "_salt"] if is_salted else ["id"]
        arcs = self.hubs.split(self.arcs, ["id"]) if is_salted else self.arcs
        partitioned_arcs = arcs.repartition(*join_keys).sortWithinPartitions(*join_keys)

        def send(state: DataFrame, max_rows: int | None = None) -> DataFrame:
            if (max_rows or self.max_vertices) <= BROADCAST_ROWS.of(state):
                return (
                    self.arcs.join(F.broadcast(state), "id")
                    if max_rows
                    else self.send(state)
                )
            if not partitioned_arcs.is_cached:
                partitioned_arcs.persist()
            return partitioned_arcs.join(
                self.hubs.copy(state, ["id"]) if is_salted else state, join_keys
            ).drop("_salt")

        try:
            yield send
        finally:
            partitioned_arcs.unpersist()

    def with_ends(
        self,
        edges: DataFrame,
        state: DataFrame,
        endpoints: tuple[str, ...] = ("src", "dst"),
    ) -> DataFrame:
        """Join per-vertex ``state`` to a subset of the edges, adding each column ``c`` as ``src_c`` and ``dst_c``."""
        for endpoint in endpoints:
            renamed = state.toDF(
                *(
                    endpoint if name == "id" else f"{endpoint}_{name}"
                    for name in state.columns
                )
            )
            edges = lookup_join(
                edges, renamed, [endpoint], lookup_rows=self.max_vertices, hot=self.hubs
            )
        return edges
