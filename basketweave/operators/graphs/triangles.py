"""Triangle enumeration, clustering coefficients and clique percolation communities (Palla et al., 2005)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.graphs.components import connected_components
from basketweave.operators.graphs.model import Graph
from basketweave.plans.joins import lookup_join, with_group_totals
from basketweave.plans.lineage import checkpoint, checkpoint_with_count


@dataclass(frozen=True)
class Triangles:
    """A graph's ``degrees``, and its edges as ``arcs`` (``tail, head, link``) directed towards the higher degree.

    Each triangle is found once, from its lowest-degree vertex. Out-degree is at most the square root
    of twice the edge count, so a hub's neighbours are never collected or enumerated in pairs.
    """

    graph: Graph
    degrees: DataFrame
    arcs: DataFrame

    @classmethod
    def of(cls, graph: Graph) -> Triangles:
        degrees = checkpoint(graph.degrees())
        src_is_tail = "src_degree <= dst_degree"
        arcs = graph.with_ends(graph.links, degrees).selectExpr(
            f"IF({src_is_tail}, src, dst) AS tail",
            f"IF({src_is_tail}, dst, src) AS head",
            "monotonically_increasing_id() AS link",
        )
        return cls(graph, degrees, checkpoint(arcs))

    def listed(self) -> DataFrame:
        """Return each triangle's vertices ``a, b, c`` and edge ids ``ab, ac, bc``."""
        grouped = self.arcs.groupBy("tail").agg(
            F.expr("sort_array(collect_list(struct(head, link))) AS out")
        )
        adjacency = checkpoint(
            grouped.selectExpr(
                "tail AS a", "out.head AS a_heads", "out.link AS a_links"
            )
        )
        ab_edges = adjacency.filter("size(a_heads) > 1").selectExpr(
            "*", "posexplode(a_heads) AS (place, b)"
        )
        b_adjacency = adjacency.toDF("b", "b_heads", "b_links")
        joined = lookup_join(
            ab_edges,
            b_adjacency,
            ["b"],
            lookup_rows=self.graph.n_links,
            hot=self.graph.hubs,
        )
        return joined.withColumn(
            "c", F.expr("explode(array_intersect(a_heads, b_heads))")
        ).selectExpr(
            "a",
            "b",
            "c",
            "a_links[place] AS ab",
            "a_links[array_position(a_heads, c) - 1] AS ac",
            "b_links[array_position(b_heads, c) - 1] AS bc",
        )

    def clustering(self) -> DataFrame:
        """Return each vertex's local clustering coefficient as ``id, degree, n_triangles, clustering``.

        The coefficient is the fraction of neighbour pairs that are linked, or null with fewer than two neighbours.
        """
        triangle_counts = (
            self.listed()
            .selectExpr("explode(array(a, b, c)) AS id")
            .groupBy("id")
            .count()
        )
        return self.degrees.join(triangle_counts, "id", "left").selectExpr(
            "id",
            "degree",
            "coalesce(count, 0) AS n_triangles",
            "IF(degree > 1, coalesce(count, 0) / (degree * (degree - 1D) / 2), NULL) AS clustering",
        )

    def communities(self) -> DataFrame:
        """Return ``community_src, community_dst, id, community_size, n_communities`` per community and member.

        Triangles that share an edge belong to one community, identified by its smallest edge. An edge is
        in at most one community, a vertex can be in any number, and vertices in no triangle are omitted.
        """
        edge_pairs = self.listed().selectExpr(
            "ab AS src", "explode(array(ac, bc)) AS dst"
        )
        edge_components = connected_components(edge_pairs).selectExpr(
            "id AS link", "component"
        )
        endpoints = self.arcs.join(edge_components, "link").selectExpr(
            "component",
            "struct(least(tail, head) AS community_src, greatest(tail, head) AS community_dst) AS link",
            "explode(array(tail, head)) AS id",
        )
        members, n_members = checkpoint_with_count(
            endpoints.groupBy("component", "id").agg(F.expr("min(link) AS link"))
        )
        aggregates = ("min(link) AS first", "count(*) AS community_size")
        labeled = with_group_totals(
            members, "component", *aggregates, n_groups=n_members
        )
        membership_counts = members.groupBy("id").agg(
            F.expr("count(*) AS n_communities")
        )
        with_counts = lookup_join(
            labeled,
            membership_counts,
            ["id"],
            lookup_rows=n_members,
            hot=self.graph.hubs,
        )
        return with_counts.select("first.*", "id", "community_size", "n_communities")
