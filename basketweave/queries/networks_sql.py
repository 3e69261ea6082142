"""DuckDB SQL equivalents of the ``networks`` queries that do not require shortest paths."""

from basketweave.queries.loading_sql import INTEGER_PAIRS, TEXT_PAIRS


def symmetric_edges_sql(pairs: str) -> str:
    """Build a subquery that returns the ``a, b`` pairs in both directions as deduplicated ``src, dst`` edges."""
    return f"(SELECT a AS src, b AS dst FROM {pairs} UNION SELECT b, a FROM {pairs})"


def with_labels_sql(pairs: str) -> str:
    """Build a WITH clause defining ``arcs`` and the label propagation CTEs ``labels0`` to ``labels5`` (``id, community``)."""
    iteration_ctes = ", ".join(
        f"""labels{n + 1} AS (
            SELECT src AS id, community FROM arcs JOIN labels{n} ON id = dst GROUP BY src, community
            QUALIFY row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, community) = 1)"""
        for n in range(5)
    )
    initial_cte = "labels0 AS (SELECT DISTINCT src AS id, src AS community FROM arcs)"
    return f"WITH arcs AS {symmetric_edges_sql(pairs)}, {initial_cte}, {iteration_ctes}"


CANONICAL_EDGES = f"""
    SELECT DISTINCT least(a::VARCHAR, b::VARCHAR) AS src, greatest(a::VARCHAR, b::VARCHAR) AS dst
    FROM {INTEGER_PAIRS}"""

VERTEX_SET = f"SELECT DISTINCT src AS id FROM {symmetric_edges_sql(TEXT_PAIRS)}"

SYMMETRIZE_EDGES = f"SELECT * FROM {symmetric_edges_sql(TEXT_PAIRS)}"

ADJACENCY = f"""
    SELECT src AS id, list(dst ORDER BY dst) AS neighbors, count(*) AS degree FROM {symmetric_edges_sql(TEXT_PAIRS)} GROUP BY ALL"""

LABEL_PROPAGATION = f"{with_labels_sql(TEXT_PAIRS)} SELECT * FROM labels5"

LABEL_PROPAGATION_REPORT = f"""
    {with_labels_sql(TEXT_PAIRS)}
    SELECT row_number() OVER (ORDER BY count(*), min(id)) AS community_no, count(*) AS size,
           list(id ORDER BY id) AS members
    FROM labels5 GROUP BY community"""
