"""DuckDB SQL equivalents of the ``social`` queries that do not require shortest paths."""

from basketweave.queries.loading_sql import VISITS
from basketweave.queries.networks_sql import symmetric_edges_sql, with_labels_sql


def _co_occurrence_edges_sql(visits: str, min_common: int) -> str:
    return f"""
        WITH seen AS (SELECT DISTINCT user_id, business_id FROM {visits})
        SELECT x.user_id AS src, y.user_id AS dst, count(*) AS n_common
        FROM seen x JOIN seen y ON x.business_id = y.business_id AND x.user_id < y.user_id
        GROUP BY ALL HAVING n_common >= {min_common}"""


FRIEND_PAIRS = "(SELECT member_id AS a, friend_id AS b FROM friendships WHERE a IS NOT NULL AND b IS NOT NULL)"

ADJACENCY_LISTS = f"""
    SELECT src AS member_id, list(dst ORDER BY dst) AS neighbors, count(*) AS degree
    FROM {symmetric_edges_sql(FRIEND_PAIRS)} GROUP BY ALL"""

REMOVE_EDGES = f"""
    WITH ended AS (SELECT *, true AS is_cut FROM {symmetric_edges_sql("(SELECT member_id AS a, friend_id AS b FROM unfriendings)")})
    SELECT src AS member_id, coalesce(list(dst ORDER BY dst) FILTER (src <> dst AND is_cut IS NULL), []) AS neighbors,
           count(*) FILTER (src <> dst AND is_cut) AS n_removed
    FROM {symmetric_edges_sql(FRIEND_PAIRS)} LEFT JOIN ended USING (src, dst) GROUP BY src"""

LABEL_PROPAGATION_LABELS = f"""
    {with_labels_sql(FRIEND_PAIRS)}
    SELECT id AS member_id, labels5.community, count(*) OVER (PARTITION BY labels5.community) AS community_size,
           labels5.community = labels4.community AS is_settled
    FROM labels5 JOIN labels4 USING (id)"""

COMMUNITY_GRAPH = f"""
    {with_labels_sql(FRIEND_PAIRS)}, sized AS (SELECT *, count(*) OVER (PARTITION BY community) AS size FROM labels5)
    SELECT x.community AS community_a, y.community AS community_b, count(*) AS n_edges,
           x.size AS size_a, y.size AS size_b
    FROM arcs JOIN sized x ON x.id = src JOIN sized y ON y.id = dst
    WHERE x.community < y.community OR (x.community = y.community AND src <= dst) GROUP BY ALL"""

CLUB_MODULARITY = f"""
    WITH clubs AS (
        SELECT x.club_id, count(DISTINCT src) AS n_members,
               count(*) FILTER (src < dst AND x.club_id IS NOT DISTINCT FROM y.club_id) AS inner_edges,
               count(*) FILTER (x.club_id IS DISTINCT FROM y.club_id) AS cut_edges
        FROM {symmetric_edges_sql(FRIEND_PAIRS)}
        LEFT JOIN members x ON x.member_id = src LEFT JOIN members y ON y.member_id = dst GROUP BY ALL),
    shares AS (
        SELECT * EXCLUDE (m), inner_edges / m - pow((2 * inner_edges + cut_edges) / (2 * m), 2) AS contribution
        FROM (SELECT *, nullif(sum(inner_edges + cut_edges / 2) OVER (), 0) AS m FROM clubs))
    SELECT *, sum(contribution) OVER () AS modularity FROM shares"""

CO_REVIEWER_GRAPH = _co_occurrence_edges_sql("reviews", 7)

CO_VISITOR_COMMUNITIES = f"""
    {with_labels_sql(f"(SELECT src AS a, dst AS b FROM ({_co_occurrence_edges_sql(VISITS, 4)}))")}
    SELECT id AS user_id, degree, community, count(*) OVER (PARTITION BY community) AS community_size
    FROM labels5 JOIN (SELECT src AS id, count(*) AS degree FROM arcs GROUP BY ALL) USING (id)"""

LINK_EVENTS = """(
    SELECT least(member_id, friend_id) AS a, greatest(member_id, friend_id) AS b, moment, is_link
    FROM (SELECT member_id, friend_id, linked_at AS moment, true AS is_link FROM friendships
          UNION ALL SELECT member_id, friend_id, ended_at, false FROM unfriendings)
    WHERE member_id <> friend_id AND moment IS NOT NULL)"""

SUGGEST_FRIENDS = f"""
    WITH pairs AS (
        SELECT a, b, first(is_link ORDER BY moment DESC, is_link) AS is_active FROM {LINK_EVENTS} GROUP BY ALL),
    friends AS {symmetric_edges_sql("(FROM pairs WHERE is_active)")},
    mutual AS (
        SELECT x.dst AS src, y.dst AS dst, count(*) AS n_mutual
        FROM friends x JOIN friends y ON x.src = y.src AND x.dst <> y.dst GROUP BY ALL)
    SELECT src AS member_id,
           row_number() OVER (PARTITION BY src ORDER BY n_mutual DESC, dst)::INTEGER AS suggestion_rank,
           dst AS suggested_id, n_mutual
    FROM mutual ANTI JOIN {symmetric_edges_sql("pairs")} USING (src, dst) QUALIFY suggestion_rank <= 10"""
