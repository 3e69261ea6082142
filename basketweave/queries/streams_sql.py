"""DuckDB SQL for the expected final results of the ``streams`` queries."""

from basketweave.queries.baskets_sql import (
    FILTER_BASKET_SIZE,
    FREQUENT_ITEMSETS,
    PURCHASE_ITEMSETS_CTES,
)
from basketweave.queries.loading_sql import REVIEW_DATE_SORT_KEY, REVIEW_FEED
from basketweave.queries.reviews_sql import AVG_BY_GROUP, review_summary_sql


def _latest_per_pair_sql(table: str, timestamp_col: str) -> str:
    return f"""(
        SELECT least(member_id, friend_id) AS a, greatest(member_id, friend_id) AS b, max({timestamp_col}) AS {timestamp_col}
        FROM {table} WHERE member_id <> friend_id AND {timestamp_col} IS NOT NULL GROUP BY ALL)"""


STREAM_REVIEW_INGEST = f"""
    SELECT review_id, user_id, business_id, stars, review_date, count(*) OVER (PARTITION BY review_id) AS n_versions
    FROM {REVIEW_FEED} WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {REVIEW_DATE_SORT_KEY} DESC, file_name DESC, line_no DESC) = 1"""

STREAM_REVIEW_SUMMARY = review_summary_sql("(SELECT DISTINCT * FROM reviews)")

STREAM_CITY_STARS = AVG_BY_GROUP

STREAM_MONTHLY_REVIEWS = """
    SELECT business_id, review_date[:7] AS review_month, count(*) FILTER (delay <= 7) AS n_on_time,
           count(*) FILTER (delay > 7) AS n_late, avg(stars) FILTER (delay <= 7 AND isfinite(stars)) AS stars
    FROM (SELECT DISTINCT *, received_at::DATE - try_cast(review_date[:10] AS DATE) AS delay
          FROM reviews WHERE regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND review_date >= '0001')
    WHERE business_id IS NOT NULL AND delay IS NOT NULL GROUP BY ALL"""

STREAM_TILL_BASKETS = FILTER_BASKET_SIZE

STREAM_FREQUENT_PAIRS = f"""
    {PURCHASE_ITEMSETS_CTES} SELECT itemset[1] AS product_a, itemset[2] AS product_b, support FROM found WHERE size = 2"""

STREAM_ITEMSETS = FREQUENT_ITEMSETS

STREAM_FRIEND_DEGREES = f"""
    SELECT member_id, count(*) FILTER (is_active) AS degree, count(*) FILTER (NOT is_active) AS n_ended
    FROM (SELECT unnest([a, b]) AS member_id, ended_at IS NULL OR linked_at > ended_at AS is_active
          FROM {_latest_per_pair_sql("friendships", "linked_at")} LEFT JOIN {_latest_per_pair_sql("unfriendings", "ended_at")} USING (a, b))
    GROUP BY ALL"""
