"""DuckDB SQL equivalents of the ``reviews`` queries."""

from basketweave.queries.loading_sql import (
    BUSINESS_FEED,
    MERGED_REVIEWS,
    REVIEW_FEED,
    REVIEW_YEAR,
)


def string_bucket_sql(column: str, n_buckets: int) -> str:
    """Build a hash bucket expression: ``h = 31h + c`` over UTF-16 code units, modulo ``n_buckets`` (a power of two)."""
    code_points = f"[unicode(letter) FOR letter IN regexp_extract_all(coalesce({column}, ''), '(?s).')]"
    code_units = f"flatten([IF(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + c % 1024]) FOR c IN {code_points}])"
    return f"list_reduce([0] || {code_units}, lambda h, c: (31 * h + c) % {n_buckets})"


def _top_ten_sql(table: str, key: str, condition: str = "true") -> str:
    return f"""(
        SELECT coalesce(list({{'id': id, 'n': n}} ORDER BY n DESC, id)[:10], [])
        FROM (SELECT {key} AS id, count(*) AS n FROM {table} WHERE {key} IS NOT NULL AND {condition} GROUP BY 1))"""


def review_summary_sql(reviews: str) -> str:
    """Build a query that aggregates the ``reviews`` relation into a single summary row."""
    return f"""
        WITH counted AS (FROM {reviews})
        SELECT count(*) AS n_review, count(*) FILTER ({REVIEW_YEAR} = 2018) AS n_review_2018,
               count(DISTINCT user_id) AS n_user, {_top_ten_sql("counted", "user_id")} AS top10_user,
               count(DISTINCT business_id) AS n_business, {_top_ten_sql("counted", "business_id")} AS top10_business
        FROM counted"""


def _city_stars_sql(
    reviews: str, businesses: str = "businesses", by: str = "city"
) -> str:
    return f"""(
        SELECT {by}, count(*) AS n_review, sum(stars) / count(*) AS stars
        FROM {reviews} JOIN {businesses} USING (business_id) WHERE isfinite(stars) GROUP BY ALL)"""


CITY_RANK_ORDER = "ORDER BY stars DESC, city NULLS LAST"
REVIEWS_WITH_YEAR = f"(SELECT *, {REVIEW_YEAR} AS review_year FROM reviews)"

REVIEW_SUMMARY_REPORT = review_summary_sql(f"{REVIEW_FEED} WHERE is_valid")

REVIEW_SUMMARY = review_summary_sql("reviews")

REVIEW_SUMMARY_BY_YEAR = f"""
    WITH dated AS {REVIEWS_WITH_YEAR},
    years AS (
        SELECT review_year, count(*) AS n_review, count(DISTINCT user_id) AS n_user,
               count(DISTINCT business_id) AS n_business
        FROM dated GROUP BY ALL)
    SELECT review_year, n_review, n_user,
           {_top_ten_sql("dated", "user_id", "review_year IS NOT DISTINCT FROM years.review_year")} AS top10_user,
           n_business,
           {_top_ten_sql("dated", "business_id", "review_year IS NOT DISTINCT FROM years.review_year")} AS top10_business
    FROM years"""

CITY_STARS_REPORT = f"""
    SELECT city, stars, row_number() OVER ({CITY_RANK_ORDER}) AS city_rank FROM {_city_stars_sql(REVIEW_FEED, BUSINESS_FEED)}"""

EXTRACT_YEAR = f"SELECT review_id, review_date, review_year FROM {REVIEWS_WITH_YEAR}"

FILTER_BY_YEAR = f"SELECT * EXCLUDE (review_text, received_at) FROM reviews WHERE {REVIEW_YEAR} = 2018"

COUNT_ROWS = "SELECT count(*) AS n_review FROM reviews"

COUNT_IN_YEAR = f"SELECT count(*) AS n_review FROM reviews WHERE {REVIEW_YEAR} = 2018"

COUNT_BY_KEY = "SELECT business_id, count(*) AS n FROM reviews GROUP BY ALL"

COUNT_DISTINCT_KEYS = "SELECT count(DISTINCT user_id) AS n_user, count(DISTINCT business_id) AS n_business FROM reviews"

TOP_K_BY_COUNT = """
    SELECT user_id, count(*) AS n FROM reviews WHERE user_id IS NOT NULL
    GROUP BY ALL ORDER BY n DESC, user_id LIMIT 10"""

REVIEW_COUNTS_BY_KEY = """
    SELECT 'user' AS key_type, user_id AS id, count(*) AS n_review, count(DISTINCT review_id) AS n_distinct
    FROM reviews GROUP BY user_id
    UNION ALL
    SELECT 'business', business_id, count(*), count(DISTINCT review_id) FROM reviews GROUP BY business_id"""

JOIN_FACT_DIMENSION = (
    "SELECT city, stars FROM reviews JOIN businesses USING (business_id)"
)

AVG_BY_GROUP = f"SELECT * FROM {_city_stars_sql('reviews')}"

SORT_BY_AVERAGE = f"SELECT *, row_number() OVER ({CITY_RANK_ORDER}) AS city_rank FROM {_city_stars_sql('reviews')}"

SINK_CSV = SORT_BY_AVERAGE

TOP_CITIES_BY_STARS = f"""
    SELECT city_rank::INTEGER AS city_rank, city, stars, n_review FROM ({SORT_BY_AVERAGE}) WHERE city_rank <= 10"""

TOP_K_BY_AVERAGE = f"""
    SELECT *, (row_number() OVER ({CITY_RANK_ORDER}))::INTEGER AS city_rank
    FROM {_city_stars_sql(REVIEW_FEED, BUSINESS_FEED)} QUALIFY city_rank <= 10"""

TOP_BUSINESSES_PER_CITY = """
    SELECT city, business_id,
           (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, business_id))::INTEGER AS business_rank,
           count(*) AS n_review, avg(stars) FILTER (isfinite(stars)) AS stars
    FROM reviews JOIN (SELECT DISTINCT business_id, city FROM businesses) USING (business_id)
    GROUP BY city, business_id QUALIFY business_rank <= 10"""

CITY_RANK_BY_YEAR = f"""
    WITH ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY review_year {CITY_RANK_ORDER}))::INTEGER AS city_rank
        FROM {_city_stars_sql(REVIEWS_WITH_YEAR, by="review_year, city")} WHERE review_year IS NOT NULL)
    SELECT later.*, earlier.city_rank AS previous_rank
    FROM ranked later LEFT JOIN ranked earlier
      ON earlier.review_year = later.review_year - 1 AND earlier.city IS NOT DISTINCT FROM later.city"""

REVIEW_JOIN_AUDIT = """
    SELECT business_id,
           CASE WHEN n_listing = 0 THEN 'unlisted' WHEN n_review = 0 THEN 'unreviewed' ELSE 'multiplied' END AS problem,
           n_review, n_listing, n_review * n_listing AS n_joined, n_city
    FROM (SELECT business_id, count(review_id) AS n_review, count(*) - count(review_id) AS n_listing,
                 count(DISTINCT [city]) FILTER (review_id IS NULL) AS n_city
          FROM (FROM reviews UNION ALL BY NAME FROM businesses) GROUP BY ALL)
    WHERE n_listing <> 1 OR n_review = 0"""

CITY_STARS_REFRESH = f"""
    SELECT coalesce(b.city, a.city) AS city, coalesce(b.n_review, 0) AS n_before, b.stars AS stars_before,
           coalesce(a.n_review, 0) AS n_after, a.stars AS stars_after
    FROM {_city_stars_sql("(SELECT DISTINCT * FROM reviews)")} b
    FULL JOIN {_city_stars_sql(MERGED_REVIEWS)} a ON a.city IS NOT DISTINCT FROM b.city"""

BUSINESS_HASH_SKEW = f"""
    SELECT slot::INTEGER AS bucket_no, coalesce(sum(n), 0)::BIGINT AS n_items, count(business_id) AS n_keys,
           first(business_id ORDER BY n DESC, business_id) FILTER (business_id IS NOT NULL) AS top_business_id,
           coalesce(max(n) FILTER (business_id IS NOT NULL), 0) AS top_items
    FROM range(32) slots(slot)
    LEFT JOIN (SELECT *, {string_bucket_sql("business_id", 32)} AS slot FROM ({COUNT_BY_KEY})) USING (slot)
    GROUP BY slot"""
