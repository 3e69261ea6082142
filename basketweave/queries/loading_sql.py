"""DuckDB reference SQL for the queries in ``loading``, plus feed-parsing subqueries shared with other modules."""


def _parse_json_lines_sql(table: str) -> str:
    is_object = "CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' ELSE false END"
    return f"(SELECT file_name, line_no, {is_object} AS is_valid, IF(is_valid, raw_line, NULL) AS doc FROM {table})"


def _csv_field_sql(position: int) -> str:
    field_pattern = '"(?:[^"]|"")*"|[^,"][^,]*|'
    raw_field = f"regexp_extract(raw_line, '^(?:(?:{field_pattern}),){{{position - 1}}}({field_pattern})', 1)"
    return f"""nullif(IF({raw_field} LIKE '"%', replace({raw_field}[2:-2], '""', '"'), {raw_field}), '')"""


def _strip_leading_zeros_sql(column: str) -> str:
    return f"coalesce(nullif(ltrim({column}, '0'), ''), {column})"


def _clean_transactions_sql(source: str) -> str:
    return f"""(
        SELECT * REPLACE ({_strip_leading_zeros_sql("product_id")} AS product_id),
               {SHORT_DATE} || '-' || {_strip_leading_zeros_sql("customer_id")} AS basket_id
        FROM (SELECT * REPLACE ({UNQUOTED_COLUMNS}) FROM {source})
        WHERE {IS_VALID_TRANSACTION})"""


REVIEW_YEAR = (
    "CAST(nullif(regexp_extract(review_date, '^([0-9]{4})([ -]|$)', 1), '') AS INTEGER)"
)
REVIEW_DATE_SORT_KEY = "IF(regexp_matches(review_date, '^[0-9]{4}-'), review_date, '')"
UNQUOTED_COLUMNS = ", ".join(
    f"""replace({name}, '"', '') AS {name}"""
    for name in ("txn_date", "customer_id", "product_id")
)
IS_TILL_DATE = "regexp_full_match(txn_date, '[0-9]+/[0-9]+/[0-9]+')"
IS_VALID_TRANSACTION = f"(customer_id <> '' AND product_id <> '' AND {IS_TILL_DATE})"
SHORT_DATE = (
    "regexp_extract(txn_date, '^.*/') || right(split_part(txn_date, '/', 3), 2)"
)

REVIEW_FEED = f"""(
    SELECT file_name, line_no, is_valid,
           doc ->> 'review_id' AS review_id, doc ->> 'user_id' AS user_id, doc ->> 'business_id' AS business_id,
           IF(json_type(doc, '$.stars') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (doc ->> 'stars')::DOUBLE, NULL) AS stars,
           doc ->> 'date' AS review_date
    FROM {_parse_json_lines_sql("review_lines")})"""

BUSINESS_FEED = f"""(
    SELECT file_name, line_no, doc ->> 'business_id' AS business_id, doc ->> 'name' AS business_name,
           doc ->> 'city' AS city
    FROM {_parse_json_lines_sql("business_lines")} WHERE is_valid)"""

VISIT_FEED = f"""(
    SELECT file_name, line_no, {_csv_field_sql(1)} AS user_id, {_csv_field_sql(2)} AS business_id,
           user_id IS NOT NULL AND business_id IS NOT NULL AS is_valid
    FROM visit_lines WHERE line_no <> 1)"""

TILL_FEED = f"""(
    SELECT file_name, line_no, {_csv_field_sql(1)} AS txn_date, {_csv_field_sql(2)} AS customer_id,
           {_csv_field_sql(6)} AS product_id, (txn_date || customer_id || product_id) IS NOT NULL AS is_valid
    FROM till_lines WHERE line_no <> 1)"""

EDGE_FEED = """(
    SELECT file_name, line_no, split_part(raw_line, ' ', 1) AS a, split_part(raw_line, ' ', 2) AS b,
           regexp_full_match(a, '[0-9]{1,18}') AND regexp_full_match(b, '[0-9]{1,18}') AS is_valid
    FROM edge_lines)"""

VISITS = f"(SELECT user_id, business_id FROM {VISIT_FEED} WHERE is_valid)"
INTEGER_PAIRS = (
    f"(SELECT a::BIGINT AS a, b::BIGINT AS b FROM {EDGE_FEED} WHERE is_valid)"
)
TEXT_PAIRS = f"(SELECT a, b FROM {EDGE_FEED} WHERE a <> '' AND b <> '')"
CLEAN_PURCHASES = _clean_transactions_sql("purchases")
CLEAN_TILL_ROWS = _clean_transactions_sql(TILL_FEED)

MERGED_REVIEWS = f"""(
    SELECT review_id, user_id, business_id, stars, review_date,
           CASE WHEN file_name IS NULL THEN 'kept'
                WHEN bool_or(file_name IS NULL) OVER (PARTITION BY review_id) THEN 'replaced'
                ELSE 'inserted' END AS outcome
    FROM (FROM reviews UNION ALL BY NAME FROM {REVIEW_FEED} WHERE review_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY {REVIEW_DATE_SORT_KEY} DESC, file_name DESC NULLS LAST, line_no DESC) = 1)"""

LOAD_REVIEW_JSON = f"SELECT *, {REVIEW_YEAR} AS review_year FROM {REVIEW_FEED}"

LOAD_VISIT_PAIRS = (
    f"SELECT user_id, business_id, count(*) AS n_lines FROM {VISITS} GROUP BY ALL"
)

LOAD_TILL_CSV = f"SELECT * FROM {TILL_FEED}"

LOAD_EDGE_LIST = f"""
    SELECT least(a, b) AS src, greatest(a, b) AS dst, count(*) AS n_lines FROM {INTEGER_PAIRS} GROUP BY ALL"""

INPUT_QUALITY_REPORT = f"""
    SELECT feed, file_name, count(is_valid) AS n_lines, count(*) FILTER (NOT is_valid) AS n_bad,
           min(line_no) FILTER (NOT is_valid) AS first_bad_line
    FROM (SELECT 'review_lines' AS feed, file_name, line_no, stars IS NOT NULL AS is_valid FROM {REVIEW_FEED}
          UNION ALL SELECT 'business_lines', file_name, line_no, is_valid FROM {_parse_json_lines_sql("business_lines")}
          UNION ALL SELECT 'edge_lines', file_name, line_no, is_valid FROM {EDGE_FEED}
          UNION ALL SELECT 'visit_lines', file_name, line_no, is_valid FROM {VISIT_FEED}
          UNION ALL SELECT 'visit_lines', file_name, line_no, NULL FROM visit_lines WHERE line_no = 1
          UNION ALL SELECT 'till_lines', file_name, line_no, NULL FROM till_lines WHERE line_no = 1
          UNION ALL SELECT 'till_lines', file_name, line_no, coalesce({IS_VALID_TRANSACTION}, false)
                    FROM (SELECT * REPLACE ({UNQUOTED_COLUMNS}) FROM {TILL_FEED}))
    GROUP BY ALL"""

PROJECT_JSON_FIELDS = f"SELECT * FROM {BUSINESS_FEED}"

STRIP_QUOTES = f"SELECT {UNQUOTED_COLUMNS} FROM purchases"

STRIP_LEADING_ZEROS = f"""
    SELECT {_strip_leading_zeros_sql("customer_id")} AS customer_id, {_strip_leading_zeros_sql("product_id")} AS product_id FROM purchases"""

SHORTEN_DATE = (
    f"SELECT txn_date, {SHORT_DATE} AS short_date FROM purchases WHERE {IS_TILL_DATE}"
)

NORMALIZE_TRANSACTIONS = f"SELECT basket_id, product_id FROM {CLEAN_TILL_ROWS}"

NORMALIZE_PURCHASES = f"SELECT basket_id, product_id FROM {CLEAN_PURCHASES}"

MERGE_REVIEW_FEED = f"SELECT * FROM {MERGED_REVIEWS}"

MERGE_BUSINESS_DIRECTORY = f"""
    WITH stored AS (
        FROM businesses
        QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY city NULLS LAST, business_name NULLS LAST) = 1),
    feed AS (
        FROM {BUSINESS_FEED} WHERE business_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT business_id,
           IF(f.line_no IS NULL, s.business_name, f.business_name) AS business_name,
           IF(f.line_no IS NULL, s.city, f.city) AS city,
           CASE WHEN s.business_id IS NULL THEN 'inserted'
                WHEN f.line_no IS NULL THEN 'kept'
                WHEN s.business_name IS DISTINCT FROM f.business_name OR s.city IS DISTINCT FROM f.city THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM stored s FULL JOIN feed f USING (business_id)"""

EXPORT_REVIEWS_BY_YEAR = (
    f"SELECT * EXCLUDE (received_at) FROM reviews WHERE {REVIEW_YEAR} = 2018"
)
