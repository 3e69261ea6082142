"""DuckDB reference SQL for the queries in ``baskets``."""

from basketweave.queries.loading_sql import CLEAN_PURCHASES, CLEAN_TILL_ROWS, VISITS
from basketweave.queries.reviews_sql import string_bucket_sql


def _with_baskets_sql(
    source: str,
    basket_col: str = "basket_id",
    item_col: str = "product_id",
    scope: str = "0",
) -> str:
    """Build a WITH clause defining ``held(scope, basket, item)``, ``lists(scope, basket, items)`` and ``total(n)``."""
    return f"""
        WITH RECURSIVE held AS MATERIALIZED (
            SELECT DISTINCT {scope} AS scope, {basket_col} AS basket, {item_col} AS item FROM {source}),
        lists AS MATERIALIZED (SELECT scope, basket, list(item) AS items FROM held GROUP BY ALL),
        total AS (SELECT count(*) AS n FROM lists)"""


def _frequent_itemsets_ctes(min_support: str) -> str:
    """Build the CTEs ``scopes(scope, n_baskets, needed)`` and ``found(scope, itemset, size, support)``."""
    return f""",
        scopes AS (
            SELECT scope, n_baskets, {min_support} AS needed
            FROM (SELECT scope, count(*) AS n_baskets, (FROM total) AS n FROM lists GROUP BY scope)),
        common AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY scope, item) AS support
            FROM held JOIN scopes USING (scope) QUALIFY support >= needed),
        grown(scope, basket, itemset, support) AS (
            SELECT scope, basket, [item], support FROM common
            UNION ALL
            SELECT scope, basket, list_append(itemset, item), count(*) OVER (PARTITION BY scope, itemset, item) AS k
            FROM grown JOIN common USING (scope, basket) WHERE item > itemset[-1] QUALIFY k >= needed),
        found AS MATERIALIZED (SELECT DISTINCT scope, itemset, len(itemset)::INTEGER AS size, support FROM grown)"""


def _itemset_matches_cte(itemsets: str) -> str:
    """Build the CTE ``matches(scope, basket, items, itemset)``."""
    return f""",
        matches AS (
            SELECT scope, basket, items, itemset
            FROM (SELECT DISTINCT itemset, itemset[1] AS item FROM {itemsets})
            JOIN held USING (item) JOIN lists USING (scope, basket) WHERE list_has_all(items, itemset))"""


def _two_pass_mining_sql(
    source: str, basket_col: str, item_col: str, min_support: str, n_chunks: int
) -> str:
    return f"""
        {_with_baskets_sql(source, basket_col, item_col, string_bucket_sql(basket_col, n_chunks))}
        {_frequent_itemsets_ctes(f"4 * {min_support} / {5 * n_chunks}")} {_itemset_matches_cte("found")},
        counted AS (
            SELECT itemset, len(itemset)::INTEGER AS size, count(*) AS support,
                   count(*) >= (SELECT {min_support} FROM total) AS is_frequent
            FROM matches GROUP BY itemset)"""


def _basket_lists_sql(
    source: str, basket_col: str, item_col: str, items_alias: str = "items"
) -> str:
    return f"""
        SELECT {basket_col} AS basket_id, count(*) AS n_rows, list_sort(list(DISTINCT {item_col})) AS {items_alias}
        FROM {source} GROUP BY 1"""


HALF_PERCENT_SUPPORT = "greatest(5, n / 200)"
ONE_PERCENT_SUPPORT = "greatest(25, ceil(n / 100))"
TXN_MONTH = "split_part(txn_date, '/', 3)[-2:] || '-' || IF(txn_date[2] = '/', '0', '') || split_part(txn_date, '/', 1)"
LARGE_TILL_BASKETS = (
    f"(FROM {CLEAN_TILL_ROWS} QUALIFY count(*) OVER (PARTITION BY basket_id) > 5)"
)
BUNDLE_SETS = (
    "(SELECT bundle_id, list_sort(list_distinct(product_ids)) AS itemset FROM bundles)"
)
POSITIVE_REVIEWS = "reviews WHERE isfinite(stars) AND stars >= 4 AND user_id IS NOT NULL AND business_id IS NOT NULL"

PURCHASE_ITEMSETS_CTES = _with_baskets_sql(CLEAN_PURCHASES) + _frequent_itemsets_ctes(
    HALF_PERCENT_SUPPORT
)
PURCHASE_TWO_PASS_CTES = _two_pass_mining_sql(
    CLEAN_PURCHASES, "basket_id", "product_id", ONE_PERCENT_SUPPORT, 8
)
TILL_MATCHES_CTES = _with_baskets_sql(CLEAN_TILL_ROWS) + _itemset_matches_cte(
    BUNDLE_SETS
)
PURCHASE_MATCHES_CTES = _with_baskets_sql(CLEAN_PURCHASES) + _itemset_matches_cte(
    BUNDLE_SETS
)

SON_USER_BASKETS_REPORT = f"{_two_pass_mining_sql(VISITS, 'user_id', 'business_id', '15', 2)} SELECT * FROM counted"

SON_BUSINESS_BASKETS_REPORT = f"{_two_pass_mining_sql(VISITS, 'business_id', 'user_id', '15', 2)} SELECT * FROM counted"

SON_RETAIL_REPORT = f"""
    {_two_pass_mining_sql(LARGE_TILL_BASKETS, "basket_id", "product_id", ONE_PERCENT_SUPPORT, 8)} SELECT * FROM counted"""

SON_FREQUENT_ITEMSETS = f"""
    {_with_baskets_sql(VISITS, "business_id", "user_id")} {_frequent_itemsets_ctes("15")} SELECT itemset, size, support FROM found"""

RETAIL_FREQUENT_ITEMSETS = f"""
    {_with_baskets_sql(LARGE_TILL_BASKETS)} {_frequent_itemsets_ctes(ONE_PERCENT_SUPPORT)} SELECT itemset, size, support FROM found"""

SON_CANDIDATES = f"{PURCHASE_TWO_PASS_CTES} SELECT scope AS chunk, itemset, size, support AS local_support FROM found"

UNION_CANDIDATES = f"{PURCHASE_TWO_PASS_CTES} SELECT DISTINCT itemset, size FROM found"

SON_CHUNK_PROFILE = f"""
    {PURCHASE_TWO_PASS_CTES}
    SELECT scope AS chunk, size, count(*) AS n_local, count(*) FILTER (is_frequent) AS n_confirmed,
           count(*) FILTER (n_chunks = 1) AS n_only_here
    FROM found JOIN counted USING (itemset, size)
    JOIN (SELECT itemset, count(*) AS n_chunks FROM found GROUP BY ALL) USING (itemset)
    GROUP BY ALL"""

DISTINCT_PAIRS = f"SELECT DISTINCT * FROM {VISITS}"

BUILD_BASKETS = _basket_lists_sql(VISITS, "user_id", "business_id")

BUILD_BASKETS_TRANSPOSED = _basket_lists_sql(VISITS, "business_id", "user_id")

VISIT_BASKETS = f"""
    SELECT 1 AS basket_case, basket_id, items, len(items)::INTEGER AS size FROM ({BUILD_BASKETS})
    UNION ALL SELECT 2, basket_id, items, len(items)::INTEGER FROM ({BUILD_BASKETS_TRANSPOSED})"""

FILTER_BASKET_SIZE = f"{_basket_lists_sql(CLEAN_TILL_ROWS, 'basket_id', 'product_id', 'products')} HAVING count(*) > 5"

QUALIFYING_BASKETS = f"{_basket_lists_sql(CLEAN_PURCHASES, 'basket_id', 'product_id', 'products')} HAVING count(*) > 5"

FREQUENT_ITEMS = f"""
    SELECT business_id AS item, count(DISTINCT user_id) AS support FROM {VISITS} GROUP BY ALL HAVING support >= 15"""

FREQUENT_PRODUCTS = f"""
    {_with_baskets_sql(CLEAN_PURCHASES)}
    SELECT item AS product_id, count(*) AS support, count(*) / (FROM total) AS share
    FROM held GROUP BY item HAVING count(*) >= (SELECT {HALF_PERCENT_SUPPORT} FROM total)"""

FREQUENT_ITEMSETS = f"{PURCHASE_ITEMSETS_CTES} SELECT itemset, size, support FROM found"

APRIORI = f"{_with_baskets_sql(VISITS, 'user_id', 'business_id')} {_frequent_itemsets_ctes('15')} SELECT itemset, size, support FROM found"

GENERATE_CANDIDATES = f"""
    {PURCHASE_ITEMSETS_CTES},
    parts AS (
        SELECT itemset, item, list_filter(itemset, lambda x: x <> item) AS rest
        FROM (SELECT itemset, unnest(itemset) AS item FROM found WHERE size > 1))
    SELECT list_sort(list_append(a.itemset, b.item)) AS itemset, count(DISTINCT a.itemset)::INTEGER AS n_subsets
    FROM parts a JOIN parts b ON a.rest = b.rest AND a.item <> b.item GROUP BY 1"""

CANDIDATE_TRIPLES = f"SELECT itemset, n_subsets AS n_frequent_pairs FROM ({GENERATE_CANDIDATES}) WHERE len(itemset) = 3"

SORT_ITEMSETS = f"""
    {PURCHASE_ITEMSETS_CTES}
    SELECT itemset, size, support, '(''' || array_to_string(itemset, ''', ''') || ''')' AS text,
           row_number() OVER (ORDER BY size, text) AS itemset_rank
    FROM found"""

ASSOCIATION_RULES = f"""
    {PURCHASE_ITEMSETS_CTES},
    rules AS (
        SELECT list_filter(itemset, lambda x: x <> consequent) AS antecedent, consequent, support
        FROM (SELECT *, unnest(itemset) AS consequent FROM found WHERE size > 1))
    SELECT r.*, r.support / a.support AS confidence, confidence / (c.support / (FROM total)) AS lift
    FROM rules r JOIN found a ON a.itemset = r.antecedent JOIN found c ON c.itemset = [r.consequent]
    WHERE 2 * r.support >= a.support"""

RULE_BACKTEST = f"""
    WITH rules AS MATERIALIZED (SELECT * EXCLUDE (lift) FROM ({ASSOCIATION_RULES})),
    later AS MATERIALIZED (
        SELECT items, count(*) OVER () AS n FROM ({_basket_lists_sql(CLEAN_TILL_ROWS, "basket_id", "product_id")}))
    SELECT antecedent, consequent, support, confidence,
           count(*) FILTER (list_contains(items, consequent)) AS later_support,
           later_support / nullif(count(items), 0) AS later_confidence,
           later_support >= max({HALF_PERCENT_SUPPORT}) AND 2 * later_support >= count(items) AS holds
    FROM rules LEFT JOIN later ON list_has_all(items, antecedent)
    GROUP BY antecedent, consequent, support, confidence"""

CLOSED_MAXIMAL_ITEMSETS = f"""
    {PURCHASE_ITEMSETS_CTES}
    SELECT a.itemset, a.size, a.support, count(b.size) = 0 AS is_maximal
    FROM found a LEFT JOIN found b ON b.size > a.size AND list_has_all(b.itemset, a.itemset)
    GROUP BY ALL HAVING coalesce(max(b.support), 0) < a.support"""

JOIN_ITEMSET_CONTAINMENT = (
    f"{TILL_MATCHES_CTES} SELECT basket AS basket_id, itemset FROM matches"
)

COUNT_CANDIDATES = (
    f"{TILL_MATCHES_CTES} SELECT itemset, count(*) AS support FROM matches GROUP BY ALL"
)

FILTER_MIN_SUPPORT = f"{COUNT_CANDIDATES} HAVING support >= 5"

BUNDLE_BASKET_MATCHES = f"""
    {PURCHASE_MATCHES_CTES}
    SELECT bundle_id, basket AS basket_id, (len(items) - len(itemset))::INTEGER AS n_other
    FROM matches JOIN {BUNDLE_SETS} USING (itemset)"""

BUNDLE_SUPPORT = f"""
    {PURCHASE_MATCHES_CTES}
    SELECT itemset, count(DISTINCT bundle_id) AS n_bundles, count(DISTINCT basket) AS support,
           count(DISTINCT basket) >= (SELECT {HALF_PERCENT_SUPPORT} FROM total) AS is_frequent
    FROM matches JOIN {BUNDLE_SETS} USING (itemset) GROUP BY itemset"""

ITEMSETS_BY_STORE_AREA = f"""
    {_with_baskets_sql(CLEAN_PURCHASES, scope="coalesce('+' || store_area, '')")} {_frequent_itemsets_ctes("greatest(5, n_baskets / 100)")}
    SELECT nullif(scope, '')[2:] AS store_area, itemset, size, support, n_baskets
    FROM found JOIN scopes USING (scope)"""

MONTHLY_ITEMSET_SUPPORT = f"""
    {_with_baskets_sql(CLEAN_PURCHASES, scope=TXN_MONTH)} {_frequent_itemsets_ctes("greatest(5, n_baskets / 100)")} {_itemset_matches_cte("found")}
    SELECT itemset, scope AS sales_month, count(basket) AS support, n_baskets, count(basket) >= needed AS is_frequent
    FROM (SELECT DISTINCT itemset, unnest((SELECT list(scope) FROM scopes)) AS scope FROM found)
    JOIN scopes USING (scope) LEFT JOIN matches USING (itemset, scope)
    GROUP BY itemset, scope, n_baskets, needed"""

OLD_PURCHASES = f"{CLEAN_PURCHASES} WHERE uploaded_at < TIMESTAMP '2020-03-01'"

ITEMSETS_REFRESH = f"""
    WITH old_sets AS ({_with_baskets_sql(OLD_PURCHASES)} {_frequent_itemsets_ctes(HALF_PERCENT_SUPPORT)} SELECT itemset, true AS was FROM found),
    new_sets AS ({PURCHASE_ITEMSETS_CTES} SELECT itemset, true AS still FROM found),
    either AS MATERIALIZED (FROM old_sets FULL JOIN new_sets USING (itemset)),
    old_counts AS ({_with_baskets_sql(OLD_PURCHASES)} {_itemset_matches_cte("either")}
                   SELECT itemset, count(*) AS support FROM matches GROUP BY ALL),
    new_counts AS ({_with_baskets_sql(CLEAN_PURCHASES)} {_itemset_matches_cte("either")}
                   SELECT itemset, count(*) AS support FROM matches GROUP BY ALL)
    SELECT itemset, coalesce(o.support, 0) AS old_support, n.support AS new_support,
           CASE WHEN was AND still THEN 'kept' WHEN still THEN 'gained' ELSE 'lost' END AS outcome
    FROM either LEFT JOIN old_counts o USING (itemset) JOIN new_counts n USING (itemset)"""

LIKED_BUSINESS_SETS = f"""
    {_with_baskets_sql(POSITIVE_REVIEWS, "user_id", "business_id")} {_frequent_itemsets_ctes("8")}
    SELECT itemset, size, support FROM found WHERE size > 1"""
