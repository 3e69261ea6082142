"""Market basket queries: baskets, frequent itemsets, association rules and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.dates import sales_month
from basketweave.jobs.baskets import (
    CASE_COLUMNS,
    TILL_CHUNKS,
    VISIT_CHUNKS,
    backtest_rules,
    mine_sequences,
    mine_tills,
    mine_visits,
)
from basketweave.jobs.refreshing import ItemsetStore
from basketweave.operators.baskets import (
    containment,
    exploring,
    lattice,
    mining,
    recommending,
    segments,
)
from basketweave.operators.baskets.model import (
    Baskets,
    Support,
    collect_basket_items,
    size_percentiles,
)
from basketweave.operators.baskets.son import SonSearch
from basketweave.plans.lineage import checkpoint, new_scratch_path
from basketweave.queries.inputs import (
    read_purchase_baskets,
    read_purchase_rows,
    read_till_rows,
    read_visit_pairs,
)
from basketweave.sinks.reports import write_itemset_report
from basketweave.sources.tables import read_table, table_path

PURCHASE_SUPPORT = Support(count=5, share=0.005)
SEGMENT_SUPPORT = Support(count=5, share=0.01)
CHUNKED_SUPPORT = Support(count=25, share=0.01)
SEQUENCE_SUPPORT = Support(count=5, share=0.05)
VISIT_SUPPORT = 15
LIKED_SUPPORT, LIKED_STARS = 8, 4
MORE_ROWS_THAN = 5
MIN_CONFIDENCE = 0.5
TOP_ITEMSETS = 100
SIZE_PERCENTILES = (25, 50, 75, 90, 99)
LATER_UPLOADS = "uploaded_at >= TIMESTAMP_NTZ '2020-03-01 00:00:00'"
HELD_OUT_YEAR = "20"


def _build_visit_search(spark: SparkSession, data_dir: str, case: int) -> SonSearch:
    return SonSearch.of(
        read_visit_pairs(spark, data_dir),
        *CASE_COLUMNS[case],
        VISIT_SUPPORT,
        VISIT_CHUNKS,
    )


def _build_purchase_search(spark: SparkSession, data_dir: str) -> SonSearch:
    return SonSearch.of(
        read_purchase_rows(spark, data_dir),
        "basket_id",
        "product_id",
        CHUNKED_SUPPORT,
        TILL_CHUNKS,
    )


def _build_large_baskets(rows: DataFrame) -> DataFrame:
    baskets = collect_basket_items(rows, "basket_id", "product_id").filter(
        f"n_rows > {MORE_ROWS_THAN}"
    )
    return baskets.withColumnRenamed("items", "products")


def son_user_baskets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SON candidate business itemsets with their support (frequent at 15 users) and write a report."""
    return mine_visits(
        spark,
        1,
        VISIT_SUPPORT,
        table_path(data_dir, "visit_lines"),
        new_scratch_path(spark, "itemsets"),
    )


def son_business_baskets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SON candidate user itemsets with their support (frequent at 15 businesses) and write a report."""
    return mine_visits(
        spark,
        2,
        VISIT_SUPPORT,
        table_path(data_dir, "visit_lines"),
        new_scratch_path(spark, "itemsets"),
    )


def son_retail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SON candidate itemsets for till baskets with more than five lines and write a report."""
    tills_path = table_path(data_dir, "till_lines")
    return mine_tills(
        spark,
        MORE_ROWS_THAN,
        CHUNKED_SUPPORT,
        tills_path,
        new_scratch_path(spark, "itemsets"),
    )


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated user-business visit pairs."""
    return read_visit_pairs(spark, data_dir).distinct()


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and distinct businesses for each user."""
    return collect_basket_items(read_visit_pairs(spark, data_dir), *CASE_COLUMNS[1])


def build_baskets_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and distinct users for each business."""
    return collect_basket_items(read_visit_pairs(spark, data_dir), *CASE_COLUMNS[2])


def visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the businesses per user (case 1) and the users per business (case 2) in a single scan."""
    stacked_df = read_visit_pairs(spark, data_dir).selectExpr(
        "stack(2, 1, user_id, business_id, 2, business_id, user_id) AS (basket_case, basket_id, item)"
    )
    baskets = collect_basket_items(
        stacked_df.selectExpr("struct(basket_case, basket_id) AS owner", "item"),
        "owner",
        "item",
    )
    return baskets.selectExpr("basket_id.*", "items", "size(items) AS size")


def filter_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return till baskets with more than five lines, counting duplicates."""
    return _build_large_baskets(read_till_rows(spark, data_dir))


def qualifying_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored purchase baskets with more than five rows, counting duplicates."""
    return _build_large_baskets(read_purchase_rows(spark, data_dir))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basket size percentiles, to help choose a size filter before mining."""
    return size_percentiles(
        read_purchase_rows(spark, data_dir), "basket_id", "product_id", SIZE_PERCENTILES
    )


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses visited by at least 15 users."""
    return mining.frequent_items(
        Baskets.of(read_visit_pairs(spark, data_dir), *CASE_COLUMNS[1]), VISIT_SUPPORT
    )


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear in at least 0.5% of baskets, with their relative support."""
    baskets = read_purchase_baskets(spark, data_dir)
    return mining.frequent_items(baskets, PURCHASE_SUPPORT).selectExpr(
        "item AS product_id", "support", f"support / {baskets.n_baskets}L AS share"
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product itemsets of any size that appear in at least 0.5% of baskets."""
    return mining.frequent_itemsets(
        read_purchase_baskets(spark, data_dir), PURCHASE_SUPPORT
    )


def apriori(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business itemsets shared by at least 15 users, using level-wise Apriori with joins only."""
    return mining.apriori(
        Baskets.of(read_visit_pairs(spark, data_dir), *CASE_COLUMNS[1]), VISIT_SUPPORT
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent product itemsets from a sample of baskets."""
    return exploring.preview_itemsets(
        read_purchase_rows(spark, data_dir), "basket_id", "product_id", PURCHASE_SUPPORT
    )


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent product combinations."""
    return exploring.top_itemsets(read_purchase_baskets(spark, data_dir), TOP_ITEMSETS)


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join frequent product pairs into the candidate triples that the next mining level would count."""
    pairs = mining.frequent_itemsets(
        read_purchase_baskets(spark, data_dir), PURCHASE_SUPPORT, max_size=2
    ).filter("size = 2")
    return lattice.next_candidates(pairs).withColumnRenamed(
        "n_subsets", "n_frequent_pairs"
    )


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates of size three and up from the frequent product itemsets."""
    return lattice.next_candidates(
        frequent_itemsets(spark, data_dir).filter("size > 1")
    )


def sort_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent product itemsets in report order."""
    return lattice.sort_itemsets(frequent_itemsets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with a confidence of at least 0.5, along with their lift."""
    baskets = read_purchase_baskets(spark, data_dir)
    frequent_df = mining.frequent_itemsets(baskets, PURCHASE_SUPPORT)
    return lattice.association_rules(frequent_df, baskets.n_baskets, MIN_CONFIDENCE)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rules mined from stored purchases against the later till files, flagging those that still hold."""
    purchases_path, tills_path = (
        table_path(data_dir, name) for name in ("purchases", "till_lines")
    )
    return backtest_rules(
        spark,
        PURCHASE_SUPPORT,
        MIN_CONFIDENCE,
        purchases_path,
        tills_path,
        new_scratch_path(spark, "backtest"),
    )


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns (ordered lists of itemsets) of any length shared by at least 5% of customers."""
    return mine_sequences(
        spark,
        SEQUENCE_SUPPORT,
        table_path(data_dir, "purchases"),
        new_scratch_path(spark, "sequences"),
    )


def closed_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent product itemsets, flagging the maximal ones."""
    return lattice.closed_itemsets(frequent_itemsets(spark, data_dir))


def join_itemset_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each till basket to the distinct bundle itemsets it contains."""
    baskets = Baskets.of(read_till_rows(spark, data_dir), "basket_id", "product_id")
    bundle_itemsets = containment.get_bundle_itemsets(
        read_table(spark, data_dir, "bundles")
    )
    return containment.baskets_containing(baskets, bundle_itemsets).selectExpr(
        "basket AS basket_id", "itemset"
    )


def count_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the support of each distinct bundle itemset in the till baskets."""
    baskets = Baskets.of(read_till_rows(spark, data_dir), "basket_id", "product_id")
    return containment.count_itemsets(
        baskets, containment.get_bundle_itemsets(read_table(spark, data_dir, "bundles"))
    )


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle itemsets that appear in at least five till baskets."""
    return mining.filter_by_support(
        count_candidates(spark, data_dir), PURCHASE_SUPPORT.count
    )


def bundle_basket_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bundle to the purchase baskets that contain all of its products."""
    return containment.match_bundles(
        read_purchase_baskets(spark, data_dir), read_table(spark, data_dir, "bundles")
    )


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact support of each distinct bundle itemset in the purchase baskets, flagging frequent ones."""
    bundles = read_table(spark, data_dir, "bundles")
    return containment.count_bundles(
        read_purchase_baskets(spark, data_dir), bundles, PURCHASE_SUPPORT
    )


def son_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locally frequent itemsets and their local support for each of eight purchase basket chunks."""
    return _build_purchase_search(spark, data_dir).local_itemsets().drop("rarest")


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of candidate itemsets from all chunks."""
    return _build_purchase_search(spark, data_dir).candidates()


def son_chunk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the local candidates, and those that are globally frequent, per chunk and itemset size."""
    return _build_purchase_search(spark, data_dir).chunk_profile()


def son_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine user itemsets shared by at least 15 businesses, using the two-pass SON algorithm."""
    return (
        _build_visit_search(spark, data_dir, case=2)
        .counted_candidates()
        .filter("is_frequent")
        .drop("is_frequent")
    )


def retail_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets for till baskets with more than five lines, without the candidate list."""
    baskets = Baskets.of(
        read_till_rows(spark, data_dir),
        "basket_id",
        "product_id",
        more_than=MORE_ROWS_THAN,
    )
    return mining.frequent_itemsets(baskets, CHUNKED_SUPPORT)


def sink_itemset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase itemset report and read it back as one row per tuple, including separators."""
    path = new_scratch_path(spark, "itemset-report")
    write_itemset_report(
        checkpoint(_build_purchase_search(spark, data_dir).counted_candidates()), path
    )
    return spark.read.text(path, lineSep=")").toDF("fragment")


def itemsets_by_store_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each store area, the itemsets that appear in at least 1% of its baskets."""
    baskets = read_purchase_baskets(spark, data_dir, scope=F.struct("store_area"))
    return segments.itemsets_per_scope(baskets, SEGMENT_SUPPORT).selectExpr(
        "scope.store_area", "* EXCEPT (scope)"
    )


def monthly_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly support of every itemset that is frequent in at least one month."""
    baskets = read_purchase_baskets(spark, data_dir, scope=sales_month("basket_id"))
    return segments.itemsets_across_scopes(baskets, SEGMENT_SUPPORT).withColumnRenamed(
        "scope", "sales_month"
    )


def itemsets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored frequent itemsets with uploads from March 2020 onward, labeling each kept, gained or lost."""
    purchases = read_table(spark, data_dir, "purchases")
    store = ItemsetStore(
        spark, new_scratch_path(spark, "itemset-store"), PURCHASE_SUPPORT
    )
    store.load(purchases.filter(f"NOT {LATER_UPLOADS}"))
    return store.refresh(purchases.filter(LATER_UPLOADS))


def liked_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two or more businesses all rated four stars or higher by the same eight or more users."""
    positive_reviews = read_table(spark, data_dir, "reviews").filter(
        f"stars >= {LIKED_STARS} AND stars < double('Infinity')"
    )
    return mining.frequent_itemsets(
        Baskets.of(positive_reviews, "user_id", "business_id"), LIKED_SUPPORT
    ).filter("size > 1")


def recommend_basket_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five recommendations for the held-out product of each 2020 basket, training on the other years."""
    baskets = read_purchase_baskets(
        spark, data_dir, scope=sales_month("basket_id").startswith(f"{HELD_OUT_YEAR}-")
    )
    train, test = (
        Baskets(baskets.rows.filter(predicate), baskets.max_rows)
        for predicate in ("NOT scope", "scope")
    )
    return recommending.backtest_recommendations(train, test).toDF(
        "basket_id", "hidden_product", "suggested"
    )
