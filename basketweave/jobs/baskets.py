"""Frequent itemset mining on CSV files, plus sequence mining and rule backtesting on stored purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators.baskets.backtesting import backtest
from basketweave.operators.baskets.cleaning import (
    validate_purchases,
    clean_purchases,
    get_dated_purchases,
    normalize,
)
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.operators.baskets.sequences import frequent_sequences
from basketweave.operators.baskets.son import SonSearch
from basketweave.plans.lineage import checkpoint
from basketweave.sinks.quarantine import get_valid_rows
from basketweave.sinks.reports import write_csv, write_itemset_report, write_table
from basketweave.sources.feeds import parse_tills, parse_visits
from basketweave.sources.lines import read_feed, drop_headers
from basketweave.sources.tables import read_with_schema

# Maps each case to the (basket column, item column) of a user-business CSV.
CASE_COLUMNS = {1: ("user_id", "business_id"), 2: ("business_id", "user_id")}

# Number of chunks in the first SON pass for visit data and point-of-sale (POS) data.
VISIT_CHUNKS, TILL_CHUNKS = 2, 8

# CSV header for the cleaned POS basket-product pairs.
PAIR_HEADER = ("DATE-CUSTOMER_ID", "PRODUCT_ID")


def mine_visits(
    spark: SparkSession,
    case: int,
    support: Support | int,
    input_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write candidate and frequent itemsets of businesses (case 1) or users (case 2) from a user-business CSV."""
    if case not in CASE_COLUMNS:
        raise ValueError(f"case must be 1 or 2, not {case!r}")
    pairs = get_valid_rows(
        drop_headers(read_feed(spark, input_path, parse_visits)),
        f"{output_path}/quarantine",
        strict,
    )
    return _write_itemset_report(
        SonSearch.of(pairs, *CASE_COLUMNS[case], support, VISIT_CHUNKS), output_path
    )


def mine_tills(
    spark: SparkSession,
    more_than: int,
    support: Support | int,
    input_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write cleaned pairs from a POS CSV, and the itemsets of customer-day baskets above a line count threshold."""
    pairs = _read_pos_pairs(spark, input_path, output_path, strict)
    _write_pairs(pairs, output_path)
    search = SonSearch.of(
        pairs, "basket_id", "product_id", support, TILL_CHUNKS, more_than=more_than
    )
    return _write_itemset_report(search, output_path)


def mine_sequences(
    spark: SparkSession, support: Support | int, purchase_path: str, output_path: str
) -> DataFrame:
    """Write frequent sequential patterns of two or more itemsets that customers bought on different days."""
    purchases = get_dated_purchases(read_with_schema(spark, purchase_path, "purchases"))
    patterns = frequent_sequences(
        purchases, "customer_id", "day", "product_id", support
    )
    return write_table(patterns.filter("n_steps > 1"), f"{output_path}/sequences")


def backtest_rules(
    spark: SparkSession,
    support: Support | int,
    min_confidence: float,
    purchase_path: str,
    till_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write association rules mined from stored purchases, with their support and confidence in a later POS CSV."""
    test_pairs = _read_pos_pairs(spark, till_path, output_path, strict)
    train_pairs = clean_purchases(read_with_schema(spark, purchase_path, "purchases"))
    period_baskets = (
        Baskets.of(pairs, "basket_id", "product_id")
        for pairs in (train_pairs, test_pairs)
    )
    return write_table(
        backtest(*period_baskets, support, min_confidence), f"{output_path}/rules"
    )


def export_pairs(purchases: DataFrame, output_path: str) -> DataFrame:
    """Export purchases as a pair CSV for ``mine_visits``, writing invalid rows to ``rejected`` as Parquet."""
    validated = validate_purchases(purchases)
    validated.filter("NOT is_valid").drop("is_valid").write.parquet(
        f"{output_path}/rejected", mode="overwrite"
    )
    pairs = normalize(validated.filter("is_valid")).select("basket_id", "product_id")
    _write_pairs(pairs, output_path)
    return pairs


def _read_pos_pairs(
    spark: SparkSession, pos_path: str, output_path: str, strict: bool
) -> DataFrame:
    validated = drop_headers(
        read_feed(spark, pos_path, lambda lines: validate_purchases(parse_tills(lines)))
    )
    return get_valid_rows(
        normalize(validated).drop("txn_date", "customer_id"),
        f"{output_path}/quarantine",
        strict,
    )


def _write_pairs(pairs: DataFrame, output_path: str) -> None:
    write_csv(
        pairs.select("basket_id", "product_id").toDF(*PAIR_HEADER),
        f"{output_path}/pairs",
    )


def _write_itemset_report(search: SonSearch, output_path: str) -> DataFrame:
    candidates = checkpoint(search.counted_candidates())
    write_itemset_report(candidates, f"{output_path}/report")
    return candidates
