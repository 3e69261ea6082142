"""Readers for the cleaned inputs shared by the query modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from basketweave.operators.baskets.cleaning import clean_purchases
from basketweave.operators.baskets.model import Baskets
from basketweave.sources.feeds import parse_tills, parse_visits
from basketweave.sources.lines import drop_headers
from basketweave.sources.tables import read_table


def read_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid stored purchases and add their basket keys."""
    return clean_purchases(read_table(spark, data_dir, "purchases"))


def read_till_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid till lines and add their basket keys."""
    return clean_purchases(
        parse_tills(drop_headers(read_table(spark, data_dir, "till_lines")))
    )


def read_purchase_baskets(
    spark: SparkSession, data_dir: str, scope: Column | None = None
) -> Baskets:
    """Read the stored purchases as one basket per customer and day."""
    return Baskets.of(
        read_purchase_rows(spark, data_dir), "basket_id", "product_id", scope
    )


def read_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user ID and business ID from each valid visit line."""
    lines = drop_headers(read_table(spark, data_dir, "visit_lines"))
    return parse_visits(lines).filter("is_valid").select("user_id", "business_id")
