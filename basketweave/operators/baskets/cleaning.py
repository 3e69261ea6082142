"""Clean point-of-sale records into ``basket_id, product_id`` rows, with one basket per customer and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.dates import is_pos_date_format, shorten_date, parse_pos_date
from basketweave.functions.text import strip_leading_zeros, strip_quotes

# Assigns all stored baskets from the same day to the same partition, using at most 1,024 partitions.
BASKET_DAY_BUCKET_EXPR = "pmod(hash(substring_index(basket, '-', 1)), 1024)"


def validate_purchases(purchases: DataFrame) -> DataFrame:
    """Add ``is_valid``: true if, with quotes stripped, both IDs are non-empty and the date is digits/digits/digits."""
    has_ids = F.expr(
        """replace(customer_id, '"') != '' AND replace(product_id, '"') != ''"""
    )
    return purchases.withColumn(
        "is_valid",
        F.coalesce(
            has_ids & is_pos_date_format(strip_quotes("txn_date")), F.lit(False)
        ),
    )


def normalize(valid_purchases: DataFrame) -> DataFrame:
    """Add ``basket_id`` (e.g. ``11/1/00-12``) and clean ``product_id``. Duplicate rows are preserved."""
    day = shorten_date(strip_quotes("txn_date"))
    customer_id = strip_leading_zeros(strip_quotes("customer_id"))
    return valid_purchases.withColumns(
        {
            "basket_id": F.concat_ws("-", day, customer_id),
            "product_id": strip_leading_zeros(strip_quotes("product_id")),
        }
    )


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Drop invalid purchases and normalize the rest."""
    return normalize(validate_purchases(purchases).filter("is_valid"))


def get_dated_purchases(purchases: DataFrame) -> DataFrame:
    """Return ``customer_id, day, product_id`` for valid rows with a real calendar date, for time-ordered analyses."""
    customer_id, product_id = (
        strip_leading_zeros(strip_quotes(name)).alias(name)
        for name in ("customer_id", "product_id")
    )
    day = parse_pos_date(strip_quotes("txn_date")).alias("day")
    return (
        validate_purchases(purchases)
        .filter("is_valid")
        .select(customer_id, day, product_id)
        .filter("day IS NOT NULL")
    )
