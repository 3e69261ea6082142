"""Schemas and parsers for the raw feeds: reviews, businesses, visits and till (point-of-sale) exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketweave.sources.formats import parse_csv, parse_json

# JSON feeds: column name -> (JSON key, SQL type).
REVIEW_FIELDS = {
    "review_id": ("review_id", "string"),
    "user_id": ("user_id", "string"),
    "business_id": ("business_id", "string"),
    "stars": ("stars", "double"),
    "review_date": ("date", "string"),
    "review_text": ("text", "string"),
}
BUSINESS_FIELDS = {
    "business_id": ("business_id", "string"),
    "business_name": ("name", "string"),
    "city": ("city", "string"),
}

# CSV feeds: column name -> 1-based field position.
VISIT_FIELDS = {"user_id": 1, "business_id": 2}
TILL_FIELDS = {"txn_date": 1, "customer_id": 2, "product_id": 6}


def parse_reviews(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse review JSON lines, adding the requested columns (all by default) and ``is_valid``."""
    return _parse_json_feed(
        lines, {name: REVIEW_FIELDS[name] for name in columns or REVIEW_FIELDS}
    )


def parse_businesses(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse business JSON lines, adding the requested columns (all by default) and ``is_valid``."""
    return _parse_json_feed(
        lines, {name: BUSINESS_FIELDS[name] for name in columns or BUSINESS_FIELDS}
    )


def _parse_json_feed(lines: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    parsed_df = parse_json(lines, dict(fields.values()))
    return parsed_df.withColumnsRenamed(
        {key: name for name, (key, _) in fields.items()}
    )


def parse_visits(lines: DataFrame) -> DataFrame:
    """Parse user-business CSV lines. Use ``drop_headers`` to remove each file's header row."""
    return parse_csv(lines, VISIT_FIELDS)


def parse_tills(lines: DataFrame) -> DataFrame:
    """Parse till CSV lines, preserving leading zeros. Use ``drop_headers`` to remove each file's header row."""
    return parse_csv(lines, TILL_FIELDS)
