"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.sources.lines import LINE_SCHEMA

SCHEMAS = {
    "review_lines": LINE_SCHEMA,
    "business_lines": LINE_SCHEMA,
    "visit_lines": LINE_SCHEMA,
    "till_lines": LINE_SCHEMA,
    "edge_lines": LINE_SCHEMA,
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, "
        "review_date string, review_text string, received_at timestamp_ntz"
    ),
    "businesses": "business_id string, business_name string, city string, categories array<string>",
    "purchases": (
        "txn_date string, customer_id string, age_band string, store_area string, "
        "aisle string, product_id string, quantity int, uploaded_at timestamp_ntz"
    ),
    "bundles": "bundle_id bigint, bundle_name string, product_ids array<string>",
    "friendships": "member_id bigint, friend_id bigint, linked_at timestamp_ntz",
    "unfriendings": "member_id bigint, friend_id bigint, ended_at timestamp_ntz",
    "members": "member_id bigint, club_id bigint, is_landmark boolean",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the declared schema of ``table_name``, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)
