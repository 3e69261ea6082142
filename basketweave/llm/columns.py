"""Helpers for adding result columns to a DataFrame without name collisions from temporary columns."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    temp_col = unused_column_name(df)
    with_struct = df.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field]
        for field in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def document_key() -> Column:
    """Return a compact, non-null key that is equal for rows with the same ``doc_id`` and ``text``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
