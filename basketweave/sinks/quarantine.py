"""Filter out invalid input lines and quarantine them for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.plans.lineage import checkpoint_with_metrics
from basketweave.sources.lines import LINE_COLUMNS


class BadInputError(ValueError):
    """Raised when a job in strict mode encounters an invalid input line."""


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid raw lines of a parsed feed, with their file name and line number."""
    return parsed_df.filter("NOT is_valid").select(*LINE_COLUMNS)


def require_non_null(parsed_df: DataFrame, column: str) -> DataFrame:
    """Mark lines where ``column`` is null as invalid, in addition to those already invalid."""
    return parsed_df.withColumn(
        "is_valid", F.expr(f"is_valid AND `{column}` IS NOT NULL")
    )


def quarantine_invalid_lines(
    parsed_df: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Checkpoint a feed, write its invalid lines to a Parquet quarantine, and return all rows without ``raw_line``.

    With ``strict``, an invalid line raises ``BadInputError`` before any output is written.
    """
    checkpointed_df, n_invalid = checkpoint_with_metrics(
        parsed_df, "sum(IF(is_valid, 0, 1))"
    )
    if strict and n_invalid:
        first_invalid = (
            get_invalid_lines(checkpointed_df).orderBy("file_name", "line_no").first()
        )
        raise BadInputError(
            f"{n_invalid} bad line(s); the first is line {first_invalid.line_no} of {first_invalid.file_name}"
        )
    get_invalid_lines(
        checkpointed_df if n_invalid else checkpointed_df.limit(0)
    ).write.parquet(quarantine_path, mode="overwrite")
    return checkpointed_df.drop("raw_line")


def get_valid_rows(
    parsed_df: DataFrame,
    quarantine_path: str,
    strict: bool = False,
    *,
    with_origin: bool = False,
) -> DataFrame:
    """Return the valid rows of a feed, passing the rest to ``quarantine_invalid_lines``.

    A file name can be larger than the row itself, so valid rows keep ``file_name`` and ``line_no``
    only if ``with_origin`` is set.
    """
    columns_to_drop = () if with_origin else ("file_name", "line_no")
    pruned_df = parsed_df.withColumns(
        {name: F.expr(f"IF(is_valid, NULL, {name})") for name in columns_to_drop}
    )
    return (
        quarantine_invalid_lines(pruned_df, quarantine_path, strict)
        .filter("is_valid")
        .drop("is_valid", *columns_to_drop)
    )
