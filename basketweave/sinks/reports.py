"""Writers and formatters for JSON, CSV and text reports.

A report is a directory of part files written in parallel. Concatenating them in name order gives
the full report. Each write overwrites the existing report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from basketweave.functions.text import quoted_list, quoted_tuple
from basketweave.sinks.files import write_small_file

# Section headings of an itemset report, in output order.
ITEMSET_SECTIONS = ("Candidates:", "Frequent Itemsets:")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a DataFrame with a single string column as text, preserving row order."""
    lines.write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write standard CSV, by default with a header per file. Nulls become empty fields and empty strings ``""``."""
    df.write.csv(
        path,
        mode="overwrite",
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_ranked_csv(df: DataFrame, rank_col: str, path: str) -> None:
    """Write CSV sorted by ``rank_col``, with a single header at the top of the first file.

    ``rank_col`` must be positive and is excluded from the output.
    """
    output_columns = [name for name in df.columns if name != rank_col]
    header_df = df.sparkSession.range(0, 1, 1, 1).select(
        "id", *map(F.lit, output_columns)
    )
    output_df = df.select(
        rank_col, *(F.col(name).cast("string") for name in output_columns)
    ).union(header_df)
    write_csv(output_df.orderBy(rank_col).drop(rank_col), path, header=False)


def format_json_lines(report_df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object. Arrays of structs become nested arrays, such as ``[["a", 2]]``."""

    def build_field_expr(field: StructField) -> str:
        data_type = field.dataType
        if not (
            isinstance(data_type, ArrayType)
            and isinstance(data_type.elementType, StructType)
        ):
            return f"`{field.name}`"
        element_exprs = ", ".join(
            f"CAST(entry.`{name}` AS VARIANT)" for name in data_type.elementType.names
        )
        return f"transform(`{field.name}`, entry -> array({element_exprs})) AS `{field.name}`"

    field_exprs = ", ".join(map(build_field_expr, report_df.schema.fields))
    return report_df.selectExpr(
        f"to_json(struct({field_exprs}), map('ignoreNullFields', 'false')) AS line"
    )


def format_community_lines(
    communities_df: DataFrame, separator: str = ", "
) -> DataFrame:
    """Format each community's ``members`` as ``'a', 'b'``."""
    return communities_df.select(quoted_list("members", separator).alias("line"))


def format_betweenness_lines(scores_df: DataFrame) -> DataFrame:
    """Format each edge and its unrounded betweenness score as ``('u', 'v'), 4.5``."""
    return scores_df.select(
        F.concat_ws(", ", quoted_tuple(F.array("src", "dst")), "betweenness").alias(
            "line"
        )
    )


def write_itemset_report(candidates: DataFrame, path: str) -> None:
    """Write all ``candidates``, then those marked ``is_frequent``, with one line of tuples per itemset size.

    A line can be too large for a single row, so it is never built in memory. Instead, each tuple is
    a record prefixed with its delimiter, and its closing parenthesis is the record separator. A line
    may therefore span part files. ``candidates`` is scanned more than once.
    """
    entries_df = candidates.select(
        F.expr("explode(IF(is_frequent, array(0, 1), array(0))) AS section"),
        "size",
        quoted_tuple("itemset").alias("text"),
    )
    line_starts = sorted(
        entries_df.groupBy("section", "size").agg(F.min("text")).collect()
    )
    prefix, n_sections_started = F.lit(","), 0
    for section, size, text in line_starts:
        line_prefix = "\n\n" if n_sections_started else ""
        if section == n_sections_started:
            line_prefix, n_sections_started = (
                f"{line_prefix}{ITEMSET_SECTIONS[section]}\n",
                n_sections_started + 1,
            )
        is_line_start = F.expr(f"section = {section} AND size = {size}") & (
            F.col("text") == text
        )
        prefix = F.when(is_line_start, line_prefix).otherwise(prefix)
    record = F.concat(prefix, F.expr("left(text, length(text) - 1)"))
    records_df = entries_df.orderBy("section", "size", "text").select(record)
    records_df.write.mode("overwrite").text(path, lineSep=")")

    empty_sections = "".join(
        f"\n{heading}\n" for heading in ITEMSET_SECTIONS[n_sections_started:]
    )
    write_small_file(
        candidates.sparkSession,
        f"{path}/part-end.txt",
        f"\n{empty_sections}" if n_sections_started else empty_sections.lstrip(),
    )
