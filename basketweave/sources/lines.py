"""Read raw files as DataFrames of numbered lines: ``file_name, line_no, raw_line``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint_with_count, stage

LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"
LINE_COLUMNS = ("file_name", "line_no", "raw_line")

# Adds parsed fields and ``is_valid`` to a DataFrame that has a ``raw_line`` column.
Parser = Callable[[DataFrame], DataFrame]


def is_line_archive(path: str) -> bool:
    """Return whether ``path`` ends in ``.parquet``, meaning it holds already numbered lines rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_feed(spark: SparkSession, path: str, parser: Parser) -> DataFrame:
    """Read and parse a text file, directory, glob or Parquet archive. ``raw_line`` is null for valid lines."""

    def parse_lines(lines: DataFrame) -> DataFrame:
        return parser(lines).withColumn(
            "raw_line", F.expr("IF(is_valid, NULL, raw_line)")
        )

    if is_line_archive(path):
        return parse_lines(spark.read.schema(LINE_SCHEMA).parquet(path))
    text_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS raw_line",
    )
    return _number_lines(stage(parse_lines(text_df)))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    return lines.filter("line_no != 1")


def _number_lines(lines: DataFrame) -> DataFrame:
    """Assign line numbers to files read in parallel splits, without sorting the lines.

    ``serial`` is consecutive within a split, so one offset per split, derived from the number of
    preceding lines in its file, converts it to a line number.
    """
    splits_df = lines.groupBy("file_name", "split").agg(
        F.expr("count(*) AS n"), F.expr("max(serial) AS last")
    )
    offsets_df, n_splits = checkpoint_with_count(
        splits_df.selectExpr(
            "file_name",
            "split",
            "sum(n) OVER (PARTITION BY file_name ORDER BY split) - last AS shift",
        )
    )
    joined_df = lookup_join(
        lines, offsets_df, ["file_name", "split"], lookup_rows=n_splits
    )
    return joined_df.selectExpr(
        "file_name",
        "serial + shift AS line_no",
        "* EXCEPT (file_name, split, serial, shift)",
    )


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream numbered lines from the files that land in ``directory``.

    A streaming query must read each text file whole to number its lines, so keep text files
    reasonably small. Parquet line archives can be any size.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if is_line_archive(directory):
        return reader.schema(LINE_SCHEMA).parquet(directory)
    files_df = reader.text(directory, wholetext=True).filter("value != ''")
    line_array = F.split(
        F.regexp_replace("value", r"^\x{FEFF}|(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n"
    )
    exploded_df = files_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.posexplode(line_array)
    )
    return exploded_df.selectExpr("file_name", "pos + 1L AS line_no", "col AS raw_line")
