"""Registry of the predefined queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketweave.queries import baskets, loading, networks, reviews, social, streams

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (loading, reviews, baskets, networks, social, streams)
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, query: Query, data_dir: str, output_path: str
) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    query(spark, data_dir).write.parquet(
        f"{output_path}/{query.__name__}", mode="overwrite"
    )
