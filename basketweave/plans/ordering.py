"""Ranks and running sums over a global order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.plans.lineage import checkpoint_with_metrics, coalesce_by_row_count

Order = Sequence[Column | str]

GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    However large a group is, the task that ranks it receives at most ``k`` rows per input partition. For a
    small ``k``, Spark itself applies the limit before the shuffle. Otherwise the rows are first ranked
    within their source partition.
    """

    def keep_top_k(input_df: DataFrame, *extra_group_cols: str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(*group_cols, *extra_group_cols).orderBy(*order)
            ),
        )
        return ranked.filter(f"`{rank_col}` <= {k:d}")

    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_THRESHOLD_KEY)):
        df = keep_top_k(
            df.withColumn("_origin", F.spark_partition_id()), "_origin"
        ).drop("_origin")
    return keep_top_k(df)


def with_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Sort ``df`` by ``order`` and add a 1-based row number as the bigint column ``output_col``."""
    partitioned, _, offsets = _range_partition_with_offsets(df, order, ["1"])
    return partitioned.withColumn(
        output_col, F.expr(f"CAST({offsets[0]} AS BIGINT) + _place + 1")
    ).drop("_range", "_place")


def with_running_sums(
    df: DataFrame, order: Order, sums: Mapping[str, str]
) -> DataFrame:
    """Add exact running sums along ``order``; ``sums`` maps each output column name to an integer column."""
    partitioned, n_rows, offsets = _range_partition_with_offsets(
        df, order, list(sums.values())
    )
    window_spec = "PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING"
    running_sums = {
        name: F.expr(f"{offset} + sum({value}) OVER ({window_spec})")
        for (name, value), offset in zip(sums.items(), offsets)
    }
    return (
        coalesce_by_row_count(partitioned, n_rows)
        .withColumns(running_sums)
        .drop("_range", "_place")
    )


def _range_partition_with_offsets(
    df: DataFrame, order: Order, values: Sequence[str]
) -> tuple[DataFrame, int, list[str]]:
    """Range-partition and sort ``df``; return it, its row count and a SQL offset expression for each value.

    An offset is the value's sum over all preceding partitions. The checkpoint pins the range bounds,
    which Spark resamples every time a sort runs. Only one row per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*order).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() - shiftleft(CAST(spark_partition_id() AS BIGINT), 33) AS _place",
    )
    partitioned, n_rows, max_partition_id = checkpoint_with_metrics(
        sorted_df, "count(*)", "max(_range)"
    )
    totals = {}
    if max_partition_id:
        per_partition = (
            coalesce_by_row_count(partitioned, n_rows)
            .groupBy("_range")
            .agg(*(F.expr(f"sum({value})") for value in values))
        )
        totals = {row[0]: row[1:] for row in per_partition.collect()}
    offsets = []
    for i in range(len(values)):
        prefix_sums = accumulate(
            (int(totals[p][i]) if p in totals else 0 for p in range(max_partition_id)),
            initial=0,
        )
        offsets.append(
            f"array({', '.join(f'{total}BD' for total in prefix_sums)})[_range]"
        )
    return partitioned, n_rows, offsets
