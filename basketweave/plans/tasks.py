"""Helpers for running NumPy functions on size-bounded blocks of rows in Spark tasks."""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Iterator
from importlib import import_module
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Store the name, not the module: a step may reference ``portable``, and a package that references
# its own modules cannot be pickled by value.
PACKAGE = "basketweave"


def task_count(df: DataFrame, *task_estimates: float) -> int:
    """Return the largest task estimate, rounded up, or the default parallelism if that is higher."""
    return max(
        [
            df.sparkSession.sparkContext.defaultParallelism,
            *map(math.ceil, task_estimates),
        ]
    )


def portable(step: Callable[[Any], Any]) -> Callable[[Any], Any]:
    """Wrap ``step`` in a plain function and pickle this package by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(import_module(PACKAGE))
    return lambda data: step(data)


def apply_per_task(
    df: DataFrame, n_tasks: int, step: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group rows by the integer column ``task`` (0 to ``n_tasks - 1``) and apply ``step`` to each group.

    Each task ID gets its own partition. These steps are CPU-intensive but process little data, so
    adaptive query execution must not coalesce the partitions by size. If a ``block`` column exists,
    ``step`` is called once per block within each task.
    """
    group_cols = [name for name in ("task", "block") if name in df.columns]
    return (
        df.repartitionById(n_tasks, "task")
        .groupBy(*group_cols)
        .applyInArrow(portable(step), schema)
    )


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group a sorted partition by its non-null ``keys``, yielding the key values and batches of each group.

    Groups are streamed rather than buffered, so each must be consumed before advancing to the next.
    """

    def split_batches_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(pc.not_equal(batch[key][1:], batch[key][:-1])) + 1
                for key in keys
            )
            for start, end in pairwise(
                np.unique(np.concatenate([[0, len(batch)], *boundaries]))
            ):
                yield batch.slice(start, end - start)

    return groupby(
        split_batches_by_key(),
        lambda batch: tuple(batch[key][0].as_py() for key in keys),
    )


def batches_to_tables(
    batches: Iterator[pa.RecordBatch], min_rows: float
) -> Iterator[pa.Table]:
    """Combine whole batches into tables, yielding each once it reaches ``min_rows``. The last may be smaller."""
    for first_batch in batches:
        buffer = [first_batch]
        n_buffered_rows = len(first_batch)
        while n_buffered_rows < min_rows and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            n_buffered_rows += len(batch)
        yield pa.Table.from_batches(buffer)


def release_freed_memory() -> None:
    """Release freed memory cached by Arrow and glibc to the OS, so it does not add to the worker's peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def get_sql_type(df: DataFrame, column: str) -> str:
    """Return a column's SQL type, for building output schemas that match the input's ID type."""
    return df.schema[column].dataType.simpleString()
