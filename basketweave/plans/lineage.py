"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import math
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketweave.plans.limits import PARTITION_ROWS
from basketweave.sinks.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and posixpath.normpath(urlparse(configured_dir).path) not in current_dir
    ):
        base_dir = configured_dir or _get_local_checkpoint_dir(sc.master)
        sc.setCheckpointDir(base_dir)
    return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="basketweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return it with its lineage truncated."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *aggregates: str) -> tuple[Any, ...]:
    """Checkpoint ``df`` and return it, followed by the SQL ``aggregates`` computed in the same pass.

    An aggregate over no rows is 0.
    """
    return _save_with_metrics(checkpoint, df, aggregates)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], df: DataFrame, aggregates: Sequence[str]
) -> tuple[Any, ...]:
    observation = Observation()
    metric_exprs = [
        F.expr(f"{aggregate} AS m{i}") for i, aggregate in enumerate(aggregates)
    ]
    saved = save(df.observe(observation, *metric_exprs))
    metrics = observation.get
    return (saved, *(metrics[f"m{i}"] or 0 for i in range(len(aggregates))))


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    return checkpoint_with_metrics(df, "count(*)")


def coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce ``df`` to no more partitions than ``n_rows`` needs. Spark groups a single partition without a shuffle."""
    return df.coalesce(max(1, math.ceil(n_rows / PARTITION_ROWS.of(df))))


def checkpoint_and_coalesce(df: DataFrame, *aggregates: str) -> tuple[Any, ...]:
    """Checkpoint ``df`` and return it coalesced by row count, followed by that count and the SQL ``aggregates``."""
    saved, n_rows, *metrics = checkpoint_with_metrics(df, "count(*)", *aggregates)
    return coalesce_by_row_count(saved, n_rows), n_rows, *metrics


def stage(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it as a Parquet table on shared storage.

    A checkpoint inherits its plan's size estimate, which is squared whenever a loop self-joins its state
    and soon stalls the optimizer. A written table has an accurate size and supports column pruning.
    """
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, "stage"))


def stage_measured(df: DataFrame, *aggregates: str) -> tuple[Any, ...]:
    """Like ``checkpoint_with_metrics``, but using ``stage`` instead of a checkpoint."""
    return _save_with_metrics(stage, df, aggregates)


class IterationCheckpointer:
    """Stages the state of a loop on each iteration, deleting the table it wrote previously."""

    def __init__(self) -> None:
        self._path: str | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Like ``stage``, but invalidates any DataFrame that still reads the previous result."""
        previous_path, self._path = self._path, new_scratch_path(
            df.sparkSession, "state"
        )
        staged = _materialize_to_parquet(df, self._path)
        if previous_path:
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, previous_path)
            fs.delete(hadoop_path, True)
        return staged

    def stage_measured(self, df: DataFrame, *aggregates: str) -> tuple[Any, ...]:
        """Stage ``df`` and return it, followed by the SQL ``aggregates`` computed in the same pass."""
        return _save_with_metrics(self.stage, df, aggregates)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
