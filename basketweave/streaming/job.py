"""Base class and helpers for streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketweave.plans.limits import SHUFFLE_PARTITIONS_KEY, CONF_PREFIX
from basketweave.plans.lineage import new_scratch_path
from basketweave.plans.tasks import task_count
from basketweave.sinks.versioned import VersionedTable

ROWS_PER_STATE_PARTITION = 100_000


class StreamJob(ABC):
    """Base class for jobs that incrementally update ``table`` from a stream, storing all data under ``path``.

    Each micro-batch is committed with its batch id as the table version, so replaying it after a
    restart is idempotent. Jobs use no watermark, because late data is always accepted; use the
    RocksDB state store if the state exceeds executor memory.
    """

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = VersionedTable(spark, f"{path}/table", self.keys)

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose updated rows are passed to ``commit``."""

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of ``updates`` into the table."""
        self.table.upsert(batch_df, batch_id)

    def side_outputs(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        """Return additional streams to append to Parquet, such as a quarantine, keyed by directory name."""
        return {}

    def result(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job's queries, resuming from any checkpoints. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writers = {
            "table": self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.commit)
        }
        for name, output_df in self.side_outputs(stream_df).items():
            writers[name] = output_df.writeStream.format("parquet").option(
                "path", f"{self.path}/{name}"
            )
        return [
            (writer.trigger(**trigger) if trigger else writer).start(
                checkpointLocation=f"{self.path}/progress/{name}"
            )
            for name, writer in writers.items()
        ]

    def close(self) -> None:
        """Release resources held between batches. Call this after the job's queries have stopped."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the queries, and return ``result``."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
            self.close()
        return self.result()


def replay(history_df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay a table as a stream of about ``n_batches`` micro-batches, to run a streaming job on historical data."""
    n_rows = history_df.count()
    replay_dir = new_scratch_path(history_df.sparkSession, "replay")
    history_df.write.option("maxRecordsPerFile", math.ceil(n_rows / n_batches)).parquet(
        replay_dir
    )
    spark = _cap_shuffle_partitions(
        history_df.sparkSession,
        task_count(history_df, n_rows / ROWS_PER_STATE_PARTITION),
    )
    n_files = len(spark.read.schema(history_df.schema).parquet(replay_dir).inputFiles())
    reader = spark.readStream.schema(history_df.schema).option(
        "maxFilesPerTrigger", math.ceil(n_files / n_batches)
    )
    return reader.parquet(replay_dir)


def _cap_shuffle_partitions(spark: SparkSession, max_partitions: int) -> SparkSession:
    """Return the session, or a copy capped at ``max_partitions`` shuffle partitions if it has more.

    Adaptive query execution cannot coalesce state store partitions, and every batch writes files for each one.
    """
    if int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) <= max_partitions:
        return spark
    capped_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {SHUFFLE_PARTITIONS_KEY: str(max_partitions)}
    ).items():
        if key.startswith(CONF_PREFIX) or spark.conf.isModifiable(key):
            capped_session.conf.set(key, value)
    return capped_session
