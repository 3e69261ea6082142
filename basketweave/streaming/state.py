"""Keyed state for micro-batches, with upsert and lookup costs independent of the number of stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketweave.plans.joins import union_all
from basketweave.plans.lineage import checkpoint

POLLING_INTERVAL = "100 milliseconds"


class KeyedState:
    """Store the latest row for each ``key`` in Spark's state store under ``path``.

    A streaming query cannot write results computed from its output back to its own state. The rows are
    therefore held by a second query, which reads a directory of requests: an update contains a row, a lookup
    only a key, and both make the query emit that key's latest row. Updates are versioned, so retries are
    idempotent. The query starts on the first lookup and keeps its state loaded until ``close``.
    """

    def __init__(self, path: str, key: str):
        self.path = path
        self.key = key
        self.query: StreamingQuery | None = None
        self._updates: list[DataFrame] = []
        self._answers: list[DataFrame] = []

    def put(self, rows: DataFrame, version: int) -> None:
        """Buffer an upsert of ``rows``, which replace lower versions before the next lookup is served."""
        value_cols = (name for name in rows.columns if name != self.key)
        entry = F.struct(F.lit(version).cast("bigint").alias("_version"), *value_cols)
        self._updates.append(rows.select(self.key, entry.alias("entry")))

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the latest row for each of ``keys`` that exists. Call ``put`` first to define the schema."""
        lookup_keys = keys.select(self.key).distinct()
        requests = lookup_keys.unionByName(
            union_all(self._updates), allowMissingColumns=True
        )
        self._updates, self._answers = [requests.limit(0)], [requests.limit(0)]
        requests.hint("rebalance").write.parquet(f"{self.path}/requests", mode="append")
        self.query = self.query or self._start(requests)
        self.query.processAllAvailable()
        latest_entries = self._newest(union_all(self._answers)).filter(
            "entry IS NOT NULL"
        )
        return (
            latest_entries.join(lookup_keys, self.key, "left_semi")
            .select(self.key, "entry.*")
            .drop("_version")
        )

    def close(self) -> None:
        """Stop the streaming query. Its state is checkpointed, and the next lookup restarts it."""
        if self.query:
            self.query.stop()
        self.query = None

    def _start(self, template_df: DataFrame) -> StreamingQuery:
        requests = template_df.sparkSession.readStream.schema(
            template_df.schema
        ).parquet(f"{self.path}/requests")
        writer = (
            self._newest(requests)
            .writeStream.outputMode("update")
            .trigger(processingTime=POLLING_INTERVAL)
        )
        return writer.foreachBatch(self._keep).start(
            checkpointLocation=f"{self.path}/progress"
        )

    def _keep(self, batch: DataFrame, batch_id: int) -> None:
        self._answers.append(checkpoint(batch))

    def _newest(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(self.key).agg(F.expr("max(entry) AS entry"))
