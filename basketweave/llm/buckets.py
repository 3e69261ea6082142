"""Group small records by hash bucket, for workloads with roughly one record per word of a corpus.

As individual Spark rows, the records would be many times larger than the corpus. Instead, each task packs
its records for a bucket into a single row of compressed columns, and Spark shuffles and groups those rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.arrays import find_runs, stable_argsort
from basketweave.llm.text import blocks, configure_arrow_batch_size
from basketweave.plans.limits import ConfigLimit
from basketweave.plans.tasks import apply_per_task, portable, task_count

# Target number of records per bucket. A task holds one bucket in memory at a time.
BUCKET_RECORDS = ConfigLimit("bucketRecords", 1_200_000)

# Above this bucket count, records are shuffled in multiple hops to keep the packed rows large.
BUCKET_FAN_OUT = ConfigLimit("bucketFanOut", 32_768)

# Task count limit. Each task processes ``BUCKETS_PER_TASK`` buckets sequentially, or more to stay within the limit.
BUCKET_TASKS = ConfigLimit("bucketTasks", 100_000)

BUCKETS_PER_TASK = 4

# Packed rows have a fixed overhead, so buffer blocks until rows average this many records or this many buckets fill.
ROW_RECORDS, HELD_BUCKETS = 512, 4

PACKED_SCHEMA = "block bigint, n_records bigint, columns array<binary>"

# Columns of 64-bit integers. The first column is the bucket id.
Records = Sequence[np.ndarray]


def choose_bucket_count(df: DataFrame, n_records: float) -> int:
    """Return enough buckets to hold about ``n_records``, with at least one per core."""
    return task_count(df, n_records / BUCKET_RECORDS.of(df))


def concat_records(*chunks: Records) -> Records:
    """Concatenate chunks of records that have the same columns."""
    return [np.concatenate(column) for column in zip(*chunks)]


@dataclass(frozen=True)
class Buckets:
    """Records stored in ``packed`` rows, each assigned to one of ``n_buckets`` buckets."""

    packed: DataFrame
    n_buckets: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        n_buckets: int,
        emit: Callable[..., Records],
        combine: Callable[[Records], Records],
        extra_columns: Sequence[Column] = (),
    ) -> Buckets:
        """Bucket the records that ``emit`` builds from each block's texts, sorted non-null ids and ``extra_columns``.

        Extra columns must be numeric. ``combine`` pre-aggregates hot keys before every shuffle to bound bucket size.
        """

        def emit_blocks(batch: pa.RecordBatch) -> Iterator[Records]:
            for texts, *numeric_columns in blocks(batch.columns):
                yield combine(
                    emit(texts, *(column.to_numpy() for column in numeric_columns))
                )

        configure_arrow_batch_size(docs.sparkSession)
        valid_docs = docs.select(
            "text", F.col("doc_id").cast("bigint"), *extra_columns
        ).filter("doc_id IS NOT NULL")
        # Sort for determinism: a retried task must form the same blocks and route every record the same way.
        return cls.of_batches(
            valid_docs.sortWithinPartitions("doc_id", "text"),
            n_buckets,
            emit_blocks,
            combine,
        )

    @classmethod
    def of_batches(
        cls,
        df: DataFrame,
        n_buckets: int,
        emit: Callable[[pa.RecordBatch], Iterator[Records]],
        combine: Callable[[Records], Records],
    ) -> Buckets:
        """Bucket the records ``emit`` builds from each batch of a materialized ``df``. ``combine`` runs between hops."""
        stride, *remaining_strides = _compute_hop_strides(
            n_buckets, BUCKET_FAN_OUT.of(df)
        )
        buffer_size = min(
            ROW_RECORDS * math.ceil(n_buckets / stride),
            HELD_BUCKETS * BUCKET_RECORDS.of(df),
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in _coalesce_parts(
                chain.from_iterable(map(emit, batches)), buffer_size
            ):
                yield from _pack(records, stride).to_batches()

        return cls(
            df.mapInArrow(portable(pack_partition), PACKED_SCHEMA), n_buckets
        )._relay(combine, remaining_strides)

    def regroup(self, step: Callable[[Records], Records]) -> Buckets:
        """Apply ``step`` to each bucket and rebucket the output. Fan-out is lower as buckets are packed one at a time."""
        first_stride, *remaining_strides = _compute_hop_strides(
            self.n_buckets, BUCKET_FAN_OUT.of(self.packed) // HELD_BUCKETS
        )
        return self._relay(step, [first_stride])._relay(
            lambda records: records, remaining_strides
        )

    def reduce(self, step: Callable[[Records], pa.Table], schema: str) -> DataFrame:
        """Apply ``step`` to each bucket and return the resulting rows as a DataFrame."""
        n_tasks = task_count(
            self.packed,
            min(self.n_buckets / BUCKETS_PER_TASK, BUCKET_TASKS.of(self.packed)),
        )
        with_task_id = self.packed.withColumn(
            "task", (F.col("block") % n_tasks).cast("int")
        )
        return apply_per_task(
            with_task_id, n_tasks, lambda rows: step(_unpack(rows)), schema
        )

    def _relay(
        self, step: Callable[[Records], Records], strides: Sequence[int]
    ) -> Buckets:
        if not strides:
            return self
        packed = self.reduce(
            lambda records: _pack(step(records), strides[0]), PACKED_SCHEMA
        )
        return Buckets(packed, self.n_buckets)._relay(step, strides[1:])


def _compute_hop_strides(n_buckets: int, fan_out: int) -> list[int]:
    """Return the number of adjacent buckets packed together at each hop, with roughly equal fan-out per hop."""
    n_hops = max(1, math.ceil(math.log(n_buckets, max(fan_out, 2))))
    return [
        math.ceil(n_buckets ** (1 / n_hops)) ** hop for hop in reversed(range(n_hops))
    ]


def _coalesce_parts(chunks: Iterable[Records], min_records: int) -> Iterator[Records]:
    """Downcast consecutive chunks and concatenate them until they reach ``min_records``."""
    buffer, n_buffered = [], 0
    # Downcast before binding the loop variable, so the 64-bit chunk is freed before the next one is built.
    for chunk in map(lambda columns: list(map(_downcast_unsigned, columns)), chunks):
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= min_records:
            merged = concat_records(*buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield concat_records(*buffer)


def _downcast_unsigned(column: np.ndarray) -> np.ndarray:
    """Reinterpret the column as unsigned and downcast it to the smallest dtype that fits."""
    unsigned = column.view(f"<u{column.itemsize}")
    return unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)), copy=False)


def _pack(records: Records, stride: int) -> pa.Table:
    """Pack one row per ``stride`` buckets, routed to one of them. The routing is independent of record order."""
    order = stable_argsort(records[0] // np.int64(stride))
    bucket = records[0][order].astype(np.int64)
    starts, lengths = find_runs(bucket // stride)
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [
        _encode_byte_planes(_downcast_unsigned(column)[order], starts)
        for column in records
    ]
    columns = [
        [compress(plane[:, start : start + n].tobytes()) for plane in planes]
        for start, n in zip(starts, lengths)
    ]
    return pa.table(
        {
            "block": bucket[starts] // stride * stride
            + np.add.reduceat(bucket, starts) % stride,
            "n_records": lengths,
            "columns": pa.array(columns, pa.list_(pa.binary())),
        }
    )


def _encode_byte_planes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """XOR-delta encode the values within each run and split them into byte planes, one row per significant byte."""
    deltas = values ^ np.roll(values, 1)
    deltas[starts] = values[starts]
    width = math.ceil(int(deltas.max(initial=1)).bit_length() / 8)
    return np.ascontiguousarray(
        deltas.view(np.uint8).reshape(-1, deltas.itemsize)[:, :width].T
    )


def _unpack(rows: pa.Table) -> Records:
    decompress = zstandard.ZstdDecompressor().decompress
    lengths = rows["n_records"].to_numpy()
    packed = rows["columns"].to_pylist()
    records = np.zeros((len(packed[0]), lengths.sum()), "<i8")
    for end, n, columns in zip(np.cumsum(lengths), lengths, packed):
        for values, column in zip(records[:, end - n : end], columns):
            planes = np.frombuffer(decompress(column), np.uint8).reshape(-1, n)
            values.view(np.uint8).reshape(n, 8)[:, : len(planes)] = planes.T
            np.bitwise_xor.accumulate(values, out=values)
    return list(records)
