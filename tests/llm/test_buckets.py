import numpy as np
import pyarrow as pa
import pytest

from basketweave.llm.buckets import BUCKET_FAN_OUT, BUCKET_TASKS, Buckets
from tests.support import assert_same_rows

N_BUCKETS, N_VALUES = 400, 4_000


def scattered(spark):
    """Bucket a range of integers by value modulo ``N_BUCKETS``, from a single task that emits blocks of 100."""
    n_buckets = N_BUCKETS

    def emit_blocks(batch):
        values = batch["id"].to_numpy()
        for block in np.split(values, range(100, len(values), 100)):
            yield block % n_buckets, block

    return Buckets.of_batches(
        spark.range(0, N_VALUES, 1, 1), n_buckets, emit_blocks, lambda records: records
    )


def test_small_blocks_are_packed_into_one_row_per_bucket(spark):
    assert scattered(spark).packed.count() == N_BUCKETS


@pytest.mark.parametrize("limits", [{}, {BUCKET_FAN_OUT: 30}], ids=["direct", "hops"])
def test_each_task_reduces_multiple_buckets_sequentially(spark, configure, limits):
    n_tasks = spark.sparkContext.defaultParallelism + 1
    configure({BUCKET_TASKS: n_tasks, **limits})

    def sum_bucket(records):
        return pa.table({"bucket": np.unique(records[0]), "total": [records[1].sum()]})

    totals = scattered(spark).reduce(sum_bucket, "bucket bigint, total bigint")
    actual = totals.selectExpr("*", "spark_partition_id() AS task")
    assert_same_rows(
        actual,
        [
            (b, sum(range(b, N_VALUES, N_BUCKETS)), b % n_tasks)
            for b in range(N_BUCKETS)
        ],
    )
