"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "!!! 123 ...",
    "\x00 nul\x00 \x1c\x85   odd　spaces",
    "Ärger İstanbul ẞ 😀😀 漢字かな",
    "x" * 20_000,
    "again " * 30_000,
]

# Names that the operators use for temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "_work0",
    "_work1",
    "key",
    "node",
    "group",
    "bucket",
    "value",
    "end",
    "origin",
    "a.b",
]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to two partitions."""
    struct_type = spark.createDataFrame([], schema).schema
    columns = list(zip(*rows)) or [[] for _ in struct_type]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), struct_type.names), struct_type
    ).coalesce(2)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def to_intervals(positions: Iterable[int]) -> list[tuple[int, int]]:
    positions = set(positions)
    return list(
        zip(
            sorted(p for p in positions if p - 1 not in positions),
            sorted(p + 1 for p in positions if p + 1 not in positions),
        )
    )
