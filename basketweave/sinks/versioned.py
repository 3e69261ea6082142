"""A versioned, merge-on-read Parquet table with atomic commits that tolerate writer failures."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketweave.plans.joins import lookup_join
from basketweave.plans.lineage import checkpoint, checkpoint_with_metrics
from basketweave.sinks.files import (
    get_folder_size,
    list_names,
    read_small_file,
    write_small_file,
)

FULL, UPSERT, APPEND = "full", "upsert", "append"
COMMIT_FOLDER_PATTERN = re.compile("[0-9]{12}-[a-z]+-[0-9a-f]{32}(-[0-9]{12})?")

# A commit is compacted with later commits only if it is at most this many times their total size.
MERGE_RATIO = 2


class Commit(NamedTuple):
    """A commit directory covering versions ``since`` through ``version``."""

    version: int
    kind: str
    folder: str
    since: int

    @classmethod
    def of(cls, folder: str) -> Commit:
        version, kind, _, *since = folder.split("-")
        return cls(
            int(version),
            kind,
            folder,
            -1 if kind == FULL else int(since[0] if since else version),
        )


class VersionedTable:
    """A table of versioned Parquet directories, each visible only once its marker exists in ``_commits``.

    An update writes only its own rows, and reads return the latest row per key. When a read would
    need more than ``compact_every`` directories, the latest ones of similar size are compacted, so a
    row is rewritten only a logarithmic number of times. Writing an already committed version is a
    no-op, so a streaming batch can be safely replayed under its batch id. Nothing is ever deleted;
    ``obsolete_paths`` lists what a retention job may remove. Concurrent writers are not supported.

    ``partition`` is a low-cardinality integer SQL expression over the key columns. Each value gets its
    own subdirectory, and key lookups prune the partitions they do not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_every: int = 32,
        partition: str = "",
    ):
        self.partition = partition
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self._schema: StructType | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has no commits."""
        return max((commit.version for commit in self._commits()), default=-1)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table contents with ``df``."""
        self._update(df, FULL, version)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._update(df, UPSERT, version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows whose keys are known to be new. Unlike an upsert, this needs no shuffle on read."""
        self._update(df, APPEND, version)

    def append_new(self, df: DataFrame, version: int | None = None) -> None:
        """Deduplicate ``df`` by key and append the rows whose keys are not in the table yet."""
        df = df.dropDuplicates(self.keys)
        if self.version >= 0:
            df = checkpoint(df)
            df = df.join(
                self.read(only=df.select(*self.keys)), self.keys, "left_anti"
            ).select(*df.columns)
        self.append(df, version)

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of a version, by default the latest.

        ``only`` holds values to look up for some or all key columns. Non-matching rows are filtered
        out before versions are merged.
        """
        commits = self._live_commits(as_of)
        if not commits:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self._newest_rows(commits, only)

    def _newest_rows(
        self, commits: Sequence[Commit], only: DataFrame | None = None
    ) -> DataFrame:
        needs_dedup = any(commit.kind == UPSERT for commit in commits[1:])
        partitions = None
        if only is not None:
            only, n_lookup_keys, partitions = checkpoint_with_metrics(
                only.distinct(), "count(*)", f"collect_set({self.partition or 0})"
            )
        df = self._scan(
            commits,
            (
                None
                if partitions is None
                else {f"part={value}" for value in partitions or ()}
            ),
        )
        columns = df.columns
        if needs_dedup:
            folder_expr = f"substring_index(_metadata.file_path, '/', {-3 if self.partition else -2})"
            df = df.selectExpr(
                "*",
                f"CAST(substring_index({folder_expr}, '-', 1) AS BIGINT) AS _version",
            )
        if only is not None:
            df = lookup_join(
                df, only, only.columns, "left_semi", lookup_rows=n_lookup_keys
            )
        if needs_dedup:
            latest_row = F.max_by(
                F.struct(*(name for name in columns if name not in self.keys)),
                "_version",
            )
            df = (
                df.groupBy(*self.keys)
                .agg(latest_row.alias("_row"))
                .select(*self.keys, "_row.*")
            )
        return df.select(*columns)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted or appended in ``version``."""
        return self._scan(
            [
                commit
                for commit in self._commits()
                if commit.version == commit.since == version
            ]
        )

    def obsolete_paths(self) -> list[str]:
        """List the commit markers, then the data directories, that the latest two versions do not need."""
        latest_version = self.version
        retained_folders = {
            commit.folder for commit in self._live_commits(latest_version - 1)
        }
        return [
            f"{parent}/{name}"
            for parent in (f"{self.path}/_commits", self.path)
            for name in list_names(self.spark, parent)
            if COMMIT_FOLDER_PATTERN.fullmatch(name)
            and name not in retained_folders
            and Commit.of(name).version < latest_version
        ]

    def _update(self, df: DataFrame, kind: str, version: int | None) -> None:
        live_commits = self._live_commits()
        latest_version = live_commits[-1].version if live_commits else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            # Consume the replayed batch anyway: a stateful stream only commits its state when the batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        self._commit(df, kind, version)
        if kind != FULL and len(live_commits) >= self.compact_every:
            self._compact()

    def _compact(self) -> None:
        live_commits = self._live_commits()
        sizes = [
            get_folder_size(self.spark, f"{self.path}/{commit.folder}")
            for commit in live_commits
        ]
        for start, commit in enumerate(live_commits[:-1]):
            if sizes[start] <= MERGE_RATIO * sum(sizes[start + 1 :]):
                merged_df = self._newest_rows(live_commits[start:])
                version = live_commits[-1].version
                if not start:
                    return self._commit(merged_df, FULL, version)
                kind = (
                    UPSERT
                    if any(source.kind == UPSERT for source in live_commits[start:])
                    else APPEND
                )
                return self._commit(merged_df, kind, version, f"-{commit.since:012d}")

    def _commit(self, df: DataFrame, kind: str, version: int, suffix: str = "") -> None:
        folder = f"{version:012d}-{kind}-{uuid.uuid4().hex}{suffix}"
        if self.partition:
            partitioned_df = df.withColumn("part", F.expr(self.partition)).hint(
                "rebalance", "part"
            )
            partitioned_df.write.parquet(f"{self.path}/{folder}", partitionBy="part")
            write_small_file(
                self.spark, f"{self.path}/{folder}/_schema", df.schema.json()
            )
        else:
            df.write.parquet(f"{self.path}/{folder}")
        write_small_file(self.spark, f"{self.path}/_commits/{folder}")
        self._schema = df.schema

    def _commits(self) -> list[Commit]:
        commits = map(
            Commit.of,
            filter(
                COMMIT_FOLDER_PATTERN.fullmatch,
                list_names(self.spark, f"{self.path}/_commits"),
            ),
        )
        return sorted(commits, key=lambda commit: (commit.version, -commit.since))

    def _live_commits(self, as_of: int | None = None) -> list[Commit]:
        live_commits = []
        for commit in self._commits():
            if as_of is None or commit.version <= as_of:
                live_commits = [
                    *(
                        earlier
                        for earlier in live_commits
                        if earlier.version < commit.since
                    ),
                    commit,
                ]
        return live_commits

    def _scan(
        self, commits: Sequence[Commit], partition_dirs: Collection[str] | None = None
    ) -> DataFrame:
        folders = [f"{self.path}/{commit.folder}" for commit in commits]
        if self.partition:
            if self._schema is None:
                self._schema = StructType.fromJson(
                    json.loads(read_small_file(self.spark, f"{folders[0]}/_schema"))
                )
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in list_names(self.spark, folder)
                if name.startswith("part=")
                and (partition_dirs is None or name in partition_dirs)
            ]
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        df = reader.parquet(*folders)
        self._schema = df.schema
        return df
