"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, and its append mode duplicates
the rows of a replayed batch. Here, every write goes to a new subdirectory and becomes visible
only once its commit marker exists::

    <dataset>/<table>/version=<id>/...
    <dataset>/_commits/<id>

A failure before the marker is written leaves the dataset unchanged. Nothing is ever deleted;
``expired`` lists what a retention job may remove. Concurrent writers are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfwatch.storage.folders import Folder

_REPLACE = "replace"
_ADD = "add"
_COMPACT = "compact"

# Compact the latest versions of an upserted table once readers have to merge this many.
MAX_LIVE_VERSIONS = 16


@dataclass(frozen=True)
class Table:
    """The definition of a table in a dataset.

    ``combine`` merges the rows of multiple versions into the table's current rows. Its input has
    an extra ``version`` column that sorts in commit order, and its result must not change if the
    latest versions are merged first. If ``is_snapshot`` is set, every commit rewrites the table in
    full and only the latest version is read. All other tables are append-only.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    is_snapshot: bool = False

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    def with_partition_values(self, df: DataFrame) -> DataFrame:
        """Restore empty-string partition values, which Spark reads back as null."""
        return df.fillna("", self.partition_by) if self.partition_by else df


class Commit(NamedTuple):
    """A completed write. For a compaction, ``batch`` holds the oldest version it replaces.

    For a table's live commits, ``writes`` is the number of original commits each one covers.
    """

    version: str
    mode: str
    batch: str
    writes: int = 1


def versions_to_merge(writes: Sequence[int]) -> int:
    """Return how many recent versions to compact, given each version's ``writes``, oldest first.

    An older version is rewritten only when the newer ones are together at least as large. This
    limits write amplification: a row is copied a few times overall, not on every compaction.
    """
    count = 2
    while count < len(writes) and writes[-count - 1] <= sum(writes[-count:]):
        count += 1
    return count


class Dataset:
    """A directory of tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._markers = Folder(spark, f"{path}/_commits")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        fields = (name.split("_", 2) for name in self._markers.file_names())
        return [
            Commit(version, mode, unquote(batch_id))
            for version, mode, batch_id in fields
        ]

    def live_commits(self, table: Table) -> list[Commit]:
        """Return the table's commits that have not been superseded, oldest first."""
        live: list[Commit] = []
        for commit in self.commits():
            if commit.mode == _ADD and not table.is_snapshot:
                live.append(commit)
            elif commit.mode != _COMPACT:
                live = [commit]
            elif table.combine:
                start = bisect_left(live, commit.batch, key=lambda c: c.version)
                live[start:] = [
                    commit._replace(writes=sum(c.writes for c in live[start:]))
                ]
        return live

    def exists(self) -> bool:
        return bool(self.commits())

    def has_batch(self, batch_id: str) -> bool:
        return any(commit.batch == batch_id for commit in self.commits())

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if there are no commits."""
        live = self.live_commits(table)
        df = self.read_versions(table, live)
        if table.combine and len(live) > 1:
            df = table.combine(df)
        return df.select(*table.columns)

    def read_versions(self, table: Table, commits: list[Commit]) -> DataFrame:
        """Read the unmerged rows of the given commits, with a ``version`` column."""
        schema = StructType(list(table.struct)).add("version", "string")
        if not commits:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        base_path = f"{self.path}/{table.name}"
        paths = sorted({f"{base_path}/version={commit.version}" for commit in commits})
        df = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return table.with_partition_values(df)

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite the dataset with ``table_dfs``, including tables whose DataFrame is empty."""
        self._commit(table_dfs, _REPLACE)

    def add(self, changes: Mapping[Table, DataFrame], *batch_ids: str) -> None:
        """Append rows to each of the dataset's tables, or upsert if the table defines ``combine``.

        Only the changes are written, apart from occasional compaction of recent upserts.
        The commit is recorded under each of ``batch_ids`` in order, for lookup by ``has_batch``.
        """
        self._commit(changes, _ADD, *batch_ids)
        if upserted_tables := [table for table in changes if table.combine]:
            self._compact_if_due(upserted_tables)

    def expired(self, table: Table) -> list[str]:
        """List the superseded and abandoned version directories that new readers do not need."""
        live_dirs = [f"version={commit.version}" for commit in self.live_commits(table)]
        table_dir = Folder(self.spark, f"{self.path}/{table.name}")
        older_dirs = (
            name
            for name in table_dir.folder_names()
            if name < max(live_dirs, default="")
        )
        return [
            f"{table_dir.uri}/{name}" for name in older_dirs if name not in live_dirs
        ]

    def _compact_if_due(self, tables: list[Table]) -> None:
        live = self.live_commits(tables[0])
        if len(live) >= MAX_LIVE_VERSIONS:
            to_compact = live[-versions_to_merge([commit.writes for commit in live]) :]
            merged = {
                table: table.combine(self.read_versions(table, to_compact))
                for table in tables
            }
            self._commit(merged, _COMPACT, to_compact[0].version)

    def _commit(
        self, table_dfs: Mapping[Table, DataFrame], mode: str, *batch_ids: str
    ) -> None:
        # The random suffix keeps a retry from colliding with files left by a failed attempt.
        version = f"{len(self.commits()) + 1:08d}-{uuid.uuid4().hex[:8]}"
        for table, df in table_dfs.items():
            writer = df.to(table.struct).write.partitionBy(*table.partition_by)
            writer.parquet(f"{self.path}/{table.name}/version={version}")
        for batch_id in batch_ids or [""]:
            self._markers.add_marker(f"{version}_{mode}_{quote(batch_id, safe='')}")
