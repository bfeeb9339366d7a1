"""A directory of Parquet tables with atomic multi-table commits.

Overwriting tables in place exposes a partially updated star schema if a job fails midway. Instead, every
write goes to a new folder, and a *release* (a transaction) then commits a small manifest listing the current
folders of each table. The manifest also records which batches have been applied, which makes retries and
restarts idempotent. A warehouse supports one writer process at a time and any number of readers.

Upserts are merge-on-read: a batch writes only its own rows, and readers take the latest row for
each key. The small folders written by batches are compacted as they accumulate.

This module never deletes data. ``superseded_folders`` lists what a retention job can safely remove.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from freehold.operators.dedup import first_per_key
from freehold.operators.execution import run_in_parallel, new_scratch_path
from freehold.operators.frames import conform_to_schema, empty, quoted, union_all
from freehold.schemas import Table
from freehold.sources.files import Folder

# Appends trigger compaction to keep a table within this many folders.
MAX_FOLDERS = 12

_RELEASES_DIR = "_releases"
_PARTITION_COLUMN = "part"


class BatchId(NamedTuple):
    """A batch identifier: either a name alone, or a series name and an increasing sequence number."""

    name: str
    position: int = 0


class Warehouse:
    """The committed tables under ``root``. ``database`` is their database name in the Spark catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str = "freehold"):
        self.spark = spark
        self.database = database
        self.files = Folder(spark, root)
        self.root = self.files.path
        self._publishing = threading.Lock()
        self._last_seen = self.files.count(_RELEASES_DIR)
        # Committed manifests are immutable, so the latest one is safe to cache.
        self._read_manifest = lru_cache(maxsize=1)(self.files.read_text)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"freehold_{uuid.uuid4().hex}"
        )

    @property
    def version(self) -> int:
        """The number of committed releases."""
        version = self._last_seen
        while self.files.exists(_manifest_name(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def table_names(self) -> list[str]:
        return sorted(self._manifest(self.version)["tables"])

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders, relative to the root."""
        return self._manifest(self.version)["tables"].get(table.name, [])

    def scan(
        self,
        table: Table,
        folders: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table from the given folders, optionally pruned to the given partitions."""
        folders = [
            folder
            for folder in folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not folders:
            return empty(self.spark, table)
        if not table.merge_keys or len(folders) == 1:
            return self._files(table, folders)
        # The base folder is by far the largest, so anti-join it and deduplicate only the delta folders.
        keys, deltas = list(table.merge_keys), folders[1:]
        unchanged_df = self._files(table, folders[:1]).join(
            self._files(table, deltas), keys, "left_anti"
        )
        delta_dfs = (
            self._files(table, [folder]).withColumn("_age", lit(-i))
            for i, folder in enumerate(deltas)
        )
        return union_all(
            [unchanged_df, first_per_key(union_all(delta_dfs), keys, ["_age"])]
        ).select(*table.columns)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table or the given partitions. Later releases do not affect the result."""
        return self.scan(table, self.folders(table), partitions)

    def read_all(self) -> dict[str, DataFrame]:
        """Read every table that has been written from one consistent snapshot, keyed by table name."""
        manifest = self._manifest(self.version)
        return {
            name: self.scan(Table(name, **manifest["declared"][name]), folders)
            for name, folders in manifest["tables"].items()
            if folders
        }

    @contextmanager
    def release(self, batch_id: BatchId | None = None) -> Iterator[Release]:
        """Collect writes and commit them atomically, marking ``batch_id`` as applied, unless the block raises."""
        release = Release(self, batch_id)
        yield release
        with self._publishing:
            version = self.version
            manifest = self._manifest(version)
            for change in release.changes:
                table = change.table
                manifest["tables"][table.name] = change.apply(
                    manifest["tables"].get(table.name, [])
                )
                manifest["declared"][table.name] = {
                    "columns": dict(table.columns),
                    "merge_keys": table.merge_keys,
                }
            if batch_id:
                manifest["applied"][batch_id.name] = batch_id.position
            self.files.create_text(
                _manifest_name(version + 1), json.dumps(manifest, indent=1)
            )

    def position(self, batch_name: str) -> int:
        """Return the position of the last batch committed under ``batch_name``, or -1 if there is none."""
        return self._manifest(self.version)["applied"].get(batch_name, -1)

    def apply_once(
        self, batch_id: BatchId, load_fn: Callable[[Release], object]
    ) -> bool:
        """Run ``load_fn`` in a release unless the batch is already committed. Return whether it ran."""
        if self.position(batch_id.name) >= batch_id.position:
            return False
        with self.release(batch_id) as release:
            load_fn(release)
        return True

    def ensure(self, *tables: Table, recreate: bool = False) -> None:
        """Create any missing tables as empty tables. Existing tables are truncated only if ``recreate`` is set."""
        existing = () if recreate else self.table_names()
        if missing := [table for table in tables if table.name not in existing]:
            with self.release() as release:
                release.changes.extend(
                    _TableChange(table, added=[], keeps=lambda _: not recreate)
                    for table in missing
                )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own release and return the stored rows."""
        with self.release() as release:
            return release.replace(table, df)

    def compact(self, table: Table) -> None:
        """Compact the table's appended folders into one. Rows appended concurrently are preserved."""
        appended_folders = [
            folder
            for folder in self.folders(table)
            if f"/{_PARTITION_COLUMN}=" not in folder
        ]
        if len(appended_folders) > 1:
            with self.release() as release:
                release.merge_folders(table, appended_folders)

    def superseded_folders(self) -> list[str]:
        """List folders the current release does not reference, relative to the root. Call only when no job is writing."""
        tables = self._manifest(self.version)["tables"]
        in_use = {
            folder.partition(f"/{_PARTITION_COLUMN}=")[0]
            for folders in tables.values()
            for folder in folders
        }
        all_folders = (
            f"{table}/{name}" for table in tables for name in self.files.names(table)
        )
        return [folder for folder in all_folders if folder not in in_use]

    def _files(self, table: Table, folders: Sequence[str]) -> DataFrame:
        # Without this option, Spark fails to read multiple root paths that are each partitioned.
        reader = self.spark.read.schema(table.ddl).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        ).selectExpr(*map(quoted, table.columns))

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "declared": {}, "applied": {}}
        return json.loads(self._read_manifest(_manifest_name(version)))


class _TableChange(NamedTuple):
    table: Table
    added: list[str]
    keeps: Callable[[str], bool]

    def apply(self, folders: list[str]) -> list[str]:
        """Return the updated folder list, oldest first. Added folders replace the first removed one, or go last."""
        insert_index = next(
            (i for i, folder in enumerate(folders) if not self.keeps(folder)),
            len(folders),
        )
        return [
            *folders[:insert_index],
            *self.added,
            *filter(self.keeps, folders[insert_index:]),
        ]


class Release:
    """A transaction whose writes are stored immediately but visible only on commit. Writes return the stored rows."""

    def __init__(self, warehouse: Warehouse, batch_id: BatchId | None):
        self.warehouse = warehouse
        self.batch = batch_id
        self.changes: list[_TableChange] = []

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, including this release's uncommitted writes."""
        return self.warehouse.scan(table, self.folders(table), partitions)

    def folders(self, table: Table) -> list[str]:
        folders = self.warehouse.folders(table)
        for change in self.changes:
            if change.table.name == table.name:
                folders = change.apply(folders)
        return folders

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite all rows of the table."""
        return self._record(
            table,
            [self._write(table, conform_to_schema(df, table))],
            keeps=lambda _: False,
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, or upsert them if the table has ``merge_keys``, in which case ``df`` must be unique per key."""
        if len(folders := self.folders(table)) >= MAX_FOLDERS:
            self.merge_folders(table, self._worth_merging(folders))
        return self._record(
            table,
            [self._write(table, conform_to_schema(df, table))],
            keeps=lambda _: True,
        )

    def merge_folders(self, table: Table, folders: Sequence[str]) -> None:
        """Compact consecutive folders of a table into one."""
        compacted_folder = self._write(table, self.warehouse.scan(table, folders))
        self.changes.append(
            _TableChange(
                table, [compacted_folder], keeps=lambda folder: folder not in folders
            )
        )

    def replace_all(
        self, writes: Sequence[tuple[Table, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel. The result is keyed by table name."""
        return self._side_by_side(self.replace, writes)

    def append_all(
        self, writes: Sequence[tuple[Table, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Append to several tables in parallel. The result is keyed by table name."""
        return self._side_by_side(self.append, writes)

    def replace_parts(
        self,
        table: Table,
        df: DataFrame,
        partition_col: Column,
        partitions: Collection[str],
    ) -> DataFrame:
        """Overwrite the given partitions of a table partitioned by the plain-text value of ``partition_col``.

        Every row of ``df`` must belong to one of ``partitions``. A listed partition with no rows is dropped.
        """
        folder = self._write(
            table,
            conform_to_schema(df, table).withColumn(_PARTITION_COLUMN, partition_col),
            [_PARTITION_COLUMN],
        )
        new_folders = [
            f"{folder}/{name}"
            for name in self.warehouse.files.names(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return self._record(
            table,
            new_folders,
            keeps=lambda existing: _parse_partition_value(existing) not in partitions,
        )

    def _side_by_side(
        self,
        write_fn: Callable[[Table, DataFrame], DataFrame],
        writes: Sequence[tuple[Table, DataFrame]],
    ) -> dict[str, DataFrame]:
        stored_dfs = run_in_parallel(
            self.warehouse.spark,
            *(partial(write_fn, table, df) for table, df in writes),
        )
        return {
            table.name: df for (table, _), df in zip(writes, stored_dfs, strict=True)
        }

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Select the newest folders (at least two) for size-tiered compaction.

        Start at the oldest folder no larger than all newer ones combined, so large folders are rarely rewritten.
        """
        sizes = [self.warehouse.files.size(folder) for folder in folders]
        start_indexes = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        return folders[next(start_indexes, -2) :]

    def _write(
        self, table: Table, df: DataFrame, partition_by: Collection[str] = ()
    ) -> str:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        # orderBy uses range rather than hash partitioning, so the largest table partition is split across many tasks.
        output_df = (
            df.orderBy(*table.partition_by, *table.sort_by) if table.sort_by else df
        )
        output_df.write.parquet(
            f"{self.warehouse.root}/{folder}",
            partitionBy=[*partition_by, *table.partition_by],
        )
        return folder

    def _record(
        self, table: Table, new_folders: list[str], keeps: Callable[[str], bool]
    ) -> DataFrame:
        self.changes.append(_TableChange(table, new_folders, keeps))
        return self.warehouse.scan(table, new_folders)


def _manifest_name(version: int) -> str:
    return f"{_RELEASES_DIR}/{version:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition(f"/{_PARTITION_COLUMN}=")[2]
