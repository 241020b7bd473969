"""Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small versioned manifest then lists the folders that
make up each table, and readers open only those. A job that fails midway therefore needs no
rollback, and readers keep a consistent snapshot while a load runs. Nothing is ever overwritten.

    <location>/_versions/0000000002.json
    <location>/<table>/0000000002-<unique suffix>/part-*.parquet
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from martlet.errors import MartletError
from martlet.operators.dedupe import keep_last
from martlet.operators.joins import (
    should_prefilter,
    lookup_join,
    apply_bloom_filter,
    bloom_anti_join,
)
from martlet.storage.files import HIGH_COMPRESSION_CODEC, FileSystem
from martlet.storage.scratch import create_scratch_folder


class UnknownTableError(MartletError):
    """The warehouse has no published table with the given name."""


class SchemaMismatchError(MartletError):
    """The schema of the incoming rows does not match the target table."""


class ConcurrentWriteError(MartletError):
    """Another job committed first. None of this job's writes are visible, and it can be retried."""


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in the manifest. Rows in ``patches`` supersede earlier rows by ``key``."""

    schema: str
    folders: list[str]
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    partitioned_by: list[str] = field(default_factory=list)

    @property
    def all_folders(self) -> list[str]:
        return self.folders + self.patches


@dataclass
class Snapshot:
    """The tables as of one version. ``marks`` holds progress metadata, such as batch IDs."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table. Raises ``UnknownTableError`` if it does not exist in this version."""
        return self._current_rows(self._table(name))

    def read_narrowed(
        self, name: str, keys_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Read a superset of the table's rows whose ``key`` occurs in ``keys_df``.

        A large table and its patches are prefiltered at scan time, before the shuffle that merges
        them, so ``key`` must be a subset of the table's upsert key.
        """
        table = self._table(name)
        if not should_prefilter(self._scan(table.schema, table.all_folders), keys_df):
            return self.read(name)
        return self.read_filtered(name, keys_df, key)

    def read_filtered(
        self, name: str, keys_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Like ``read_narrowed``, but apply the Bloom filter regardless of size.

        Rows that share a ``key`` are either all kept or all dropped.
        """
        return self._current_rows(
            self._table(name), lambda df: apply_bloom_filter(df, keys_df, key)
        )

    def read_matching(
        self, name: str, keys_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Like ``read_narrowed``, but return only the rows with a matching key."""
        distinct_keys = keys_df.select(*key).distinct()
        return lookup_join(
            self.read_narrowed(name, keys_df, key), distinct_keys, key, "left_semi"
        )

    def read_where(self, name: str, condition: Column) -> DataFrame:
        """Read rows matching a selective ``condition``, shuffling few patch rows of other keys."""
        if not (self.has(name) and self.tables[name].patches):
            return self.read(name).filter(condition)
        table = self.tables[name]
        candidates_df = self._scan(table.schema, table.all_folders).filter(condition)
        current_df = self._current_rows(
            table, lambda df: apply_bloom_filter(df, candidates_df, table.key)
        )
        return current_df.filter(condition)

    def read_since(self, name: str, previous: Snapshot) -> tuple[DataFrame, DataFrame]:
        """Split a table into the rows in data folders shared with ``previous`` and the rest.

        Folders are immutable, so every row of the first DataFrame was also in the previous table.
        """
        table = self._table(name)
        previous_folders = previous._table(name).folders
        unchanged_df = self._scan(
            table.schema,
            [folder for folder in table.folders if folder in previous_folders],
        )
        if table.patches:
            unchanged_df = bloom_anti_join(
                unchanged_df, self._scan(table.schema, table.patches), table.key
            )
        new_folders = [
            folder for folder in table.folders if folder not in previous_folders
        ]
        return unchanged_df, self._current_rows(replace(table, folders=new_folders))

    def size_of(self, folder: str) -> int:
        """Return the size in bytes of one of a table's folders."""
        return self._files.size_of(f"{self.location}/{folder}")

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.location)

    def _table(self, name: str) -> StoredTable:
        if not self.has(name):
            raise UnknownTableError(f"no table {name} is published in {self.location}")
        return self.tables[name]

    def _current_rows(
        self,
        table: StoredTable,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        base_df = self._scan(table.schema, table.folders)
        if not table.patches:
            return prefilter(base_df) if prefilter else base_df
        patches_df = self._with_age(table, table.patches)
        if prefilter:
            patches_df = prefilter(patches_df)
            unchanged_df = prefilter(base_df).join(patches_df, table.key, "left_anti")
        else:
            unchanged_df = bloom_anti_join(base_df, patches_df, table.key)
        if len(table.patches) > 1:
            patches_df = keep_last(patches_df, table.key, "file_path")
        return patches_df.drop("file_path").unionByName(unchanged_df)

    def _with_age(self, table: StoredTable, patches: Sequence[str]) -> DataFrame:
        """Read patch rows with their ``file_path``. Folder names sort in write order."""
        return self._scan(table.schema, patches).select("*", "_metadata.file_path")

    def _scan(self, schema: str, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self.location}/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)


@dataclass
class Transaction(Snapshot):
    """The next, uncommitted version. It reads its own writes, which other readers cannot see yet.

    Each write returns the rows it wrote. Different tables may be written from different threads.
    """

    _write_numbers: Iterator[int] = field(default_factory=count)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df``."""
        folder = self._write(name, df, partition_by)
        table = StoredTable(
            _schema_ddl(df), [folder], partitioned_by=list(partition_by)
        )
        self.tables[name] = table
        return self._scan(table.schema, table.folders)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table without rewriting existing data."""
        if not self.has(name):
            return self.replace(name, df)
        table = self.tables[name]
        folder = self._write_more(name, df)
        self.tables[name] = replace(table, folders=[*table.folders, folder])
        return self._scan(table.schema, [folder])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df``, which must have one row per key, without rewriting existing data."""
        if not self.has(name):
            return self.replace(name, df)
        table = self.tables[name]
        folder = self._write_more(name, df)
        self.tables[name] = replace(
            table, key=list(key), patches=[*table.patches, folder]
        )
        return self._scan(table.schema, [folder])

    @contextmanager
    def draft(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` once for several writes to a table, and delete the staged files on exit."""
        folder = self._write(name, df)
        try:
            yield self._scan(_schema_ddl(df), [folder])
        finally:
            self._files.remove_if_own(f"{self.location}/{folder}")

    def merge_last_folders(self, name: str, n_folders: int) -> None:
        """Compact a table's most recently appended folders into one."""
        table = self.tables[name]
        df = self._scan(table.schema, table.folders[-n_folders:])
        folders = [*table.folders[:-n_folders], self._write(name, df.hint("rebalance"))]
        self.tables[name] = replace(table, folders=folders)

    def merge_last_patches(self, name: str, n_patches: int) -> None:
        """Compact a table's most recent patches into one, keeping the latest row per key."""
        table = self.tables[name]
        df = keep_last(
            self._with_age(table, table.patches[-n_patches:]), table.key, "file_path"
        )
        patches = [*table.patches[:-n_patches], self._write(name, df.drop("file_path"))]
        self.tables[name] = replace(table, patches=patches)

    def next_number(self, counter_name: str) -> int:
        """Increment and return a counter that is committed with the tables. It starts at 1."""
        self.marks[counter_name] = self.marks.get(counter_name, 0) + 1
        return self.marks[counter_name]

    def _write_more(self, name: str, df: DataFrame) -> str:
        table_schema = self.tables[name].schema
        incoming_schema = _schema_ddl(df)
        if sorted(table_schema.split(", ")) != sorted(incoming_schema.split(", ")):
            raise SchemaMismatchError(
                f"{name} has the columns ({table_schema}), not ({incoming_schema})"
            )
        return self._write(name, df)

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = (
            f"{name}/{self.version:010d}-{next(self._write_numbers):04d}-{uuid4().hex}"
        )
        self._files.write_folder(
            df, f"{self.location}/{folder}", partition_by, HIGH_COMPRESSION_CODEC
        )
        return folder


class Warehouse:
    """A set of tables under one location. If two jobs write concurrently, only one commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = FileSystem(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version. Later commits do not affect it."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self.spark, self.location)
        manifest = json.loads(self._files.read_text(self._manifest_path(version)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.location, version, tables, manifest["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest version. Use ``snapshot`` to read several consistently."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block as one version, or none of them if the block raises."""
        base = self.snapshot()
        changes = Transaction(
            self.spark,
            self.location,
            base.version + 1,
            dict(base.tables),
            dict(base.marks),
        )
        yield changes
        if (changes.tables, changes.marks) == (base.tables, base.marks):
            return
        tables = {name: asdict(table) for name, table in changes.tables.items()}
        manifest = json.dumps(
            {"tables": tables, "marks": changes.marks}, indent=1, sort_keys=True
        )
        try:
            self._files.create_text(self._manifest_path(changes.version), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {changes.version} of {self.location} was published by another job"
            ) from error

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a single table and return the written rows."""
        with self.transaction() as changes:
            written_df = changes.replace(name, df, partition_by)
        # Restore the column order, since Spark puts partition columns last on read.
        return written_df.select(df.columns) if partition_by else written_df

    def obsolete_folders(self) -> list[str]:
        """List folders of replaced tables and failed jobs, safe to delete once old readers finish.

        Folders of an in-progress job have a later version and are excluded.
        """
        latest = self.snapshot()
        return [
            f"{self.location}/{name}/{folder}"
            for name, table in latest.tables.items()
            for folder in self._files.names_in(f"{self.location}/{name}")
            if folder < f"{latest.version + 1:010d}"
            and f"{name}/{folder}" not in table.all_folders
        ]

    def free_obsolete_folders(self) -> list[str]:
        """Delete the ``obsolete_folders`` written by this run, and return the rest."""
        return [
            path
            for path in self.obsolete_folders()
            if not self._files.remove_if_own(path)
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list a long manifest history.
        """

        def is_unpublished(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
