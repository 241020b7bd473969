"""Shared streaming infrastructure: landing zone reads and exactly-once warehouse writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martlet.errors import MartletError
from martlet.sources.catalog import Source
from martlet.sources.extracts import Extracts
from martlet.storage.compaction import merge_recent_folders
from martlet.storage.files import FileSystem
from martlet.storage.warehouse import Snapshot, Transaction, Warehouse

# Each micro-batch adds a folder per table. Above this limit, small recent folders are compacted.
MAX_FOLDERS_PER_TABLE = 50
DEFAULT_BATCH_BYTES = 8 * 2**30


class UnfinishedBackfillError(MartletError):
    """Raised when a backfill has pending deliveries, so the job's results would be incomplete."""


@dataclass(frozen=True)
class Feed:
    """An incrementally delivered input table whose rows are sequenced by the ``order`` column."""

    table_name: str
    schema: str
    order: str = "row_pos"

    @classmethod
    def of(cls, source: Source) -> Feed:
        return cls(source.table_name, source.schema)


@dataclass(frozen=True)
class Landing:
    """A folder that receives Parquet files at any depth under ``<folder>/<table name>/``.

    Files must appear atomically, but may be out of order or redelivered: rows are identified by
    their ``order`` column. Backlogs are processed in batches of about ``batch_bytes`` per table.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = DEFAULT_BATCH_BYTES

    def stream(self, feed: Feed) -> DataFrame:
        """Read a feed as a stream, which can start before the feed's first delivery."""
        path = f"{self.folder}/{feed.table_name}"
        FileSystem(self.spark, path).create_folder(path)
        reader = self.spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.schema(feed.schema).parquet(path, recursiveFileLookup=True)

    def backfill_plan(self, feed: Feed) -> str:
        """Return the path of the file that stores the feed's backfill range boundaries."""
        return f"{self.folder}/_backfill_plans/{feed.table_name}.json"

    def backfill_delivery(self, feed: Feed, index: int) -> str:
        """Return the folder path for the backfill delivery at ``index``."""
        return f"{self.folder}/{feed.table_name}/backfill-{index}"

    def require_whole_history(self, feeds: Iterable[Feed]) -> None:
        """Raise ``UnfinishedBackfillError`` if a backfill's last delivery is missing."""
        fs = FileSystem(self.spark, self.folder)
        for feed in feeds:
            if fs.exists(plan_path := self.backfill_plan(feed)):
                last_path = self.backfill_delivery(
                    feed, len(json.loads(fs.read_text(plan_path)))
                )
                if not fs.exists(last_path):
                    raise UnfinishedBackfillError(
                        f"run the backfill of {self.folder} again"
                    )

    @property
    def extracts(self) -> Extracts:
        """The eight sources as streaming DataFrames."""
        return Extracts(lambda source: self.stream(Feed.of(source)))


@dataclass(frozen=True)
class StreamJob:
    """Defines how to ``read`` the ``feeds``, ``apply`` a micro-batch and ``report`` stored results.

    These jobs accept arbitrarily late data, so no watermark could bound a state store.
    State is kept in warehouse tables instead, where it can also be queried.
    """

    name: str
    feeds: tuple[Feed, ...]
    read: Callable[[Landing], DataFrame]
    apply: Callable[[Transaction, DataFrame], object]
    report: Callable[[Snapshot], DataFrame]

    def start(
        self, landing: Landing, warehouse: Warehouse, **trigger: str | bool
    ) -> StreamingQuery:
        """Start from the checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        # Store the checkpoint in the warehouse because its batch ids are specific to it.
        return (
            self.read(landing)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.commit(warehouse, df, batch_id)
            )
            .option("checkpointLocation", f"{warehouse.location}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing: Landing, warehouse: Warehouse) -> None:
        """Process all data delivered since the last run, then stop."""
        landing.require_whole_history(self.feeds)
        self.start(landing, warehouse, availableNow=True).awaitTermination()

    def follow(self, landing: Landing, warehouse: Warehouse, interval: str) -> None:
        """Process new deliveries at an ``interval`` such as ``5 minutes``, until stopped."""
        landing.require_whole_history(self.feeds)
        self.start(landing, warehouse, processingTime=interval).awaitTermination()

    def commit(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch exactly once. Its id is committed with its rows, so replays are skipped."""
        last_batch_key = f"{self.name}_last_batch"
        with warehouse.transaction() as changes:
            if batch_id > changes.marks.get(last_batch_key, -1):
                self.apply(changes, batch)
                merge_recent_folders(
                    changes, MAX_FOLDERS_PER_TABLE, DEFAULT_BATCH_BYTES
                )
                changes.marks[last_batch_key] = batch_id
