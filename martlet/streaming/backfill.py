"""Backfill a streaming job from historical data, one delivery at a time.

A new streaming job must process historical data before live data. The job stops after each
delivery and resumes from its checkpoint for the next. The range boundaries are persisted in the
landing folder, so an interrupted backfill resumes with the remaining deliveries.
"""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import run_concurrently
from martlet.storage.files import HIGH_COMPRESSION_CODEC, FileSystem
from martlet.storage.scratch import create_scratch_folder
from martlet.storage.warehouse import Warehouse
from martlet.streaming.job import Feed, Landing, StreamJob

DEFAULT_DELIVERIES = 3

# Delivery sizes are approximate, with an error of 1 / accuracy of the total row count.
_QUANTILE_ACCURACY = 100


def backfill(
    job: StreamJob,
    history_folder: str,
    landing: Landing,
    warehouse: Warehouse,
    deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Write each feed's history to ``landing`` in order, running the job after each delivery.

    History is read from ``<history_folder>/<table name>.parquet``. Deliveries are staged and then
    moved into place, so streams never read a partial delivery. The backfill is idempotent.
    """
    spark = warehouse.spark
    fs = FileSystem(warehouse.spark, landing.folder)
    staging_folder = fs.create_temporary_folder(landing.folder, "_backfill")

    def split_history(feed: Feed) -> list[DataFrame]:
        df = spark.read.schema(feed.schema).parquet(
            f"{history_folder}/{feed.table_name}.parquet"
        )
        plan_path = landing.backfill_plan(feed)
        if not fs.exists(plan_path):
            fs.create_text(
                plan_path, json.dumps(_compute_range_bounds(df, feed.order, deliveries))
            )
        return _split_by_bounds(df, feed.order, json.loads(fs.read_text(plan_path)))

    def write_delivery(feed: Feed, index: int, df: DataFrame) -> None:
        if not fs.exists(target_path := landing.backfill_delivery(feed, index)):
            staging_path = f"{staging_folder}/{feed.table_name}-{index}"
            df.write.parquet(staging_path, compression=HIGH_COMPRESSION_CODEC)
            fs.move(staging_path, target_path)

    splits = run_concurrently(
        spark, (partial(split_history, feed) for feed in job.feeds)
    )
    for index in range(max(map(len, splits))):
        pending = (
            (feed, dfs[index])
            for feed, dfs in zip(job.feeds, splits)
            if index < len(dfs)
        )
        run_concurrently(
            spark, (partial(write_delivery, feed, index, df) for feed, df in pending)
        )
        job.start(landing, warehouse, availableNow=True).awaitTermination()


def backfill_and_report(
    spark: SparkSession, job: StreamJob, history_folder: str
) -> DataFrame:
    """Backfill into a temporary warehouse and return the job's report."""
    warehouse = Warehouse.temporary(spark)
    backfill(
        job,
        history_folder,
        Landing(spark, create_scratch_folder(spark, "landing")),
        warehouse,
    )
    return job.report(warehouse.snapshot())


def _compute_range_bounds(
    df: DataFrame, order_column: str, num_splits: int
) -> list[int]:
    """Return the ``order_column`` values that split the rows into ranges of roughly equal size."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    if not quantiles:
        return []
    return df.agg(
        F.percentile_approx(order_column, quantiles, _QUANTILE_ACCURACY)
    ).first()[0] or [0] * len(quantiles)


def _split_by_bounds(
    df: DataFrame, order_column: str, bounds: list[int]
) -> list[DataFrame]:
    """Split the DataFrame into consecutive ranges that together cover every row."""
    splits = []
    for bound in bounds:
        splits.append(df.filter(F.col(order_column) <= bound))
        df = df.filter(F.col(order_column) > bound)
    return [*splits, df]
