"""Streaming loads for the order dimension, the fact table and order items from uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import all_not_null
from martlet.operators.dedupe import keep_first
from martlet.plans.incremental import fact_source_rows, merge_into_fact
from martlet.plans.tables import DIM_ORDERS, FACT
from martlet.sources.catalog import ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS
from martlet.sources.uploads import (
    REJECTED_TABLE,
    UPLOADS_SCHEMA,
    UPLOADS_TABLE,
    get_accepted_records,
    check_uploads,
    get_rejected_files,
)
from martlet.storage.warehouse import Snapshot, Transaction
from martlet.storage.writes import insert_absent, insert_first, read_existing_for_keys
from martlet.streaming.backfill import backfill_and_report
from martlet.streaming.job import Feed, StreamJob

ORDER_POSITIONS_TABLE = "streamed_order_positions"
UPLOADED_ITEMS_TABLE = "uploaded_order_items"

_UPLOADS = Feed(UPLOADS_TABLE, UPLOADS_SCHEMA, order="file_no")


def _upsert_orders(changes: Transaction, exports: DataFrame) -> None:
    """Upsert each order's first row, storing positions separately to keep the batch load's schema.

    Orders written by a batch load have no stored position and are never replaced.
    """
    deduped = keep_first(exports, ORDERS.key)
    key = list(ORDERS.key)
    positions = deduped.selectExpr("order_id", "row_pos AS source_row_pos")
    existing = read_existing_for_keys(changes, ORDER_POSITIONS_TABLE, positions, key)
    updates = (
        deduped.join(existing, key)
        .filter("row_pos < source_row_pos")
        .drop("source_row_pos")
    )
    if not updates.isEmpty():
        replaced = changes.upsert(DIM_ORDERS.name, updates.drop("row_pos"), key)
        changes.upsert(
            ORDER_POSITIONS_TABLE, positions.join(replaced, key, "left_semi"), key
        )
    inserted = insert_absent(changes, DIM_ORDERS.name, deduped.drop("row_pos"), key)
    changes.append(ORDER_POSITIONS_TABLE, positions.join(inserted, key, "left_semi"))


def _read_orders_with_positions(published: Snapshot) -> DataFrame:
    positions = published.read(ORDER_POSITIONS_TABLE)
    return published.read(DIM_ORDERS.name).join(positions, list(ORDERS.key), "left")


def _insert_uploaded_items(changes: Transaction, uploads: DataFrame) -> None:
    # Use the cache: scratch space is only freed on application exit, and a stream may never stop.
    checked_uploads = check_uploads(uploads.dropDuplicates(["file_no"])).cache()
    try:
        insert_absent(
            changes, REJECTED_TABLE, get_rejected_files(checked_uploads), ["file_no"]
        )
        items = _first_items(checked_uploads)
        insert_first(changes, UPLOADED_ITEMS_TABLE, items, ORDER_ITEMS.key, "file_no")
    finally:
        checked_uploads.unpersist()


def _first_items(checked_uploads: DataFrame) -> DataFrame:
    records = (
        get_accepted_records(checked_uploads, ORDER_ITEMS)
        .filter(all_not_null(*ORDER_ITEMS.key))
        .withColumn("place", F.struct("file_no", "record_no"))
    )
    return keep_first(records, ORDER_ITEMS.key, "place").select(
        *ORDER_ITEMS.columns, "file_no"
    )


LOAD_ORDERS = StreamJob(
    "load_orders",
    feeds=(Feed.of(ORDERS),),
    read=lambda landing: landing.extracts.keyed(ORDERS, *DIM_ORDERS.columns),
    apply=_upsert_orders,
    report=_read_orders_with_positions,
)
MAINTAIN_FACT = StreamJob(
    "maintain_fact",
    feeds=tuple(map(Feed.of, (ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS))),
    read=lambda landing: fact_source_rows(landing.extracts),
    apply=merge_into_fact,
    report=lambda published: published.read(FACT.name),
)
INGEST_ITEM_UPLOADS = StreamJob(
    "ingest_item_uploads",
    feeds=(_UPLOADS,),
    read=lambda landing: landing.stream(_UPLOADS).filter(
        F.col("source_name") == ORDER_ITEMS.name
    ),
    apply=_insert_uploaded_items,
    report=lambda published: published.read(UPLOADED_ITEMS_TABLE),
)


def query_stream_load_dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order dimension, keeping each order's first export even if it arrives late."""
    return backfill_and_report(spark, LOAD_ORDERS, folder)


def query_stream_maintain_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the fact table from four streams: insert items on arrival and enrich them later."""
    return backfill_and_report(spark, MAINTAIN_FACT, folder)


def query_stream_ingest_item_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the first record for each item from uploaded files, quarantining invalid files."""
    return backfill_and_report(spark, INGEST_ITEM_UPLOADS, folder)
