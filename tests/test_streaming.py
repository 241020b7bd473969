"""Tests for crash recovery, batch replay and time-based behavior in the streaming jobs."""

from dataclasses import replace
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martlet.cli import STREAMS
from martlet.operators.sizing import get_input_bytes
from martlet.plans.load import load_tables
from martlet.plans.tables import DIM_ORDERS
from martlet.sources.catalog import DELIVERED, ESTIMATED, SOURCES
from martlet.sources.uploads import REJECTED_TABLE
from martlet.streaming import alerts, loads, monitors
from martlet.streaming import job as job_module
from martlet.streaming.backfill import backfill
from martlet.streaming.job import Landing, StreamJob, UnfinishedBackfillError
from tests import brute_force
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
    create_extracts,
    collect_records,
    collect_tuples,
    write_extracts,
)

REFERENCE_QUERIES = {
    "load_orders": "streamed_orders",
    "maintain_fact": "fact_order_items",
    "monitor_revenue": "live_monthly_revenue",
    "monitor_orders": "hourly_orders",
    "monitor_reviews": "daily_review_scores",
    "alert_overdue": "overdue_orders",
}


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to the landing zone with increasing `row_pos` values."""
    sequence = count(1)

    def deliver_rows(**tables: list[dict]) -> None:
        staging_dir = tmp_path / f"delivery-{next(sequence)}"
        numbered_tables = {
            name: [{"row_pos": next(sequence), **row} for row in rows]
            for name, rows in tables.items()
        }
        write_extracts(staging_dir, **numbered_tables)
        for source in SOURCES:
            if source.name in tables:
                target = (
                    tmp_path
                    / "landing"
                    / source.table_name
                    / f"{staging_dir.name}.parquet"
                )
                target.parent.mkdir(parents=True, exist_ok=True)
                target.write_bytes(
                    (staging_dir / f"{source.table_name}.parquet").read_bytes()
                )

    return deliver_rows


class CrashAfterPublish(StreamJob):
    """A job that crashes after committing a batch to the warehouse but before checkpointing it."""

    def commit(self, warehouse, batch, batch_id):
        super().commit(warehouse, batch, batch_id)
        raise ConnectionError("made-up loss of the application")


def test_batch_replay_after_crash_is_idempotent(landing, warehouse, deliver):
    job = monitors.MONITOR_REVENUE
    item = {
        "order_id": "a",
        "order_item_id": "1",
        "shipping_limit_date": "2023-05-06 07:08:09",
    }
    deliver(order_items=[item], payments=[{"order_id": "a", "payment_value": "10"}])
    with pytest.raises(StreamingQueryException, match="made-up loss"):
        CrashAfterPublish(**vars(job)).catch_up(landing, warehouse)
    deliver(order_items=[item], payments=[{"order_id": "a", "payment_value": "5"}])
    job.catch_up(landing, warehouse)
    assert collect_tuples(job.report(warehouse.snapshot())) == [
        (datetime(2023, 5, 1), 1, 1, 0, 15)
    ]


@pytest.mark.parametrize("job", STREAMS.values(), ids=STREAMS)
def test_results_are_unaffected_by_crashes_redeliveries_and_out_of_order_rows(
    awkward_folder, landing, warehouse, job
):
    def deliver_half(half: int, name: str) -> None:
        for feed in job.feeds:
            rows = pq.read_table(f"{awkward_folder}/{feed.table_name}.parquet").sort_by(
                feed.order
            )
            Path(landing.folder, feed.table_name).mkdir(parents=True, exist_ok=True)
            part = rows[len(rows) // 2 :] if half else rows[: len(rows) // 2]
            pq.write_table(part, f"{landing.folder}/{feed.table_name}/{name}.parquet")

    deliver_half(1, "later rows")
    with pytest.raises(StreamingQueryException, match="made-up loss"):
        CrashAfterPublish(**vars(job)).catch_up(landing, warehouse)
    for half, name in (
        (0, "earlier rows"),
        (0, "earlier rows again"),
        (1, "later rows again"),
    ):
        deliver_half(half, name)
    job.catch_up(landing, warehouse)

    if job is loads.INGEST_ITEM_UPLOADS:
        expected = brute_force.get_first_uploaded_items(awkward_folder)
        rejected = [
            row["file_no"] for row in collect_records(warehouse.read(REJECTED_TABLE))
        ]
        assert sorted(rejected) == brute_force.get_rejected_uploads(
            awkward_folder, "order_items"
        )
    else:
        expected = run_reference_query(
            REFERENCE_QUERIES[job.name], awkward_folder
        ).to_pylist()
    assert_same_rows(collect_records(job.report(warehouse.snapshot())), expected)


def test_backlog_is_processed_in_bounded_batches(landing, warehouse, deliver):
    for order_id in "abc":
        deliver(orders=[{"order_id": order_id}])
    loads.LOAD_ORDERS.catch_up(replace(landing, batch_bytes=1), warehouse)
    assert warehouse.snapshot().version == warehouse.read(DIM_ORDERS.name).count() == 3


def test_interrupted_backfill_is_detected_and_completes_on_rerun(
    awkward_folder, landing, warehouse
):
    job = monitors.MONITOR_ORDERS
    with pytest.raises(StreamingQueryException, match="made-up loss"):
        backfill(CrashAfterPublish(**vars(job)), awkward_folder, landing, warehouse)
    with pytest.raises(UnfinishedBackfillError):
        job.catch_up(landing, warehouse)
    backfill(job, awkward_folder, landing, warehouse, deliveries=2)
    assert_same_table(
        job.report(warehouse.snapshot()),
        run_reference_query("hourly_orders", awkward_folder),
    )


def test_streaming_and_batch_loads_share_order_dimension(
    spark, tmp_path, landing, warehouse, deliver
):
    def load_order(order_id: str) -> None:
        orders = [{"order_id": order_id, "order_status": "loaded"}]
        load_tables(
            create_extracts(spark, tmp_path / order_id, orders=orders),
            warehouse,
            DIM_ORDERS,
        )

    load_order("a")
    deliver(
        orders=[{"order_id": order_id, "order_status": "streamed"} for order_id in "ab"]
    )
    loads.LOAD_ORDERS.catch_up(landing, warehouse)
    load_order("c")
    orders_df = loads.LOAD_ORDERS.report(warehouse.snapshot()).orderBy("order_id")
    statuses = collect_tuples(orders_df.select("order_status", "source_row_pos"))
    assert statuses == [("loaded", None), ("streamed", 3), ("loaded", None)]


def test_item_is_inserted_immediately_and_enriched_by_late_data(
    landing, warehouse, deliver
):
    def ingest_and_read_fact(**tables) -> list[tuple]:
        deliver(**tables)
        loads.MAINTAIN_FACT.catch_up(landing, warehouse)
        fact_df = loads.MAINTAIN_FACT.report(warehouse.snapshot())
        return collect_tuples(
            fact_df.select("customer_id", "payment_value", "review_score")
        )

    assert ingest_and_read_fact(reviews=[{"order_id": "a", "review_score": "5"}]) == []
    assert ingest_and_read_fact(
        order_items=[{"order_id": "a", "order_item_id": "1"}]
    ) == [(None, None, 5)]
    assert ingest_and_read_fact(
        orders=[{"order_id": "a", "customer_id": "c"}],
        payments=[{"order_id": "a", "payment_value": "3"}] * 2,
        reviews=[{"order_id": "a", "review_score": "2"}],
    ) == [("c", 6, 4)]


def test_long_running_job_compacts_tables(landing, warehouse, deliver, monkeypatch):
    monkeypatch.setattr(job_module, "MAX_FOLDERS_PER_TABLE", 2)
    for status in ("first", "second", "third", "fourth"):
        deliver(
            orders=[
                {"order_id": order_id, "order_status": status}
                for order_id in ("a", status)
            ]
        )
        loads.LOAD_ORDERS.catch_up(landing, warehouse)
        for name, table in warehouse.snapshot().tables.items():
            assert len(table.all_folders) <= 2 and table.folders[0].startswith(
                f"{name}/{1:010d}"
            )
    orders_df = loads.LOAD_ORDERS.report(warehouse.snapshot()).select(
        "order_id", "order_status"
    )
    assert sorted(collect_tuples(orders_df))[0] == ("a", "first")
    assert orders_df.count() == 5


def test_micro_batch_has_size_estimate_for_prefiltering(landing, warehouse, deliver):
    batch_sizes = []
    deliver(orders=[{"order_id": "a"}])
    job = replace(
        loads.LOAD_ORDERS,
        apply=lambda _, batch: batch_sizes.append(get_input_bytes(batch)),
    )
    job.catch_up(landing, warehouse)
    assert 0 < batch_sizes[0] < 100_000


def test_alerts_advance_with_extract_date_and_resolve_on_cancellation_or_delivery(
    landing, warehouse, deliver
):
    def ingest_and_read_alerts(day: int, *orders: dict) -> list[tuple]:
        deliver(
            orders=[{"extract_date": date(2023, 5, day), **order} for order in orders]
        )
        alerts.ALERT_OVERDUE.catch_up(landing, warehouse)
        return sorted(collect_tuples(alerts.ALERT_OVERDUE.report(warehouse.snapshot())))

    due = date(2023, 5, 11)
    estimate = {ESTIMATED: "2023-05-10 00:00:00"}
    assert (
        ingest_and_read_alerts(
            1, {"order_id": "a", **estimate}, {"order_id": "b", **estimate}
        )
        == []
    )
    assert ingest_and_read_alerts(11, {"order_id": None}) == []
    assert ingest_and_read_alerts(13, {"order_id": None}) == [
        ("a", due, None, 2),
        ("b", due, None, 2),
    ]
    closed_alert = ("a", due, date(2023, 5, 15), 4)
    canceled_order = {"order_id": "a", "order_status": "canceled"}
    assert ingest_and_read_alerts(15, canceled_order) == [
        closed_alert,
        ("b", due, None, 4),
    ]
    assert ingest_and_read_alerts(
        9, {"order_id": "b", DELIVERED: "2023-05-09 12:00:00"}
    ) == [closed_alert]


@pytest.mark.parametrize("deliveries", [1, 5])
def test_late_reviews_are_quarantined_once_regardless_of_batching(
    spark, awkward_folder, landing, warehouse, deliveries
):
    job = monitors.MONITOR_REVIEWS
    backfill(job, awkward_folder, landing, warehouse, deliveries)
    expected = run_reference_query("daily_review_scores", awkward_folder)
    assert warehouse.snapshot().version == deliveries
    assert_same_table(job.report(warehouse.snapshot()), expected)
    late_rows = collect_tuples(
        warehouse.read(monitors.LATE_REVIEWS_TABLE).select("row_pos")
    )
    assert (
        len(late_rows)
        == len(set(late_rows))
        == sum(expected["late_reviews"].to_pylist())
    )
