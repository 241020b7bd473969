"""Alerts for orders that are not reported delivered by their estimated delivery date.

The stream clock is the latest ``extract_date`` seen so far. Any row can advance it, so an order
becomes overdue even if it receives no further updates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.terms import is_canceled
from martlet.operators.changes import with_change_type
from martlet.session import run_concurrently
from martlet.sources.catalog import DELIVERED, ESTIMATED, ORDERS
from martlet.storage.warehouse import Snapshot, Transaction
from martlet.storage.writes import read_existing_for_keys
from martlet.streaming.backfill import backfill_and_report
from martlet.streaming.job import Feed, Landing, StreamJob

DEADLINES_TABLE = "order_deadlines"
ALERTS_TABLE = "overdue_alerts"

_CLOCK_DAY_KEY = "overdue_clock_day"


def _read_order_updates(landing: Landing) -> DataFrame:
    orders = landing.extracts.typed(
        ORDERS, "order_status", DELIVERED, ESTIMATED, "extract_date"
    )
    is_resolved = F.isnotnull(DELIVERED) | is_canceled()
    return orders.select(
        "order_id",
        "row_pos",
        "extract_date",
        (F.to_date(ESTIMATED) + 1).alias("due_date"),
        F.when(is_resolved, F.col("extract_date")).alias("resolved_on"),
    )


def _get_clock_date(published: Snapshot) -> Column:
    """Return the stream clock as a date, or null if no rows have been processed yet."""
    return F.date_from_unix_date(F.lit(published.marks.get(_CLOCK_DAY_KEY)))


def _advance_clock(changes: Transaction, reports: DataFrame) -> None:
    latest_date = F.greatest(F.max("extract_date"), _get_clock_date(changes))
    changes.marks[_CLOCK_DAY_KEY] = reports.agg(F.unix_date(latest_date)).first()[0]


def _update_deadlines(changes: Transaction, reports: DataFrame) -> DataFrame:
    """Merge the order updates into the deadlines table and return the upserted rows."""
    order_states = reports.filter("order_id IS NOT NULL").drop("extract_date")
    if changes.has(DEADLINES_TABLE):
        order_states = order_states.unionByName(
            changes.read_matching(DEADLINES_TABLE, order_states, ORDERS.key)
        )
    deadlines = order_states.groupBy("order_id").agg(
        F.min("row_pos").alias("row_pos"),
        F.min_by("due_date", "row_pos").alias("due_date"),
        F.min("resolved_on").alias("resolved_on"),
    )
    return changes.upsert(DEADLINES_TABLE, deadlines, ORDERS.key)


def _update_alerts(changes: Transaction, reports: DataFrame) -> None:
    """Upsert alerts, evaluating only updated orders and orders that have just become overdue.

    An alert is invalidated if a late-arriving update shows that the order was resolved on time.
    """
    previous_clock = _get_clock_date(changes)
    steps = (
        partial(step, changes, reports) for step in (_update_deadlines, _advance_clock)
    )
    updated_orders, _ = run_concurrently(changes.spark, steps)

    due_date = F.col("due_date")
    resolved_on = F.col("resolved_on")
    is_due = due_date < _get_clock_date(changes)
    is_overdue = is_due & (resolved_on.isNull() | (resolved_on > due_date))
    newly_overdue_orders = changes.read_where(
        DEADLINES_TABLE, is_overdue & (due_date >= previous_clock)
    )
    alerts = (
        updated_orders.unionByName(newly_overdue_orders)
        .drop("row_pos")
        .distinct()
        .withColumn("is_valid", F.coalesce(is_overdue, F.lit(False)))
    )
    existing_alerts = read_existing_for_keys(changes, ALERTS_TABLE, alerts, ORDERS.key)
    alert_changes = with_change_type(
        alerts, existing_alerts, ORDERS.key, ["due_date", "resolved_on", "is_valid"]
    )
    alert_changes = alert_changes.filter(
        "change_type = 'updated' OR change_type = 'inserted' AND is_valid"
    )
    changes.upsert(ALERTS_TABLE, alert_changes.drop("change_type"), ORDERS.key)


def _read_overdue_orders(published: Snapshot) -> DataFrame:
    days_overdue = F.datediff(
        F.coalesce("resolved_on", _get_clock_date(published)), "due_date"
    )
    return (
        published.read(ALERTS_TABLE)
        .filter("is_valid")
        .select(
            "order_id", "due_date", "resolved_on", days_overdue.alias("days_overdue")
        )
    )


ALERT_OVERDUE = StreamJob(
    "alert_overdue",
    feeds=(Feed.of(ORDERS),),
    read=_read_order_updates,
    apply=_update_alerts,
    report=_read_overdue_orders,
)


def query_stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert, open or resolved, per order that missed its estimated delivery date."""
    return backfill_and_report(spark, ALERT_OVERDUE, folder)
