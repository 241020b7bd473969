"""Delivery analytics: delivery times, review scores by delay, fulfilment funnel and backlog."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.columns import all_not_null
from martlet.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    elapsed_seconds,
    month_start,
)
from martlet.functions.terms import is_canceled, is_low_score
from martlet.operators.ordered import exact_quantiles
from martlet.plans.star import Star
from martlet.plans.tables import DIM_ORDERS
from martlet.sources.catalog import APPROVED, DELIVERED, ESTIMATED, PURCHASED, SHIPPED


def _delay_days() -> Column:
    """Return calendar days from the estimated to the actual delivery date; negative if early."""
    return F.datediff(F.to_date(DELIVERED), F.to_date(ESTIMATED))


def times_by_route(star: Star) -> DataFrame:
    """Compute mean, median and 90th percentile delivery days by seller state and customer state.

    Each order counts once per route. Percentiles are exact, and every route is distributed across
    tasks, so high-volume routes do not cause skew.
    """
    route_keys = ("seller_state", "customer_state")
    histogram = (
        star.items("order_id", *route_keys, PURCHASED, DELIVERED, ESTIMATED)
        .select(
            "order_id",
            *route_keys,
            (elapsed_seconds(PURCHASED, DELIVERED) / SECONDS_PER_DAY).alias("days"),
            (_delay_days() > 0).alias("is_late"),
        )
        .filter(all_not_null(*route_keys, "days"))
        .distinct()
        .groupBy(*route_keys, "days")
        .agg(F.count("*").alias("frequency"), F.count_if("is_late").alias("late"))
    )
    shipment_count = F.sum("frequency")
    route_stats = exact_quantiles(
        histogram,
        route_keys,
        "days",
        {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)},
        shipment_count.alias("shipments"),
        (F.sum(F.col("days") * F.col("frequency")) / shipment_count).alias("mean_days"),
        F.sum("late").alias("late_shipments"),
    )
    return route_stats.select(
        *route_keys,
        "shipments",
        "mean_days",
        "median_days",
        "p90_days",
        "late_shipments",
    )


def score_by_delay(star: Star) -> DataFrame:
    """Aggregate order review scores by days past the estimated delivery date (negative if early)."""
    return (
        star.orders("review_score", DELIVERED, ESTIMATED)
        .filter("review_score IS NOT NULL")
        .groupBy(_delay_days().alias("delay_days"))
        .agg(
            F.count("*").alias("orders"),
            F.avg("review_score").alias("average_score"),
            F.avg(is_low_score().cast("int")).alias("low_share"),
        )
    )


def fulfilment_funnel(star: Star) -> DataFrame:
    """Compute the order count and mean duration in hours of each stage, by purchase month."""

    def mean_hours(start: str, end: str) -> Column:
        return F.avg(elapsed_seconds(start, end)) / SECONDS_PER_HOUR

    return (
        star.table(DIM_ORDERS)
        .groupBy(month_start(PURCHASED).alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.count(APPROVED).alias("approved"),
            F.count_if(all_not_null(APPROVED, SHIPPED)).alias("shipped"),
            F.count_if(all_not_null(APPROVED, SHIPPED, DELIVERED)).alias("delivered"),
            F.count_if(F.col("order_status") == "canceled").alias("canceled"),
            mean_hours(PURCHASED, APPROVED).alias("hours_to_approve"),
            mean_hours(APPROVED, SHIPPED).alias("hours_to_ship"),
            mean_hours(SHIPPED, DELIVERED).alias("hours_to_deliver"),
        )
    )


def daily_backlog(star: Star) -> DataFrame:
    """Count the orders placed each day, and those open and overdue at end of day.

    To avoid a range join against the calendar, each order emits deltas on the days it opens,
    becomes overdue and closes. The backlog is the running total of these deltas.
    """
    # The deltas have at most one row per day, so an unpartitioned window is safe.
    day_window = Window.orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_purchase_date = F.max(F.when(F.col("placed") > 0, F.col("day"))).over(
        full_window
    )
    running_totals = _daily_backlog_deltas(star).select(
        "day",
        "placed",
        F.sum("opened").over(day_window).alias("open_orders"),
        F.sum("missed").over(day_window).alias("overdue_orders"),
        F.least(F.lead("day").over(day_window) - 1, last_purchase_date).alias("until"),
    )
    return (
        running_totals.filter("day <= until")
        .withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
        )
        .selectExpr(
            "day + later AS calendar_date",
            "IF(later = 0, placed, 0) AS placed",
            "open_orders",
            "overdue_orders",
        )
    )


def _daily_backlog_deltas(star: Star) -> DataFrame:
    """Return daily orders ``placed`` and net changes in open (``opened``) and overdue (``missed``)."""
    open_date = F.to_date(PURCHASED)
    close_date = F.to_date(DELIVERED)
    overdue_date = F.when(
        F.isnotnull(ESTIMATED), F.greatest(F.to_date(ESTIMATED) + 1, open_date)
    )

    def is_open_on(day: Column) -> Column:
        return F.when(
            day.isNotNull() & (close_date.isNull() | (day < close_date)), 1
        ).otherwise(0)

    open_delta = is_open_on(open_date)
    overdue_delta = is_open_on(overdue_date)
    zero = F.lit(0)
    deltas = F.stack(
        F.lit(3),
        *(open_date, F.lit(1), open_delta, zero),
        *(overdue_date, zero, zero, overdue_delta),
        *(close_date, zero, -open_delta, -overdue_delta),
    )
    delta_cols = ("placed", "opened", "missed")
    return (
        star.table(DIM_ORDERS, "order_status", PURCHASED, DELIVERED, ESTIMATED)
        .filter(F.isnotnull(PURCHASED) & ~is_canceled())
        .select(deltas.alias("day", *delta_cols))
        .filter("day IS NOT NULL AND (placed != 0 OR opened != 0 OR missed != 0)")
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in delta_cols))
    )


def query_delivery_times_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery time statistics and late shipment counts for each state-to-state route."""
    return times_by_route(Star.derived(spark, folder))


def query_review_score_by_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return review scores by days of delay relative to the estimated delivery date."""
    return score_by_delay(Star.derived(spark, folder))


def query_order_fulfilment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly counts of approved, shipped and delivered orders, with stage durations."""
    return fulfilment_funnel(Star.derived(spark, folder))


def query_daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return end-of-day counts of undelivered and overdue orders."""
    return daily_backlog(Star.derived(spark, folder))
