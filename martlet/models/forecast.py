"""Forecast daily orders per customer state.

Each state's demand is modelled as a recency-weighted linear trend multiplied by a day-of-week
factor shared by all states. Sales peaks are excluded from the fit. The weighted least-squares fit
has a closed-form solution, so a single aggregation fits all states.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.numbers import clip_at_zero, ratio, sum_or_zero
from martlet.models.quality import publish_quality_report
from martlet.operators.frames import union_all
from martlet.plans.star import Star
from martlet.sources.catalog import PURCHASED
from martlet.storage.scratch import materialize
from martlet.storage.warehouse import Warehouse

FORECAST_TABLE = "daily_order_forecast"
DEFAULT_START = date(2023, 12, 4)

_HALF_LIFE_DAYS = 182
# A day's baseline is the median count for the same weekday over this many weeks before and after.
_USUAL_WEEKS = 4
# A day is a peak if it exceeds its baseline by this fraction plus this many standard deviations.
_PEAK_SHARE = 0.25
_PEAK_DEVIATIONS = 3


def forecast_daily_orders(
    star: Star, warehouse: Warehouse, start: date = DEFAULT_START, days: int = 28
) -> DataFrame:
    """Publish a forecast for ``days`` days from ``start``, trained only on earlier orders.

    The output includes actual order counts. The quality report gives the absolute error of the
    daily totals as a fraction of actual orders (WAPE).
    """
    daily_counts = materialize(
        star.orders("customer_state", PURCHASED)
        .dropna()
        .groupBy(
            "customer_state",
            F.datediff(F.to_date(PURCHASED), F.lit(start)).alias("day"),
        )
        .agg(F.count("*").alias("orders"))
    )
    forecast = (
        _extrapolate(daily_counts.filter("day < 0"), days)
        .join(daily_counts, ["customer_state", "day"], "left")
        .select(
            "customer_state",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            "forecast_orders",
            F.zeroifnull("orders").alias("actual_orders"),
        )
    )
    with warehouse.transaction() as txn:
        stored_df = txn.replace(FORECAST_TABLE, forecast)
        publish_quality_report(txn, FORECAST_TABLE, _build_error_report(stored_df))
    return stored_df


def _extrapolate(history: DataFrame, days: int) -> DataFrame:
    """Compute ``forecast_orders`` per state from day 0 onward, using earlier days' ``orders``."""
    calendar = materialize(_build_weighted_calendar(history))
    weight = F.col("weight")
    orders = F.col("orders")
    offset = F.col("day") - F.col("centre")
    weekday_factors = calendar.groupBy("weekday").agg(
        ratio(
            F.sum(weight * F.col("total")), F.sum(weight * F.col("mean_total"))
        ).alias("factor")
    )
    state_trends = (
        history.join(calendar, "day")
        .groupBy("customer_state", "centre")
        .agg(
            F.sum(weight * orders).alias("level"),
            F.zeroifnull(ratio(F.sum(weight * offset * orders), F.max("spread"))).alias(
                "slope"
            ),
        )
    )
    trend = clip_at_zero(F.col("level") + F.col("slope") * offset)
    return (
        state_trends.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("weekday", F.pmod("day", 7))
        .join(weekday_factors, "weekday", "left")
        .withColumn("forecast_orders", trend * F.coalesce("factor", F.lit(1)))
        .select("customer_state", "day", "forecast_orders")
    )


def _build_weighted_calendar(history: DataFrame) -> DataFrame:
    """Return each historical day with its ``total`` orders, ``weight`` and the weighted moments.

    There is one row per calendar day, so the windows stay small regardless of order volume.
    """
    day = F.col("day")
    total = F.col("total")
    weight = F.col("weight")
    date_spine = history.agg(F.min(day).alias("first_day")).select(
        F.explode(F.sequence("first_day", F.lit(-1))).alias("day")
    )
    weekday_window = (
        Window.partitionBy("weekday")
        .orderBy(day)
        .rowsBetween(-_USUAL_WEEKS, _USUAL_WEEKS)
    )
    baseline = F.percentile(total, 0.5).over(weekday_window)
    is_peak = total > baseline * (1 + _PEAK_SHARE) + _PEAK_DEVIATIONS * F.sqrt(
        baseline + 1
    )
    global_window = Window.partitionBy()
    return (
        union_all([history, date_spine])
        .groupBy(day)
        .agg(sum_or_zero("orders").alias("total"))
        .withColumn("weekday", F.pmod(day, 7))
        .withColumn(
            "weight", F.when(is_peak, 0).otherwise(F.pow(2, day / _HALF_LIFE_DAYS))
        )
        .withColumn("weight", weight / F.sum(weight).over(global_window))
        .withColumn("centre", F.sum(weight * day).over(global_window))
        .withColumn("mean_total", F.sum(weight * total).over(global_window))
        .withColumn(
            "spread", F.sum(weight * (day - F.col("centre")) ** 2).over(global_window)
        )
    )


def _build_error_report(forecast: DataFrame) -> DataFrame:
    absolute_error = F.abs(F.sum("forecast_orders") - F.sum("actual_orders"))
    return (
        forecast.groupBy("forecast_date")
        .agg(absolute_error.alias("error"), F.sum("actual_orders").alias("actual"))
        .agg(
            sum_or_zero("actual").alias("actual_orders"),
            ratio(F.sum("error"), F.sum("actual")).alias("error_share"),
        )
    )


def query_forecast_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return four weeks of forecast and actual daily orders for each customer state."""
    return forecast_daily_orders(
        Star.derived(spark, folder), Warehouse.temporary(spark)
    )
