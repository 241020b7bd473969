"""Streaming metrics: monthly revenue, hourly orders and daily review scores.

Each micro-batch applies its deltas to small aggregate tables, avoiding a full recomputation.
Processed rows are tracked, so redelivering a file has no effect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.columns import all_not_null
from martlet.functions.dates import hour_start, month_start
from martlet.functions.numbers import MONEY, money_sum, ratio, sum_or_zero
from martlet.functions.terms import is_low_score
from martlet.operators.dedupe import keep_first
from martlet.operators.frames import union_all
from martlet.session import run_concurrently
from martlet.sources.catalog import ORDER_ITEMS, ORDERS, PAYMENTS, PURCHASED, REVIEWS
from martlet.storage.warehouse import Snapshot, Transaction
from martlet.storage.writes import add_to_totals, insert_absent, insert_first
from martlet.streaming.backfill import backfill_and_report
from martlet.streaming.job import Feed, Landing, StreamJob

MONTHLY_REVENUE_TABLE = "live_monthly_revenue"
COUNTED_ITEMS_TABLE = "live_revenue_items"
COUNTED_PAYMENTS_TABLE = "live_revenue_payments"
ORDER_MONTHS_TABLE = "live_revenue_order_months"
HOURLY_ORDERS_TABLE = "live_hourly_orders"
COUNTED_ORDERS_TABLE = "live_counted_orders"
DAILY_SCORES_TABLE = "live_daily_scores"
COUNTED_REVIEWS_TABLE = "live_counted_reviews"
LATE_REVIEWS_TABLE = "late_reviews"

REVIEW_ALLOWED_LATENESS_DAYS = 7

_HOURS_PER_DAY = 24


def _filter_unprocessed_rows(
    changes: Transaction, table: str, rows: DataFrame
) -> DataFrame:
    """Deduplicate on ``row_pos``, then insert and return the rows not already in ``table``."""
    return insert_absent(changes, table, rows.dropDuplicates(["row_pos"]), ["row_pos"])


def _read_items_and_payments(landing: Landing) -> DataFrame:
    items = landing.extracts.keyed(ORDER_ITEMS, "shipping_limit_date").select(
        "row_pos", *ORDER_ITEMS.key, month_start("shipping_limit_date").alias("month")
    )
    payments = landing.extracts.keyed(PAYMENTS, "payment_value").select(
        "row_pos", "order_id", F.zeroifnull("payment_value").alias("paid")
    )
    return union_all([items, payments])


def _update_monthly_revenue(changes: Transaction, batch: DataFrame) -> None:
    """Record the batch's per-order deltas and update the monthly totals for the affected orders.

    Order state holds monthly item counts and payment totals, so even large orders need few rows.
    """
    items = keep_first(batch.filter("paid IS NULL"), ORDER_ITEMS.key).drop("paid")
    payments = batch.filter("paid IS NOT NULL").select("row_pos", "order_id", "paid")
    writes = (
        partial(
            insert_first,
            changes,
            COUNTED_ITEMS_TABLE,
            items,
            ORDER_ITEMS.key,
            "row_pos",
        ),
        partial(_filter_unprocessed_rows, changes, COUNTED_PAYMENTS_TABLE, payments),
    )
    order_deltas = (
        union_all(run_concurrently(changes.spark, writes))
        .groupBy("order_id", "month")
        .agg(
            sum_or_zero("sign").alias("items"),
            F.count("paid").alias("payments"),
            money_sum("paid").alias("paid"),
        )
    )
    appended = changes.append(ORDER_MONTHS_TABLE, order_deltas)
    revenue_deltas = _compute_revenue_deltas(
        changes.read_matching(ORDER_MONTHS_TABLE, appended, ORDERS.key), appended
    )
    add_to_totals(changes, MONTHLY_REVENUE_TABLE, revenue_deltas, ["month"])


def _compute_revenue_deltas(order_state: DataFrame, appended: DataFrame) -> DataFrame:
    """Return the orders' current monthly contributions and retract those before ``appended``."""
    signed_items = F.col("sign") * F.col("items")
    payment = F.col("payment")
    measures = ("items", "payments", "paid")
    order_window = Window.partitionBy("order_id", "sign")
    negated_measures = {name: -F.col(name) for name in measures}
    is_paid = F.sum("payments").over(order_window) > 0
    return (
        order_state.withColumn("sign", F.explode(F.lit([1, -1])))
        .unionByName(appended.withColumns({"sign": F.lit(-1), **negated_measures}))
        .groupBy("order_id", "sign", "month")
        .agg(*(F.sum(name).alias(name) for name in measures))
        # Orders are already aggregated to one row per month, so window partitions are small.
        .withColumn("payment", F.when(is_paid, F.sum("paid").over(order_window)))
        .filter("items > 0")
        .select(
            "month",
            signed_items.alias("items"),
            F.col("sign").cast("bigint").alias("orders"),
            F.when(payment.isNull(), signed_items).otherwise(0).alias("unpaid_items"),
            (signed_items * F.zeroifnull(payment)).cast(MONEY).alias("revenue"),
        )
    )


def _read_monthly_revenue(published: Snapshot) -> DataFrame:
    has_paid_items = F.col("unpaid_items") < F.col("items")
    monthly_totals = published.read(MONTHLY_REVENUE_TABLE).filter("items > 0")
    return monthly_totals.withColumn(
        "revenue", F.when(has_paid_items, F.col("revenue"))
    )


def _update_hourly_orders(changes: Transaction, exports: DataFrame) -> None:
    deduped = keep_first(exports, ORDERS.key).select(
        "order_id", "row_pos", hour_start(PURCHASED).alias("hour_start")
    )
    new_orders = insert_first(
        changes, COUNTED_ORDERS_TABLE, deduped, ORDERS.key, "row_pos"
    )
    counts = new_orders.dropna().selectExpr("hour_start", "sign AS orders")
    add_to_totals(changes, HOURLY_ORDERS_TABLE, counts, ["hour_start"])


def _read_hourly_orders(published: Snapshot) -> DataFrame:
    hour_offset = F.col("age")
    return (
        published.read(HOURLY_ORDERS_TABLE)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))))
        .groupBy(
            (F.col("hour_start") + F.make_dt_interval(hours=hour_offset)).alias(
                "hour_start"
            )
        )
        .agg(
            sum_or_zero("orders", where=hour_offset == 0).alias("orders"),
            F.sum("orders").alias("orders_24h"),
        )
        .filter("orders > 0")
    )


def _read_answered_reviews(landing: Landing) -> DataFrame:
    required_columns = ("review_score", "review_answer_timestamp")
    return (
        landing.extracts.typed(REVIEWS, "review_id", *required_columns, "extract_date")
        .filter(all_not_null(*required_columns))
        .withColumn("answer_date", F.to_date("review_answer_timestamp"))
    )


def _update_daily_scores(changes: Transaction, batch: DataFrame) -> None:
    reviews = _filter_unprocessed_rows(changes, COUNTED_REVIEWS_TABLE, batch)
    is_late = F.datediff("extract_date", "answer_date") > REVIEW_ALLOWED_LATENESS_DAYS
    on_time_score = F.when(is_late, 0).otherwise(F.col("review_score"))
    counts = reviews.select(
        "answer_date",
        (~is_late).cast("bigint").alias("reviews"),
        (~is_late & is_low_score()).cast("bigint").alias("low_reviews"),
        on_time_score.cast("decimal(38,0)").alias("score_total"),
        is_late.cast("bigint").alias("late_reviews"),
    )
    writes = (
        partial(add_to_totals, changes, DAILY_SCORES_TABLE, counts, ["answer_date"]),
        partial(changes.append, LATE_REVIEWS_TABLE, reviews.filter(is_late)),
    )
    run_concurrently(changes.spark, writes)


def _read_daily_scores(published: Snapshot) -> DataFrame:
    average_score = ratio("score_total", "reviews").alias("average_score")
    return published.read(DAILY_SCORES_TABLE).select(
        "answer_date", "reviews", "low_reviews", average_score, "late_reviews"
    )


MONITOR_REVENUE = StreamJob(
    "monitor_revenue",
    feeds=(Feed.of(ORDER_ITEMS), Feed.of(PAYMENTS)),
    read=_read_items_and_payments,
    apply=_update_monthly_revenue,
    report=_read_monthly_revenue,
)
MONITOR_ORDERS = StreamJob(
    "monitor_orders",
    feeds=(Feed.of(ORDERS),),
    read=lambda landing: landing.extracts.keyed(ORDERS, PURCHASED),
    apply=_update_hourly_orders,
    report=_read_hourly_orders,
)
MONITOR_REVIEWS = StreamJob(
    "monitor_reviews",
    feeds=(Feed.of(REVIEWS),),
    read=_read_answered_reviews,
    apply=_update_daily_scores,
    report=_read_daily_scores,
)


def query_stream_revenue_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate items, orders and revenue by shipping month, regardless of arrival order."""
    return backfill_and_report(spark, MONITOR_REVENUE, folder)


def query_stream_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders by purchase hour and over a rolling 24-hour window."""
    return backfill_and_report(spark, MONITOR_ORDERS, folder)


def query_stream_daily_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review scores by answer date. Reviews over a week late go to a separate table."""
    return backfill_and_report(spark, MONITOR_REVIEWS, folder)
