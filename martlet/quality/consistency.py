"""Consistency checks for values that load successfully but distort reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.numbers import money_sum
from martlet.functions.terms import is_canceled
from martlet.operators.frames import union_all
from martlet.operators.joins import lookup_join
from martlet.plans.star import Star
from martlet.plans.tables import DIM_ORDERS
from martlet.sources.catalog import (
    APPROVED,
    CUSTOMERS,
    DELIVERED,
    ESTIMATED,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED,
    REVIEWS,
    SELLERS,
    SHIPPED,
)
from martlet.sources.extracts import Extracts

# The text columns that reports group by.
LABEL_COLUMNS = {
    CUSTOMERS: ["customer_city", "customer_state"],
    SELLERS: ["seller_city", "seller_state"],
    PRODUCTS: ["product_category_name"],
    ORDERS: ["order_status"],
    PAYMENTS: ["payment_type"],
}


def spelling_variants(extracts: Extracts) -> DataFrame:
    """Return labels that differ from a more frequent one only in case or surrounding spaces.

    Reports group by exact text, so each variant ``spelling`` splits its ``rows`` off from the
    ``usual_spelling`` group. Frequency ties are broken by choosing the spelling that sorts first.
    """
    labels = union_all(
        extracts.typed(source, *columns)
        .withColumn("table_name", F.lit(source.table_name))
        .unpivot("table_name", columns, "column_name", "spelling")
        for source, columns in LABEL_COLUMNS.items()
    )
    spellings = (
        labels.dropna()
        .groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("rows"))
        .withColumn("label", F.lower(F.trim("spelling")))
    )
    label_key = ["table_name", "column_name", "label"]
    canonical = spellings.groupBy(label_key).agg(
        F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias(
            "usual_spelling"
        ),
        F.max("rows").alias("usual_rows"),
    )
    return (
        lookup_join(spellings, canonical, label_key)
        .filter("spelling != usual_spelling")
        .drop("label")
    )


def _timeline_checks() -> dict[str, Column]:
    purchased, approved, shipped, delivered, estimated = map(
        F.col, (PURCHASED, APPROVED, SHIPPED, DELIVERED, ESTIMATED)
    )
    return {
        "no_purchase_time": purchased.isNull(),
        "approved_before_purchase": approved < purchased,
        "promised_before_purchase": F.to_date(estimated) < F.to_date(purchased),
        "shipped_too_early": shipped < F.greatest(purchased, approved),
        "delivered_too_early": delivered < F.greatest(purchased, approved, shipped),
        "delivered_without_time": (F.col("order_status") == "delivered")
        & delivered.isNull(),
        "called_off_yet_delivered": is_canceled() & delivered.isNotNull(),
    }


def order_timeline_faults(star: Star) -> DataFrame:
    """Return one row per order and ``fault`` where timestamps contradict each other or the status.

    A stage is too early if it precedes any prerequisite stage. Duration reports skip these orders
    and the backlog treats them as open, so they should be reported upstream for correction.
    """
    faults = F.array(
        *(F.when(condition, name) for name, condition in _timeline_checks().items())
    )
    return (
        star.table(DIM_ORDERS)
        .select("order_id", F.explode(faults).alias("fault"), "order_status")
        .filter("fault IS NOT NULL")
    )


def repeated_payments(extracts: Extracts) -> DataFrame:
    """Return orders with duplicate payments and the amount by which their totals are inflated.

    The fact table sums all payment rows. A row is a duplicate if another row of the same order has
    the same sequence number, type, installments and value after parsing.
    """
    payment_counts = extracts.keyed(PAYMENTS).groupBy(*PAYMENTS.columns).count()
    row_count = F.col("count")
    amount = F.zeroifnull("payment_value")
    return (
        payment_counts.groupBy("order_id")
        .agg(
            F.sum(row_count).alias("payment_rows"),
            F.sum(row_count - 1).alias("surplus_rows"),
            money_sum(row_count * amount).alias("payment_value"),
            money_sum((row_count - 1) * amount).alias("surplus_value"),
        )
        .filter("surplus_rows > 0")
    )


def arrival_delays(extracts: Extracts) -> DataFrame:
    """Count ``rows`` by source and ``delay_days``, the arrival lag behind the order's first item.

    An insert-only load never updates an item after the day it first arrives, so a daily load misses
    rows with a positive delay. The distribution shows how long to wait for late-arriving data, or
    what lookback window to merge. The delay is null for orders without items.
    """
    first_item_dates = (
        extracts.keyed(ORDER_ITEMS, "extract_date")
        .groupBy("order_id")
        .agg(F.min("extract_date").alias("items_arrived"))
    )
    arrivals = union_all(
        extracts.keyed(source, "extract_date").withColumn(
            "table_name", F.lit(source.table_name)
        )
        for source in (ORDERS, PAYMENTS, REVIEWS)
    )
    return (
        arrivals.groupBy("table_name", "order_id", "extract_date")
        .count()
        .join(first_item_dates, "order_id", "left")
        .groupBy(
            "table_name",
            F.datediff("extract_date", "items_arrived").alias("delay_days"),
        )
        .agg(F.sum("count").alias("rows"))
    )


def query_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return spelling variants that split state, city, category, status or payment type groups."""
    return spelling_variants(Extracts.from_parquet(spark, folder))


def query_order_timeline_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose timestamps are out of sequence or inconsistent with their status."""
    return order_timeline_faults(Star.derived(spark, folder))


def query_repeated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose payment total is inflated by duplicate rows."""
    return repeated_payments(Extracts.from_parquet(spark, folder))


def query_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many days order, payment and review records arrive after the order's items."""
    return arrival_delays(Extracts.from_parquet(spark, folder))
