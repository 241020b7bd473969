"""Revenue analytics: order-grain totals, time series and a cube over the dashboard filters."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.dates import month_index, month_start
from martlet.functions.numbers import MONEY, exact_mean, money_sum, ratio, sum_or_zero
from martlet.plans.star import Star
from martlet.plans.tables import DIM_PRODUCTS
from martlet.sources.catalog import PURCHASED
from martlet.storage.warehouse import Warehouse

CUBE_TABLE = "revenue_cube"
CUBE_FILTERS = ("month", "product_category_name", "customer_state", "payment_type")

_SHORT_WINDOW_DAYS = 7
_LONG_WINDOW_DAYS = 28


def revenue_per_order(star: Star) -> DataFrame:
    """Compare order-grain revenue with item-grain revenue, which counts a payment once per item."""
    paid = F.col("payment_value")
    item_count = F.col("items")
    return star.orders("payment_value", items=F.count("*")).agg(
        F.count(paid).alias("paid_orders"),
        money_sum(paid).alias("order_revenue"),
        money_sum(paid * item_count).alias("item_revenue"),
        money_sum(paid * (item_count - 1)).alias("overstatement"),
        exact_mean(paid).alias("average_order_value"),
    )


def revenue_cube(star: Star) -> DataFrame:
    """Build a cube of items, distinct orders and revenue by month, category, state and payment type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order). If every
    order has one state and one payment type, distinct order counts are additive across those two.
    Only month and category then need item-level grouping sets, expanding rows 4x instead of 16x.
    """
    split_index = (
        2 if star.items_agree_on("customer_id", "payment_type") else len(CUBE_FILTERS)
    )
    item_dims = CUBE_FILTERS[:split_index]
    order_dims = CUBE_FILTERS[split_index:]
    items = star.items(
        "order_id", "shipping_limit_date", *CUBE_FILTERS[1:], "payment_value"
    )
    items = items.withColumn("month", month_start("shipping_limit_date"))
    partial_cube = _group_by_subsets(items, always=order_dims, varied=item_dims).agg(
        F.grouping_id().alias("item_bits"),
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("revenue"),
    )
    cube = _group_by_subsets(
        partial_cube, always=("item_bits", *item_dims), varied=order_dims
    ).agg(
        F.grouping_id().alias("order_bits"),
        F.sum("items").alias("items"),
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
    )
    rolled_up = (F.shiftleft("item_bits", len(order_dims)) + F.col("order_bits")).cast(
        "int"
    )
    return cube.select(
        rolled_up.alias("rolled_up"), *CUBE_FILTERS, "items", "orders", "revenue"
    )


def _group_by_subsets(
    df: DataFrame, always: tuple[str, ...], varied: tuple[str, ...]
) -> GroupedData:
    subsets = (
        subset
        for size in range(len(varied) + 1)
        for subset in combinations(varied, size)
    )
    return df.groupingSets([(*always, *subset) for subset in subsets], *always, *varied)


def publish_revenue_cube(star: Star, warehouse: Warehouse) -> DataFrame:
    """Overwrite the revenue cube table and return the stored result."""
    return warehouse.publish(CUBE_TABLE, revenue_cube(star))


def monthly_revenue_growth(star: Star) -> DataFrame:
    """Compute monthly revenue per category, with its running total and MoM and YoY growth.

    The baseline is 1 or 12 calendar months earlier. Growth is null if it had no positive revenue.
    """
    monthly = (
        star.items("product_id", "shipping_limit_date", "payment_value")
        .filter("shipping_limit_date IS NOT NULL")
        .groupBy("product_id", month_start("shipping_limit_date").alias("month"))
        .agg(F.sum("payment_value").alias("revenue"))
        .join(
            star.table(DIM_PRODUCTS, "product_id", "product_category_name"),
            "product_id",
        )
        .groupBy("product_category_name", "month")
        .agg(money_sum("revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("product_category_name").orderBy("month_no")

    def compute_growth(lag_months: int) -> Column:
        baseline = F.sum("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(baseline > 0, ratio(F.col("revenue") - baseline, baseline))

    return monthly.withColumn("month_no", month_index("month")).select(
        *monthly.columns,
        F.zeroifnull(F.sum("revenue").over(month_window))
        .cast(MONEY)
        .alias("running_revenue"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def rolling_daily_kpis(star: Star) -> DataFrame:
    """Compute orders and revenue per purchase day, with trailing revenue and distinct active buyers.

    Each purchase day starts a span that lasts until the buyer's next one, capped at 28 days. A
    buyer's spans never overlap, so the number of spans covering a day is its distinct buyer count.
    Only an aggregate by day and span length then needs to be exploded over the following days.
    """
    next_purchase = F.lead("day").over(
        Window.partitionBy("customer_unique_id").orderBy("day")
    )
    spans = (
        star.orders(PURCHASED, "customer_unique_id", "payment_value")
        .filter(F.isnotnull(PURCHASED))
        .groupBy("customer_unique_id", F.to_date(PURCHASED).alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("payment_value").alias("revenue"))
        .withColumn(
            "span", F.least(F.datediff(next_purchase, "day"), F.lit(_LONG_WINDOW_DAYS))
        )
        .groupBy("day", "span")
        .agg(
            F.count("customer_unique_id").alias("buyers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    age_days = F.col("age")

    def sum_trailing_revenue(days: int) -> Column:
        return sum_or_zero("revenue", where=age_days < days).cast(MONEY)

    return (
        spans.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_LONG_WINDOW_DAYS - 1)))
        )
        .groupBy(F.date_add("day", age_days).alias("purchase_date"))
        .agg(
            sum_or_zero("orders", where=age_days == 0).alias("orders"),
            sum_trailing_revenue(1).alias("revenue"),
            sum_trailing_revenue(_SHORT_WINDOW_DAYS).alias("revenue_7d"),
            sum_trailing_revenue(_LONG_WINDOW_DAYS).alias("revenue_28d"),
            sum_or_zero("buyers", where=age_days < F.col("span")).alias("buyers_28d"),
        )
        .filter("orders > 0")
    )


def query_total_revenue_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return total order-grain revenue and the amount by which item-grain revenue overstates it."""
    return revenue_per_order(Star.derived(spark, folder))


def query_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the cube that pre-aggregates every combination of dashboard filters."""
    return publish_revenue_cube(Star.derived(spark, folder), Warehouse.temporary(spark))


def query_monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per category, with its running total and MoM and YoY growth."""
    return monthly_revenue_growth(Star.derived(spark, folder))


def query_rolling_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily orders and revenue with trailing 7-day and 28-day metrics."""
    return rolling_daily_kpis(Star.derived(spark, folder))
