"""Metrics and breakdowns used by the business questions and dashboards.

All metrics are computed at the fact table's item grain. Each item carries its order's full payment
and score, so "revenue" counts an order's payment once per item, and means weight orders by item
count. This is by design; see ``martlet.analytics.revenue`` for order-level metrics.

Null sorts as the largest value, as in PostgreSQL: last when ascending, first when descending.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import month_start
from martlet.functions.numbers import exact_mean, money_sum
from martlet.plans.star import Star
from martlet.plans.tables import DIM_CUSTOMERS, DIM_PRODUCTS, Table

TOP_LIST_LENGTH = 10


def total_revenue(star: Star) -> DataFrame:
    """Sum payments across all items."""
    return star.items("payment_value").agg(
        money_sum("payment_value").alias("total_revenue")
    )


def total_orders(star: Star) -> DataFrame:
    """Count orders that have items."""
    return star.orders("order_id").agg(F.count("*").alias("total_orders"))


def total_customers(star: Star) -> DataFrame:
    """Count distinct customer IDs with a purchase. One person may have several IDs."""
    customer_count = F.count_distinct("customer_id").alias("total_customers")
    return star.order_values("customer_id").agg(customer_count)


def average_review_score(star: Star) -> DataFrame:
    """Return the mean review score across items, ignoring nulls."""
    return star.items("review_score").agg(
        F.avg("review_score").alias("average_review_score")
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Return revenue by shipping deadline month."""
    return (
        star.items("shipping_limit_date", "payment_value")
        .groupBy(month_start("shipping_limit_date").alias("month"))
        .agg(money_sum("payment_value").alias("revenue"))
        .orderBy(_label_sort_order("month"))
    )


def orders_by_month(star: Star) -> DataFrame:
    """Count distinct orders by shipping deadline month."""
    return (
        star.items("shipping_limit_date", "order_id")
        .groupBy(month_start("shipping_limit_date").alias("month"))
        .agg(F.count_distinct("order_id").alias("number_of_orders"))
        .orderBy(_label_sort_order("month"))
    )


def revenue_by_category(star: Star) -> DataFrame:
    """Return revenue for known products by English category name (null if untranslated)."""
    return _revenue_by_attribute(star, DIM_PRODUCTS, "product_category_name")


def top_categories_by_revenue(star: Star, length: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the top ``length`` categories by revenue."""
    return (
        revenue_by_category(star)
        .orderBy(_revenue_sort_order("product_category_name"))
        .limit(length)
    )


def revenue_by_seller(star: Star) -> DataFrame:
    """Return revenue by seller. Each seller in an order is credited with the full payment."""
    return revenue_by(star, "seller_id")


def top_sellers_by_revenue(star: Star, length: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the top ``length`` sellers by revenue. Null revenue (no payments) sorts first."""
    return (
        revenue_by_seller(star).orderBy(_revenue_sort_order("seller_id")).limit(length)
    )


def revenue_by_customer_state(star: Star) -> DataFrame:
    """Return revenue for known customers by state."""
    revenue_df = _revenue_by_attribute(star, DIM_CUSTOMERS, "customer_state")
    return revenue_df.orderBy(_revenue_sort_order("customer_state"))


def revenue_by_payment_type(star: Star) -> DataFrame:
    """Return revenue by the order's first payment type."""
    return revenue_by(star, "payment_type")


def orders_by_payment_type(star: Star) -> DataFrame:
    """Count order items by the order's first payment type."""
    return _count_items_by(star, "payment_type")


def orders_by_review_score(star: Star) -> DataFrame:
    """Count order items by the order's review score."""
    return _count_items_by(star, "review_score")


def order_value_by_review_score(star: Star) -> DataFrame:
    """Return the mean payment by review score."""
    return (
        star.items("review_score", "payment_value")
        .groupBy("review_score")
        .agg(exact_mean("payment_value").alias("average_order_value"))
        .orderBy(_label_sort_order("review_score"))
    )


def freight_by_installments(star: Star) -> DataFrame:
    """Return the mean freight per item by the order's number of payment installments."""
    return (
        star.items("payment_installments", "freight_value")
        .groupBy("payment_installments")
        .agg(exact_mean("freight_value").alias("average_freight"))
        .orderBy(_label_sort_order("payment_installments"))
    )


def revenue_by(star: Star, column: str) -> DataFrame:
    """Return revenue grouped by any single column of the star schema."""
    items_df = star.items(column, "payment_value")
    return items_df.groupBy(column).agg(money_sum("payment_value").alias("revenue"))


def _revenue_by_attribute(star: Star, dimension: Table, attribute: str) -> DataFrame:
    """Sum revenue by attribute, pre-aggregating by key for a one-to-one join without skew."""
    (join_key,) = dimension.key
    joined_df = revenue_by(star, join_key).join(
        star.table(dimension, join_key, attribute), join_key
    )
    return joined_df.groupBy(attribute).agg(money_sum("revenue").alias("revenue"))


def _label_sort_order(label: str) -> list[Column]:
    """Return the sort order for a breakdown: group label ascending."""
    return [F.asc_nulls_last(label)]


def _revenue_sort_order(label: str) -> list[Column]:
    """Return the sort order for a ranking: revenue descending, with ties broken by group label."""
    return [F.desc_nulls_first("revenue"), F.asc_nulls_last(label)]


def _count_items_by(star: Star, column: str) -> DataFrame:
    return (
        star.items(column).groupBy(column).agg(F.count("*").alias("number_of_orders"))
    )


def query_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue, counting an order's payment once per item."""
    return total_revenue(Star.derived(spark, folder))


def query_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders that have items."""
    return total_orders(Star.derived(spark, folder))


def query_total_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct customer IDs with a purchase."""
    return total_customers(Star.derived(spark, folder))


def query_average_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean review score across all items."""
    return average_review_score(Star.derived(spark, folder))


def query_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by shipping month."""
    return monthly_revenue(Star.derived(spark, folder))


def query_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders by shipping month."""
    return orders_by_month(Star.derived(spark, folder))


def query_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by product category."""
    return revenue_by_category(Star.derived(spark, folder))


def query_top_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten product categories by revenue."""
    return top_categories_by_revenue(Star.derived(spark, folder))


def query_revenue_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by seller."""
    return revenue_by_seller(Star.derived(spark, folder))


def query_top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return top_sellers_by_revenue(Star.derived(spark, folder))


def query_revenue_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by customer state, highest first."""
    return revenue_by_customer_state(Star.derived(spark, folder))


def query_revenue_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by payment type."""
    return revenue_by_payment_type(Star.derived(spark, folder))


def query_orders_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count order items by payment type."""
    return orders_by_payment_type(Star.derived(spark, folder))


def query_orders_by_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Count order items by review score."""
    return orders_by_review_score(Star.derived(spark, folder))


def query_order_value_by_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean order value by review score."""
    return order_value_by_review_score(Star.derived(spark, folder))


def query_freight_by_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean freight by number of installments."""
    return freight_by_installments(Star.derived(spark, folder))
