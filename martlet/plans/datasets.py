"""Reusable denormalized datasets that charts can query without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import month_start
from martlet.functions.numbers import money_sum
from martlet.plans.star import Star
from martlet.storage.warehouse import Warehouse

ITEM_DATASET = "item_dataset"
ORDER_DATASET = "order_dataset"


def item_dataset(star: Star) -> DataFrame:
    """Return each order item with its shipping month and attributes from all four dimensions."""
    key_columns = ("order_id", "order_item_id")
    attribute_columns = (
        "order_status",
        "order_purchase_timestamp",
        "product_id",
        "product_category_name",
        "seller_id",
        "seller_state",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "price",
        "freight_value",
        "payment_type",
        "payment_value",
        "review_score",
    )
    items_df = star.items(*key_columns, "shipping_limit_date", *attribute_columns)
    return items_df.select(
        *key_columns,
        month_start("shipping_limit_date").alias("month"),
        *attribute_columns
    )


def order_dataset(star: Star) -> DataFrame:
    """Return one row per order that has items, with its customer, totals, payment and score."""
    order_columns = (
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
    )
    totals = {
        "items": F.count("*"),
        "sellers": F.count_distinct("seller_id"),
        "price_total": money_sum("price"),
        "freight_total": money_sum("freight_value"),
    }
    rollup_columns = ("payment_type", "payment_value", "review_score")
    return star.orders(*order_columns, *rollup_columns, **totals).select(
        *order_columns, *totals, *rollup_columns
    )


def publish_item_dataset(star: Star, warehouse: Warehouse) -> DataFrame:
    """Overwrite the item dataset, partitioned by month to allow partition pruning."""
    # Rebalance so that small months are written as one file and large ones are split across tasks.
    items_df = item_dataset(star).hint("rebalance", "month")
    return warehouse.publish(ITEM_DATASET, items_df, partition_by=["month"])


def publish_order_dataset(star: Star, warehouse: Warehouse) -> DataFrame:
    """Overwrite the order dataset."""
    return warehouse.publish(ORDER_DATASET, order_dataset(star))


def query_publish_item_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the item dataset: the fact table joined to all four dimensions."""
    return publish_item_dataset(Star.derived(spark, folder), Warehouse.temporary(spark))


def query_publish_order_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the order-grain dataset, which counts payments and scores only once."""
    return publish_order_dataset(
        Star.derived(spark, folder), Warehouse.temporary(spark)
    )
