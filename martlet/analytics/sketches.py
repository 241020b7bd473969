"""Approximate metrics from fixed-size sketches, which avoid shuffling fact table rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import month_label
from martlet.functions.numbers import sum_or_zero
from martlet.plans.star import Star
from martlet.storage.warehouse import Warehouse

SKETCH_TABLE = "monthly_distinct_sketches"

_DISTINCT_ID_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}

# 2^14 registers give a standard error of 0.8% in 16 KB.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def build_monthly_sketches(star: Star) -> DataFrame:
    """Compute the item count and a HyperLogLog sketch of each id column per shipping month."""
    sketches = (
        F.hll_sketch_agg(column, _HLL_LOG_REGISTERS).alias(name)
        for name, column in _DISTINCT_ID_COLUMNS.items()
    )
    return (
        star.items("shipping_limit_date", *_DISTINCT_ID_COLUMNS.values())
        .groupBy(
            F.coalesce(month_label("shipping_limit_date"), F.lit("unknown")).alias(
                "period"
            )
        )
        .agg(F.count("*").alias("items"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for the given monthly sketches and their union (period ``all``)."""
    combined = sketches.agg(
        F.lit("all").alias("period"),
        sum_or_zero("items").alias("items"),
        *(F.hll_union_agg(name).alias(name) for name in _DISTINCT_ID_COLUMNS),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in _DISTINCT_ID_COLUMNS}
    return sketches.unionByName(combined).withColumns(estimates)


def publish_distinct_counts(star: Star, warehouse: Warehouse) -> DataFrame:
    """Overwrite the monthly sketch table and return its distinct count estimates."""
    return estimate_distinct_counts(
        warehouse.publish(SKETCH_TABLE, build_monthly_sketches(star))
    )


def order_value_quantiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of order payment value by review score."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        star.orders("review_score", "payment_value")
        .filter("payment_value IS NOT NULL")
        .groupBy("review_score")
        .agg(
            F.count("*").alias("orders"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("payment_value", quantiles, _QUANTILE_ACCURACY).alias(
                "order_value"
            ),
        )
        .select(
            "review_score",
            "orders",
            F.inline(F.arrays_zip("percentile", "order_value")),
        )
        .select("review_score", "percentile", "orders", "order_value")
    )


def best_selling_products(star: Star, share: float = 0.001) -> DataFrame:
    """Return all products with at least ``share`` of units sold, and none below ``share / 2``.

    The frequent-items sketch is sized to keep its error below ``share / 5``, and the reporting
    threshold is ``0.75 * share``.
    """
    max_tracked = F.lit(math.ceil(20 / share))
    k = F.lit(math.ceil(2 / share))
    sketch = F.call_function("approx_top_k_accumulate", "product_id", max_tracked)
    combined = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    top_products = F.call_function("approx_top_k_estimate", combined, k)
    return (
        star.items("product_id")
        .dropna()
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("units"), sketch.alias("sketch"))
        # Group by a constant so an empty fact table, with no sketches to combine, yields no rows.
        .groupBy(F.lit(True))
        .agg(F.sum("units").alias("total_units"), top_products.alias("leaders"))
        .select(
            F.inline("leaders").alias("product_id", "estimated_units"), "total_units"
        )
        .filter(F.col("estimated_units") >= 0.75 * share * F.col("total_units"))
    )


def query_approx_monthly_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders, customers and products, per month and overall."""
    return publish_distinct_counts(
        Star.derived(spark, folder), Warehouse.temporary(spark)
    )


def query_approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value percentiles per review score; bulk orders skew these less than a mean."""
    return order_value_quantiles(Star.derived(spark, folder))


def query_approx_best_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which products account for at least 0.1% of all units sold."""
    return best_selling_products(Star.derived(spark, folder))
