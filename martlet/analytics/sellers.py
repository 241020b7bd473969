"""Seller analytics: category rankings, revenue concentration and performance scorecards."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.numbers import MONEY, money_sum, ratio
from martlet.operators.joins import lookup_join
from martlet.operators.ordered import with_running_totals, slice_by_range
from martlet.plans.star import Star
from martlet.plans.tables import DIM_PRODUCTS, DIM_SELLERS
from martlet.reports.metrics import TOP_LIST_LENGTH, revenue_by_seller
from martlet.sources.catalog import SHIPPED


def top_sellers_per_category(star: Star, length: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the top sellers in each category, with their share of category revenue.

    Category totals use an aggregate instead of a window. With the ranking as the only window
    function, Spark can apply the top-N limit within each task before the shuffle.
    """
    category_col = "product_category_name"
    sales = (
        star.items("product_id", "seller_id", "payment_value")
        .dropna()
        .groupBy("product_id", "seller_id")
        .agg(F.sum("payment_value").alias("revenue"))
    )
    sellers = (
        lookup_join(
            sales,
            star.table(DIM_PRODUCTS, "product_id", category_col),
            ["product_id"],
            "inner",
        )
        .groupBy(category_col, "seller_id")
        .agg(money_sum("revenue").alias("revenue"))
    )
    totals = (
        sellers.groupBy(category_col)
        .agg(F.sum("revenue"))
        .toDF("totalled_category", "total")
    )
    rank_window = Window.partitionBy(category_col).orderBy(
        F.desc("revenue"), "seller_id"
    )
    return (
        sellers.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= length)
        .join(totals, F.equal_null(category_col, "totalled_category"))
        .withColumn("category_share", ratio("revenue", "total"))
        .select(category_col, "position", "seller_id", "revenue", "category_share")
    )


def revenue_concentration(star: Star) -> DataFrame:
    """Rank sellers with positive revenue and compute cumulative shares of sellers and revenue."""
    seller_revenue = revenue_by_seller(star).filter(
        "seller_id IS NOT NULL AND revenue > 0"
    )
    sort_keys = [F.desc("revenue"), "seller_id"]
    sliced = slice_by_range(seller_revenue.withColumn("sellers", F.lit(1)), *sort_keys)
    return with_running_totals(sliced, [], sort_keys, "revenue", "sellers").select(
        "seller_id",
        F.col("running_sellers").alias("position"),
        "revenue",
        F.col("running_revenue").cast(MONEY).alias("cumulative_revenue"),
        ratio("running_revenue", "total_revenue").alias("cumulative_share"),
        ratio("running_sellers", "total_sellers").alias("seller_share"),
    )


def scorecard(star: Star) -> DataFrame:
    """Return sales volume, mean order review score and late shipments for each known seller."""
    zero_fill_cols = [
        "items",
        "orders",
        "products",
        "price_total",
        "timed_items",
        "late_items",
    ]
    return (
        star.table(DIM_SELLERS, "seller_id", "seller_state")
        .join(_sales_by_seller(star), "seller_id", "left")
        .fillna(0, zero_fill_cols)
        .withColumn("late_rate", ratio("late_items", "timed_items"))
    )


def _sales_by_seller(star: Star) -> DataFrame:
    """Aggregate sales per seller, using grouping sets to get both distinct counts in one pass."""
    id_cols = ("seller_id", "order_id", "product_id")
    is_late = F.col(SHIPPED) > F.col("shipping_limit_date")
    partial_aggs = (
        star.items_with_order_value(
            "review_score", *id_cols, "price", "shipping_limit_date", SHIPPED
        )
        .groupingSets(
            [("seller_id", "order_id"), ("seller_id", "product_id")], *id_cols
        )
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("price"),
            F.max("order_value").alias("score"),
            F.count(is_late).alias("timed"),
            F.count_if(is_late).alias("late"),
        )
    )

    def get_order_measure(measure: str) -> Column:
        return F.when(F.isnotnull("order_id"), F.col(measure))

    return partial_aggs.groupBy("seller_id").agg(
        F.sum(get_order_measure("items")).alias("items"),
        F.count("order_id").alias("orders"),
        F.count("product_id").alias("products"),
        money_sum(get_order_measure("price")).alias("price_total"),
        F.avg(get_order_measure("score")).alias("average_score"),
        F.sum(get_order_measure("timed")).alias("timed_items"),
        F.sum(get_order_measure("late")).alias("late_items"),
    )


def query_top_sellers_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten sellers in each category, with their share of category revenue."""
    return top_sellers_per_category(Star.derived(spark, folder))


def query_seller_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pareto curve of revenue across sellers."""
    return revenue_concentration(Star.derived(spark, folder))


def query_seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales volume, review score and late shipment rate for each seller."""
    return scorecard(Star.derived(spark, folder))
