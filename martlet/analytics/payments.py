"""Allocate order payments to items and reconcile payments against item charges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.numbers import (
    MONEY,
    clip_at_zero,
    money_sum,
    multiply_divide,
    integer_divide,
)
from martlet.operators.ordered import SLICE_COLUMN, with_running_totals
from martlet.plans.rollups import build_order_rollups
from martlet.plans.star import DerivedStar, Star
from martlet.sources.extracts import Extracts
from martlet.storage.scratch import materialize

_ITEM_COLUMNS = ("order_id", "order_item_id", "seller_id")

# A typical order fits in one slice; a huge one is salted across up to this many, in short item runs.
_SLICES_PER_ORDER = 4_096
_ITEMS_PER_RUN = 256


def _item_charge() -> Column:
    return F.zeroifnull("price") + F.zeroifnull("freight_value")


def allocate_payments(star: Star) -> DataFrame:
    """Allocate each order's payment to its items pro rata by price plus freight, to the cent.

    Each item gets its cumulative share in whole cents minus that of the previous item. Allocations
    therefore sum exactly to the payment, and each is less than a cent from its ``exact_share``.
    Items with a negative charge have zero weight; if all weights are zero, the split is equal.
    """
    return _allocate_payments(star).select(
        *_ITEM_COLUMNS, "exact_share", "allocated_value"
    )


def allocated_revenue_by_seller(star: Star) -> DataFrame:
    """Return each seller's allocated revenue alongside the revenue shown in the reports.

    Unlike ``reported_revenue``, ``allocated_revenue`` sums across sellers to the total paid.
    """
    return (
        _allocate_payments(star)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("items"),
            money_sum("allocated_value").alias("allocated_revenue"),
            money_sum("payment_value").alias("reported_revenue"),
        )
    )


def _allocate_payments(star: Star) -> DataFrame:
    run_index = integer_divide("order_item_id", F.lit(_ITEMS_PER_RUN))
    amount_cols = ("price", "freight_value", "payment_value")
    weighted = materialize(
        star.items_with_order_value(
            "payment_value", *_ITEM_COLUMNS, *amount_cols
        ).select(
            *_ITEM_COLUMNS,
            "payment_value",
            "order_value",
            F.pmod(F.hash(run_index), _SLICES_PER_ORDER).alias(SLICE_COLUMN),
            (clip_at_zero(_item_charge()) * 100).cast("bigint").alias("cents"),
            F.lit(1).alias("units"),
        )
    )
    shares = with_running_totals(
        weighted, ["order_id"], ["order_item_id"], "cents", "units"
    ).selectExpr(
        "*",
        "IF(total_cents > 0, cents, units) AS weight",
        "IF(total_cents > 0, running_cents, running_units) AS so_far",
        "IF(total_cents > 0, total_cents, total_units) AS whole",
    )
    weight = F.col("weight")
    cum_weight = F.col("so_far")
    total = F.col("whole")
    paid = (F.col("order_value") * 100).cast("bigint")
    cents = multiply_divide(paid, cum_weight, total) - multiply_divide(
        paid, cum_weight - weight, total
    )
    return shares.withColumns(
        {
            "exact_share": paid.cast("double") * weight / (total * 100.0),
            "allocated_value": (cents.cast("decimal(19,0)") / 100).cast(MONEY),
        }
    )


def reconcile_payments(extracts: Extracts) -> DataFrame:
    """Compare total item charges with total payments for each order.

    Reads from the extracts because the star schema excludes payments for orders with no items.
    """
    charges = DerivedStar(extracts).orders(
        "order_id", charged=money_sum(_item_charge())
    )
    payments = build_order_rollups(extracts, ["payment_value"]).toDF("order_id", "paid")
    charged, paid = F.col("charged"), F.col("paid")
    status = (
        F.when(charged.isNull(), "no_items")
        .when(paid.isNull(), "no_payment")
        .when(paid == charged, "matched")
        .when(paid > charged, "overpaid")
        .otherwise("underpaid")
    )
    return charges.join(payments, "order_id", "full").withColumns(
        {"difference": (paid - charged).cast(MONEY), "status": status}
    )


def query_allocate_payments_to_items(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate order payments to items so that revenue is additive by seller or category."""
    return allocate_payments(Star.derived(spark, folder))


def query_reconcile_payments_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """Classify orders as matched, overpaid, underpaid, unpaid, or paid with no items."""
    return reconcile_payments(Extracts.from_parquet(spark, folder))


def query_allocated_revenue_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's allocated revenue and the reported revenue used to rank top sellers."""
    return allocated_revenue_by_seller(Star.derived(spark, folder))
