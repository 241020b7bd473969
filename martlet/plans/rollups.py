"""Aggregate order exports, payments and reviews into one row per order.

The three sources are unioned and aggregated together, which takes one shuffle and avoids joining
separate rollups. Partial aggregation also combines the rows of skewed orders before the shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.numbers import divide_half_even, money_sum, ratio
from martlet.operators.frames import union_all
from martlet.sources.catalog import ORDERS, PAYMENTS, REVIEWS, Source
from martlet.sources.extracts import Extracts


class Rollup(NamedTuple):
    """An order-level aggregation, defined by its source, input column and aggregate function."""

    source: Source
    column: str
    aggregate: Callable[[str], Column]


def _is_from(source: Source) -> Column:
    return F.col("source") == source.name


def _first_export_value(column: str) -> Column:
    """Return the value from the order's first export, even if it is null."""
    return F.min_by(column, F.when(_is_from(ORDERS), F.col("row_pos")))


def _first_non_null(column: str) -> Column:
    """Return the first non-null value in file order."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col("row_pos")))


def _count_non_null(source: Source, column: str) -> Column:
    return F.count(F.when(_is_from(source), F.col(column)))


def _total_paid(column: str) -> Column:
    """Sum the payments: 0.00 if no amount can be parsed, null if the order has no payment rows."""
    return money_sum(F.when(_is_from(PAYMENTS), F.zeroifnull(column)))


def _mean(divide: Callable[[Column, Column], Column], column: str) -> Column:
    """Compute the mean, summing as decimal to avoid overflow since scores can be any bigint."""
    return divide(F.sum(F.col(column).cast("decimal(20,0)")), F.count(column))


ROLLUPS = {
    **{
        column: Rollup(ORDERS, column, _first_export_value)
        for column in ORDERS.columns
        if column not in ORDERS.key
    },
    "payment_rows": Rollup(PAYMENTS, "order_id", partial(_count_non_null, PAYMENTS)),
    "payment_sequential": Rollup(PAYMENTS, "payment_sequential", F.max),
    "payment_type": Rollup(PAYMENTS, "payment_type", _first_non_null),
    "payment_installments": Rollup(PAYMENTS, "payment_installments", F.max),
    "payment_value": Rollup(PAYMENTS, "payment_value", _total_paid),
    "review_rows": Rollup(REVIEWS, "order_id", partial(_count_non_null, REVIEWS)),
    "scored_rows": Rollup(REVIEWS, "review_score", F.count),
    "mean_score": Rollup(REVIEWS, "review_score", partial(_mean, ratio)),
    "review_score": Rollup(REVIEWS, "review_score", partial(_mean, divide_half_even)),
}


def get_rollup_inputs(columns: Sequence[str]) -> dict[Source, list[str]]:
    """Return the input columns needed from each source to compute the rollup ``columns``."""
    columns_by_source: dict[Source, list[str]] = {}
    for source, column, _ in (ROLLUPS[name] for name in columns):
        if column not in columns_by_source.setdefault(source, ["order_id"]):
            columns_by_source[source].append(column)
    return columns_by_source


def build_order_rollups(extracts: Extracts, columns: Sequence[str]) -> DataFrame:
    """Return ``order_id`` and the rollup ``columns`` for every order present in their sources."""
    combined_df = union_all(
        extracts.keyed(source, *input_columns).withColumn("source", F.lit(source.name))
        for source, input_columns in get_rollup_inputs(columns).items()
    )
    aggregates = (
        ROLLUPS[name].aggregate(ROLLUPS[name].column).alias(name) for name in columns
    )
    return combined_df.groupBy("order_id").agg(*aggregates)


def _build_source_rollups(extracts: Extracts, source: Source) -> DataFrame:
    return build_order_rollups(
        extracts, [name for name in ROLLUPS if ROLLUPS[name].source is source]
    )


def query_rollup_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per paid order, including orders with no items.

    Each row has the maximum payment sequence number and installment count, the first non-null
    payment type and the total paid (0.00 if no amount can be parsed). Payment rows are not
    deduplicated.
    """
    return _build_source_rollups(Extracts.from_parquet(spark, folder), PAYMENTS)


def query_rollup_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per reviewed order, with its mean score and that mean rounded half to even."""
    return _build_source_rollups(Extracts.from_parquet(spark, folder), REVIEWS)
