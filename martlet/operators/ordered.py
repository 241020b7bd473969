"""Running totals and exact quantiles over groups too large for a single task.

A window function sorts each of its partitions in one task. These operators range-partition the data
into slices instead: windows run within each slice, and per-slice subtotals provide the offsets.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName
from martlet.storage.scratch import materialize

SLICE_COLUMN = "slice_no"


def slice_by_range(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the partition ID as ``slice_no``.

    Range boundaries are sampled, so the result is materialized: all readers, including retried
    tasks, must see the same slices.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *value_cols: str,
) -> DataFrame:
    """Add ``running_<col>`` and ``total_<col>`` within each group, for each of ``value_cols``.

    Rows are accumulated by ``slice_no`` and then by ``order_by``, which must leave no ties. Group
    and value columns must not be null. With no ``group_cols`` the whole DataFrame is one group.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_sums = sliced_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = slice_sums.withColumns(
        {
            f"carried_{name}": F.zeroifnull(F.sum(name).over(preceding_window))
            for name in value_cols
        }
        | {f"total_{name}": F.sum(name).over(group_window) for name in value_cols}
    ).drop(*value_cols)

    running_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"carried_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        sliced_df.join(offsets, [*group_cols, SLICE_COLUMN])
        .withColumns(running_totals)
        .drop(SLICE_COLUMN, *(f"carried_{name}" for name in value_cols))
    )


def exact_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's value at ascending position ``ceil(n * fraction)`` per named fraction.

    ``histogram`` has one row per group and ``value_col``, with its ``frequency``; none may be null.
    ``extra_aggs`` are additional aggregates over each group's histogram rows.
    """
    cumulative_count = F.col("running_frequency")
    total_count = F.col("total_frequency")

    def quantile(fraction: Fraction) -> Column:
        reaches_quantile = (
            cumulative_count * fraction.denominator >= total_count * fraction.numerator
        )
        return F.min(F.when(reaches_quantile, F.col(value_col)))

    cumulative_histogram = with_running_totals(
        slice_by_range(histogram, *group_cols, value_col),
        group_cols,
        [value_col],
        "frequency",
    )
    quantiles = (quantile(fraction).alias(name) for name, fraction in fractions.items())
    return cumulative_histogram.groupBy(*group_cols).agg(*quantiles, *extra_aggs)
