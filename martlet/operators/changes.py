"""Change detection between incoming and stored rows, matched by key.

Both sides have one row per key, so these joins cannot be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_change_type(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add a ``change_type`` of inserted, updated or unchanged to ``incoming``.

    A row is updated if any of ``compare_cols`` differs under null-safe equality.
    """
    return _classify_changes(
        incoming, stored, key, compare_cols, _differs_from_stored(compare_cols)
    )


def pack_stored_columns(
    stored: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Select the key columns and pack ``compare_cols`` into a struct named ``stored``."""
    return stored.select(*key, F.struct(*compare_cols).alias("stored"))


def classify_against_stored(df: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Like ``with_change_type``, for rows that already have the ``pack_stored_columns`` struct.

    The struct is null for new rows.
    """
    return _assign_change_type(df, _differs_from_stored(compare_cols))


def with_change_type_by_version(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Like ``with_change_type``, but a row is updated only if its ``version_col`` is higher."""
    return _classify_changes(
        incoming,
        stored,
        key,
        [version_col],
        F.col(version_col) > F.col("stored")[version_col],
    )


def with_change_type_by_order(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], order_col: str
) -> DataFrame:
    """Like ``with_change_type``, but a row is updated only if it sorts earlier by ``order_col``."""
    return _classify_changes(
        incoming,
        stored,
        key,
        [order_col],
        F.col(order_col) < F.col("stored")[order_col],
    )


def _classify_changes(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    is_updated: Column,
) -> DataFrame:
    return _assign_change_type(
        incoming.join(
            pack_stored_columns(stored, key, compare_cols), list(key), "left"
        ),
        is_updated,
    )


def _differs_from_stored(compare_cols: Sequence[str]) -> Column:
    return ~F.equal_null("stored", F.struct(*compare_cols))


def _assign_change_type(df: DataFrame, is_updated: Column) -> DataFrame:
    change_type = (
        F.when(F.isnull("stored"), "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
    )
    return df.withColumn("change_type", change_type).drop("stored")
