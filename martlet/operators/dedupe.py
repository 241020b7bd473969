"""Deterministic deduplication and key uniqueness checks.

``dropDuplicates`` keeps an arbitrary row; these operators select one by an explicit ordering. Spark
plans them with a group limit on both sides of the shuffle, so even a heavily duplicated key sends
only one row per map task to its reducer.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.errors import MartletError
from martlet.functions.columns import all_not_null
from martlet.operators.frames import union_all


class KeyViolationError(MartletError):
    """Raised when a table contains a duplicate or null key."""


def keep_first(
    df: DataFrame, key: Sequence[str], order_col: str = "row_pos"
) -> DataFrame:
    """Keep each key's row with the lowest ``order_col``, which must be unique within a key."""
    return _deduplicate(df, key, F.asc(order_col))


def keep_last(
    df: DataFrame, key: Sequence[str], order_col: str = "row_pos"
) -> DataFrame:
    """Keep each key's row with the highest ``order_col``, which must be unique within a key."""
    return _deduplicate(df, key, F.desc(order_col))


def _deduplicate(df: DataFrame, key: Sequence[str], order_by: Column) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(order_by))
    return df.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")


def count_keys(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``rows``, distinct ``keys`` and distinct ``null_keys`` per ``table_name``.

    ``keys_by_table`` holds each table's key columns. They are unioned to share a single shuffle.
    """

    def tag_keys(table_name: str, key_df: DataFrame) -> DataFrame:
        key_cols = [f"part_{index}" for index in range(len(key_df.columns))]
        return key_df.toDF(*key_cols).withColumns(
            {"table_name": F.lit(table_name), "is_null": ~all_not_null(*key_cols)}
        )

    all_keys = union_all(
        tag_keys(table_name, key_df) for table_name, key_df in keys_by_table.items()
    )
    key_counts = all_keys.groupBy(all_keys.columns).count()
    return key_counts.groupBy("table_name").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("keys"),
        F.count_if("is_null").alias("null_keys"),
    )


def has_duplicate_or_null_position(
    df: DataFrame, position_col: str, *group_cols: str
) -> bool:
    """Return whether the integer ``position_col`` has a null, or a duplicate within a group.

    Positions are packed into 64-bit bitmaps, so 64 consecutive positions are shuffled as one row.
    """
    bit = F.expr(f"shiftleft(1L, int({position_col} & 63))")
    has_violation = F.count("*") > F.zeroifnull(F.bit_count(F.bit_or(bit)))
    buckets = df.groupBy(*group_cols, F.shiftright(position_col, 6)).agg(
        has_violation.alias("has_repeat")
    )
    return not buckets.filter("has_repeat").isEmpty()


def require_unique_keys(keys_by_table: Mapping[str, DataFrame]) -> None:
    """Raise ``KeyViolationError`` if any table has a duplicate key or a null in a key column.

    Hashes are checked first, so the full keys are shuffled only if a hash is duplicated or null.
    """

    def hash_keys(table_name: str, key_df: DataFrame) -> DataFrame:
        key_cols = [f"part_{index}" for index in range(len(key_df.columns))]
        key_hash = F.when(
            all_not_null(*key_cols), F.xxhash64(F.lit(table_name), *key_cols)
        )
        return key_df.toDF(*key_cols).select(key_hash.alias("key_hash"))

    hashes = union_all(
        hash_keys(table_name, key_df) for table_name, key_df in keys_by_table.items()
    )
    if (
        hashes.groupBy("key_hash")
        .count()
        .filter("count > 1 OR key_hash IS NULL")
        .isEmpty()
    ):
        return
    for table_name, row_count, distinct_count, null_count in count_keys(
        keys_by_table
    ).collect():
        if row_count != distinct_count or null_count:
            raise KeyViolationError(
                f"{table_name} has {row_count - distinct_count} repeated and {null_count} null values "
                f"of its key ({', '.join(keys_by_table[table_name].columns)})"
            )
