"""Data profiling for all source columns, intended for review before a load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.numbers import sum_or_zero
from martlet.functions.values import TEXT, TIMESTAMP, ColumnType, is_missing
from martlet.operators.frames import from_records, union_all
from martlet.sources.catalog import SOURCES, Source
from martlet.sources.extracts import Extracts

# Sentinels for invalid values. Both are missing-value tokens, so they cannot collide with valid ones.
_TOKEN, _UNREADABLE = "", "NaN"


def profile_columns(extracts: Extracts) -> DataFrame:
    """Count nulls, missing-value tokens, and unparseable, valid and distinct values per column.

    Each source is scanned once. Grouping by value first gives an exact distinct count and spreads
    each column across all tasks. Columns are identified by index to reduce the shuffle size.
    """
    cells = union_all(
        _unpivot_source(extracts, source, index) for index, source in enumerate(SOURCES)
    )
    value = F.col("value")
    is_valid = ~value.isin(_TOKEN, _UNREADABLE)
    counts = (
        cells.groupBy("source_no", "column_no", "value")
        .count()
        .groupBy("source_no", "column_no")
        .agg(
            F.sum("count").alias("total_rows"),
            sum_or_zero("count", where=value.isNull()).alias("null_values"),
            sum_or_zero("count", where=value == _TOKEN).alias("token_values"),
            sum_or_zero("count", where=value == _UNREADABLE).alias("unreadable_values"),
            sum_or_zero("count", where=is_valid).alias("valid_values"),
            F.count_if(is_valid).alias("distinct_values"),
        )
    )
    return (
        _build_column_lookup(cells.sparkSession)
        .join(counts, ["source_no", "column_no"], "left")
        .drop("source_no", "column_no")
        .fillna(0)
    )


def _unpivot_source(extracts: Extracts, source: Source, source_no: int) -> DataFrame:
    values = F.array(
        *(_canonical_text(name, dtype) for name, dtype in source.columns.items())
    )
    return extracts.raw(source).select(
        F.lit(source_no).alias("source_no"),
        F.posexplode(values).alias("column_no", "value"),
    )


def _canonical_text(column: str, dtype: ColumnType) -> Column:
    """Normalize equal values, such as 12 and 12.0, to one string. Timestamps are already canonical."""
    parsed = dtype.read(column)
    valid_text = (
        F.when(F.isnotnull(parsed), F.col(column))
        if dtype is TIMESTAMP
        else parsed.cast("string")
    )
    sentinel = (
        _TOKEN
        if dtype is TEXT
        else F.when(is_missing(column), _TOKEN).otherwise(_UNREADABLE)
    )
    return F.coalesce(valid_text, F.when(F.isnotnull(column), sentinel))


def _build_column_lookup(spark: SparkSession) -> DataFrame:
    records = [
        {
            "source_no": i,
            "column_no": j,
            "table_name": source.table_name,
            "column_name": column,
        }
        for i, source in enumerate(SOURCES)
        for j, column in enumerate(source.columns)
    ]
    schema = "source_no INT, column_no INT, table_name STRING, column_name STRING"
    return from_records(spark, records, schema)


def query_profile_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, missing, unparseable, valid and distinct values for all source columns."""
    return profile_columns(Extracts.from_parquet(spark, folder))
