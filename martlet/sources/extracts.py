"""Uniform access to the raw extracts of the eight sources, which are the input of every job."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import all_not_null
from martlet.functions.values import TEXT, ColumnType
from martlet.operators.frames import union_all
from martlet.sources.catalog import Source


class Extracts:
    """Loads each source lazily, so that a job reads only the sources it needs."""

    def __init__(self, load_source: Callable[[Source], DataFrame]):
        self._open = cache(load_source)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Extracts:
        """Load the extracts stored as ``<folder>/raw_<source>.parquet``."""
        return cls(
            lambda source: spark.read.schema(source.schema).parquet(
                f"{folder}/{source.table_name}.parquet"
            )
        )

    def raw(self, source: Source) -> DataFrame:
        """Return all rows of a source as unparsed strings."""
        return self._open(source)

    def typed(self, source: Source, *columns: str) -> DataFrame:
        """Select ``row_pos``, the key and ``columns`` (all by default), cast to their types."""
        return _cast_columns(self.raw(source), source, columns)

    def keyed(self, source: Source, *columns: str) -> DataFrame:
        """Like ``typed``, but drop rows with a null in any key column."""
        has_key = all_not_null(*source.key)
        return _cast_columns(self.raw(source).filter(has_key), source, columns).filter(
            has_key
        )

    def cells(self, sources: Iterable[Source], column_type: ColumnType) -> DataFrame:
        """Unpivot the sources' columns of the given type into one row per ``raw_value``.

        ``table_name``, ``row_pos``, ``business_id`` and ``column_name`` identify the source cell.
        """
        id_cols = ["table_name", "row_pos", "business_id"]
        return union_all(
            self.raw(source)
            .withColumn("table_name", F.lit(source.table_name))
            .withColumn("business_id", TEXT.read(source.key[0]))
            .unpivot(id_cols, value_cols, "column_name", "raw_value")
            for source in sources
            if (value_cols := source.columns_of(column_type))
        )

    def before(self, cutoff_date: date) -> Extracts:
        """Filter the extracts to rows that arrived before ``cutoff_date``."""
        return Extracts(
            lambda source: self.raw(source).filter(F.col("extract_date") < cutoff_date)
        )

    def since(self, start_date: date) -> Extracts:
        """Filter the extracts to rows that arrived on or after ``start_date``."""
        return Extracts(
            lambda source: self.raw(source).filter(F.col("extract_date") >= start_date)
        )


def _cast_columns(df: DataFrame, source: Source, columns: tuple[str, ...]) -> DataFrame:
    column_names = dict.fromkeys(("row_pos", *source.key, *(columns or source.columns)))
    column_types = source.columns
    return df.selectExpr(
        *(
            (
                f"{column_types[name].sql(name)} AS {name}"
                if name in column_types
                else name
            )
            for name in column_names
        )
    )
