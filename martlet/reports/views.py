"""Expose the published star schema as five named views for SQL queries and tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.numbers import MONEY
from martlet.operators.frames import union_all
from martlet.plans.incremental import merge_star_increment
from martlet.plans.rehearsals import DEFAULT_CUTOFF
from martlet.plans.star import Star
from martlet.plans.tables import TABLES
from martlet.sources.extracts import Extracts
from martlet.storage.warehouse import Warehouse


def register_views(spark: SparkSession, location: str) -> None:
    """Register a temporary view for each star schema table, all from the latest published version.

    Each view exposes the table's own columns and every current row once. Call again to refresh the
    views after a new load.
    """
    star = Star.stored(Warehouse(spark, location))
    table_dfs = {table.name: star.table(table) for table in TABLES}
    for name, df in table_dfs.items():
        df.createOrReplaceTempView(name)


def describe_views(spark: SparkSession) -> DataFrame:
    """Profile each column of the five views: data type, row and non-null counts, and amount total."""

    def profile_view(view: str) -> DataFrame:
        df = spark.table(view)
        column_stats = (
            F.struct(
                F.lit(view).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("visible_rows"),
                F.count(name).alias("filled_values"),
                (F.sum(name) if "decimal" in data_type else F.lit(None))
                .cast(MONEY)
                .alias("amount_total"),
            )
            for name, data_type in df.dtypes
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(profile_view(table.name) for table in TABLES)


def query_expose_star_to_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the five views before and after merging an increment into the warehouse."""
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    phases = {
        "before": extracts.before(DEFAULT_CUTOFF),
        "after": extracts.since(DEFAULT_CUTOFF),
    }
    profile_dfs = []
    for phase, increment in phases.items():
        merge_star_increment(increment, warehouse)
        register_views(spark, warehouse.location)
        profile_dfs.append(
            describe_views(spark).select(F.lit(phase).alias("phase"), "*")
        )
    for table in TABLES:
        spark.catalog.dropTempView(table.name)
    return union_all(profile_dfs)
