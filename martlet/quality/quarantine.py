"""Quarantine data a lenient load silently drops: unparseable values, duplicates and null-key rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.columns import all_not_null
from martlet.functions.values import AMOUNT, INTEGER, TIMESTAMP
from martlet.operators.frames import union_all
from martlet.operators.joins import lookup_join
from martlet.plans.tables import TABLES
from martlet.session import run_concurrently
from martlet.sources.catalog import SOURCES, Source
from martlet.sources.extracts import Extracts
from martlet.storage.scratch import materialize
from martlet.storage.warehouse import Warehouse

BAD_VALUES_TABLE = "quarantine_bad_values"
DROPPED_ROWS_TABLE = "quarantine_dropped_rows"


def bad_values(extracts: Extracts) -> DataFrame:
    """Return non-missing numeric and timestamp values that parse to null, with the reason."""
    validated = union_all(
        extracts.cells(SOURCES, dtype).withColumn("reason", dtype.fault("raw_value"))
        for dtype in (INTEGER, AMOUNT, TIMESTAMP)
    )
    return validated.filter("reason IS NOT NULL").drop("business_id")


def dropped_rows(extracts: Extracts, source: Source) -> DataFrame:
    """Return the source rows that the load drops, with their raw values as a map.

    The ``reason`` is missing_key, exact_repeat or conflicting_repeat. Each duplicate includes the
    position of the row kept by deduplication and the columns that differ from it after parsing.
    """
    key = source.key
    has_key = all_not_null(*source.key)
    rows = extracts.raw(source).select(
        *(source.columns[name].read(name).alias(name) for name in key),
        "row_pos",
        F.struct(*source.columns).alias("raw"),
    )
    duplicate_keys = (
        rows.filter(has_key)
        .groupBy(*key)
        .agg(F.min("row_pos").alias("kept_row_pos"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    # Non-key columns are parsed only for this small set of candidate rows.
    has_duplicate_key = F.isnotnull("kept_row_pos")
    is_kept = F.equal_null("row_pos", "kept_row_pos")
    candidates = materialize(
        lookup_join(rows, duplicate_keys, key)
        .filter(has_duplicate_key | ~has_key)
        .drop(*key, "copies")
    )
    kept_rows = candidates.filter(is_kept).selectExpr("kept_row_pos", "raw AS kept")
    dropped = lookup_join(
        candidates.filter(~is_kept), kept_rows, ["kept_row_pos"]
    ).withColumn("changed", F.when(has_duplicate_key, _changed_columns(source)))

    reason = (
        F.when(~has_duplicate_key, "missing_key")
        .when(F.col("changed") == "", "exact_repeat")
        .otherwise("conflicting_repeat")
    )
    return dropped.select(
        F.lit(source.table_name).alias("table_name"),
        "row_pos",
        reason.alias("reason"),
        "kept_row_pos",
        F.nullif("changed", F.lit("")).alias("changed_columns"),
        F.map_from_arrays(F.lit(list(source.columns)), F.array("raw.*")).alias(
            "raw_values"
        ),
    )


def _changed_columns(source: Source) -> Column:
    def get_name_if_changed(name: str) -> Column:
        parse = source.columns[name].read
        return F.when(~F.equal_null(parse(f"raw.{name}"), parse(f"kept.{name}")), name)

    return F.concat_ws(
        ",", *map(get_name_if_changed, sorted(source.columns.keys() - source.key))
    )


def quarantine_bad_values(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table of unparseable values and return the stored table."""
    return warehouse.publish(BAD_VALUES_TABLE, bad_values(extracts).hint("rebalance"))


def quarantine_dropped_rows(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the quarantine table of rows dropped from the five main sources."""
    jobs = (partial(dropped_rows, extracts, table.source) for table in TABLES)
    return warehouse.publish(
        DROPPED_ROWS_TABLE, union_all(run_concurrently(warehouse.spark, jobs))
    )


def query_quarantine_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return numeric and timestamp values that lenient parsing would set to null, with the reason."""
    return quarantine_bad_values(
        Extracts.from_parquet(spark, folder), Warehouse.temporary(spark)
    )


def query_quarantine_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows dropped for a missing or duplicate key, with any conflicting columns."""
    extracts = Extracts.from_parquet(spark, folder)
    return quarantine_dropped_rows(extracts, Warehouse.temporary(spark)).drop(
        "raw_values"
    )
