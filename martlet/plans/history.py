"""Customer address history (SCD Type 2). The customer dimension keeps only the first address."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.ordered import SLICE_COLUMN, slice_by_range
from martlet.sources.catalog import CUSTOMERS
from martlet.sources.extracts import Extracts
from martlet.storage.warehouse import Warehouse

HISTORY_TABLE = "customer_address_history"

_ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def build_address_history(extracts: Extracts) -> DataFrame:
    """Collapse consecutive exports with the same address into numbered, effective-dated versions.

    A ``customer_id`` with many exports can span several range slices. Address changes are detected
    within each slice, then reconciled across slice boundaries using a per-slice summary.
    """
    exports_df = extracts.keyed(CUSTOMERS, *_ADDRESS_COLUMNS, "extract_date").select(
        "customer_id",
        "row_pos",
        "extract_date",
        F.struct(*_ADDRESS_COLUMNS).alias("address"),
    )
    slice_window = Window.partitionBy("customer_id", SLICE_COLUMN).orderBy("row_pos")
    candidate_versions_df = (
        slice_by_range(exports_df, "customer_id", "row_pos")
        .withColumn("previous", F.lag("address").over(slice_window))
        .filter(~F.equal_null("address", "previous"))
    )
    version_no = F.col("earlier_versions") + F.row_number().over(slice_window)
    return (
        candidate_versions_df.join(
            _resolve_slice_boundaries(candidate_versions_df),
            ["customer_id", SLICE_COLUMN],
        )
        .filter("previous IS NOT NULL OR opens_version")
        .select(
            "customer_id",
            version_no.cast("int").alias("version_no"),
            "address.*",
            F.col("extract_date").alias("valid_from"),
            F.coalesce(F.lead("extract_date").over(slice_window), "next_start").alias(
                "valid_to"
            ),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def _resolve_slice_boundaries(candidate_versions_df: DataFrame) -> DataFrame:
    """Compute the boundary state for each customer and slice.

    The result gives whether the slice's first row starts a new version, the number of versions in
    earlier slices, and the start date of the next version after the slice.
    """
    slice_summary_df = candidate_versions_df.groupBy("customer_id", SLICE_COLUMN).agg(
        F.min_by("address", "row_pos").alias("first_address"),
        F.max_by("address", "row_pos").alias("last_address"),
        F.min_by("extract_date", "row_pos").alias("first_date"),
        F.min_by("extract_date", F.nvl2("previous", "row_pos", F.lit(None))).alias(
            "first_move"
        ),
        F.count("previous").alias("moves"),
    )
    customer_window = Window.partitionBy("customer_id")
    preceding_window = customer_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = customer_window.orderBy(F.desc(SLICE_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_same_address = F.equal_null(
        "first_address", F.last("last_address").over(preceding_window)
    )
    is_new_version = F.col("opens_version")
    first_valid_from = F.when(is_new_version, F.col("first_date")).otherwise(
        F.col("first_move")
    )
    earlier_version_count = F.sum(F.col("moves") + is_new_version.cast("int")).over(
        preceding_window
    )
    return slice_summary_df.withColumn("opens_version", ~is_same_address).select(
        "customer_id",
        SLICE_COLUMN,
        is_new_version,
        F.zeroifnull(earlier_version_count).alias("earlier_versions"),
        F.last(first_valid_from, ignorenulls=True)
        .over(following_window)
        .alias("next_start"),
    )


def publish_address_history(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Overwrite the address history table and return the stored result."""
    return warehouse.publish(HISTORY_TABLE, build_address_history(extracts))


def query_customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return effective-dated address versions per customer, with the latest flagged as current."""
    return publish_address_history(
        Extracts.from_parquet(spark, folder), Warehouse.temporary(spark)
    )
