"""Batch jobs that validate uploaded CSV files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.catalog import REVIEWS
from martlet.sources.uploads import (
    REJECTED_TABLE,
    get_accepted_records,
    check_uploads,
    read_uploads,
    get_rejected_files,
)
from martlet.storage.scratch import materialize
from martlet.storage.warehouse import Warehouse

REVIEWS_TABLE = "uploaded_reviews"
REJECTED_REVIEWS_TABLE = "quarantine_rejected_review_files"


def validate_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine invalid files and return the status of every file.

    Each row also lists the file's missing columns or, for a valid file, its record count.
    """
    validated = materialize(check_uploads(uploads).drop("header", "records"))
    warehouse.publish(REJECTED_TABLE, get_rejected_files(validated))
    return validated.select(
        "file_no", "source_name", "status", "absent_columns", "record_count"
    )


def ingest_review_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write records from valid review files to a typed table and quarantine the invalid files."""
    validated = materialize(
        check_uploads(uploads.filter(F.col("source_name") == REVIEWS.name))
    )
    with warehouse.transaction() as transaction:
        transaction.replace(REJECTED_REVIEWS_TABLE, get_rejected_files(validated))
        return transaction.replace(
            REVIEWS_TABLE, get_accepted_records(validated, REVIEWS)
        )


def query_validate_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each uploaded file, including any rejection reason."""
    return validate_uploads(read_uploads(spark, folder), Warehouse.temporary(spark))


def query_ingest_review_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed reviews from all valid uploads in file order, preserving free text verbatim."""
    return ingest_review_uploads(
        read_uploads(spark, folder), Warehouse.temporary(spark)
    )
