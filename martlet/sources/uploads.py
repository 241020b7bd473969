"""Validation and parsing of small uploaded CSV files (one file per row), entirely in the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.csv_text import (
    has_valid_quoting,
    split_fields,
    split_records,
    unquote,
    strip_bom,
)
from martlet.sources.catalog import ORDER_ITEMS, REVIEWS, Source, get_column_aliases

UPLOADS_TABLE = "raw_csv_files"
UPLOADS_SCHEMA = "file_no BIGINT, source_name STRING, content STRING, extract_date DATE"
REJECTED_TABLE = "quarantine_rejected_files"

_UPLOADED_SOURCES = (ORDER_ITEMS, REVIEWS)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The uploads stored as ``<folder>/raw_csv_files.parquet``."""
    return spark.read.schema(UPLOADS_SCHEMA).parquet(
        f"{folder}/{UPLOADS_TABLE}.parquet"
    )


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Parse and validate every file. Materialize or cache the result before reusing it.

    A file's ``status`` is the first of empty, broken_quoting, missing_columns, long_record and ok
    that applies. Extra columns, short records and header-only files are all valid. Valid files have
    a ``header``, ``records`` and ``record_count``; rejected files retain their ``content``.
    """
    # Parsing costs far more than shuffling the text, so repartition to distribute the files evenly.
    parsed_df = (
        uploads.repartition("file_no")
        .withColumn("text", strip_bom(F.coalesce("content", F.lit(""))))
        .withColumn("lines", F.transform(split_records("text"), split_fields))
        .withColumn("header", F.transform(F.get("lines", 0), unquote))
        .withColumn("absent", _missing_required_columns())
    )
    status = (
        F.when(~has_valid_quoting("text"), "broken_quoting")
        .when(F.isnull("header"), "empty")
        .when(F.col("absent") != "", "missing_columns")
        .when(
            F.exists("lines", lambda line: F.size(line) > F.size("header")),
            "long_record",
        )
        .otherwise("ok")
    )
    return parsed_df.withColumn("status", status).selectExpr(
        "file_no",
        "source_name",
        "extract_date",
        "status",
        "header",
        "IF(status = 'missing_columns', absent, NULL) AS absent_columns",
        "IF(status = 'ok', size(lines) - 1L, NULL) AS record_count",
        "IF(status = 'ok', slice(lines, 2, size(lines)), NULL) AS records",
        "IF(status = 'ok', NULL, content) AS content",
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the invalid files with their full content, so they can be fixed and resubmitted."""
    return validated_df.filter("status != 'ok'").select(
        "file_no", "source_name", "extract_date", "status", "absent_columns", "content"
    )


def get_accepted_records(validated_df: DataFrame, source: Source) -> DataFrame:
    """Return the typed records of the source's valid files, with their ``record_no``.

    If a header name is duplicated, the leftmost field is used. A column is null if it is missing
    from the file or from a short record.
    """
    columns = source.columns

    def build_record(fields: Column, index: Column) -> Column:
        values = (
            unquote(F.get(fields, f"{name}_place")).alias(name) for name in columns
        )
        return F.struct((index + 1).cast("bigint").alias("record_no"), *values)

    return (
        validated_df.filter(
            (F.col("status") == "ok") & (F.col("source_name") == source.name)
        )
        .withColumns({f"{name}_place": _header_index(name) for name in columns})
        .select("file_no", F.inline(F.transform("records", build_record)))
        .withColumns(
            {name: column_type.read(name) for name, column_type in columns.items()}
        )
    )


def _header_index(column: str) -> Column:
    """Return the column's header index, trying aliases in priority order; null if none match."""
    positions = (
        F.nullifzero(F.array_position("header", alias))
        for alias in get_column_aliases(column)
    )
    return F.coalesce(*positions).cast("int") - 1


def _missing_required_columns() -> Column:
    """Return the missing required columns, sorted and comma-separated; null for other sources."""

    def name_if_missing(column: str) -> Column:
        return F.when(
            ~F.arrays_overlap("header", F.lit(list(get_column_aliases(column)))), column
        )

    def missing_columns_for_source(source: Source) -> Column:
        missing_cols = F.concat_ws(",", *map(name_if_missing, sorted(source.required)))
        return F.when(F.col("source_name") == source.name, missing_cols)

    return F.coalesce(*map(missing_columns_for_source, _UPLOADED_SOURCES))
