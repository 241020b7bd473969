"""Read the eight extracts from a folder of CSV files with headers.

A source consists of every file or subfolder whose name contains the source name, so ``orders.csv``,
``shop_orders_2023.csv.gz`` and ``orders/part-0001.csv`` all match. Files with other extensions are
ignored. Files are concatenated in path order. Columns are resolved from each file's own header,
and extra columns are ignored.

Spark's CSV reader silently drops or shifts values in malformed files, so a line-based scan runs
first. It rejects invalid quoting and records with more fields than the header, and detects files
with line breaks inside quotes. ``csv_records`` reassembles those multiline records.
"""

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import PurePosixPath
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.errors import MartletError
from martlet.functions import csv_text
from martlet.functions.numbers import integer_divide
from martlet.operators.frames import from_records, union_all
from martlet.operators.joins import lookup_join
from martlet.operators.sizing import get_split_size_bounds
from martlet.session import run_concurrently
from martlet.sources.catalog import CATEGORY_NAMES, SOURCES, Source, find_column
from martlet.sources.csv_records import assemble_records, summarize_splits
from martlet.sources.extracts import Extracts
from martlet.storage.files import HIGH_COMPRESSION_CODEC, FileSystem
from martlet.storage.scratch import materialize

BROKEN_QUOTING = "broken_quoting"
LONG_RECORD = "long_record"

_FILE_PATTERN = "*.{csv,CSV}{,.gz,.bz2,.zst,.lz4,.snappy,.deflate}"

# row_pos holds the file split number in its high bits and Spark's per-task row counter in the low 33.
_COUNTER_BITS = 33
_MAX_SPLITS = 2**30


class InputError(MartletError):
    """Raised when a required input or column is missing, or a file is malformed."""


class MalformedCsvError(InputError):
    """Raised when a source file cannot be parsed safely: ``BROKEN_QUOTING`` or ``LONG_RECORD``."""

    def __init__(self, source: Source, uri: str, cause: str):
        self.source = source
        self.file = unquote(uri)
        self.cause = cause
        reason = (
            "broken quoting"
            if cause == BROKEN_QUOTING
            else "more fields than its header"
        )
        super().__init__(f"{self.file} has a record with {reason}")


@dataclass(frozen=True)
class _Layout:
    """Format properties that files must share to be read in a single scan."""

    header: tuple[str, ...]
    line_end: str
    has_multiline_records: bool


@dataclass(frozen=True)
class CsvFile:
    """Metadata for one source file. The ``checksum`` does not depend on the file name."""

    source: Source
    uri: str
    size: int
    checksum: str
    layout: _Layout


def read_csv_folder(spark: SparkSession, folder: str) -> Extracts:
    """Validate all eight inputs, then parse each once into shared scratch space."""
    return read_csv_files(spark, find_csv_files(spark, folder))


def find_csv_files(spark: SparkSession, folder: str) -> list[CsvFile]:
    """List all source files in order. Raises ``InputError`` if an input or column is missing."""
    file_system = FileSystem(spark, folder)
    names = file_system.names_in(folder)
    root = file_system.absolute(folder)
    entries = {
        source: _find_source_entries(source, folder, names) for source in SOURCES
    }
    paths = {
        _escape_glob(f"{folder}/{name}")
        for entry_names in entries.values()
        for name in entry_names
    }
    summaries = sorted(
        _inspect_files(spark, sorted(paths), "\n"),
        key=lambda row: unquote(row.file_path),
    )

    def get_entry_name(summary: Row) -> str:
        return (
            PurePosixPath(unquote(urlparse(summary.file_path).path))
            .relative_to(root)
            .parts[0]
        )

    files = []
    for source in SOURCES:
        source_summaries = [
            summary
            for summary in summaries
            if get_entry_name(summary) in entries[source]
        ]
        if not source_summaries:
            raise InputError(f"the {source.name} input has no header in any .csv file")
        files += [_validate_file(source, summary) for summary in source_summaries]
    return files


def read_csv_files(
    spark: SparkSession,
    files: Sequence[CsvFile],
    only_required: bool = False,
    after: int = -1,
) -> Extracts:
    """Parse ``files`` into shared scratch space, with each ``row_pos`` greater than ``after``.

    With ``only_required``, the optional columns, which hold most of the text, are left null. Raises
    ``MalformedCsvError`` if a file with multiline records is malformed.
    """

    def get_files(source: Source) -> list[CsvFile]:
        return [file for file in files if file.source is source]

    def read_source(source: Source) -> DataFrame | None:
        columns = source.required if only_required else source.columns
        return (
            _read_records(spark, get_files(source), columns)
            if get_files(source)
            else None
        )

    def parse_source(source: Source, records_df: DataFrame | None) -> DataFrame:
        if records_df is None:
            return from_records(spark, [], source.schema)
        return _parse_records(records_df, get_files(source), after)

    # Validate quoting in every file before materializing any of them.
    validated_dfs = run_concurrently(
        spark, (partial(read_source, source) for source in SOURCES)
    )
    parsed_dfs = run_concurrently(
        spark, (partial(parse_source, *pair) for pair in zip(SOURCES, validated_dfs))
    )
    return Extracts(lambda source: parsed_dfs[SOURCES.index(source)])


def describe_files(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Return one metadata row per file, for auditing a job's inputs."""
    columns = ("source", "file", "bytes", "checksum")
    rows = (
        (file.source.name, unquote(file.uri), file.size, file.checksum)
        for file in files
    )
    schema = "source STRING, file STRING, bytes BIGINT, checksum STRING"
    return from_records(spark, [dict(zip(columns, row)) for row in rows], schema)


def _find_source_entries(source: Source, folder: str, names: Sequence[str]) -> set[str]:
    keyword = "category_name" if source is CATEGORY_NAMES else source.name
    matches = {
        name for name in names if keyword in name and not name.startswith((".", "_"))
    }
    if not matches:
        raise InputError(f"{folder} has no file or folder with '{keyword}' in its name")
    return matches


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _partition_row_counter() -> Column:
    return (
        F.monotonically_increasing_id()
        .bitwiseAND(2**_COUNTER_BITS - 1)
        .alias("counter")
    )


def _read_lines(spark: SparkSession, paths: list[str], line_end: str) -> DataFrame:
    text_df = spark.read.text(
        paths, lineSep=line_end, recursiveFileLookup=True, pathGlobFilter=_FILE_PATTERN
    )
    return text_df.select(
        F.col("value").alias("line"), "_metadata.*", _partition_row_counter()
    )


def _inspect_files(spark: SparkSession, paths: list[str], line_end: str) -> list[Row]:
    """Collect one small summary row per non-empty file."""
    line = F.col("line")
    first_line = F.col("first_line")
    has_quotes = line.contains('"')
    is_incomplete = has_quotes & ~csv_text.has_valid_quoting(
        F.concat(line, F.lit("\n"))
    )
    fields = F.when(has_quotes, csv_text.split_fields(line)).otherwise(
        F.split(line, ",")
    )
    summaries = (
        _read_lines(spark, paths, line_end)
        .withColumn("line", csv_text.strip_trailing_cr(line))
        .filter(~csv_text.is_blank(line))
        .groupBy("file_path", "file_size")
        .agg(
            F.bool_or(is_incomplete | line.contains("\r")).alias(
                "has_multiline_records"
            ),
            F.max(F.size(fields)).alias("most_fields"),
            F.sum(F.xxhash64(line).cast("decimal(28,0)"))
            .cast("string")
            .alias("checksum"),
            F.min_by(line, F.struct("file_block_start", "counter")).alias("first_line"),
        )
        .withColumn(
            "line_end", F.when(first_line.contains("\r"), "\r").otherwise(line_end)
        )
        .withColumn("first_line", F.substring_index(first_line, "\r", 1))
        .collect()
    )
    # Files with CR-only line endings were read as a single line, so rescan them.
    rescan_paths = [
        _escape_glob(unquote(row.file_path))
        for row in summaries
        if row.line_end != line_end
    ]
    rescan_summaries = _inspect_files(spark, rescan_paths, "\r") if rescan_paths else []
    return [row for row in summaries if row.line_end == line_end] + rescan_summaries


def _validate_file(source: Source, summary: Row) -> CsvFile:
    header = tuple(next(csv.reader([summary.first_line])))
    if missing_columns := [
        name for name in source.required if not find_column(name, header)
    ]:
        raise InputError(
            f"{unquote(summary.file_path)} lacks the columns {', '.join(missing_columns)}"
        )
    if not summary.has_multiline_records and summary.most_fields > len(header):
        raise MalformedCsvError(source, summary.file_path, LONG_RECORD)
    layout = _Layout(header, summary.line_end, summary.has_multiline_records)
    return CsvFile(
        source, summary.file_path, summary.file_size, summary.checksum, layout
    )


def _read_records(
    spark: SparkSession, files: Sequence[CsvFile], columns: Sequence[str]
) -> DataFrame:
    source = files[0].source
    paths_by_layout = defaultdict(list)
    for file in files:
        paths_by_layout[file.layout].append(_escape_glob(unquote(file.uri)))

    def read_files(layout: _Layout, paths: list[str]) -> DataFrame:
        header_names = {name: find_column(name, layout.header) for name in columns}
        column_indexes = {
            name: layout.header.index(field)
            for name, field in header_names.items()
            if field
        }
        if layout.has_multiline_records:
            df = _read_multiline(spark, source, paths, layout, column_indexes)
        else:
            df = _read_by_line(spark, paths, layout.header, column_indexes)
        missing_columns = (
            name for name in source.columns if name not in column_indexes
        )
        return df.withColumns(
            {name: F.lit(None).cast("string") for name in missing_columns}
        )

    return union_all(
        read_files(layout, paths) for layout, paths in paths_by_layout.items()
    )


def _parse_records(
    records_df: DataFrame, files: Sequence[CsvFile], after: int
) -> DataFrame:
    source = files[0].source
    numbered_df = _with_row_pos(records_df, files, after).select(
        "row_pos",
        *source.columns,
        F.to_date("file_modification_time").alias("extract_date"),
        F.when(F.col("is_long"), F.col("file_path")).alias("faulty_file"),
    )
    parsed_df = materialize(numbered_df, HIGH_COMPRESSION_CODEC)
    if any(file.layout.has_multiline_records for file in files):
        if uri := parsed_df.agg(F.min("faulty_file")).first()[0]:
            raise MalformedCsvError(source, uri, LONG_RECORD)
    return parsed_df.drop("faulty_file")


def _with_row_pos(
    records_df: DataFrame, files: Sequence[CsvFile], after: int
) -> DataFrame:
    """Add ``row_pos``, numbering splits by their start offset in the concatenated files."""
    spark = records_df.sparkSession
    min_split_size, _ = get_split_size_bounds(spark)
    first_split = (after >> _COUNTER_BITS) + 1
    starts = list(
        accumulate(
            (file.size // min_split_size + 1 for file in files), initial=first_split
        )
    )
    if starts[-1] > _MAX_SPLITS:
        raise InputError(
            f"the rows of {files[0].source.name} cannot be numbered after {after}"
        )
    first_splits_df = from_records(
        spark,
        [
            {"file_path": file.uri, "first_split": start}
            for file, start in zip(files, starts)
        ],
        "file_path STRING, first_split BIGINT",
    )
    split_no = F.col("first_split") + integer_divide(
        "file_block_start", F.lit(min_split_size)
    )
    row_pos = F.shiftleft(split_no, _COUNTER_BITS) + F.col("counter")
    return lookup_join(records_df, first_splits_df, ["file_path"]).withColumn(
        "row_pos", row_pos
    )


def _read_by_line(
    spark: SparkSession,
    paths: list[str],
    header: Sequence[str],
    column_indexes: dict[str, int],
) -> DataFrame:
    # Spark warns for each file whose header differs from the schema, but rejects duplicate names.
    name_counts = Counter(name.lower() for name in header)
    schema = StructType()
    for index, name in enumerate(header):
        is_safe = index in column_indexes.values() or (
            name_counts[name.lower()] == 1 and name[:1] != "_"
        )
        schema.add(name if is_safe else f"_unused_{index}", "string")
    # With default options, Spark would drop NUL characters inside quoted fields.
    df = spark.read.csv(
        paths, schema, header=True, escape='"', charToEscapeQuoteEscaping='"'
    )
    values = (
        F.col(header[index]).alias(name) for name, index in column_indexes.items()
    )
    return df.select(
        *values, "_metadata.*", _partition_row_counter(), F.lit(False).alias("is_long")
    )


def _read_multiline(
    spark: SparkSession,
    source: Source,
    paths: list[str],
    layout: _Layout,
    column_indexes: dict[str, int],
) -> DataFrame:
    lines_df = _read_lines(spark, paths, layout.line_end)
    splits_df = summarize_splits(lines_df)
    if uri := splits_df.filter("is_broken").agg(F.min("file_path")).first()[0]:
        raise MalformedCsvError(source, uri, BROKEN_QUOTING)
    values = {
        name: F.nullif(csv_text.unquote(F.get("fields", index)), F.lit(""))
        for name, index in column_indexes.items()
    }
    return (
        assemble_records(lines_df, splits_df, layout.line_end)
        .withColumn("fields", csv_text.split_fields("record"))
        .withColumns({**values, "is_long": F.size("fields") > len(layout.header)})
    )
