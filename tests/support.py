"""Test helpers for building small extracts and comparing results."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martlet.crosscheck import duckdb_sql
from martlet.sources.catalog import SOURCES
from martlet.sources.extracts import Extracts

# Makes a few hundred rows behave like a large table: no broadcast joins and many small partitions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
CANDIDATE_SCHEMA = pa.schema(
    {
        "candidate_no": pa.int64(),
        "name": pa.string(),
        "question_no": pa.int32(),
        "sql_text": pa.string(),
    }
)


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables as Parquet. Rows without an explicit position are numbered in list order."""
    layouts = {source.name: ("row_pos", source.columns) for source in SOURCES}
    layouts["csv_files"] = ("file_no", ("source_name", "content"))
    assert tables.keys() <= layouts.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for name, (position_col, columns) in layouts.items():
        fields = {position_col: pa.int64(), **dict.fromkeys(columns, pa.string())}
        schema = pa.schema({**fields, "extract_date": pa.date32()})
        rows = [
            {position_col: row_number, "extract_date": date(2023, 1, 1), **row}
            for row_number, row in enumerate(tables.get(name, []), start=1)
        ]
        # Write rows in reverse, since results must not depend on physical row order.
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), folder / f"raw_{name}.parquet"
        )
    pq.write_table(CANDIDATE_SCHEMA.empty_table(), folder / "candidate_queries.parquet")
    return str(folder)


def write_csv_files(folder: Path, **contents: str | None) -> str:
    """Write the eight CSV inputs. Each defaults to a header-only file; pass None to omit it."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        content = contents.get(source.name, ",".join(source.columns))
        if content is not None:
            (folder / f"{source.name}.csv").write_bytes(content.encode())
    return str(folder)


def create_extracts(
    spark: SparkSession, folder: Path, **tables: list[dict]
) -> Extracts:
    return Extracts.from_parquet(spark, write_extracts(folder, **tables))


def run_duckdb(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("raw_*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, folder: str) -> pa.Table:
    """Run the named cross-check query in DuckDB and return its result."""
    return run_duckdb(duckdb_sql(name), folder)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return [tuple(row.values()) for row in collect_records(df)]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal in any order, with a small tolerance for floats."""

    def sort_key(row: dict) -> list[str]:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values + [
            f"{value:.6g}" for value in row.values() if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in actual_row.items():
            if isinstance(value, float) and isinstance(expected_row[name], float):
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert value == expected_row[name], (actual_row, expected_row)


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that the DataFrame has the expected column names, types and rows."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of read, shuffle and write metrics for the block's jobs, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["read_rows"] += stage.inputRecords()
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
            metrics["written_rows"] += stage.outputRecords()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
