"""Load auditing: row counts that account for every source record, per run and table."""

from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import all_not_null
from martlet.operators.frames import from_records, union_all
from martlet.plans.tables import TABLES, Table
from martlet.session import run_concurrently
from martlet.sources.extracts import Extracts
from martlet.storage.warehouse import Snapshot, Transaction, Warehouse
from martlet.storage.writes import WriteResult

AUDIT_TABLE = "load_audit"
RUN_COUNT_KEY = "load_runs"

_AUDIT_SCHEMA = """
    run_no INT, table_name STRING, rows_read BIGINT, rows_without_key BIGINT, rows_repeated BIGINT,
    rows_offered BIGINT, rows_inserted BIGINT, rows_differing BIGINT, rows_stored BIGINT,
    elapsed_seconds DOUBLE
"""


def count_records(extracts: Extracts) -> Counter[tuple[str, bool]]:
    """Count each table's primary source records, by table name and whether the key is non-null."""
    records = union_all(
        extracts.typed(table.source, *table.key).select(
            F.lit(table.name).alias("table_name"),
            all_not_null(*table.key).alias("has_key"),
        )
        for table in TABLES
    )
    counts = records.groupBy("table_name", "has_key").count().collect()
    return Counter(
        {(table_name, has_key): count for table_name, has_key, count in counts}
    )


def append_audit(
    changes: Transaction,
    records: Counter[tuple[str, bool]],
    writes: Mapping[Table, WriteResult],
    elapsed_seconds: float,
) -> None:
    """Append one audit row per table.

    ``rows_differing`` counts incoming rows that were skipped despite differing from the stored row.
    """

    def build_audit_row(
        table: Table, write_result: WriteResult
    ) -> dict[str, str | float]:
        rows_with_key = records[table.name, True]
        rows_without_key = records[table.name, False]
        return {
            "run_no": changes.marks[RUN_COUNT_KEY],
            "table_name": table.name,
            "rows_read": rows_with_key + rows_without_key,
            "rows_without_key": rows_without_key,
            "rows_repeated": rows_with_key - write_result.offered,
            "rows_offered": write_result.offered,
            "rows_inserted": write_result.inserted,
            "rows_differing": write_result.differing,
            "rows_stored": changes.read(table.name).count(),
            "elapsed_seconds": elapsed_seconds,
        }

    audit_rows = run_concurrently(
        changes.spark, (partial(build_audit_row, *entry) for entry in writes.items())
    )
    changes.append(AUDIT_TABLE, from_records(changes.spark, audit_rows, _AUDIT_SCHEMA))


def compute_table_stats(snapshot: Snapshot) -> DataFrame:
    """Compute ``rows_stored`` and ``null_cells`` for each non-empty table in the star schema."""

    def count_nulls_per_row(table: Table) -> DataFrame:
        null_cells = F.size(
            F.array_remove(F.array(*map(F.isnull, table.columns)), False)
        )
        return snapshot.read(table.name).select(
            F.lit(table.name).alias("table_name"), null_cells.alias("null_cells")
        )

    return (
        union_all(map(count_nulls_per_row, TABLES))
        .groupBy("table_name")
        .agg(F.count("*").alias("rows_stored"), F.sum("null_cells").alias("null_cells"))
    )


def build_last_load_report(warehouse: Warehouse) -> DataFrame:
    """Return the latest run's audit counts per table, joined with current table statistics."""
    snapshot = warehouse.snapshot()
    return (
        snapshot.read(AUDIT_TABLE)
        .filter(F.col("run_no") == snapshot.marks[RUN_COUNT_KEY])
        .select(
            "table_name",
            "rows_read",
            "rows_without_key",
            "rows_repeated",
            "rows_offered",
        )
        .join(compute_table_stats(snapshot), "table_name", "left")
        .fillna(0)
    )
