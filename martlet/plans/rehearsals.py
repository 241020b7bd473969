"""Dry runs of incremental load scenarios, using real extracts in a temporary warehouse.

Each scenario loads the rows that arrived before a cutoff date, then applies the later rows to the
existing tables. This shows how a reload, merge, failure or restart would affect the data without
touching the production warehouse.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.changes import with_change_type
from martlet.operators.dedupe import count_keys
from martlet.operators.frames import from_records, union_all
from martlet.plans.audit import AUDIT_TABLE, compute_table_stats
from martlet.plans.incremental import (
    ORDER_STATE_TABLE,
    merge_fact_increment,
    merge_order_exports,
    merge_star_increment,
)
from martlet.plans.load import check_keys, load_star
from martlet.plans.star import DerivedStar
from martlet.plans.surrogate_keys import extend_key_maps, read_key_maps
from martlet.plans.tables import DIM_ORDERS, DIMENSIONS, FACT, TABLES, Table
from martlet.plans.unfit_integers import InvalidIntegersError
from martlet.sources.extracts import Extracts
from martlet.storage.compaction import compact_warehouse
from martlet.storage.scratch import materialize
from martlet.storage.warehouse import Snapshot, Warehouse
from martlet.storage.writes import insert_absent

DEFAULT_CUTOFF = date(2023, 7, 1)
DEFAULT_CUTOFFS = (DEFAULT_CUTOFF, date(2023, 10, 1), date(2024, 1, 1))


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a load."""


def query_reload_star_schema(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the audit records for three loads: pre-cutoff rows, all rows, and all rows again.

    The second run inserts new keys without updating existing rows; the third changes nothing.
    """
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    for batch in (extracts.before(cutoff), extracts, extracts):
        load_star(batch, warehouse, strict=False)
    return warehouse.read(AUDIT_TABLE).select(
        "run_no",
        "table_name",
        "rows_offered",
        "rows_inserted",
        "rows_differing",
        "rows_stored",
    )


def query_strict_load_rollback(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Report whether a strict full load commits, with visible row counts before and after."""
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    load_star(extracts.before(cutoff), warehouse, strict=False)
    before = warehouse.snapshot()
    invalid_counts: dict[str, int] = {}
    try:
        load_star(extracts, warehouse, strict=True)
    except InvalidIntegersError as exc:
        invalid_counts = exc.counts
    after = warehouse.snapshot()

    def summarize_table(table: Table) -> DataFrame:
        before_df = before.read(table.name).selectExpr("false AS is_after")
        after_df = after.read(table.name).selectExpr("true AS is_after")
        return before_df.union(after_df).select(
            F.lit(table.name).alias("table_name"),
            F.lit(invalid_counts.get(table.name, 0))
            .cast("bigint")
            .alias("unfit_values"),
            F.lit(after.version > before.version).alias("committed"),
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
        )

    return union_all(map(summarize_table, TABLES))


def query_restart_load_after_stop(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Report visible row and key counts before a load, after it fails, and after its restart.

    The failure is injected after the dimension writes and before the fact table write.
    """
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)

    def simulate_failure() -> None:
        raise _SimulatedFailure

    load_star(extracts.before(cutoff), warehouse, strict=False)
    before_df = _count_published_rows("before", warehouse.snapshot())
    with suppress(_SimulatedFailure):
        load_star(extracts, warehouse, strict=False, before_fact=simulate_failure)
    after_failure_df = _count_published_rows("stopped", warehouse.snapshot())
    load_star(extracts, Warehouse(spark, warehouse.location), strict=False)
    return union_all(
        [
            before_df,
            after_failure_df,
            _count_published_rows("restarted", warehouse.snapshot()),
        ]
    )


def _count_published_rows(phase: str, snapshot: Snapshot) -> DataFrame:
    records = [{"phase": phase, "table_name": table.name} for table in TABLES]
    keys_by_table = {
        table.name: snapshot.read(table.name).select(*table.key) for table in TABLES
    }
    return (
        from_records(snapshot.spark, records, "phase STRING, table_name STRING")
        .join(count_keys(keys_by_table), "table_name", "left")
        .selectExpr(
            "phase", "table_name", "rows AS visible_rows", "keys AS visible_keys"
        )
        .fillna(0)
    )


def query_upsert_orders_insert_if_absent(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the order dimension after pre- and post-cutoff loads, with each row's run number."""
    extracts = Extracts.from_parquet(spark, folder)
    return _insert_in_runs(
        spark, DIM_ORDERS, extracts.before(cutoff), extracts.since(cutoff)
    )


def query_upsert_fact_insert_if_absent(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the fact table after loading the pre-cutoff rows and then the full extracts.

    Items from the first run are not updated, even by late-arriving payments or reviews.
    """
    extracts = Extracts.from_parquet(spark, folder)
    return _insert_in_runs(spark, FACT, extracts.before(cutoff), extracts)


def _insert_in_runs(spark: SparkSession, table: Table, *batches: Extracts) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    for run_no, batch in enumerate(batches, start=1):
        batch_df = (
            DerivedStar(batch).table(table).withColumn("loaded_in_run", F.lit(run_no))
        )
        with warehouse.transaction() as txn:
            inserted_df = insert_absent(txn, table.name, batch_df, table.key)
            check_keys(txn, {table: inserted_df})
    return warehouse.read(table.name)


def query_merge_latest_order_state(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each order's latest export after merging the pre- and post-cutoff batches."""
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    for batch in (extracts.before(cutoff), extracts.since(cutoff)):
        merge_order_exports(batch, warehouse)
    return warehouse.read(ORDER_STATE_TABLE)


def query_merge_late_rows_into_fact(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the fact table after merging late-arriving rows, with each item's change type."""
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    merge_fact_increment(extracts.before(cutoff), warehouse)
    before = warehouse.snapshot()
    merge_fact_increment(extracts.since(cutoff), warehouse)
    return _diff_snapshots(FACT, before, warehouse.snapshot())


def query_merge_star_increment(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return all five tables after merging the post-cutoff batch, with each row's change type."""
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    merge_star_increment(extracts.before(cutoff), warehouse)
    before = warehouse.snapshot()
    merge_star_increment(extracts.since(cutoff), warehouse)
    after = warehouse.snapshot()

    def diff_table(table: Table) -> DataFrame:
        return _diff_snapshots(table, before, after).withColumn(
            "table_name", F.lit(table.name)
        )

    tables = (FACT, *DIMENSIONS)
    columns = dict.fromkeys(column for table in tables for column in table.columns)
    return union_all(map(diff_table, tables)).select(
        "table_name", *columns, "change_type"
    )


def _diff_snapshots(table: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every row with its ``change_type``. Only rows written since ``before`` can differ."""
    unchanged_df, written_df = after.read_since(table.name, before)
    previous_df = before.read_filtered(table.name, written_df, table.key)
    diff_df = with_change_type(written_df, previous_df, table.key, table.attributes)
    return diff_df.unionByName(
        unchanged_df.withColumn("change_type", F.lit("unchanged"))
    )


def query_compact_star_tables(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Merge several increments and report per-table row and file counts around compaction."""
    remaining = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    for cutoff in cutoffs:
        merge_star_increment(remaining.before(cutoff), warehouse)
        remaining = remaining.since(cutoff)
    merge_star_increment(remaining, warehouse)

    def compute_snapshot_stats(snapshot: Snapshot) -> DataFrame:
        file_counts = [
            {
                "table_name": table.name,
                "files": len(snapshot.read(table.name).inputFiles()),
            }
            for table in TABLES
        ]
        file_counts_df = from_records(
            spark, file_counts, "table_name STRING, files BIGINT"
        )
        return file_counts_df.join(
            compute_table_stats(snapshot), "table_name", "left"
        ).fillna(0)

    # Materialize the stats first, because compaction deletes the files they are computed from.
    before_df = materialize(compute_snapshot_stats(warehouse.snapshot())).alias(
        "earlier"
    )
    compact_warehouse(spark, warehouse.location)
    return before_df.join(
        compute_snapshot_stats(warehouse.snapshot()).alias("later"), "table_name"
    ).selectExpr(
        "table_name",
        "earlier.rows_stored AS rows_before",
        "later.rows_stored AS rows_after",
        "later.null_cells",
        "earlier.files AS files_before",
        "later.files AS files_after",
    )


def query_assign_surrogate_keys(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each business ID's surrogate key after the pre-cutoff load and after the full load."""
    extracts = Extracts.from_parquet(spark, folder)
    warehouse = Warehouse.temporary(spark)
    join_keys = ["dimension", "business_id"]
    extend_key_maps(extracts.before(cutoff), warehouse)
    previous_keys_df = read_key_maps(warehouse).selectExpr(
        *join_keys, "surrogate_key AS earlier_key"
    )
    extend_key_maps(extracts, warehouse)
    return (
        read_key_maps(warehouse)
        .join(previous_keys_df, join_keys, "left")
        .select(*join_keys, "loaded_in_run", "earlier_key", "surrogate_key")
    )
