"""Incremental loads that upsert rows, unlike the standard insert-only load.

A rounded score cannot be updated from a late-arriving review alone, and a payment may arrive before
its items, so the fact table's source rows are retained in a ledger table. Rows are deduplicated on
source and ``row_pos``, which makes replayed or overlapping increments idempotent. ``row_pos`` must
therefore keep increasing across increments. CSV rows are numbered after the ledger's highest
``row_pos``, and CSV files are deduplicated by content checksum.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.errors import MartletError
from martlet.functions.values import is_missing
from martlet.operators.dedupe import keep_last, has_duplicate_or_null_position
from martlet.operators.frames import from_records, union_all
from martlet.plans.dimensions import build_dimension
from martlet.plans.load import INSERT_ONLY_FLAG, check_keys
from martlet.plans.rollups import get_rollup_inputs
from martlet.plans.star import DerivedStar
from martlet.plans.tables import (
    DIM_ORDERS,
    DIMENSIONS,
    FACT,
    ORDER_LEVEL_COLUMNS,
    TABLES,
    Table,
)
from martlet.session import run_concurrently
from martlet.sources.catalog import CATEGORY_NAMES, ORDER_ITEMS, ORDERS
from martlet.sources.csv_folder import describe_files, find_csv_files, read_csv_files
from martlet.sources.extracts import Extracts
from martlet.storage.warehouse import Transaction, Warehouse
from martlet.storage.writes import (
    WriteResult,
    insert_absent,
    insert_and_compare,
    upsert_changed,
    upsert_newer,
)

LEDGER_TABLE = "fact_source_rows"
TRANSLATIONS_TABLE = "category_name_rows"
MERGED_FILES_TABLE = "merged_files"
STAR_MERGE_AUDIT_TABLE = "star_merge_audit"
ORDER_STATE_TABLE = "order_state"
MERGE_AUDIT_TABLE = "merge_audit"

_LEDGER_KEY = ["row_pos", "source"]


class MissingLedgerError(MartletError):
    """The ledger is missing source rows because an insert-only load wrote to the fact table."""


def fact_source_rows(extracts: Extracts) -> DataFrame:
    """Union the raw item, order, payment and review rows used to build the fact table."""
    columns_by_source = {
        ORDER_ITEMS: list(ORDER_ITEMS.columns),
        **get_rollup_inputs(ORDER_LEVEL_COLUMNS),
    }
    return union_all(
        extracts.raw(source).select(
            F.lit(source.name).alias("source"), "row_pos", *columns
        )
        for source, columns in columns_by_source.items()
    ).filter(~is_missing("order_id"))


def merge_into_fact(changes: Transaction, source_rows: DataFrame) -> WriteResult:
    """Merge ``fact_source_rows`` into the fact table, with the same result as a full rebuild.

    Only orders with new rows are recomputed, and only items that change are written.
    """
    is_ledger_missing = changes.has(FACT.name) and not changes.has(LEDGER_TABLE)
    if is_ledger_missing or INSERT_ONLY_FLAG in changes.marks:
        raise MissingLedgerError(
            f"an insert-only load has written to {FACT.name} in {changes.location}; "
            "merge all extracts into a new warehouse instead"
        )
    ledger_df = new_rows_df = _append_to_ledger(changes, source_rows)
    existing_df = None
    if changes.has(FACT.name):
        ledger_df = changes.read_filtered(LEDGER_TABLE, new_rows_df, ORDERS.key)
        existing_df = changes.read_filtered(FACT.name, new_rows_df, ORDERS.key)
    star = DerivedStar(
        Extracts(lambda source: ledger_df.filter(F.col("source") == source.name))
    )
    return upsert_changed(
        changes, FACT.name, star.fact_changes(existing_df, new_rows_df), FACT.key
    )


def _append_to_ledger(changes: Transaction, source_rows: DataFrame) -> DataFrame:
    """Append new rows to the ledger and return them, skipping their shuffle if keys are unique."""
    keys_df = source_rows.select(_LEDGER_KEY)
    if changes.has(LEDGER_TABLE):
        keys_df = keys_df.union(changes.read(LEDGER_TABLE).select(_LEDGER_KEY))
    if not has_duplicate_or_null_position(keys_df, *_LEDGER_KEY):
        return changes.append(LEDGER_TABLE, source_rows)
    deduplicated_df = source_rows.dropDuplicates(_LEDGER_KEY)
    return insert_absent(changes, LEDGER_TABLE, deduplicated_df, _LEDGER_KEY)


def merge_fact_increment(extracts: Extracts, warehouse: Warehouse) -> None:
    """Atomically merge new items and late orders, payments and reviews into the fact table."""
    with warehouse.transaction() as txn:
        merge_into_fact(txn, fact_source_rows(extracts))


def merge_star_increment(extracts: Extracts, warehouse: Warehouse) -> None:
    """Merge like ``merge_fact_increment`` and insert new dimension rows in the same transaction.

    Existing dimension rows are never updated. New products use all category translations received
    so far. Each table's insert and update counts are appended to an audit table.
    """
    with warehouse.transaction() as txn:
        _merge_star(txn, extracts)


def merge_csv_increment(folder: str, warehouse: Warehouse) -> None:
    """Merge CSV files like ``merge_star_increment``, skipping already merged files by checksum."""
    spark = warehouse.spark
    file_key_columns = ["source", "checksum"]
    files = find_csv_files(spark, folder)
    with warehouse.transaction() as txn:
        new_files_df = insert_absent(
            txn, MERGED_FILES_TABLE, describe_files(spark, files), file_key_columns
        )
        new_file_keys = set(map(tuple, new_files_df.select(file_key_columns).collect()))
        new_files = [
            file for file in files if (file.source.name, file.checksum) in new_file_keys
        ]
        extracts = read_csv_files(
            spark, new_files, only_required=True, after=_get_max_row_pos(txn)
        )
        _merge_star(txn, extracts)


def _get_max_row_pos(changes: Transaction) -> int:
    ledger_dfs = [
        changes.read(name)
        for name in (LEDGER_TABLE, TRANSLATIONS_TABLE)
        if changes.has(name)
    ]
    max_row_pos = (
        union_all(ledger_dfs).agg(F.max("row_pos")).first()[0] if ledger_dfs else None
    )
    return -1 if max_row_pos is None else max_row_pos


def _merge_star(changes: Transaction, increment: Extracts) -> None:
    insert_absent(
        changes, TRANSLATIONS_TABLE, increment.raw(CATEGORY_NAMES), ["row_pos"]
    )
    translations_df = changes.read(TRANSLATIONS_TABLE)
    extracts = Extracts(
        lambda source: (
            translations_df if source is CATEGORY_NAMES else increment.raw(source)
        )
    )

    def merge_table(table: Table) -> WriteResult:
        if table is FACT:
            return merge_into_fact(changes, fact_source_rows(extracts))
        dimension_df = build_dimension(extracts, table)
        existing_df = None
        if changes.has(table.name):
            existing_df = changes.read_filtered(
                table.name, extracts.keyed(table.source), table.key
            )
        return insert_and_compare(
            changes, table.name, dimension_df, table.key, existing_df
        )

    write_results = dict(
        zip(
            TABLES,
            run_concurrently(changes.spark, (partial(merge_table, t) for t in TABLES)),
        )
    )
    check_keys(changes, {table: result.rows for table, result in write_results.items()})
    audit_records = [
        {
            "version": changes.version,
            "table_name": table.name,
            "rows_inserted": result.inserted,
            "rows_updated": 0 if table in DIMENSIONS else result.differing,
        }
        for table, result in write_results.items()
    ]
    schema = (
        "version BIGINT, table_name STRING, rows_inserted BIGINT, rows_updated BIGINT"
    )
    changes.append(
        STAR_MERGE_AUDIT_TABLE, from_records(changes.spark, audit_records, schema)
    )


def merge_order_exports(extracts: Extracts, warehouse: Warehouse) -> None:
    """Upsert each order's latest export into ``order_state`` and audit the batch's row counts.

    The order dimension keeps only an order's first export; this table tracks its current status.
    """
    exports_df = extracts.keyed(ORDERS, *DIM_ORDERS.columns)
    latest_df = keep_last(exports_df, ORDERS.key).selectExpr(
        *DIM_ORDERS.columns, "row_pos AS source_row_pos"
    )
    with warehouse.transaction() as txn:
        result = upsert_newer(
            txn, ORDER_STATE_TABLE, latest_df, ORDERS.key, "source_row_pos"
        )
        audit_record = {
            "version": txn.version,
            "rows_offered": result.offered,
            "rows_inserted": result.inserted,
            "rows_updated": result.differing,
        }
        schema = ", ".join(f"{name} BIGINT" for name in audit_record)
        txn.append(
            MERGE_AUDIT_TABLE, from_records(warehouse.spark, [audit_record], schema)
        )
