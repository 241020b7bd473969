"""Load extracts into the four dimensions and the fact table, and audit each run.

Loads are idempotent because they only insert keys that do not exist yet. All tables are committed
atomically, so a failed or interrupted load leaves the warehouse unchanged.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.dedupe import require_unique_keys
from martlet.plans.audit import (
    RUN_COUNT_KEY,
    append_audit,
    count_records,
    build_last_load_report,
)
from martlet.plans.star import DerivedStar, Star
from martlet.plans.tables import (
    DIM_CUSTOMERS,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    DIMENSIONS,
    FACT,
    TABLES,
    Table,
)
from martlet.plans.unfit_integers import require_valid_integers, find_invalid_integers
from martlet.session import run_concurrently
from martlet.sources.csv_folder import (
    CsvFile,
    describe_files,
    find_csv_files,
    read_csv_files,
)
from martlet.sources.extracts import Extracts
from martlet.storage.database import Database
from martlet.storage.warehouse import Snapshot, Warehouse
from martlet.storage.writes import (
    WriteResult,
    insert_absent,
    insert_and_compare,
    insert_new,
)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine_unfit_integers"
LOADED_FILES_TABLE = "loaded_files"
# Set once an insert-only load has written to the fact table. These loads do not maintain the
# ledger, so a later merge would produce incorrect results.
INSERT_ONLY_FLAG = "fact_has_insert_only_rows"


def load_star(
    extracts: Extracts,
    warehouse: Warehouse,
    *,
    strict: bool = True,
    before_fact: Callable[[], None] = lambda: None,
    files: Sequence[CsvFile] = (),
    started: float | None = None,
) -> None:
    """Insert new rows from ``extracts`` into all five tables in a single transaction.

    In ``strict`` mode, an invalid integer raises ``InvalidIntegersError`` before anything is
    written; otherwise it is loaded as null and recorded in a quarantine table. ``before_fact`` is
    called after the dimensions are written and can abort the load by raising. Each run appends one
    audit row per table, with the duration measured from the monotonic timestamp ``started``, and
    records the ``files`` that the extracts were read from.
    """
    spark = warehouse.spark
    star = DerivedStar(extracts)
    started = started or time.monotonic()
    if strict:
        require_valid_integers(extracts)
    with warehouse.transaction() as txn:
        run_no = F.lit(txn.next_number(RUN_COUNT_KEY)).alias("run_no")
        txn.marks[INSERT_ONLY_FLAG] = True

        def load_table(table: Table) -> WriteResult:
            if table is FACT and txn.has(FACT.name):
                existing_df = txn.read_narrowed(
                    FACT.name, extracts.keyed(FACT.source), FACT.key
                )
                result = insert_new(txn, FACT.name, star.fact_changes(existing_df))
            else:
                result = insert_and_compare(
                    txn, table.name, star.table(table), table.key
                )
            log.info(
                "%s: %d of %d rows are new", table.name, result.inserted, result.offered
            )
            return result

        def write_file_log_and_quarantine() -> None:
            if files:
                txn.append(
                    LOADED_FILES_TABLE, describe_files(spark, files).select("*", run_no)
                )
            if not strict:
                txn.append(
                    QUARANTINE_TABLE,
                    find_invalid_integers(extracts).select("*", run_no),
                )

        dimension_results = run_concurrently(
            spark, (partial(load_table, table) for table in DIMENSIONS)
        )
        before_fact()
        fact_result, record_counts, _ = run_concurrently(
            spark,
            [
                partial(load_table, FACT),
                partial(count_records, extracts),
                write_file_log_and_quarantine,
            ],
        )
        write_results = dict(zip(TABLES, [*dimension_results, fact_result]))
        validate_keys = partial(
            check_keys, txn, {table: write_results[table].rows for table in TABLES}
        )
        write_audit = partial(
            append_audit, txn, record_counts, write_results, time.monotonic() - started
        )
        run_concurrently(spark, [validate_keys, write_audit])


def load_csv_folder(
    spark: SparkSession,
    input_folder: str,
    warehouse_location: str,
    *,
    strict: bool = True,
) -> DataFrame:
    """Load the eight CSV extracts in a folder into a warehouse and return the load report.

    A malformed file raises ``MalformedCsvError`` before any write, regardless of ``strict``.
    """
    started = time.monotonic()
    warehouse = Warehouse(spark, warehouse_location)
    files = find_csv_files(spark, input_folder)
    extracts = read_csv_files(spark, files, only_required=True)
    load_star(extracts, warehouse, strict=strict, files=files, started=started)
    return build_last_load_report(warehouse)


def load_tables(extracts: Extracts, warehouse: Warehouse, *tables: Table) -> None:
    """Insert new rows into the given tables in one transaction, without strict validation."""
    star = DerivedStar(extracts)
    with warehouse.transaction() as txn:
        if FACT in tables:
            txn.marks[INSERT_ONLY_FLAG] = True

        def load_table(table: Table) -> DataFrame:
            return insert_absent(txn, table.name, star.table(table), table.key)

        inserted_dfs = run_concurrently(
            warehouse.spark, (partial(load_table, table) for table in tables)
        )
        check_keys(txn, dict(zip(tables, inserted_dfs)))


def load_temporary(spark: SparkSession, folder: str, *tables: Table) -> Warehouse:
    """Return a temporary warehouse with the given tables loaded from Parquet extracts."""
    warehouse = Warehouse.temporary(spark)
    load_tables(Extracts.from_parquet(spark, folder), warehouse, *tables)
    return warehouse


def load_database(star: Star, database: Database) -> None:
    """Insert missing rows into all five database tables, dimensions first for foreign keys."""
    for table in TABLES:
        database.insert_absent(table.name, star.table(table), table.key)
        log.info("%s is up to date in the database", table.name)


def check_keys(changes: Snapshot, inserted: Mapping[Table, DataFrame]) -> None:
    """Raise ``KeyViolationError`` if a table has a duplicate or null key after an insert.

    Earlier loads validated their own keys, so large tables are filtered to the ``inserted`` keys.
    """
    require_unique_keys(
        {
            table.name: changes.read_narrowed(
                table.name, inserted_df, table.key
            ).select(*table.key)
            for table, inserted_df in inserted.items()
        }
    )


def query_load_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after an initial load: first row per ID, numeric zip code."""
    return load_temporary(spark, folder, DIM_CUSTOMERS).read(DIM_CUSTOMERS.name)


def query_load_dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller dimension after an initial load, including sellers with no sales."""
    return load_temporary(spark, folder, DIM_SELLERS).read(DIM_SELLERS.name)


def query_load_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension after an initial load, with English category names."""
    return load_temporary(spark, folder, DIM_PRODUCTS).read(DIM_PRODUCTS.name)


def query_load_dim_orders_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order dimension after an initial load: first exported status and timestamps."""
    return load_temporary(spark, folder, DIM_ORDERS).read(DIM_ORDERS.name)


def query_load_fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after an initial load: items with order customer, payment and score."""
    return load_temporary(spark, folder, FACT).read(FACT.name)
