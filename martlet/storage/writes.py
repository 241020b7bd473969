"""Insert and upsert strategies for writing a batch with one row per key to a warehouse table.

A large table is prefiltered at scan time to the keys of a small batch, and only new or changed
rows are written. Counts are observed in the write stage, where a retried task is counted once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martlet.operators.changes import (
    with_change_type,
    with_change_type_by_order,
    with_change_type_by_version,
)
from martlet.operators.frames import union_all
from martlet.storage.warehouse import Transaction


@dataclass(frozen=True)
class WriteResult:
    """The written ``rows``, with counts of total, new and changed incoming rows."""

    rows: DataFrame
    offered: int
    inserted: int
    differing: int


def insert_absent(
    changes: Transaction, name: str, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert and return the ``rows`` with new keys. Existing rows are never updated."""
    if changes.has(name):
        rows = rows.join(
            read_existing_for_keys(changes, name, rows, key), list(key), "left_anti"
        )
    return changes.append(name, rows)


def insert_and_compare(
    changes: Transaction,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    existing_df: DataFrame | None = None,
) -> WriteResult:
    """Like ``insert_absent``, but also count skipped rows whose values differ from the table's.

    Pass ``existing_df`` if the table has already been prefiltered to the keys of ``rows``.
    """
    value_cols = [column for column in rows.columns if column not in key]
    existing_df = (
        read_existing_for_keys(changes, name, rows, key)
        if existing_df is None
        else existing_df
    )
    return insert_new(
        changes, name, with_change_type(rows, existing_df, key, value_cols)
    )


def insert_new(
    changes: Transaction, name: str, classified_df: DataFrame
) -> WriteResult:
    """Append the rows whose ``change_type`` is ``inserted``. Other rows are only counted."""
    observed_df, counts = _observe_change_counts(classified_df)
    return WriteResult(
        changes.append(name, _filter_by_change_type(observed_df, "inserted")),
        **counts.get
    )


def insert_first(
    changes: Transaction, name: str, rows: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Merge ``rows`` into the table, keeping the first row per key by ``order`` across batches.

    Returns the written rows with a ``sign`` of 1, and the rows they replace with a ``sign`` of -1.
    """
    existing_df = read_existing_for_keys(changes, name, rows, key)
    classified_df = with_change_type_by_order(rows, existing_df, key, order)
    observed_df, counts = _observe_change_counts(classified_df)
    inserted_df = changes.append(
        name, observed_df.filter("change_type = 'inserted'").drop("change_type")
    )
    signed_deltas = [(inserted_df, 1)]
    if counts.get["differing"]:
        updated_df = classified_df.filter("change_type = 'updated'").drop("change_type")
        updated_df = changes.upsert(name, updated_df, key)
        signed_deltas += [
            (updated_df, 1),
            (existing_df.join(updated_df, list(key), "left_semi"), -1),
        ]
    return union_all(
        df.withColumn("sign", F.lit(sign).cast("bigint")) for df, sign in signed_deltas
    )


def upsert_changed(
    changes: Transaction, name: str, classified_df: DataFrame, key: Sequence[str]
) -> WriteResult:
    """Upsert the rows whose ``change_type`` is ``inserted`` or ``updated``.

    Only updates are written as a patch, since every reader has to join patches against the table.
    """
    if not changes.has(name):
        return insert_new(changes, name, classified_df)
    observed_df, counts = _observe_change_counts(classified_df)
    with changes.draft(
        name, observed_df.filter("change_type != 'unchanged'")
    ) as changed_df:
        rows = changes.append(name, _filter_by_change_type(changed_df, "inserted"))
        if counts.get["differing"]:
            rows = rows.union(
                changes.upsert(name, _filter_by_change_type(changed_df, "updated"), key)
            )
    return WriteResult(rows, **counts.get)


def upsert_newer(
    changes: Transaction,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    version_col: str,
) -> WriteResult:
    """Upsert ``rows``, replacing an existing row only if the incoming ``version_col`` is higher.

    ``differing`` counts the updates. Batches may be replayed or arrive out of order.
    """
    existing_df = read_existing_for_keys(changes, name, rows, key)
    observed_df, counts = _observe_change_counts(
        with_change_type_by_version(rows, existing_df, key, version_col)
    )
    changed_df = observed_df.filter("change_type != 'unchanged'").drop("change_type")
    return WriteResult(changes.upsert(name, changed_df, key), **counts.get)


def add_to_totals(
    changes: Transaction, name: str, rows: DataFrame, key: Sequence[str]
) -> None:
    """Add the non-key columns of ``rows``, which may have duplicate keys, to a table of totals.

    The whole table is rewritten, so this is meant for small aggregates such as hourly or daily rows.
    """
    sums = [
        F.sum(column).cast(data_type).alias(column)
        for column, data_type in rows.dtypes
        if column not in key
    ]
    if changes.has(name):
        rows = rows.unionByName(changes.read(name))
    changes.replace(name, rows.groupBy(*key).agg(*sums))


def read_existing_for_keys(
    changes: Transaction, name: str, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read a superset of the rows sharing a key with ``rows``; empty if the table is missing."""
    return (
        changes.read_narrowed(name, rows, key) if changes.has(name) else rows.limit(0)
    )


def _filter_by_change_type(classified_df: DataFrame, change_type: str) -> DataFrame:
    return classified_df.filter(F.col("change_type") == change_type).drop("change_type")


def _observe_change_counts(classified_df: DataFrame) -> tuple[DataFrame, Observation]:
    counts = Observation()
    change_type = F.col("change_type")
    observed_df = classified_df.observe(
        counts,
        F.count("*").alias("offered"),
        F.count(F.when(change_type == "inserted", 1)).alias("inserted"),
        F.count(F.when(change_type == "updated", 1)).alias("differing"),
    )
    return observed_df, counts
