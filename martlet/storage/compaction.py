"""Compaction that keeps incrementally written tables fast to read without changing their rows."""

import math
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martlet.storage.warehouse import Transaction, Warehouse

TARGET_FILE_BYTES = 128 * 2**20


def compact_warehouse(spark: SparkSession, location: str) -> list[str]:
    """Rewrite every table that has superseded rows or small files, in a single transaction.

    Tables that are already compact, or are published in full with partitioning, are skipped.
    Obsolete folders written by this run are deleted. The other obsolete folders are returned, so
    the caller can delete them once they have no active readers.
    """
    warehouse = Warehouse(spark, location)
    with warehouse.transaction() as changes:
        for name, table in list(changes.tables.items()):
            n_files = (
                math.ceil(
                    sum(map(changes.size_of, table.all_folders)) / TARGET_FILE_BYTES
                )
                or 1
            )
            df = changes.read(name)
            is_fragmented = (
                not table.partitioned_by and len(df.inputFiles()) >= 2 * n_files
            )
            if table.patches:
                # Applying patches leaves the partitions too skewed for a plain coalesce.
                changes.replace(name, df.repartition(n_files))
            elif is_fragmented:
                changes.replace(name, df.coalesce(n_files))
    return warehouse.free_obsolete_folders()


def merge_recent_folders(
    changes: Transaction, max_folders: int, max_bytes: int
) -> None:
    """Merge each table's newest data or patch folders when their count exceeds ``max_folders``.

    Merging is size-tiered: an older folder is included only if it is at most twice the combined
    size of the newer ones, so a row is rewritten a logarithmic number of times. No merge exceeds
    ``max_bytes``, and a table's base folder is never rewritten.
    """

    def count_mergeable(folders: Sequence[str]) -> int:
        n_selected = total_bytes = 0
        for size in map(changes.size_of, reversed(folders)):
            if total_bytes + size > max_bytes or (
                n_selected and size > 2 * total_bytes
            ):
                break
            n_selected = n_selected + 1
            total_bytes = total_bytes + size
        return n_selected

    for name, table in list(changes.tables.items()):
        if (
            len(table.folders) > max_folders
            and (n_to_merge := count_mergeable(table.folders[1:])) > 1
        ):
            changes.merge_last_folders(name, n_to_merge)
        if (
            len(table.patches) > max_folders
            and (n_to_merge := count_mergeable(table.patches)) > 1
        ):
            changes.merge_last_patches(name, n_to_merge)
