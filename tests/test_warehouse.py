"""Tests for warehouse transactions and table write strategies."""

import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings, strategies

from martlet.operators.frames import from_records
from martlet.session import run_concurrently
from martlet.storage.compaction import compact_warehouse, merge_recent_folders
from martlet.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    NoSharedFolderError,
    delete_materialized,
    materialize,
    create_scratch_folder,
)
from martlet.storage.warehouse import (
    ConcurrentWriteError,
    SchemaMismatchError,
    UnknownTableError,
    Warehouse,
)
from martlet.storage.writes import (
    add_to_totals,
    insert_absent,
    insert_and_compare,
    insert_first,
    upsert_newer,
    read_existing_for_keys,
)
from tests.support import (
    LARGE_TABLE_CONF,
    get_final_plan,
    session_settings,
    collect_tuples,
)

batch_lists = strategies.lists(
    strategies.dictionaries(strategies.integers(0, 5), strategies.integers(0, 9)),
    min_size=2,
    max_size=4,
)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def create_key_value_df(spark, values: dict):
    records = [{"key": key, "value": value} for key, value in values.items()]
    return from_records(spark, records, "key INT, value BIGINT")


def read_sorted_rows(source, table_name: str = "things") -> list[tuple]:
    return sorted(collect_tuples(source.read(table_name)))


def test_failed_transaction_publishes_nothing(spark, warehouse):
    warehouse.publish("things", create_key_value_df(spark, {1: 1}))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.append("things", create_key_value_df(spark, {2: 2}))
        txn.replace("others", create_key_value_df(spark, {3: 3}))
        assert read_sorted_rows(txn) == [(1, 1), (2, 2)]
        assert read_sorted_rows(warehouse) == [(1, 1)]
        raise ZeroDivisionError
    assert read_sorted_rows(warehouse) == [(1, 1)]
    with pytest.raises(UnknownTableError, match="others"):
        warehouse.read("others")


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    warehouse.publish("things", create_key_value_df(spark, {1: 1}))
    snapshot = warehouse.snapshot()
    warehouse.publish("things", create_key_value_df(spark, {2: 2}))
    assert (read_sorted_rows(snapshot), read_sorted_rows(warehouse)) == (
        [(1, 1)],
        [(2, 2)],
    )


def test_write_conflict_rejects_second_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as stale_txn:
        stale_txn.replace("things", create_key_value_df(spark, {1: 1}))
        warehouse.publish("things", create_key_value_df(spark, {2: 2}))
    assert read_sorted_rows(warehouse) == [(2, 2)]


def test_snapshot_returns_latest_version(warehouse):
    for version in range(1, 20):
        with warehouse.transaction() as txn:
            txn.marks["count"] = txn.marks.get("count", 0) + 1
        snapshot = warehouse.snapshot()
        assert snapshot.version == snapshot.marks["count"] == version


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.publish("things", create_key_value_df(spark, {1: 1}))
    with pytest.raises(SchemaMismatchError), warehouse.transaction() as txn:
        txn.append("things", spark.range(1).selectExpr("1 AS key", "'one' AS value"))


def test_compaction_preserves_data(spark, warehouse):
    for batch in ({1: 1, 2: 2}, {2: 20, 3: 30}, {3: 300}):
        with warehouse.transaction() as txn:
            txn.upsert("things", create_key_value_df(spark, batch), ["key"])
    rows_before = read_sorted_rows(warehouse)
    warehouse.publish("whole", create_key_value_df(spark, {1: 1}))
    warehouse.publish("parted", create_key_value_df(spark, {1: 1, 2: 2, 3: 3}), ["key"])
    unchanged_tables = [
        warehouse.snapshot().tables[name] for name in ("whole", "parted")
    ]
    other_run_folder = Path(warehouse.location, "things", "0000000001-of-another-run")
    other_run_folder.mkdir()
    assert compact_warehouse(spark, warehouse.location) == [str(other_run_folder)]
    compacted = warehouse.snapshot()
    compact_warehouse(spark, warehouse.location)
    assert warehouse.snapshot().version == compacted.version
    assert [compacted.tables[name] for name in ("whole", "parted")] == unchanged_tables
    assert (
        other_run_folder.exists() and len(list(other_run_folder.parent.iterdir())) == 2
    )
    assert read_sorted_rows(warehouse) == rows_before == [(1, 1), (2, 20), (3, 300)]
    assert len(warehouse.read("things").inputFiles()) == 1


def test_small_writes_are_compacted_without_rewriting_base(spark, warehouse):
    warehouse.publish(
        "things", create_key_value_df(spark, expected := dict.fromkeys(range(10), 0))
    )
    (base_folder,) = warehouse.snapshot().tables["things"].folders
    for i in range(10, 22):
        with warehouse.transaction() as txn:
            txn.append("things", create_key_value_df(spark, {i: 0}))
            txn.upsert("things", create_key_value_df(spark, {i % 3: i}), ["key"])
            merge_recent_folders(txn, max_folders=3, max_bytes=2**20)
        expected |= {i: 0, i % 3: i}
        table = warehouse.snapshot().tables["things"]
        assert table.folders[0] == base_folder and len(table.all_folders) <= 6
    assert read_sorted_rows(warehouse) == sorted(expected.items())


def test_obsolete_folders_exclude_current_and_uncommitted_data(spark, warehouse):
    warehouse.publish("things", create_key_value_df(spark, {1: 1}))
    (replaced_folder,) = warehouse.snapshot().tables["things"].folders
    warehouse.publish("things", create_key_value_df(spark, {2: 2}))
    with warehouse.transaction() as open_txn:
        open_txn.append("things", create_key_value_df(spark, {3: 3}))
        assert warehouse.obsolete_folders() == [
            f"{warehouse.location}/{replaced_folder}"
        ]


def test_small_batch_does_not_shuffle_large_table(spark, warehouse):
    warehouse.publish(
        "things", spark.range(100_000).selectExpr("int(id) AS key", "id AS value")
    )
    batch_df = materialize(create_key_value_df(spark, {-1: 0, 5: 0}))
    with session_settings(spark, LARGE_TABLE_CONF), warehouse.transaction() as txn:
        existing_df = read_existing_for_keys(txn, "things", batch_df, ["key"])
        table_side_plan, _ = get_final_plan(existing_df).split("BroadcastQueryStage")
        assert "FileScan" in table_side_plan
        assert "Exchange" not in table_side_plan
        assert collect_tuples(existing_df) == [(5, 5)]
        assert collect_tuples(insert_absent(txn, "things", batch_df, ["key"])) == [
            (-1, 0)
        ]


def test_small_batch_does_not_shuffle_upserted_table(spark, warehouse):
    for n_rows in (100_000, 20_000, 10_000):
        with warehouse.transaction() as txn:
            updates_df = spark.range(n_rows).selectExpr(
                "int(id) AS key", f"{n_rows}L AS value"
            )
            txn.upsert("things", updates_df, ["key"])
    batch_df = materialize(create_key_value_df(spark, {5: 0, 15_000: 0, 50_000: 0}))
    with session_settings(spark, LARGE_TABLE_CONF), warehouse.transaction() as txn:
        existing_df = read_existing_for_keys(txn, "things", batch_df, ["key"])
        assert sorted(collect_tuples(existing_df)) == [
            (5, 10_000),
            (15_000, 20_000),
            (50_000, 100_000),
        ]
        plan_nodes = re.findall(
            r"Exchange hash|BroadcastHashJoin|FileScan", get_final_plan(existing_df)
        )
    # The base scan and both patch scans are filtered by a broadcast join before any shuffle.
    assert list(pairwise(plan_nodes)).count(("BroadcastHashJoin", "FileScan")) == 3


@few_examples
@given(batches=batch_lists)
def test_insert_first_keeps_earliest_row_in_any_order_and_returns_signed_deltas(
    spark, batches
):
    warehouse, expected, net_counts = Warehouse.temporary(spark), {}, Counter()
    for batch in batches:
        with warehouse.transaction() as txn:
            deltas_df = insert_first(
                txn, "things", create_key_value_df(spark, batch), ["key"], "value"
            )
        for key, value, sign in collect_tuples(deltas_df):
            net_counts[key, value] += sign
        expected |= {
            key: min(value, expected.get(key, value)) for key, value in batch.items()
        }
    assert (
        read_sorted_rows(warehouse)
        == sorted(expected.items())
        == sorted(net_counts.elements())
    )


@few_examples
@given(batches=batch_lists)
def test_insert_and_compare_never_overwrites_existing_rows(spark, batches):
    warehouse, expected = Warehouse.temporary(spark), {}
    for batch in [*batches, batches[0]]:
        with warehouse.transaction() as txn:
            result = insert_and_compare(
                txn, "things", create_key_value_df(spark, batch), ["key"]
            )
        n_conflicts = sum(
            expected.get(key, value) != value for key, value in batch.items()
        )
        expected_counts = (len(batch), len(batch.keys() - expected.keys()), n_conflicts)
        assert (result.offered, result.inserted, result.differing) == expected_counts
        expected = batch | expected
    assert read_sorted_rows(warehouse) == sorted(expected.items())


@few_examples
@given(batches=batch_lists)
def test_upsert_newer_keeps_highest_version_in_any_order(spark, batches):
    warehouse, expected = Warehouse.temporary(spark), {}
    for batch in batches:
        with warehouse.transaction() as txn:
            upsert_newer(
                txn, "things", create_key_value_df(spark, batch), ["key"], "value"
            )
        expected |= {
            key: max(value, expected.get(key, value)) for key, value in batch.items()
        }
    assert read_sorted_rows(warehouse) == sorted(expected.items())


def test_add_to_totals_handles_null_keys(spark, warehouse):
    for batch in ({1: 1, None: 2}, {None: 3, 2: 4}):
        with warehouse.transaction() as txn:
            add_to_totals(txn, "things", create_key_value_df(spark, batch), ["key"])
    assert dict(collect_tuples(warehouse.read("things"))) == {1: 1, None: 5, 2: 4}


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(create_key_value_df(spark, {1: 1})).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).as_uri())


def test_only_materialized_dataframes_can_be_deleted(spark, warehouse):
    materialized_df = materialize(spark.range(1))
    published_df = warehouse.publish("things", spark.range(1))
    files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
    delete_materialized(materialized_df)
    assert files and not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        delete_materialized(published_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(NoSharedFolderError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(cluster_session, "test")


def test_concurrent_jobs_preserve_order_and_propagate_exceptions(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(10)]
    ) == list(range(10))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
