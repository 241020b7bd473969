"""Shuffle and write volume limits for loads and merges with automatic broadcast joins disabled."""

import re
from datetime import date

import pytest

from martlet.models import recommendations
from martlet.operators.dedupe import has_duplicate_or_null_position
from martlet.plans import rehearsals
from martlet.plans.datasets import item_dataset
from martlet.plans.incremental import merge_fact_increment
from martlet.plans.rehearsals import DEFAULT_CUTOFF
from martlet.plans.star import Star
from martlet.plans.tables import FACT
from martlet.reports.views import query_expose_star_to_sql
from martlet.sources.catalog import ORDER_ITEMS, SELLERS
from martlet.sources.csv_folder import MalformedCsvError, read_csv_folder
from martlet.sources.extracts import Extracts
from martlet.storage.compaction import compact_warehouse
from martlet.streaming.loads import query_stream_maintain_fact
from tests.support import (
    assert_same_table,
    run_reference_query,
    get_final_plan,
    session_settings,
    traffic,
    collect_tuples,
    write_csv_files,
    write_extracts,
)

N_ORDERS, ITEMS_PER_ORDER = 200, 50
N_ITEMS = N_ORDERS * ITEMS_PER_ORDER


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def orders_folder(tmp_path_factory) -> str:
    """Write synthetic orders. A third arrive late, as does one payment for an early order."""
    early_date = date(2023, 1, 1)
    late_date = date(2023, 8, 1)
    items = [
        {
            "order_id": f"o{order_idx}",
            "order_item_id": str(item_idx),
            "product_id": f"p{item_idx}",
            "extract_date": late_date if 3 * order_idx >= 2 * N_ORDERS else early_date,
        }
        for order_idx in range(N_ORDERS)
        for item_idx in range(ITEMS_PER_ORDER)
    ]
    payments = [{"order_id": "o0", "payment_value": "5", "extract_date": late_date}]
    return write_extracts(
        tmp_path_factory.mktemp("orders"), order_items=items, payments=payments
    )


@pytest.mark.parametrize(
    ("extra", "is_repeat"),
    [((63, "b"), False), ((63, "a"), True), ((-1, "a"), True), ((None, "a"), True)],
)
def test_detects_duplicate_or_null_position_within_group(spark, extra, is_repeat):
    rows = [*((position, "a") for position in (*range(-70, 70), 2**40 + 63)), extra]
    df = spark.createDataFrame(rows, "row_pos BIGINT, source STRING")
    assert has_duplicate_or_null_position(df, "row_pos", "source") == is_repeat


def test_merge_and_compaction_each_shuffle_items_once(spark, orders_folder, warehouse):
    extracts = Extracts.from_parquet(spark, orders_folder)
    with traffic(spark) as metrics:
        for increment in (
            extracts.before(DEFAULT_CUTOFF),
            extracts.since(DEFAULT_CUTOFF),
        ):
            merge_fact_increment(increment, warehouse)
        compact_warehouse(spark, warehouse.location)
    assert N_ITEMS <= metrics["shuffled_rows"] < 2.5 * N_ITEMS
    assert_same_table(
        warehouse.read(FACT.name), run_reference_query(FACT.name, orders_folder)
    )


def test_reload_does_not_reshuffle_transformed_items(spark, orders_folder):
    with traffic(spark) as metrics:
        audit_df = rehearsals.query_reload_star_schema(spark, orders_folder)
    # Six shuffles per item: raw items in three loads, stored items in two, and the two key checks.
    assert metrics["shuffled_rows"] < 6.5 * N_ITEMS
    assert_same_table(audit_df, run_reference_query("reload_audit", orders_folder))


def test_malformed_quoting_is_detected_before_copying_files(spark, tmp_path):
    # Synthetic files. The sellers file is deliberately truncated inside a quoted field.
    folder = write_csv_files(
        tmp_path,
        order_items=",".join(ORDER_ITEMS.columns) + "\na,1\n",
        sellers=",".join(SELLERS.columns) + '\n"cut off\n',
    )
    with traffic(spark) as metrics_with_items, pytest.raises(MalformedCsvError):
        read_csv_folder(spark, folder)
    (tmp_path / "order_items.csv").write_text(",".join(ORDER_ITEMS.columns))
    with traffic(spark) as metrics_without_items, pytest.raises(MalformedCsvError):
        read_csv_folder(spark, folder)
    assert metrics_with_items["written_rows"] == metrics_without_items["written_rows"]


def test_star_diff_does_not_shuffle_unchanged_rows(spark, orders_folder):
    changes_df = rehearsals.query_merge_star_increment(spark, orders_folder)
    with traffic(spark) as metrics:
        assert_same_table(
            changes_df, run_reference_query("star_changes", orders_folder)
        )
    assert metrics["shuffled_rows"] < N_ITEMS


def test_stream_does_not_reshuffle_history_per_batch(spark, orders_folder):
    with traffic(spark) as metrics:
        fact_df = query_stream_maintain_fact(spark, orders_folder)
        assert_same_table(fact_df, run_reference_query(FACT.name, orders_folder))
    assert metrics["shuffled_rows"] < 1.5 * N_ITEMS


def test_candidates_are_shuffled_once_each_for_aggregation_and_ranking(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "BROADCAST_RANKS", 40)
    n_buyers, top_k = 500, 30
    purchases_df = spark.range(n_buyers).selectExpr("id AS buyer", "1L AS rank")
    popularity_df = spark.range(1, 51).selectExpr(
        "id AS item", "id AS rank", "1e-2 / id AS share"
    )
    rules_df = spark.createDataFrame(
        [(1, 50, 0.5)], ["rank", "target_rank", "confidence"]
    )
    with traffic(spark) as metrics:
        top_k_df = recommendations.recommend_by_rules(
            purchases_df, popularity_df, rules_df, top_k
        )
        actual = collect_tuples(top_k_df.select("buyer", "position", "item"))
    expected = list(enumerate([50, *range(2, top_k + 1)], start=1))
    assert sorted(actual) == [
        (buyer, *rec) for buyer in range(n_buyers) for rec in expected
    ]
    assert metrics["shuffled_rows"] < 3 * n_buyers * top_k


def test_fact_diff_does_not_shuffle_unchanged_items(spark, orders_folder):
    changes_df = rehearsals.query_merge_late_rows_into_fact(spark, orders_folder)
    with traffic(spark) as metrics:
        assert_same_table(
            changes_df, run_reference_query("fact_changes", orders_folder)
        )
    assert metrics["shuffled_rows"] < N_ITEMS


def test_sql_reads_merged_fact_without_shuffle(spark, orders_folder):
    row_counts_df = query_expose_star_to_sql(spark, orders_folder)
    with traffic(spark) as metrics:
        counts = set(
            collect_tuples(row_counts_df.select("phase", "table_name", "visible_rows"))
        )
    assert ("after", FACT.name, N_ITEMS) in counts
    assert metrics["shuffled_rows"] < N_ITEMS / 10


def test_items_are_not_reshuffled_after_order_join(spark, awkward_folder):
    plan = get_final_plan(item_dataset(Star.derived(spark, awkward_folder)))
    last_join = re.search(r"Join \[(\w+)", plan)
    assert last_join[1] == "order_id"
