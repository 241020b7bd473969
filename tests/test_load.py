"""Test star schema transformation and load rules on small handwritten datasets."""

import time
from decimal import Decimal
from pathlib import Path

import pytest

from martlet.operators.dedupe import KeyViolationError
from martlet.plans import load as load_module
from martlet.plans import star as star_module
from martlet.plans.audit import AUDIT_TABLE
from martlet.plans.incremental import (
    MERGE_AUDIT_TABLE,
    ORDER_STATE_TABLE,
    STAR_MERGE_AUDIT_TABLE,
    MissingLedgerError,
    merge_csv_increment,
    merge_fact_increment,
    merge_order_exports,
    merge_star_increment,
)
from martlet.plans.load import (
    LOADED_FILES_TABLE,
    QUARANTINE_TABLE,
    check_keys,
    load_csv_folder,
    load_star,
    load_tables,
)
from martlet.plans.rehearsals import (
    DEFAULT_CUTOFF,
    query_assign_surrogate_keys,
    query_compact_star_tables,
    query_strict_load_rollback,
)
from martlet.plans.star import DerivedStar, Star
from martlet.plans.surrogate_keys import (
    UNKNOWN_MEMBER_KEY,
    generate_surrogate_keys,
    query_publish_keyed_fact,
)
from martlet.plans.tables import DIM_PRODUCTS, DIM_SELLERS, DIMENSIONS, FACT, TABLES
from martlet.plans.unfit_integers import InvalidIntegersError
from martlet.sources.catalog import CATEGORY_NAMES, ORDER_ITEMS, PAYMENTS, PRODUCTS
from martlet.sources.csv_folder import MalformedCsvError
from martlet.sources.extracts import Extracts
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_table,
    run_reference_query,
    create_extracts,
    get_final_plan,
    collect_records,
    session_settings,
    collect_tuples,
    write_csv_files,
    write_extracts,
)


def make_item(order_id, item_id="1", **columns) -> dict:
    return {"order_id": order_id, "order_item_id": item_id, **columns}


def make_csv(source, *lines: str) -> str:
    return "\n".join([",".join(source.columns), *lines])


def collect_column_by_order(spark, tmp_path, column: str, **tables) -> dict:
    extracts = create_extracts(
        spark,
        tmp_path,
        order_items=[make_item(order_id) for order_id in "abc"],
        **tables,
    )
    return dict(collect_tuples(DerivedStar(extracts).items("order_id", column)))


def test_mean_review_score_rounds_half_to_even(spark, tmp_path):
    scores = [("a", "2"), ("a", "3"), ("b", "3"), ("b", "4"), ("b", "1.5"), ("c", "x")]
    reviews = [
        {"order_id": order_id, "review_score": score} for order_id, score in scores
    ]
    assert collect_column_by_order(
        spark, tmp_path, "review_score", reviews=reviews
    ) == {"a": 2, "b": 4, "c": None}


def test_payment_total_is_zero_if_unparseable_and_null_if_missing(spark, tmp_path):
    values = [("a", "1.005"), ("a", "1.005"), ("b", "free"), (None, "5")]
    payments = [
        {"order_id": order_id, "payment_value": value} for order_id, value in values
    ]
    totals = collect_column_by_order(
        spark, tmp_path, "payment_value", payments=payments
    )
    assert totals == {"a": Decimal("2.02"), "b": 0, "c": None}


def test_payment_type_is_first_non_null_in_file_order(spark, tmp_path):
    payment_types = [("1", "NA"), ("3", "voucher"), ("2", "bank_slip")]
    payments = [
        {"order_id": "a", "payment_sequential": n, "payment_type": t}
        for n, t in payment_types
    ]
    assert (
        collect_column_by_order(spark, tmp_path, "payment_type", payments=payments)["a"]
        == "voucher"
    )


def test_later_export_does_not_backfill_customer_id(spark, tmp_path):
    orders = [{"order_id": "a"}, {"order_id": "a", "customer_id": "c1"}]
    assert (
        collect_column_by_order(spark, tmp_path, "customer_id", orders=orders)["a"]
        is None
    )


def test_category_lookup_uses_first_translation(spark, tmp_path):
    translations = [
        ("um", "one"),
        ("um", "uno"),
        ("dois", None),
        ("dois", "two"),
        (None, "none"),
    ]
    extracts = create_extracts(
        spark,
        tmp_path,
        category_names=[
            {
                "product_category_name": local_name,
                "product_category_name_english": english_name,
            }
            for local_name, english_name in translations
        ],
        products=[
            {"product_id": f"p{i}", "product_category_name": local_name}
            for i, local_name in enumerate(["um", "dois", "Um", None])
        ],
    )
    products_df = DerivedStar(extracts).table(
        DIM_PRODUCTS, "product_id", "product_category_name"
    )
    assert sorted(collect_tuples(products_df)) == [
        ("p0", "one"),
        ("p1", None),
        ("p2", None),
        ("p3", None),
    ]


@pytest.mark.parametrize(("rows_per_order", "is_split"), [(50_000, False), (20, True)])
def test_large_items_table_is_shuffled_once_unless_skewed(
    spark, awkward_folder, monkeypatch, rows_per_order, is_split
):
    monkeypatch.setattr(star_module, "MAX_ROWS_PER_ORDER", rows_per_order)
    with session_settings(spark, LARGE_TABLE_CONF):
        fact_df = Star.derived(spark, awkward_folder).table(FACT)
        assert get_final_plan(fact_df).count("Exchange hashpartitioning") == (
            4 if is_split else 2
        )
        assert_same_table(fact_df, run_reference_query(FACT.name, awkward_folder))


def test_csv_load_audit_accounts_for_every_record(spark, tmp_path, warehouse):
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
    sellers = f"{header}\ns,1.5,,AA\ns,2,b,BB\nNA,3,c,CC"
    folder = write_csv_files(tmp_path / "input", sellers=sellers)
    report_df = load_csv_folder(spark, folder, warehouse.location, strict=False)
    assert len(collect_records(report_df)) == 5
    assert collect_tuples(report_df.filter("rows_read > 0")) == [
        ("dim_sellers", 3, 1, 1, 1, 1, 2)
    ]
    quarantine_df = warehouse.read(QUARANTINE_TABLE).select(
        "business_id", "column_name", "raw_value"
    )
    assert collect_tuples(quarantine_df) == [("s", "seller_zip_code_prefix", "1.5")]
    assert warehouse.read(AUDIT_TABLE).filter("elapsed_seconds > 0").count() == 5


def test_load_records_input_files_and_includes_read_time_in_duration(
    spark, tmp_path, warehouse, monkeypatch
):
    def slow_find_csv_files(*args):
        monkeypatch.setattr(time, "monotonic", lambda: original_monotonic() + 1_000)
        return original_find(*args)

    original_monotonic = time.monotonic
    original_find = load_module.find_csv_files
    monkeypatch.setattr(load_module, "find_csv_files", slow_find_csv_files)
    payments = make_csv(PAYMENTS, "a,1,voucher,1,10")
    folder = write_csv_files(
        tmp_path / "in", order_items=make_csv(ORDER_ITEMS, "a,1"), payments=payments
    )
    Path(folder, "payments.csv.bak").write_text(payments)
    load_csv_folder(spark, folder, warehouse.location)
    assert collect_tuples(warehouse.read(FACT.name).select("payment_value")) == [(10,)]
    assert [
        row["file"][-4:] for row in collect_records(warehouse.read(LOADED_FILES_TABLE))
    ] == [".csv"] * 8
    assert warehouse.read(AUDIT_TABLE).filter("elapsed_seconds > 1000").count() == 5


@pytest.mark.parametrize("strict", [True, False])
def test_malformed_file_aborts_load_before_publishing(
    spark, tmp_path, warehouse, strict
):
    folder = write_csv_files(
        tmp_path / "in", order_items=make_csv(ORDER_ITEMS, "a,1,p,s,,12,50,3.00")
    )
    with pytest.raises(MalformedCsvError, match="order_items.csv"):
        load_csv_folder(spark, folder, warehouse.location, strict=strict)
    assert warehouse.snapshot().tables == {}


@pytest.mark.parametrize("faulty_key", ["'77'", "string(NULL)"])
def test_duplicate_or_null_key_rolls_back_append_to_large_table(
    spark, warehouse, faulty_key
):
    warehouse.publish(
        DIM_SELLERS.name, spark.range(100_000).selectExpr("string(id) AS seller_id")
    )
    invalid_df = spark.range(1).selectExpr(f"{faulty_key} AS seller_id")
    with pytest.raises(KeyViolationError), warehouse.transaction() as txn:
        check_keys(txn, {DIM_SELLERS: txn.append(DIM_SELLERS.name, invalid_df)})
    assert warehouse.read(DIM_SELLERS.name).count() == 100_000


def test_strict_load_reports_invalid_integer_and_publishes_nothing(
    spark, tmp_path, warehouse
):
    extracts = create_extracts(
        spark,
        tmp_path,
        sellers=[{"seller_id": "s"}],
        payments=[{"order_id": "a", "payment_installments": "2.5"}],
    )
    message = "2.5 in raw_payments.payment_installments"
    with pytest.raises(InvalidIntegersError, match=message) as exc_info:
        load_star(extracts, warehouse)
    assert exc_info.value.counts == {FACT.name: 1}
    assert warehouse.snapshot().tables == {}


def test_strict_validation_skips_non_numeric_text_reviews_and_null_ids(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        sellers=[
            {
                "seller_id": "s",
                "seller_zip_code_prefix": "unknown",
                "extract_date": DEFAULT_CUTOFF,
            },
            {"seller_id": "NA", "seller_zip_code_prefix": "1.5"},
        ],
        reviews=[{"order_id": "a", "review_score": "4.5"}],
    )
    result_df = query_strict_load_rollback(spark, folder)
    assert (DIM_SELLERS.name, 0, True, 0, 1) in collect_tuples(result_df)


def test_overlapping_and_repeated_increments_do_not_double_count(
    spark, awkward_folder, warehouse
):
    extracts = Extracts.from_parquet(spark, awkward_folder)
    for increment in (extracts.since(DEFAULT_CUTOFF), extracts, extracts):
        merge_fact_increment(increment, warehouse)
    assert_same_table(
        warehouse.read(FACT.name), run_reference_query(FACT.name, awkward_folder)
    )


def test_incremental_star_merge_is_audited_and_idempotent(
    spark, awkward_folder, warehouse, monkeypatch
):
    lookup_calls = []
    original_lookup = star_module.salted_lookup
    monkeypatch.setattr(star_module, "MAX_ROWS_PER_ORDER", 20)
    extracts = Extracts.from_parquet(spark, awkward_folder)
    merge_star_increment(extracts.before(DEFAULT_CUTOFF), warehouse)
    monkeypatch.setattr(
        star_module,
        "salted_lookup",
        lambda *args: lookup_calls.append(args) or original_lookup(*args),
    )
    for _ in range(2):
        merge_star_increment(extracts.since(DEFAULT_CUTOFF), warehouse)
    assert lookup_calls
    assert_same_table(
        warehouse.read(FACT.name), run_reference_query(FACT.name, awkward_folder)
    )

    changes = run_reference_query("star_changes", awkward_folder).to_pylist()
    for version, table_name, *counts in collect_tuples(
        warehouse.read(STAR_MERGE_AUDIT_TABLE).filter("version > 1")
    ):
        change_types = [
            row["change_type"]
            for row in changes
            if row["table_name"] == table_name and version == 2
        ]
        assert counts == [change_types.count("inserted"), change_types.count("updated")]


def test_incremental_csv_merge_is_cumulative_and_idempotent(tmp_path, warehouse):
    first = {
        "category_names": make_csv(CATEGORY_NAMES, "um,one"),
        "order_items": make_csv(ORDER_ITEMS, "a,1"),
        "payments": make_csv(PAYMENTS, "b,1,wallet,1,1", "a,1,voucher,1,10"),
    }
    second = {
        "products": make_csv(PRODUCTS, "p,um"),
        "payments": make_csv(PAYMENTS, "a,2,wallet,1,5"),
    }
    for batch_name, contents in {
        "first": first,
        "second": second,
        "second again": second,
    }.items():
        merge_csv_increment(
            write_csv_files(tmp_path / batch_name, **contents), warehouse
        )
    assert collect_tuples(
        warehouse.read(FACT.name).select("payment_type", "payment_value")
    ) == [("voucher", 15)]
    assert collect_tuples(
        warehouse.read(DIM_PRODUCTS.name).select("product_category_name")
    ) == [("one",)]


def test_compaction_after_increments_preserves_rows_and_reduces_file_count(
    spark, awkward_folder
):
    row_counts = {
        row["table_name"]: row
        for row in run_reference_query("star_growth", awkward_folder).to_pylist()
    }
    stats_by_table = {
        row["table_name"]: row
        for row in collect_records(query_compact_star_tables(spark, awkward_folder))
    }
    for table in TABLES:
        stats = stats_by_table[table.name]
        assert (
            stats["rows_before"]
            == stats["rows_after"]
            == row_counts[table.name]["all_rows"]
        )
        assert stats["files_before"] > stats["files_after"] == 1
    fact = run_reference_query(FACT.name, awkward_folder)
    assert stats_by_table[FACT.name]["null_cells"] == sum(
        column.null_count for column in fact.columns
    )


@pytest.mark.parametrize("other_orders", [1, 20_000])
def test_merge_writes_only_changed_items(spark, tmp_path, warehouse, other_orders):
    items = [make_item("a", "1"), make_item("a", "2"), make_item("b")]
    items += [make_item(f"c{i}") for i in range(other_orders)]
    merge_fact_increment(
        create_extracts(spark, tmp_path / "first", order_items=items), warehouse
    )
    late_extracts = create_extracts(
        spark,
        tmp_path / "late",
        payments=[{"order_id": "a", "payment_value": "5"}],
        reviews=[{"order_id": "b", "review_score": "unreadable"}],
    )
    merge_fact_increment(late_extracts, warehouse)
    (patch,) = warehouse.snapshot().tables[FACT.name].patches
    patch_df = spark.read.parquet(f"{warehouse.location}/{patch}")
    assert sorted(collect_tuples(patch_df.select(*FACT.key, "payment_value"))) == [
        ("a", 1, 5),
        ("a", 2, 5),
    ]


@pytest.mark.parametrize("began_by_merging", [False, True])
def test_fact_merge_fails_after_insert_only_load(
    spark, tmp_path, warehouse, began_by_merging
):
    if began_by_merging:
        merge_fact_increment(
            create_extracts(spark, tmp_path / "first", order_items=[make_item("b")]),
            warehouse,
        )
    extracts = create_extracts(spark, tmp_path, order_items=[make_item("a")])
    load_tables(extracts, warehouse, FACT)
    with pytest.raises(MissingLedgerError):
        merge_fact_increment(extracts, warehouse)


def test_order_export_merge_handles_out_of_order_batches(
    spark, awkward_folder, warehouse
):
    extracts = Extracts.from_parquet(spark, awkward_folder)
    for batch in (
        extracts.since(DEFAULT_CUTOFF),
        extracts.before(DEFAULT_CUTOFF),
        extracts,
    ):
        merge_order_exports(batch, warehouse)
    expected = run_reference_query("latest_order_state", awkward_folder)
    assert_same_table(warehouse.read(ORDER_STATE_TABLE), expected)
    first, second, replay = collect_records(
        warehouse.read(MERGE_AUDIT_TABLE).orderBy("version")
    )
    assert first["rows_inserted"] + second["rows_inserted"] == expected.num_rows
    assert second["rows_updated"] > 0
    assert replay["rows_inserted"] == replay["rows_updated"] == 0


def test_surrogate_keys_are_positive_unique_and_stable(spark, folder):
    keys = collect_records(query_assign_surrogate_keys(spark, folder))
    row_counts = {
        row["table_name"]: row
        for row in run_reference_query("star_growth", folder).to_pylist()
    }
    assert {(row["dimension"], row["business_id"]) for row in keys} == {
        (row["table_name"], row["key"][0])
        for row in run_reference_query("star_rows", folder).to_pylist()
        if row["table_name"] != FACT.name
    }
    assert len({(row["dimension"], row["surrogate_key"]) for row in keys}) == len(keys)
    assert sum(row["loaded_in_run"] == 1 for row in keys) == sum(
        row["early_rows"]
        for table_name, row in row_counts.items()
        if table_name != FACT.name
    )
    for row in keys:
        assert row["surrogate_key"] > 0
        assert row["earlier_key"] == (
            row["surrogate_key"] if row["loaded_in_run"] == 1 else None
        )


def test_keyed_fact_has_one_surrogate_key_per_known_business_id(spark, folder):
    keyed_df = query_publish_keyed_fact(spark, folder)
    assert_same_table(
        keyed_df.select(*FACT.columns), run_reference_query(FACT.name, folder)
    )
    for dimension in DIMENSIONS:
        (id_column,) = dimension.key
        known_ids = set(
            run_reference_query(dimension.name, folder)[id_column].to_pylist()
        )
        pairs = set(
            collect_tuples(keyed_df.select(id_column, id_column.replace("_id", "_key")))
        )
        assert all(
            (key != UNKNOWN_MEMBER_KEY) == (business_id in known_ids)
            for business_id, key in pairs
        )
        business_ids, keys = zip(*(pair for pair in pairs if pair[0] in known_ids))
        assert len(set(business_ids)) == len(set(keys)) == len(business_ids)


def test_large_batch_gets_unique_surrogate_keys_above_previous_max(spark):
    keys_df = generate_surrogate_keys(
        spark.range(300_000).selectExpr("string(id) AS business_id"), after=41
    )
    stats_df = keys_df.selectExpr(
        "count(DISTINCT surrogate_key)", "min(surrogate_key) > 41"
    )
    assert collect_tuples(stats_df) == [(300_000, True)]
