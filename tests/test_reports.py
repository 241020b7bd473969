"""Tests for questions, dashboards, datasets and ad hoc SQL over a stored star schema."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martlet.analytics.payments import allocate_payments
from martlet.analytics.revenue import revenue_cube
from martlet.analytics.sellers import scorecard
from martlet.plans import datasets
from martlet.plans.incremental import merge_star_increment
from martlet.plans.load import load_tables, load_temporary
from martlet.plans.rehearsals import DEFAULT_CUTOFF
from martlet.plans.star import DerivedStar, MissingColumnError, Star, StoredStar
from martlet.plans.tables import DIM_PRODUCTS, FACT, TABLES
from martlet.reports import evaluation, metrics
from martlet.reports.dashboards import TREND, refresh_dashboard
from martlet.reports.evaluation import Candidate, evaluate_candidates, run_sql
from martlet.reports.publishing import ReportError
from martlet.reports.questions import (
    QUESTIONS_TABLE,
    answer_questions,
    compare_answers_across_schemas,
)
from martlet.reports.views import query_expose_star_to_sql, register_views
from martlet.sources.catalog import LEGACY_COLUMN_NAMES
from martlet.sources.extracts import Extracts
from martlet.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
    create_extracts,
    get_final_plan,
    collect_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def loaded(spark, awkward_folder):
    return load_temporary(spark, awkward_folder, *TABLES)


@pytest.fixture(scope="module")
def reloaded_star(spark, awkward_folder):
    """Load a star twice, so an order's late-arriving items have newer payments than its early ones."""
    extracts = Extracts.from_parquet(spark, awkward_folder)
    warehouse = Warehouse.temporary(spark)
    for batch in (extracts.before(DEFAULT_CUTOFF), extracts):
        load_tables(batch, warehouse, *TABLES)
    return Star.stored(warehouse)


@pytest.fixture
def small_star(spark, tmp_path):
    """Build a star with a two-item order paid 10.00, an order paid 20.00, and an unpaid order."""
    items = [
        ("a", "1", None, None),
        ("a", "2", None, "2023-02-28 23:59:59"),
        ("b", "1", "s1", "2023-01-01 00:00:00"),
        ("c", "1", "s2", "2023-03-01 00:00:00"),
    ]
    columns = ("order_id", "order_item_id", "seller_id", "shipping_limit_date")
    payments = [
        {"order_id": "a", "payment_value": "10"},
        {"order_id": "b", "payment_value": "20"},
    ]
    order_items = [dict(zip(columns, values)) for values in items]
    return DerivedStar(
        create_extracts(spark, tmp_path, order_items=order_items, payments=payments)
    )


def test_revenue_counts_payment_once_per_item(small_star):
    assert collect_tuples(metrics.total_revenue(small_star)) == [(40,)]


def test_top_sellers_sort_null_revenue_first_and_null_seller_last_on_ties(small_star):
    top_sellers = collect_tuples(metrics.top_sellers_by_revenue(small_star))
    assert top_sellers == [("s2", None), ("s1", 20), (None, 20)]


def test_null_month_sorts_last(small_star):
    months = [month for month, _ in collect_tuples(metrics.monthly_revenue(small_star))]
    assert months == [
        datetime(2023, 1, 1),
        datetime(2023, 2, 1),
        datetime(2023, 3, 1),
        None,
    ]


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (metrics.orders_by_month, "month", False),
        (metrics.order_value_by_review_score, "review_score", False),
        (metrics.freight_by_installments, "payment_installments", False),
        (metrics.revenue_by_customer_state, "revenue", True),
    ],
)
def test_sorted_reports_treat_null_as_largest(
    spark, sample_folder, report, column, descending
):
    values = [
        row[column]
        for row in collect_records(report(Star.derived(spark, sample_folder)))
    ]
    assert len(values) > 5
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=descending
    )


def test_top_n_query_prunes_columns_and_avoids_global_sort(loaded):
    plan = get_final_plan(metrics.top_sellers_by_revenue(Star.stored(loaded)))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<seller_id:string,payment_value:decimal(18,2)>" in plan


def test_answers_are_stored_with_their_schema_and_question_text(loaded, warehouse):
    answer_questions(loaded, warehouse)
    assert warehouse.read("question_05").columns == ["month", "revenue"]
    questions = collect_records(warehouse.read(QUESTIONS_TABLE).orderBy("question_no"))
    assert [row["question_no"] for row in questions] == list(range(1, 12))
    assert all(warehouse.snapshot().has(row["table_name"]) for row in questions)


def test_failed_question_is_named_in_error_and_nothing_is_stored(
    spark, awkward_folder, warehouse
):
    without_customers = load_temporary(spark, awkward_folder, DIM_PRODUCTS, FACT)
    with pytest.raises(ReportError, match="question_11.*dim_customers"):
        answer_questions(without_customers, warehouse)
    assert warehouse.snapshot().tables == {}


def test_dashboard_refresh_overwrites_previous_datasets(
    loaded, warehouse, awkward_folder
):
    refresh_dashboard(TREND, loaded, warehouse)
    refresh_dashboard(TREND, loaded, warehouse)
    assert len(warehouse.snapshot().tables) == len(TREND.charts)
    expected = run_reference_query("monthly_revenue", awkward_folder)
    assert_same_table(warehouse.read("trend_monthly_revenue"), expected)


def test_legacy_column_name_is_used_only_as_fallback(loaded):
    fact_df = loaded.read(FACT.name)
    schema_variants = {
        "legacy": fact_df.withColumnsRenamed(LEGACY_COLUMN_NAMES),
        "both": fact_df.selectExpr(
            "*", *(f"NULL AS {name}" for name in LEGACY_COLUMN_NAMES.values())
        ),
    }
    answers = collect_records(compare_answers_across_schemas(schema_variants))
    for variant, names in (
        ("legacy", LEGACY_COLUMN_NAMES.values()),
        ("both", LEGACY_COLUMN_NAMES),
    ):
        assert {
            row["column_used"] for row in answers if row["layout"] == variant
        } == set(names)
    distinct_answers = {
        (row["question_no"], row["label"], row["value"]) for row in answers
    }
    assert len(distinct_answers) * 2 == len(answers)


def test_missing_column_error_lists_current_and_legacy_names(loaded):
    star = StoredStar(lambda name: loaded.read(name).drop("shipping_limit_date"))
    with pytest.raises(
        MissingColumnError, match="shipping_limit_date or shipping_date_limit"
    ):
        metrics.monthly_revenue(star)
    assert metrics.total_orders(star).first().total_orders > 0


def test_stored_star_datasets_match_reference_queries(
    loaded, warehouse, awkward_folder
):
    star = Star.stored(loaded)
    items_df = datasets.publish_item_dataset(star, warehouse)
    assert_same_table(items_df, run_reference_query("item_dataset", awkward_folder))
    orders_df = datasets.publish_order_dataset(star, warehouse)
    assert_same_table(orders_df, run_reference_query("order_dataset", awkward_folder))


def test_order_with_conflicting_items_uses_last_item_values(reloaded_star):
    columns = ("order_id", "customer_id", "payment_value", "review_score")
    items = collect_tuples(
        reloaded_star.table(FACT).orderBy("order_item_id").select(*columns)
    )
    last_items = {item[0]: item for item in items}
    assert len(set(items)) > len(last_items)
    assert sorted(collect_tuples(reloaded_star.orders(*columns)), key=str) == sorted(
        last_items.values(), key=str
    )
    customer_ids = {item[1] for item in items} - {None}
    assert collect_tuples(metrics.total_customers(reloaded_star)) == [
        (len(customer_ids),)
    ]


def test_order_with_conflicting_items_counts_once_in_cube(reloaded_star):
    dimensions = ("month", "product_category_name", "customer_state", "payment_type")
    reference_cube = datasets.item_dataset(reloaded_star).cube(*dimensions)
    expected_df = reference_cube.agg(
        F.grouping_id(), F.count_distinct("order_id"), F.sum("payment_value")
    )
    cube_df = revenue_cube(reloaded_star).select(
        *dimensions, "rolled_up", "orders", "revenue"
    )
    assert set(collect_tuples(cube_df)) == set(collect_tuples(expected_df))


def test_payments_and_scores_count_once_per_order_after_reload(reloaded_star):
    allocated_df = (
        allocate_payments(reloaded_star).groupBy("order_id").sum("allocated_value")
    )
    assert dict(collect_tuples(allocated_df)) == dict(
        collect_tuples(reloaded_star.orders("order_id", "payment_value"))
    )
    seller_orders_df = reloaded_star.items("seller_id", "order_id").distinct()
    scores_df = seller_orders_df.join(
        reloaded_star.orders("order_id", "review_score"), "order_id"
    )
    expected = dict(collect_tuples(scores_df.groupBy("seller_id").avg("review_score")))
    actual = dict(
        collect_tuples(scorecard(reloaded_star).select("seller_id", "average_score"))
    )
    assert actual == pytest.approx({seller: expected.get(seller) for seller in actual})


def test_sql_views_match_reports_on_patched_star(spark, awkward_folder, warehouse):
    extracts = Extracts.from_parquet(spark, awkward_folder)
    session = spark.newSession()
    for increment in (extracts.before(DEFAULT_CUTOFF), extracts.since(DEFAULT_CUTOFF)):
        merge_star_increment(increment, warehouse)
    assert warehouse.snapshot().tables[FACT.name].patches
    register_views(session, warehouse.location)
    assert_same_table(
        session.sql(f"SELECT * FROM {FACT.name}"),
        run_reference_query(FACT.name, awkward_folder),
    )
    state_revenue_df = session.sql(
        """SELECT customer_state, sum(payment_value) AS revenue
        FROM fact_order_items JOIN dim_customers USING (customer_id) GROUP BY 1"""
    )
    expected_df = metrics.revenue_by_customer_state(Star.stored(warehouse))
    assert_same_rows(collect_records(state_revenue_df), collect_records(expected_df))


def test_views_are_profiled_before_and_after_merge(spark, awkward_folder):
    profiles = collect_records(query_expose_star_to_sql(spark, awkward_folder))
    changes = run_reference_query("star_changes", awkward_folder).to_pylist()
    assert len(profiles) == 76
    for profile in profiles:
        rows = [row for row in changes if row["table_name"] == profile["table_name"]]
        values = [
            value for row in rows if (value := row[profile["column_name"]]) is not None
        ]
        if profile["phase"] == "before":
            assert profile["visible_rows"] == sum(
                row["change_type"] != "inserted" for row in rows
            )
        else:
            assert (profile["visible_rows"], profile["filled_values"]) == (
                len(rows),
                len(values),
            )
            assert profile["amount_total"] == (
                sum(values) if "decimal" in profile["data_type"] else None
            )


def test_month_filter_prunes_item_dataset_partitions(small_star, warehouse):
    datasets.publish_item_dataset(small_star, warehouse)
    january_df = warehouse.read(datasets.ITEM_DATASET).filter(
        "month = TIMESTAMP_NTZ '2023-01-01'"
    )
    assert "PartitionFilters: [isnotnull(month" in get_final_plan(january_df)
    assert collect_tuples(january_df.select("order_id")) == [("b",)]


def test_ad_hoc_sql_supports_ctes_comments_and_braces(spark, small_star):
    sql = """WITH paid AS (SELECT * FROM Fact_Order_Items WHERE payment_value > 0)
        SELECT DISTINCT order_id || '{}' AS name FROM paid ORDER BY name DESC -- latest first"""
    assert collect_tuples(run_sql(spark, small_star, sql)) == [("b{}",), ("a{}",)]
    assert spark.catalog.listTables() == []


def test_candidate_evaluation_propagates_cluster_failures(
    spark, small_star, monkeypatch
):
    def simulate_executor_loss(*_):
        raise PySparkException("made-up loss of an executor")

    monkeypatch.setattr(evaluation, "run_sql", simulate_executor_loss)
    with pytest.raises(PySparkException, match="made-up loss"):
        evaluate_candidates(spark, small_star, [Candidate("fine", 1, "SELECT 40")])


def test_every_stored_candidate_gets_one_verdict(spark, sample_folder):
    results = collect_records(
        evaluation.query_evaluate_candidate_queries(spark, sample_folder)
    )
    candidates = evaluation.read_candidates(
        spark, f"{sample_folder}/candidate_queries.parquet"
    )
    assert [row["candidate_no"] for row in results] == [
        candidate.candidate_no for candidate in candidates
    ]
    assert len({row["verdict"] for row in results}) == 6


def test_candidates_are_scored_by_query_results(spark, small_star, tmp_path):
    file = tmp_path / "raw_payments.parquet"
    # These synthetic queries imitate SQL generated by an assistant.
    monthly_sql = """SELECT trunc(date(shipping_limit_date), 'MM'), sum(payment_value)
        FROM fact_order_items"""
    cases = {
        "other types": (
            5,
            f"{monthly_sql} GROUP BY 1 ORDER BY 1; -- done",
            "correct",
            1.0,
        ),
        "backwards": (
            5,
            f"{monthly_sql} GROUP BY 1 ORDER BY 1 DESC",
            "wrong_order",
            0.5,
        ),
        "no text": (1, None, "failed", 0.0),
        "no question": (None, "SELECT 40", "unknown_question", 0.0),
        "escapes its brackets": (1, "SELECT 40) EXCEPT (SELECT 1", "failed", 0.0),
        "reads a file": (
            1,
            f"SELECT 38 + (SELECT count(*) FROM parquet.`{file}`)",
            "failed",
            0.0,
        ),
        "one month of four": (
            5,
            f"{monthly_sql} WHERE order_id = 'b' GROUP BY 1",
            "wrong_rows",
            0.4,
        ),
        "right twice": (2, "SELECT 3 UNION ALL SELECT 3.0", "wrong_rows", 2 / 3),
        "all columns": (2, "SELECT * FROM fact_order_items", "wrong_columns", 0.0),
        "unknown column": (
            1,
            "SELECT sum(turnover) FROM fact_order_items",
            "failed",
            0.0,
        ),
        "fails to run": (
            1,
            "SELECT sum(int(order_id)) FROM fact_order_items",
            "failed",
            0.0,
        ),
        "command": (1, "CREATE TEMPORARY VIEW leak AS SELECT 40", "failed", 0.0),
    }
    candidates = [
        Candidate(name, question_no, sql)
        for name, (question_no, sql, _, _) in cases.items()
    ]
    evaluated_df = evaluate_candidates(spark, small_star, candidates)
    scores_df = evaluated_df.select("candidate", "verdict", "score")
    assert collect_tuples(scores_df) == [
        (name, *case[2:]) for name, case in cases.items()
    ]
    assert spark.catalog.listTables() == []
