"""Test that query plans for large tables return the same results as those for small tables."""

import pytest

from martlet import cli
from martlet.operators import joins
from martlet.plans import rehearsals
from martlet.plans import star as star_module
from martlet.plans.load import load_temporary
from martlet.plans.star import Star
from martlet.plans.tables import TABLES
from martlet.reports.questions import QUESTIONS
from martlet.streaming import alerts, loads, monitors
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_table,
    run_reference_query,
    get_final_plan,
    session_settings,
)

REPORTS = [
    *(question.answer for question in QUESTIONS.values()),
    *cli.ANALYSES.values(),
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def stored_star(spark, awkward_folder) -> Star:
    return Star.stored(load_temporary(spark, awkward_folder, *TABLES))


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_with_salted_joins_matches_stored_star(
    spark, awkward_folder, stored_star, monkeypatch, report
):
    expected = report(stored_star).toArrow()
    monkeypatch.setattr(star_module, "MAX_ROWS_PER_ORDER", 20)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = report(Star.derived(spark, awkward_folder))
        assert_same_table(result_df, expected)
        plan = get_final_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (rehearsals.query_reload_star_schema, "reload_audit"),
        (rehearsals.query_merge_latest_order_state, "latest_order_state"),
        (rehearsals.query_merge_late_rows_into_fact, "fact_changes"),
        (loads.query_stream_load_dim_orders, "streamed_orders"),
        (monitors.query_stream_revenue_monitor, "live_monthly_revenue"),
        (alerts.query_stream_overdue_orders, "overdue_orders"),
    ],
    ids=lambda value: value if isinstance(value, str) else "job",
)
def test_prefiltering_stored_tables_preserves_results(
    spark, awkward_folder, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "NARROWING_FACTOR", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 4)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_same_table(
            query(spark, awkward_folder), run_reference_query(statement, awkward_folder)
        )
