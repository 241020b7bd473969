"""End-to-end CLI tests, from CSV input to query results. All file contents are synthetic."""

import json

import pytest

from martlet import cli
from martlet.storage import files
from martlet.storage.warehouse import Warehouse
from tests.support import write_csv_files

ITEMS_CSV = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
a,1,p,s,2023-01-02 03:04:05,10,1
a,2,p,s,2023-01-02 03:04:05,10,1
b,1.5,p,s,2023-01-02 03:04:05,10,1
"""
PAYMENTS_CSV = """order_id,payment_sequential,payment_type,payment_installments,payment_value
a,1,voucher,1,22.25
"""


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_csv_files(
        tmp_path_factory.mktemp("csv"), order_items=ITEMS_CSV, payments=PAYMENTS_CSV
    )


@pytest.fixture(scope="module")
def location(spark, inputs, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        cli.main(
            ["load", "--input", inputs, "--warehouse", location, "--mode", "lenient"]
        )
        == 0
    )
    return location


def test_strict_load_fails_and_reports_invalid_value(spark, inputs, tmp_path, capsys):
    assert cli.main(["load", "--input", inputs, "--warehouse", str(tmp_path)]) == 1
    assert "1.5 in raw_order_items.order_item_id of b" in capsys.readouterr().err


def test_questions_command_prints_answers(location, tmp_path, capsys):
    assert (
        cli.main(["questions", "--warehouse", location, "--output", str(tmp_path)]) == 0
    )
    assert "44.5" in capsys.readouterr().out


def test_show_command_lists_and_prints_tables(location, capsys):
    assert cli.main(["show", "--warehouse", location]) == 0
    assert "load_audit\n  load_audit/" in capsys.readouterr().out
    assert cli.main(["show", "load_audit", "--warehouse", location]) == 0
    assert "rows_inserted" in capsys.readouterr().out
    assert cli.main(["show", "no_such_table", "--warehouse", location]) == 1


def test_runs_and_evaluates_ad_hoc_sql(location, tmp_path, capsys):
    sql = "SELECT sum(payment_value) FROM fact_order_items"
    assert cli.main(["sql", sql, "--warehouse", location]) == 0
    assert "44.50" in capsys.readouterr().out
    candidates_path = tmp_path / "candidates.json"
    candidates_path.write_text(
        json.dumps([{"name": "plain", "question_no": 1, "sql": sql}])
    )
    assert cli.main(["evaluate", str(candidates_path), "--warehouse", location]) == 0
    assert "correct" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        ["dashboard", "operations"],
        *(["analyze", name] for name in cli.ANALYSES),
        *(["publish", name] for name in cli.DATASETS),
        *(["model", name, "--cutoff", "2023-10-01"] for name in cli.MODELS),
    ],
    ids=lambda command: "-".join(command[:2]),
)
def test_job_runs_on_stored_star_with_empty_dimensions(
    spark, location, tmp_path, command
):
    assert cli.main([*command, "--warehouse", location, "--output", str(tmp_path)]) == 0
    assert Warehouse(spark, str(tmp_path)).snapshot().tables


@pytest.mark.parametrize(
    "command",
    [
        *(["update", name, "--format", "parquet"] for name in cli.EXTRACT_JOBS),
        *(["inspect", name, "--format", "parquet"] for name in cli.EXTRACT_REPORTS),
        *(["merge", name] for name in cli.MERGES),
        *(["uploads", name] for name in cli.UPLOAD_JOBS),
    ],
    ids=lambda command: "-".join(command[:2]),
)
def test_job_runs_on_empty_extracts(empty_folder, warehouse, command):
    assert (
        cli.main([*command, "--input", empty_folder, "--warehouse", warehouse.location])
        == 0
    )
    assert warehouse.snapshot().tables


@pytest.mark.parametrize("name", cli.STREAMS)
def test_stream_starts_with_empty_history(empty_folder, warehouse, tmp_path, name):
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--warehouse",
        warehouse.location,
    ]
    assert cli.main(["stream", name, "--history", empty_folder, *path_args]) == 0
    assert warehouse.snapshot().tables


def test_score_command_reports_missing_model(location, tmp_path, capsys):
    path_args = ["--warehouse", location, "--output", str(tmp_path)]
    assert cli.main(["score", "--since", "2023-01-01", *path_args]) == 1
    assert "no delivery_days model" in capsys.readouterr().err


def test_assigns_applies_and_compacts_surrogate_keys(
    spark, inputs, location, capsys, monkeypatch
):
    for _ in range(2):
        update_args = ["update", "surrogate_keys", "--input", inputs]
        assert cli.main([*update_args, "--warehouse", location]) == 0
    assert cli.main(["rekey", "--warehouse", location]) == 0
    assert "seller_key" in capsys.readouterr().out
    # Simulate a separate CLI run, which must not delete folders written by earlier runs.
    monkeypatch.setattr(files, "_OWN_FOLDERS", set())
    assert cli.main(["compact", "--warehouse", location]) == 0
    assert capsys.readouterr().out.count(f"{location}/dim_sellers_keys/") == 2
