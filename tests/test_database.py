"""Test relational database loads with Spark's JDBC reader and writer mocked."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from martlet.plans.load import load_database
from martlet.plans.rehearsals import DEFAULT_CUTOFF
from martlet.plans.star import DerivedStar
from martlet.plans.tables import FACT, TABLES
from martlet.sources.extracts import Extracts
from martlet.storage.database import Database
from tests.support import assert_same_table, run_reference_query

# Dummy connection details: the database and account do not exist.
DATABASE = Database(
    "jdbc:example://nowhere/mart", {"password": "made-up"}, connections=3
)


@pytest.fixture
def extracts(spark, awkward_folder) -> Extracts:
    return Extracts.from_parquet(spark, awkward_folder)


@pytest.fixture
def inserts(spark, extracts, tmp_path, monkeypatch) -> list[tuple]:
    """Mock JDBC tables with Parquet folders and record each write's table name and options."""
    for table in TABLES:
        DerivedStar(extracts).table(table).limit(0).write.parquet(
            str(tmp_path / table.name)
        )
    calls = []

    def fake_jdbc_read(reader, url, name, properties):
        return reader.parquet(str(tmp_path / name))

    def fake_jdbc_write(writer, url, name, mode, properties):
        calls.append((name, properties))
        writer.parquet(str(tmp_path / name), mode)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    return calls


def test_second_load_inserts_new_keys_and_preserves_existing_rows(
    spark, extracts, inserts, awkward_folder, tmp_path
):
    for batch in (extracts.before(DEFAULT_CUTOFF), extracts):
        load_database(DerivedStar(batch), DATABASE)
    expected = run_reference_query("fact_after_two_loads", awkward_folder).drop_columns(
        "loaded_in_run"
    )
    assert_same_table(spark.read.parquet(str(tmp_path / FACT.name)), expected)

    options = {"batchsize": "5000", "fetchsize": "5000", "password": "made-up"}
    assert inserts == [(table.name, options) for table in TABLES] * 2
    assert inserts[-1][0] == FACT.name


def test_repr_omits_credentials_and_host():
    assert "made-up" not in repr(DATABASE)
    assert "nowhere" not in repr(DATABASE)
