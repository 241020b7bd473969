"""Shared pytest fixtures for the Spark session and test extracts."""

import os
from pathlib import Path

import pytest

from martlet.session import session_builder
from martlet.storage.scratch import CHECKPOINT_DIR_KEY
from martlet.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("martlet-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone with daylight saving time: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(CHECKPOINT_DIR_KEY, str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def folder(request) -> str:
    """Parametrize tests over the realistic sample extracts and the small edge case extracts."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
