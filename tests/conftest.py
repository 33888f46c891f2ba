"""Shared Spark session and sample data fixtures."""

import os
from pathlib import Path

import pytest

from salesloom import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_star


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST transitions, since results must not depend on the time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_star(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_star(tmp_path_factory.mktemp("empty"), {})
