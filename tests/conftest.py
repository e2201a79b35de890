"""Shared fixtures for the SparkSession and the test data directories."""

import os
from pathlib import Path

import pytest

from smearlab.operators import ordering
from smearlab.session import get_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, tiny_dir):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), tiny_dir, odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"),
        tiny_dir,
        dict.fromkeys(odd_tables.generate_edge_case_rows(), []),
    )


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_ranges(monkeypatch):
    """Split even small inputs into many ranges to exercise running totals across range boundaries."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 5)
