"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from blotter.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    """Return a directory containing the small tables with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), base=small_dir, **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
