"""Shared fixtures for the Spark session and test data folders."""

import logging
import os
from pathlib import Path

import pytest

from ordertrail.session import build_session
from tests import odd_shop
from tests.concurrency import pytest_pyfunc_call, run_concurrent_tests
from tests.shop import write_tables

__all__ = ["pytest_pyfunc_call", "run_concurrent_tests"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def make_data(tmp_path_factory):
    """Return a factory that writes the given rows to a new data folder. Other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="session")
def odd_data(make_data) -> str:
    return make_data(**odd_shop.TABLES)


@pytest.fixture(scope="session")
def empty_data(make_data) -> str:
    return make_data()


@pytest.fixture(scope="session")
def data_sets(data, large_data, odd_data, empty_data) -> dict[str, str]:
    return {"sample": data, "large": large_data, "odd": odd_data, "empty": empty_data}


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, "ordertrail")
    return caplog


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
