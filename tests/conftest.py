"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from quakesift.settings import session_builder
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.side_by_side import ConcurrentTestRunner
from tests.support import new_session_with_config, touch_or_stop


def pytest_configure(config):
    config.pluginmanager.register(ConcurrentTestRunner())


@pytest.fixture(scope="session")
def root_session() -> SparkSession:
    session = (
        session_builder("quakesift tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Thousands of tiny queries run faster without the optimising (C2) JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark(request, root_session) -> SparkSession:
    """Return a session whose configuration is isolated to the current test."""
    return new_session_with_config(root_session, getattr(request, "param", {}))


@pytest.fixture(scope="session", autouse=True)
def stoppable_stores():
    with mock.patch("quakesift.sources.store.touch", touch_or_stop):
        yield


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )
