"""Shared fixtures for the Spark session and input tables."""

import pytest

from scoreloom.runtime import build_session
from scoreloom.sources.folders import Folder
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone far from UTC, to catch time zone dependencies."""
    session = build_session(
        "scoreloom-tests",
        "local[*]",
        **{
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": False,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)
