"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of tables generated at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the scale factor 0.1 directory, for estimates and models that need more rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with the generated tables' schemas and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
