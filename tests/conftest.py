"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spokewise.operators.skew import MIN_ROWS_SETTING
from spokewise.session import build_session, default_setting
from tests.hostile_tables import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session whose time zone has DST and a half-hour offset, neither of which may affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the test tables at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def hostile_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset and return its directory."""
    output_dir = str(tmp_path_factory.mktemp("hostile"))
    write_tables(spark, output_dir, seed=1)
    return output_dir


@pytest.fixture(params=["ordinary", "hostile"])
def data_dir(request: pytest.FixtureRequest, data_root: str, hostile_dir: str) -> str:
    """Run a test twice: on the standard dataset and on the edge-case dataset."""
    return hostile_dir if request.param == "hostile" else f"{data_root}/sf0.01"


@pytest.fixture(params=[10**9, 0], ids=["whole", "split"])
def whole_and_split(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with no keys treated as skewed, and with no minimum row count for splitting a key."""
    with default_setting(spark, MIN_ROWS_SETTING, request.param):
        yield
