"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from axlewatch.plans.warehouse import Warehouse
from axlewatch.session import build_session
from tests.awkward_fleet import write_edge_case_fleet

# The suite runs hundreds of jobs too short to benefit from the optimizing JIT or a large heap.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            # Use a time zone with daylight saving time to expose unintended conversions.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def fleet_dir(data_root: str) -> str:
    """Return the path to one month of data for a fleet of about 40 units."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small fleet dataset with edge-case rows added to every table."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(os.path.join(data_root, "sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
