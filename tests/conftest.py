import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import SimulatedCrash
from tillroll.session import get_session
from tillroll.sources import filesystem
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Return a session that forces large-data query plans on small data, in a DST time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Denver")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data(tmp_path) -> Path:
    return tmp_path / "data"


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "out put"


@pytest.fixture
def warehouse(spark, output) -> Warehouse:
    return Warehouse(spark, str(output))


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Iterator:
    """Call with a path substring to make the next matching publish fail after writing its data."""
    create_file = filesystem.create_file
    pending_failures = []

    def create_file_or_fail(spark: SparkSession, path: str, text: str = "") -> None:
        if pending_failures and "_published" in path and pending_failures[0] in path:
            raise SimulatedCrash(pending_failures.pop())
        create_file(spark, path, text)

    monkeypatch.setattr(filesystem, "create_file", create_file_or_fail)
    yield pending_failures.append
    assert not pending_failures
