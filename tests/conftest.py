"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.samples import write_edge_case_tables
from tillwatch.queries.datasets import read
from tillwatch.session import MAX_BROADCAST_BYTES, MIN_TASK_ROWS, get_session
from tillwatch.sources.tables import Table

SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-Xmn400m",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "3g",
            # Tests run many tiny jobs, which don't benefit from large pages or full JIT compilation.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": " ".join(SHORT_JOB_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small data: split groups and disable broadcast joins."""
    settings = {
        MIN_TASK_ROWS: 5,
        MAX_BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default settings and with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def ledger(spark: SparkSession, awkward_dir: str) -> DataFrame:
    return read(spark, awkward_dir, "txn_ledger")


@pytest.fixture
def feed(spark: SparkSession, awkward_dir: str) -> DataFrame:
    return read(spark, awkward_dir, "txn_feed")


@pytest.fixture
def table_at(spark: SparkSession, tmp_path: os.PathLike) -> Callable[[str], Table]:
    """Return a factory for named tables in the test's temporary directory."""
    return lambda name: Table(spark, f"{tmp_path}/{name}")
