"""Spark session and sample table fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dunlake.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from dunlake.session import get_or_create_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_source_files, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving time, which must not affect any result."""
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Tests do not need checksum files, large memory pages or verbose query plans.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables by disabling broadcast joins and lowering the hot key threshold."""
    session = spark.newSession()
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "spread_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with about 1,000 accounts."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def deliveries(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    """Write the sample tables in their original source file formats."""
    return write_source_files(sample_dir, tmp_path_factory.mktemp("deliveries"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of sample tables with enough accounts to evaluate a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables with boundary values, malformed data and duplicates, each split across several files."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1), n_files=3
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
