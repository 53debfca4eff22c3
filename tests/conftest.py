import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sunledger.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.helpers import write_inputs

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, which costs more than it saves on many tiny jobs.
        "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 {_JVM_OPTIONS}",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset with a few dozen inverters."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a sample dataset with a few hundred inverters, enough to evaluate the models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with ties, nulls, duplicates and boundary values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    """Path to a temporary output directory for a job."""
    return str(tmp_path / "out")
