"""Shared SparkSession and dataset fixtures."""

import os

import pytest

from tallylake.operators.joins import MAX_BROADCAST_BYTES
from tallylake.operators.skew import MIN_SPLIT_ROWS_CONF
from tallylake.session import build_session, overriding
from tests.awkward import generate_edge_case_tables
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC SparkSession, since results must not depend on the session time zone."""
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        # Listing local directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Lower thresholds so small tables use the code paths for skewed keys and large dimensions."""
    with overriding(spark, {MIN_SPLIT_ROWS_CONF: "8", MAX_BROADCAST_BYTES: "0"}):
        yield


@pytest.fixture(params=["ordinary", "huge"])
def at_either_size(request):
    """Run a test once with the default thresholds and once with `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def small_dataset():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dataset():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
