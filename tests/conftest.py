import os

import pytest

from reelmatch.session import build_session
from reelmatch.sources.schemas import SCHEMAS
from tests import odd_tables
from tests.support import LARGE_SCALE_SETTINGS, settings, write_tables

# Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
QUICK_START_JVM = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark):
    """Force the query plans used for large inputs."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def any_scale(request, spark):
    """Run the test with both the small-input and the large-input query plans."""
    with settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "large_scale" else {}
    ):
        yield


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in SCHEMAS}
    )
