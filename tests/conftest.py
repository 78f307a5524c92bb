"""Shared Spark session and test data fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from levyline.session import build_session
from tests import made_up
from tests.sessions import LARGE_DATA_CONF, session_settings

# The tests run thousands of tiny jobs, which do not benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the query plans for large, skewed data regardless of input size."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-data and the large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with nulls, duplicates, ties, malformed records and one skewed taxpayer key."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table except the run schedule is empty."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), {"load_runs": made_up.RUNS}
    )
