import os
from pathlib import Path

import pytest

from ringrank.operators.groups import CROWDED_ROWS_SETTING
from ringrank.operators.lookups import BROADCAST_BYTES_CONF_KEY
from ringrank.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import spark_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ringrank tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs that do not benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Use a time zone with DST so that unintended conversions show up in the results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), aux_config=[])


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes input tables (empty if omitted) and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def crowded(spark):
    """Force skewed-group splitting, multiple partitions and shuffle joins on small inputs."""
    options = {
        CROWDED_ROWS_SETTING: "6",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, options):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Treat every table whose size is checked as too large to broadcast."""
    with spark_settings(spark, {BROADCAST_BYTES_CONF_KEY: "0"}):
        yield
