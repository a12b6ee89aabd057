import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterworks.operators.relations import BROADCAST_BYTES_CONF
from meterworks.operators.skew import HOT_KEY_ROWS_CONF
from meterworks.session import create_session_builder
from meterworks.sinks.warehouse import Warehouse
from tests.messy_tables import generate_messy_tables
from tests.tables import write_tables

# Reduce per-job overhead, since the tests run many tiny jobs.
_FAST_TEST_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.ui.showConsoleProgress": "false",
}
# Force large-table query plans on small tables, and use a time zone with daylight saving time.
_LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "150",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config(map=_FAST_TEST_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in _LARGE_SCALE_CONF}
    for key, value in _LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)
