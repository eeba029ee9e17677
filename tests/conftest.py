"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from uuid import uuid4

import pytest

from reelmart.session import build_session, overridden
from reelmart.storage.warehouse import Warehouse
from tests.odd_site import generate_edge_case_tables
from tests.support import write_sources

# The JVM's optimising compiler costs more than it saves on thousands of tiny jobs.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path_factory) -> Warehouse:
    """Return a new, empty database."""
    return Warehouse(
        spark, f"test_{uuid4().hex}", str(tmp_path_factory.mktemp("warehouse"))
    )


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


def _sample_data(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset of about 5,000 ratings."""
    return _sample_data("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to about 50,000 ratings, enough to evaluate models and estimates."""
    return _sample_data("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write a small dataset with nulls, duplicates, hot keys and extreme values throughout."""
    return write_sources(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset in which every source table is empty."""
    return write_sources(tmp_path_factory.mktemp("empty"), {})
