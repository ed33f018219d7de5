"""Shared pytest fixtures for the Spark session, test data and configuration overrides."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowtide.location import Location
from rowtide.session import (
    BROADCAST_ROWS,
    BUCKET_ROWS,
    DELIVERY_ROWS_PER_CORE,
    HOT_KEY_PERCENT,
    HOT_KEY_ROWS,
    build_session,
    configured,
)
from tests import hard_cases
from tests.rows import JobHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A UTC+05:45 time zone exposes any job that confuses local hours with UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", "local[*]", **conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hard_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hard_cases")
    hard_cases.write_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def given(folder) -> JobHarness:
    return JobHarness(folder)


@pytest.fixture(scope="session")
def large_settings(spark) -> dict[str, str]:
    """Settings that force large-data code paths on small inputs: hot-key splitting, no broadcasts, multiple deliveries."""
    return {
        HOT_KEY_ROWS.key: "5",
        HOT_KEY_PERCENT.key: "10",
        BROADCAST_ROWS.key: "0",
        BUCKET_ROWS.key: "20",
        DELIVERY_ROWS_PER_CORE.key: str(
            max(1, 280 // spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture
def as_if_large(spark, large_settings) -> Iterator[None]:
    with configured(spark, large_settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
