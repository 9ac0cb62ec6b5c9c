"""Shared pytest fixtures for the Spark session and its configuration."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from footfall.session import get_session
from tests.support import LARGE_INPUT_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    return get_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(params=["plain", "as_if_large"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default settings, then again forcing the large, skewed table code paths."""
    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "as_if_large" else {}
    ):
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the code paths for large, skewed tables."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield
