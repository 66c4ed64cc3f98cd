"""Shared fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from txnscore.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session in a time zone with daylight saving. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data_dir():
    """Path to the smallest sample dataset, for end-to-end job tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def regular_data_dir():
    """Path to a sample dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    """Path to the regular sample and, if available, an edge-case sample with many nulls and duplicates."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / request.param
    if request.param == "odd" and not sample_dir.exists():
        pytest.skip("there is no sample of odd rows")
    return str(sample_dir)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate query plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
