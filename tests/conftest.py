"""Fixtures for the shared Spark session and the test input and output directories."""

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session, session_settings
from tests.dirty_data import write_dirty_tables
from tests.support import LARGE_DATA_SETTINGS, InputFolder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -Xmn300m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Reduce overhead for the many small jobs: skip verbose plan descriptions and per-stream class loaders.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        # One test simulates shuffle output loss far more often than it would occur on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "50",
        # A time zone with DST exposes accidental conversions of wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(spark, tmp_path) -> InputFolder:
    """Return an empty directory for a test's input tables."""
    return InputFolder(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def dirty(spark, tmp_path_factory) -> InputFolder:
    folder = InputFolder(tmp_path_factory.mktemp("dirty"))
    write_dirty_tables(folder)
    return folder


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
