"""Shared fixtures for the Spark session, temporary warehouses and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.tables import Warehouse
from tests import odd_data
from tests.helpers import make_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving time, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""
    return lambda schema, *rows: make_frame(spark, schema, rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return a directory of datasets large enough for statistical assertions."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Return a copy of the smallest datasets with handwritten edge cases and skewed keys added."""
    return odd_data.write_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory):
    return odd_data.write_empty_datasets(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(params=["odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
