"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from galeworks.operators import skew
from galeworks.session import build_session
from tests.rough import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        f"-Dderby.system.home={tmp_dir}",
    ]
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_data(sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(sample_data, output_dir)
    return str(output_dir)


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
