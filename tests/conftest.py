"""Shared fixtures for Spark sessions and sample tables."""

import os
from pathlib import Path

import pytest

from platterhouse.operators import components, proximity, side_tables, skew, spelling
from platterhouse.session import start_session
from platterhouse.storage.scratch import SHARED_FOLDER_SETTING
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = start_session("local[*]", settings)
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-table code paths on small inputs and uses a time zone far from UTC."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/St_Johns",
        skew.HOT_KEY_ROWS_SETTING: 2,
        proximity.DENSE_CUBE_THRESHOLD_SETTING: 3,
        side_tables.SIDE_TABLE_BYTES_SETTING: -1,
        spelling.MAX_SIGNATURE_TEXTS_SETTING: 3,
        components.BATCHES_SETTING: 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
