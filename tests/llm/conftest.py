"""Spark session fixtures for the corpus operator tests."""

import pytest

from platterhouse.operators.side_tables import SIDE_TABLE_BYTES_SETTING
from platterhouse.operators.skew import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session that disables broadcasts, splits every hot key and uses small Arrow batches."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        SIDE_TABLE_BYTES_SETTING: -1,
        HOT_KEY_ROWS_SETTING: 2,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)
