"""Shared Spark session and configuration fixtures."""

import pytest

from nightlag import build_session
from nightlag.session import MAX_GROUP_ROWS_KEY
from tests.support import settings

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
}

# Force small inputs to use the query plans intended for very large, skewed data.
LARGE_DATA_CONF = {MAX_GROUP_ROWS_KEY: 12, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Simulate large data by splitting even small groups and disabling automatic broadcast joins."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, spark):
    """Run a test with both the small-data and the large-data query plans."""
    with settings(spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}):
        yield
