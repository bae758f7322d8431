"""Spark session fixtures that exercise the join strategies used for large corpora."""

import pytest
from pyspark.sql import SparkSession

from lakeprep.llm.frames import BROADCAST_THRESHOLD_BYTES


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark) -> SparkSession:
    """Return a session with broadcast joins disabled and a small Arrow batch size."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_BYTES.setting, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.crossJoin.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    return session


@pytest.fixture(params=["spark", "spark_without_broadcasts"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)
