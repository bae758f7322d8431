"""Spark session and zone fixtures shared by all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakeprep import retail
from lakeprep.plans.clean import run_clean
from lakeprep.session import HOT_GROUP_ROWS, LARGE_FILE_BYTES, build_session
from lakeprep.sources import files
from tests.odd_zone import write_edge_case_zone
from tests.support import get_sample_zone_path, write_zone


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session that treats files over 1000 bytes as large and groups over 20 rows as hot.

    Automatic broadcast joins and implicit cross joins are disabled.
    """
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS.setting, 20)
    session.conf.set(LARGE_FILE_BYTES.setting, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.crossJoin.enabled", False)
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request) -> SparkSession:
    """Run a test with the default thresholds, and again on the large-input code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database() -> str:
    return files.unique_name("test")


@pytest.fixture(scope="session")
def small_zone() -> str:
    return get_sample_zone_path("sf0.001")


@pytest.fixture(scope="session")
def medium_zone() -> str:
    return get_sample_zone_path("sf0.01")


@pytest.fixture(scope="session")
def cleaned_zone(spark, small_zone, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("cleaned"))
    run_clean(spark, small_zone, output_dir, retail.TABLES)
    return output_dir


@pytest.fixture(scope="session")
def odd_zone(tmp_path_factory) -> str:
    return write_edge_case_zone(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_zone(tmp_path_factory) -> str:
    return write_zone(tmp_path_factory.mktemp("empty"))
