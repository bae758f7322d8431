"""Library settings and a SparkSession builder with the recommended job configuration."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    """A configurable size threshold that switches execution strategy without affecting results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Groups above this row count are split across tasks before ranking or computing running totals.
HOT_GROUP_ROWS = Threshold("spark.lakeprep.hotGroupRows", 100_000)

# Lines from compressed files above this size are repartitioned before parsing.
LARGE_FILE_BYTES = Threshold("spark.lakeprep.largeFileBytes", 8 * 1024 * 1024)

# Blocks above this record count use a similarity search instead of an all-pairs comparison.
MAX_BLOCK_RECORDS = Threshold("spark.lakeprep.crowdedBlockRecords", 24)

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions at runtime, even if that adds a shuffle later.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state retains every row seen, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Column names come from input files, so any ${...} in them must be treated literally.
    "spark.sql.variable.substitute": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings and any ``overrides``.

    The master, resources and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("lakeprep")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()
