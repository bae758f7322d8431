"""Sources and sinks for streaming jobs, including replay of stored tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from lakeprep.sources import files
from lakeprep.sources.landing import PACKED_SCHEMA, Landing, is_packed
from lakeprep.sources.scratch import unique_scratch_path, temporary_scratch
from lakeprep.sources.zone import Zone

REPLAY_BATCHES = 3
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark skips files over a week older than the newest, which could drop late arrivals.
UNLIMITED_FILE_AGE = "36500d"

# Sentinel batch ID for a folder's zero-byte files, which are passed to the job on every batch.
EMPTY_FILES_BATCH_ID = -1


@dataclass(frozen=True)
class Destination:
    """Output zone, checkpoint location and trigger interval of a streaming job.

    A job restarted with the same config resumes from its checkpoint. Without an
    ``interval``, such as ``"1 minute"``, it processes all available data and then stops.
    """

    zone: Zone
    checkpoint: str
    interval: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        scratch_dir = unique_scratch_path(spark, "stream")
        return cls(
            Zone(spark, files.join(scratch_dir, "output")),
            files.join(scratch_dir, "checkpoint"),
        )

    def append(self, table: str, df: DataFrame) -> StreamingQuery:
        """Append the stream to a Snappy Parquet table, exactly once thanks to the commit log."""
        writer = df.writeStream.format("parquet")
        return self._start(
            writer.options(path=self.zone.path(table), compression="snappy")
        )

    def keep_current(self, table: str, totals_df: DataFrame) -> StreamingQuery:
        """Overwrite the table with the running totals after each micro-batch.

        The aggregation state is checkpointed, so an interrupted write can safely be retried.
        """

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.zone.write(table, batch_df)

        return self._start(
            totals_df.writeStream.outputMode("complete").foreachBatch(write_batch)
        )

    def for_each_batch(
        self, df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``batch_handler`` on each micro-batch. A restart may replay the last batch."""
        return self._start(df.writeStream.foreachBatch(batch_handler))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


@dataclass(frozen=True)
class Arrivals:
    """A stream of incoming landing files, either packed or as file paths under ``folder``."""

    stream: DataFrame
    folder: str | None = None

    def feed(
        self,
        destination: Destination,
        batch_handler: Callable[[Landing, int], None],
        *,
        by_table: bool = False,
    ) -> StreamingQuery:
        """Call ``batch_handler`` with a ``Landing`` and the batch ID for each micro-batch.

        Files are read as in a batch job, so a file of any size can be split across tasks. Spark
        emits no row for a zero-byte file, so these are found by listing the folder and are all
        passed again on every batch under ``EMPTY_FILES_BATCH_ID``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            with temporary_scratch(spark):
                if self.folder is None:
                    batch_handler(
                        Landing.from_packed(batch_df, by_table=by_table), batch_id
                    )
                    return
                paths = [row.path for row in batch_df.collect()]
                batch_handler(
                    Landing.from_empty_files(spark, self.folder), EMPTY_FILES_BATCH_ID
                )
                batch_handler(Landing.from_files(spark, self.folder, paths), batch_id)

        return destination.for_each_batch(self.stream, process_batch)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream the rows of existing and newly arriving Parquet files in a directory."""
    return _create_file_stream_reader(spark, schema, files_per_batch).parquet(path)


def read_landing_stream(
    spark: SparkSession, path: str, files_per_batch: int
) -> Arrivals:
    """Stream the files of a landing folder or packed table as they arrive.

    In a folder, Spark ignores files and directories whose names start with ``_`` or ``.``.
    """
    if is_packed(path):
        return Arrivals(
            read_parquet_stream(spark, path, PACKED_SCHEMA, files_per_batch)
        )
    reader = _create_file_stream_reader(spark, BINARY_FILE_SCHEMA, files_per_batch)
    files_df = reader.load(path, format="binaryFile", recursiveFileLookup=True)
    return Arrivals(files_df.select("path"), path)


def replay(spark: SparkSession, zone: str, table: str, schema: str) -> DataFrame:
    """Replay a stored table as a few micro-batches, to backfill or test a streaming job.

    A table with enough files is streamed in place. One with too few is first copied into more
    files, without a shuffle.
    """
    path = Zone(spark, zone).locate([table])[table]
    source_df = spark.read.schema(schema).parquet(path)
    if files.get_input_file_uris(source_df).count() < REPLAY_BATCHES:
        rows_per_file = math.ceil(source_df.count() / REPLAY_BATCHES)
        path = unique_scratch_path(spark, "replay")
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        source_df = spark.read.schema(schema).parquet(path)
    return read_parquet_stream(
        spark,
        path,
        schema,
        math.ceil(files.get_input_file_uris(source_df).count() / REPLAY_BATCHES),
    )


def _create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
