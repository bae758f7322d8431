"""Streaming jobs that process landing files.

Results are independent of file arrival order and micro-batch boundaries.
"""

from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.functions.names import quoted
from lakeprep.operators.joins import lookup, union_all
from lakeprep.operators.outliers import fences, is_outside
from lakeprep.operators.reshape import create_literal_df
from lakeprep.plans.deliveries import open_catalog_table, run_catalog_upsert
from lakeprep.plans.ingest import FILE_REPORT, infer_table_layouts, write_file_report
from lakeprep.plans.outliers import extract_check_values
from lakeprep.sources import files
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.landing import (
    IGNORED,
    PACKED_SCHEMA,
    PACKED_TABLE,
    REJECTED_STATUSES,
    Landing,
    extract_table_rows,
)
from lakeprep.sources.logged_table import LoggedTable
from lakeprep.sources.zone import BATCH_MARK, FILE_MARK, Zone, write_table
from lakeprep.streaming.runner import (
    EMPTY_FILES_BATCH_ID,
    Arrivals,
    Destination,
    replay,
)

ALERTS_TABLE = "outlier_alerts"
QUALITY_TABLE = "delivery_quality"
QUALITY_WINDOW_DAYS = 7


def start_ingest(stream: Arrivals, destination: Destination) -> StreamingQuery:
    """Append each file's records to its raw zone table, with a ``_source_file`` lineage column.

    Each micro-batch writes its own partition of the tables and the file report and overwrites it on
    retry, so every file is loaded exactly once. Rejected files are reported and skipped.
    """
    zone = destination.zone

    def ingest_batch(landing: Landing, batch_id: int) -> None:
        partition = f"{BATCH_MARK}={batch_id}"
        report_df = write_file_report(
            landing, files.join(zone.root, FILE_REPORT, partition)
        )
        layouts = infer_table_layouts(report_df)
        records_df = landing.records()

        def write_batch_partition(table_name: str) -> None:
            table_df = extract_table_rows(
                records_df, table_name, layouts[table_name], f"file_path AS {FILE_MARK}"
            )
            write_table(table_df, files.join(zone.path(table_name), partition))

        run_concurrently(report_df.sparkSession, write_batch_partition, layouts)

    return stream.feed(destination, ingest_batch, by_table=True)


def start_outlier_alerts(
    stream: Arrivals, raw_sales_df: DataFrame, destination: Destination
) -> StreamingQuery:
    """Append an alert for each incoming price or quantity outside the historical outlier bounds.

    The bounds are computed on the first start and stored with the checkpoint, so new data and
    restarts do not change them. Each micro-batch writes its own partition of the alerts table.
    """
    spark = destination.zone.spark
    keys = ["column_name", "segment"]
    bounds_path = files.join(destination.checkpoint, "fences")
    if not files.is_complete(spark, bounds_path):
        history_df = extract_check_values(raw_sales_df, retail.SALES_CHECK)
        write_table(fences(history_df, keys, "value"), bounds_path)

    def write_alerts(landing: Landing, batch_id: int) -> None:
        sales_df = landing.deliveries(retail.VENTA)
        lineage_columns = ["file_path", "line_no"]
        values_df = extract_check_values(
            sales_df, retail.SALES_CHECK, *lineage_columns
        ).select(*lineage_columns, *keys, "value")
        bounds_df = values_df.sparkSession.read.parquet(bounds_path)
        alerts_df = lookup(values_df, bounds_df.drop("n", "q1", "q3"), keys).filter(
            is_outside()
        )
        # Files read from a directory can have more lines than packed files, so they need bigint.
        line_no = F.col("line_no").cast("bigint" if stream.folder else "int")
        path = files.join(
            destination.zone.path(ALERTS_TABLE), f"{BATCH_MARK}={batch_id}"
        )
        write_table(alerts_df.withColumn("line_no", line_no), path)

    return stream.feed(destination, write_alerts)


def start_quality_monitor(stream: Arrivals, destination: Destination) -> StreamingQuery:
    """Maintain per-table data quality metrics over a seven-day window that slides daily.

    Daily counts are stored with the checkpoint and rolled up into the overlapping windows, so each
    record is aggregated once rather than seven times. Each micro-batch adds its counts to the
    previous batch's state and writes to a separate directory, which makes retries idempotent.
    """
    spark = destination.zone.spark
    count_columns = ["file_count", "rejected_count", "record_count", "malformed_count"]
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*count_columns, "cells", "filled")
    ]

    def get_state_path(state_id: int | str) -> str:
        return files.join(destination.checkpoint, f"daily_counts_{state_id}")

    def union_with_state(df: DataFrame, state_id: int | str) -> DataFrame:
        has_state = files.is_complete(spark, get_state_path(state_id))
        return (
            df.unionByName(spark.read.parquet(get_state_path(state_id)))
            if has_state
            else df
        )

    def update_metrics(landing: Landing, batch_id: int) -> None:
        events_df = _build_quality_events(landing)
        if batch_id == EMPTY_FILES_BATCH_ID:
            write_table(
                events_df.groupBy("table_name", "day").agg(*sum_exprs),
                get_state_path("empty"),
            )
            return
        cumulative_df = (
            union_with_state(events_df, (batch_id - 1) % 2)
            .groupBy("table_name", "day")
            .agg(*sum_exprs)
        )
        daily_df = union_with_state(
            write_table(cumulative_df, get_state_path(batch_id % 2)), "empty"
        )
        window_starts = F.explode(
            F.sequence(F.date_sub("day", QUALITY_WINDOW_DAYS - 1), "day")
        )
        window_groups = daily_df.withColumn("window_start", window_starts).groupBy(
            "table_name", "window_start"
        )
        null_pct = "try_divide(100 * (cells - filled), cells) AS null_pct"
        metrics_df = window_groups.agg(*sum_exprs).selectExpr(
            "table_name", "window_start", *count_columns, null_pct
        )
        destination.zone.write(QUALITY_TABLE, metrics_df)

    return stream.feed(destination, update_metrics)


def start_catalog_upsert(
    stream: Arrivals, catalog: LoggedTable, destination: Destination
) -> StreamingQuery:
    """Upsert each micro-batch's product records into the catalog.

    An older record never overwrites a newer one, so replaying a batch is idempotent.
    """
    return stream.feed(
        destination, lambda landing, _: run_catalog_upsert(catalog, landing)
    )


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing files into raw tables and return the ingested counts per file."""
    destination = Destination.scratch(spark)
    start_ingest(_replay_landing_files(spark, folder), destination).awaitTermination()
    return count_records_per_file(destination.zone)


def stream_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check streamed landing files against historical sales bounds and return all alerts."""
    destination = Destination.scratch(spark)
    history_df = Zone(spark, folder).read("venta")
    start_outlier_alerts(
        _replay_landing_files(spark, folder), history_df, destination
    ).awaitTermination()
    return destination.zone.read(ALERTS_TABLE)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing files and return the final seven-day data quality metrics."""
    destination = Destination.scratch(spark)
    start_quality_monitor(
        _replay_landing_files(spark, folder), destination
    ).awaitTermination()
    return destination.zone.read(QUALITY_TABLE)


def stream_upsert_producto(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed price lists into the cleaned product catalog and return its final state."""
    destination = Destination.scratch(spark)
    catalog = open_catalog_table(
        Warehouse.scratch(spark), destination.zone.root, folder
    )
    start_catalog_upsert(
        _replay_landing_files(spark, folder), catalog, destination
    ).awaitTermination()
    return catalog.read().selectExpr(
        *retail.PRODUCTO.cleaned_types, "file_path AS source_file"
    )


def count_records_per_file(raw_zone: Zone) -> DataFrame:
    """Count records and non-null fields per file in a zone populated by :func:`start_ingest`."""
    empty_df = create_literal_df(
        raw_zone.spark, [], "file_path string, table_name string, filled int"
    )

    def count_non_null_fields(table_name: str, df: DataFrame) -> DataFrame:
        data_columns = [
            name for name in df.columns if name not in (FILE_MARK, BATCH_MARK)
        ]
        non_null_count = F.expr(
            " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in data_columns)
        )
        return df.select(FILE_MARK, F.lit(table_name), non_null_count).toDF(
            *empty_df.columns
        )

    tables = raw_zone.read_all(with_marks=True)
    records_df = union_all([empty_df, *starmap(count_non_null_fields, tables.items())])
    return records_df.groupBy("file_path", "table_name").agg(
        F.count("*").alias("record_count"), F.sum("filled").alias("filled_count")
    )


def _build_quality_events(landing: Landing) -> DataFrame:
    """Return one row of counts per file and per record, tagged with ``table_name`` and ``day``."""
    key_exprs = ["table_name", "date(modified_at) AS day"]
    file_events_df = landing.files.filter(F.col("status") != IGNORED).selectExpr(
        *key_exprs,
        "1 AS file_count",
        f"int(status IN {REJECTED_STATUSES}) AS rejected_count",
    )
    record_events_df = landing.records().selectExpr(
        *key_exprs,
        "1 AS record_count",
        "int(NOT is_well_formed) AS malformed_count",
        "size(column_names) AS cells",
        "size(array_remove(slice(fields, 1, size(column_names)), '')) AS filled",
    )
    return file_events_df.unionByName(record_events_df, allowMissingColumns=True)


def _replay_landing_files(spark: SparkSession, folder: str) -> Arrivals:
    return Arrivals(replay(spark, folder, PACKED_TABLE, PACKED_SCHEMA))
