"""Tests that each stream still matches its batch SQL after restarting from an uncommitted batch."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeprep import retail
from lakeprep.plans.deliveries import open_catalog_table
from lakeprep.session import LARGE_FILE_BYTES
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.landing import PACKED_SCHEMA, PACKED_TABLE
from lakeprep.sources.zone import FILE_MARK, Zone
from lakeprep.streaming import deliveries, deliveries_sql, rows, rows_sql
from lakeprep.streaming.runner import (
    Arrivals,
    Destination,
    read_parquet_stream,
    read_landing_stream,
)
from tests.support import (
    assert_matches_sql,
    delivered,
    collect_sorted_rows,
    write_landing_files,
    write_packed_table,
)


@pytest.fixture
def destination(spark, tmp_path):
    return Destination(
        Zone(spark, str(tmp_path / "output")), str(tmp_path / "checkpoint")
    )


@pytest.fixture
def run_with_restart(spark, odd_zone, tmp_path):
    """Stream half of a table, clear the checkpoint commit log, then restart with the rest added."""

    def run(start_query, table=PACKED_TABLE, schema=PACKED_SCHEMA):
        def read_stream():
            stream_df = read_parquet_stream(spark, str(source_dir), schema, 1)
            return Arrivals(stream_df) if table == PACKED_TABLE else stream_df

        arrow_table = pq.read_table(f"{odd_zone}/{table}.parquet")
        source_dir = tmp_path / "source"
        source_dir.mkdir()
        pq.write_table(
            arrow_table[len(arrow_table) // 2 :], source_dir / "first.parquet"
        )
        start_query(read_stream()).awaitTermination()
        for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        pq.write_table(
            arrow_table[: len(arrow_table) // 2], source_dir / "late.parquet"
        )
        os.utime(source_dir / "late.parquet", (1e9, 1e9))
        start_query(read_stream()).awaitTermination()

    return run


def test_cleaning_deduplicates_across_restart(run_with_restart, destination, odd_zone):
    spec = retail.CLIENTE
    start_query = partial(rows.start_cleaning, spec=spec, destination=destination)
    run_with_restart(start_query, spec.name, spec.raw_schema)
    assert_matches_sql(
        destination.zone.read(spec.name), rows_sql.STREAM_CLEAN_CLIENTE, odd_zone
    )


def test_daily_totals_count_each_sale_once(run_with_restart, destination, odd_zone):
    schema = retail.VENTA.raw_schema
    run_with_restart(
        lambda sales_df: rows.start_daily_totals(sales_df, destination), "venta", schema
    )
    totals_df = destination.zone.read(rows.TOTALS_TABLE)
    assert_matches_sql(totals_df, rows_sql.STREAM_DAILY_VENTA_TOTALS, odd_zone)


def test_each_file_is_loaded_once(run_with_restart, destination, odd_zone):
    run_with_restart(lambda stream: deliveries.start_ingest(stream, destination))
    record_counts_df = deliveries.count_records_per_file(destination.zone)
    assert_matches_sql(record_counts_df, deliveries_sql.STREAM_INGEST_FILES, odd_zone)


def test_each_alert_is_raised_once(spark, run_with_restart, destination, odd_zone):
    history_df = Zone(spark, odd_zone).read("venta")
    run_with_restart(
        lambda stream: deliveries.start_outlier_alerts(stream, history_df, destination)
    )
    alerts_df = destination.zone.read(deliveries.ALERTS_TABLE)
    assert_matches_sql(alerts_df, deliveries_sql.STREAM_OUTLIER_ALERTS, odd_zone)


def test_quality_monitor_counts_each_file_once(run_with_restart, destination, odd_zone):
    run_with_restart(
        lambda stream: deliveries.start_quality_monitor(stream, destination)
    )
    quality_df = destination.zone.read(deliveries.QUALITY_TABLE)
    assert_matches_sql(quality_df, deliveries_sql.STREAM_QUALITY_MONITOR, odd_zone)


def test_catalog_upsert_keeps_latest_record(
    spark, run_with_restart, destination, odd_zone
):
    catalog = open_catalog_table(
        Warehouse.scratch(spark), destination.zone.root, odd_zone
    )
    run_with_restart(
        lambda stream: deliveries.start_catalog_upsert(stream, catalog, destination)
    )
    result_df = catalog.read().selectExpr(
        *retail.PRODUCTO.cleaned_types, "file_path AS source_file"
    )
    assert_matches_sql(result_df, deliveries_sql.STREAM_UPSERT_PRODUCTO, odd_zone)


def test_ingest_handles_late_files_and_schema_evolution(spark, destination, tmp_path):
    batches = [
        [
            delivered("a b/Item.1.csv", "id;año\n1;é\n", day=30),
            delivered("Item.csv.tmp", "a,b\n9"),
        ],
        [delivered("Item.2.csv", "id,note\n2,late\n", day=1)],
    ]
    for files in batches:
        stream = read_landing_stream(
            spark, write_landing_files(tmp_path / "landing", files), 10
        )
        deliveries.start_ingest(stream, destination).awaitTermination()
    ingested_df = destination.zone.read_all(with_marks=True)["item"]
    items_df = ingested_df.select("id", "año", "note", FILE_MARK)
    assert collect_sorted_rows(items_df) == [
        ("1", "é", None, "a b/Item.1.csv"),
        ("2", None, "late", "Item.2.csv"),
    ]


def test_zero_byte_file_is_rejected_once(spark, tmp_path):
    ingest_sink, quality_sink = (
        Destination(Zone(spark, str(tmp_path / job)), f"{tmp_path}/{job}_progress")
        for job in "iq"
    )
    for file in (delivered("Item.1.csv", ""), delivered("Item.2.csv", "a,b\n1,2\n")):
        stream = read_landing_stream(
            spark, write_landing_files(tmp_path / "landing", [file]), 9
        )
        deliveries.start_ingest(stream, ingest_sink).awaitTermination()
        deliveries.start_quality_monitor(stream, quality_sink).awaitTermination()
    report_df = spark.read.parquet(f"{ingest_sink.zone.root}/_files").select(
        "file_path", "status"
    )
    assert collect_sorted_rows(report_df) == [
        ("Item.1.csv", "empty"),
        ("Item.2.csv", "accepted"),
    ]
    weekly_metrics_df = quality_sink.zone.read(deliveries.QUALITY_TABLE)
    assert (
        collect_sorted_rows(
            weekly_metrics_df.select("file_count", "rejected_count", "record_count")
        )
        == [(2, 1, 1)] * 7
    )


@pytest.mark.parametrize("source", ["landing", "packed.parquet"])
def test_large_file_is_parsed_by_multiple_tasks(spark, destination, tmp_path, source):
    session, partition_sizes = spark.newSession(), []
    session.conf.set(LARGE_FILE_BYTES.setting, 1000)
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    files = [delivered("Item.csv", "a,b\n" * 4001)]
    write_landing_files(tmp_path / "landing", files)
    (tmp_path / "packed.parquet").mkdir()
    write_packed_table(tmp_path / "packed.parquet" / "first.parquet", files)

    def collect_partition_sizes(batch, _batch_id):
        partition_sizes.extend(
            n
            for _, n in batch.records()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )

    read_landing_stream(session, str(tmp_path / source), 9).feed(
        destination, collect_partition_sizes
    ).awaitTermination()
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1500


def test_streaming_rejects_table_with_repair_rules(spark, destination, tmp_path):
    sales_df = read_parquet_stream(spark, str(tmp_path), retail.VENTA.raw_schema, 1)
    with pytest.raises(ValueError, match="cannot be streamed"):
        rows.start_cleaning(sales_df, retail.VENTA, destination)
