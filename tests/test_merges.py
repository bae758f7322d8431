"""Merges into a keyed table: which files they touch, and how they get over a stop."""

import pytest

from lakeprep.operators.reshape import create_literal_df
from lakeprep.plans import deliveries
from lakeprep.sources import keyed_table
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.keyed_table import KeyedTable, PartitionChange
from lakeprep.sources.landing import read_packed_landing
from lakeprep.sources.logged_table import LoggedChanges, LoggedTable
from lakeprep.sources.zone import Zone, write_partitions, write_table
from tests.support import (
    list_parquet_files,
    delivered,
    sort_rows,
    collect_sorted_rows,
    write_zone,
)

COLUMN_TYPES = {"id": "int", "kind": "int", "time": "int"}
EXISTING_ROWS = [(1, 10), (1, 10), (2, 20), (3, 30), (None, 30), (4, None)]


@pytest.fixture
def open_table(spark, tmp_path, database):
    def run():
        table = create_keyed_table(spark, tmp_path, database)
        return table.open(
            lambda: create_literal_df(spark, EXISTING_ROWS, "id int, kind int")
        )

    return run


def create_keyed_table(spark, folder, database):
    warehouse = Warehouse.create(spark, database)
    zone = Zone(spark, str(folder))
    return KeyedTable(warehouse, zone, "items", COLUMN_TYPES, "id", ["time"], "kind")


def create_items_df(spark):
    return spark.range(100).selectExpr("id", "id % 5 AS kind")


def merge(table, *changes):
    return table.merge(
        create_literal_df(table.zone.spark, changes, "id int, kind int, time int")
    )


def test_only_touched_partitions_are_rewritten(spark, open_table, tmp_path, database):
    table = open_table()
    untouched = list_parquet_files(tmp_path / "items" / "kind=30")
    outcome = merge(table, (1, 20, 5), (4, 50, 5), (None, 30, 5))

    assert set(outcome) == {
        PartitionChange(10, kept=0, removed=2, added=0),
        PartitionChange(20, kept=1, removed=0, added=1),
        PartitionChange(50, kept=0, removed=0, added=1),
        PartitionChange(None, kept=0, removed=1, added=0),
    }
    assert collect_sorted_rows(table.read().drop("time")) == [
        (1, 20),
        (2, 20),
        (3, 30),
        (4, 50),
        (None, 30),
    ]
    assert list_parquet_files(tmp_path / "items" / "kind=30") == untouched
    partitions = spark.sql(f"SHOW PARTITIONS {database}.items")
    assert collect_sorted_rows(partitions) == [("kind=20",), ("kind=30",), ("kind=50",)]


def test_repeated_and_older_changes_do_nothing(open_table, tmp_path):
    merge(open_table(), (2, 10, 4), (2, 30, 5))
    before = list_parquet_files(tmp_path)
    assert merge(open_table(), (2, 30, 5)) == merge(open_table(), (2, 10, 4)) == []
    assert list_parquet_files(tmp_path) == before


@pytest.mark.parametrize("stopped_at", ["rows", "items"])
def test_a_stopped_merge_loses_nothing(open_table, monkeypatch, stopped_at):
    def stopping(write):
        def write_or_stop(rows, path, *partitioning):
            if not path.endswith(stopped_at):
                return write(rows, path, *partitioning)
            if stopped_at == "items":
                write(rows.limit(1), path, *partitioning)
            raise InterruptedError

        return write_or_stop

    table = open_table()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        for write in (write_table, write_partitions):
            patch.setattr(keyed_table, write.__name__, stopping(write))
        merge(table, (1, 30, 5))

    table = open_table()
    merge(table, (1, 30, 5))
    merge(table, (3, 30, 6))
    expected = [
        (1, 30, 5),
        (2, 20, None),
        (3, 30, 6),
        (None, 30, None),
        (4, None, None),
    ]
    assert collect_sorted_rows(open_table().read()) == sort_rows(expected)


def test_sales_without_an_id_gather_in_the_quarantine(spark, tmp_path, database):
    for number in (1, 2, 2):
        files = [
            delivered(f"Venta.{number}.csv", f"idventa,precio\n{number},5\ns/d,6\n")
        ]
        raw = write_zone(tmp_path / f"raw{number}", landing_files=files)
        table = deliveries.open_sales_table(
            Warehouse.create(spark, database), f"{tmp_path}/out", raw
        )
        deliveries.run_sales_upsert(table, read_packed_landing(spark, raw))

    quarantined = table.zone.section(deliveries.QUARANTINE).read("venta")
    assert collect_sorted_rows(table.read().select("idventa", "precio")) == [
        (1, 5.0),
        (2, 5.0),
    ]
    expected = [("Venta.1.csv", 3, "s/d"), ("Venta.2.csv", 3, "s/d")]
    assert (
        collect_sorted_rows(quarantined.select("file_path", "line_no", "idventa"))
        == expected
    )


def test_a_shuffled_merge_leaves_one_file_per_partition(
    spark_at_scale, tmp_path, database
):
    table = create_keyed_table(spark_at_scale, tmp_path, database).open(
        lambda: create_items_df(spark_at_scale)
    )
    merge(table, *((number, number % 5, 1) for number in range(20)))
    assert len(list_parquet_files(tmp_path / "items")) == 5


def test_corrections_are_logged_until_they_are_many(spark, tmp_path, database):
    table = LoggedTable.open(
        create_keyed_table(spark, tmp_path, database), lambda: create_items_df(spark)
    )
    stored = list_parquet_files(tmp_path)
    assert merge(table, (1, 7, 5), (200, 7, 5)) == [LoggedChanges(2)]
    assert merge(table, (1, 8, 4), (200, 8, 6)) == [LoggedChanges(1)]
    assert stored < list_parquet_files(tmp_path)
    assert collect_sorted_rows(table.read().filter("id IN (1, 200)")) == [
        (1, 7, 5),
        (200, 8, 6),
    ]

    assert len(merge(table, *((number, 9, 5) for number in range(2, 40)))) > 1
    assert (
        spark.table(f"{database}.items_changes").isEmpty()
        and table.read().count() == 101
    )
    assert collect_sorted_rows(table.read().filter("id IN (1, 200)")) == [
        (1, 7, 5),
        (200, 8, 6),
    ]


def test_a_stopped_compaction_is_finished(spark, tmp_path, database, monkeypatch):
    def open_logged():
        return LoggedTable.open(
            create_keyed_table(spark, tmp_path, database),
            lambda: create_items_df(spark),
        )

    def stop(*_arguments):
        raise InterruptedError

    table = open_logged()
    merge(table, (1, 7, 5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "write_partitions", stop)
        table.compact()
    assert collect_sorted_rows(open_logged().read().filter("id < 2")) == [
        (0, 0, None),
        (1, 7, 5),
    ]
    assert spark.table(f"{database}.items_changes").isEmpty()


def test_a_new_price_rewrites_one_bucket_of_the_catalog(spark, tmp_path, database):
    stored = [{"id_producto": number, "precio": 1} for number in range(100)]

    def deliver(price, bucket_rows):
        files = [delivered("Producto.csv", f"id_producto,precio\n7,{price}", day=price)]
        raw = write_zone(tmp_path / f"raw{price}", producto=stored, landing_files=files)
        warehouse = Warehouse.create(spark, database)
        table = deliveries.open_catalog_table(
            warehouse, f"{tmp_path}/out", raw, bucket_rows
        )
        deliveries.run_catalog_upsert(table, read_packed_landing(spark, raw))
        return table, table.compact()

    _, [change] = deliver(price=2, bucket_rows=20)
    assert change.kept < 30 and change.removed == change.added == 1
    table, _ = deliver(price=3, bucket_rows=7)
    assert table.read().count() == 100
    assert collect_sorted_rows(
        table.read().filter("precio > 1").select("idproducto", "precio")
    ) == [(7, 3.0)]
