"""Tests for lake refresh: out-of-order files, idempotent reruns and crash recovery."""

import pytest

from lakeprep.cli import main
from lakeprep.plans.refresh import run_refresh
from lakeprep.sources import replacement
from lakeprep.sources.zone import Zone, write_table
from tests.support import (
    list_parquet_files,
    delivered,
    collect_sorted_rows,
    write_landing_files,
    write_zone,
)

# Synthetic purchase and employee records.
EXISTING_TABLES = {
    "compra": [
        {"idcompra": " 01", "cantidad": 1, "precio": 1},
        {"idcompra": 1, "cantidad": 1, "precio": 2},
        {"idcompra": 2, "cantidad": 1, "precio": 3},
        {"idcompra": "s/d", "cantidad": 1, "precio": 4},
    ],
    "empleado": [
        {"id_empleado": 7, "apellido": "Paz", "cargo": "old"},
        {"id_empleado": 7, "apellido": "Rey", "cargo": "old"},
    ],
}
FIRST_BATCH_FILES = [
    delivered(
        "a/Compra.csv",
        "IdCompra,Cantidad,Precio\n1,1,10\n3,1,30\nx,1,5\nx,1,5\n",
        day=1,
    ),
    delivered("a/Gasto.csv", "no delimiter\n", day=1),
]
SECOND_BATCH_FILES = [
    delivered(
        "b/Compra.csv", "Precio;IdCompra;Cantidad\n99;1;1\n20;+1;2\n6;;1\n", day=2
    ),
    delivered("b/Empleado.csv", "ID_empleado,Apellido,Cargo\n7,Paz,new\n", day=2),
    delivered("b/Gasto.csv", "", day=2),
]
EXPECTED_PURCHASES = [(1, 20.0), (2, 3.0), (3, 30.0), (None, 4.0)]


@pytest.fixture
def lake(tmp_path):
    write_zone(tmp_path / "lake" / "raw", **EXISTING_TABLES)
    return tmp_path / "lake"


def purchases(spark, database):
    return collect_sorted_rows(
        spark.table(f"{database}.compra").select("idcompra", "precio")
    )


def collect_purchase_reconciliation(refresh):
    return collect_sorted_rows(
        refresh.reconciliation().filter("table_name = 'compra'").drop("table_name")
    )


def test_late_arriving_file_does_not_overwrite_newer_records(
    spark, lake, tmp_path, database
):
    first_run = run_refresh(
        spark,
        str(lake),
        write_landing_files(tmp_path / "late", SECOND_BATCH_FILES),
        database,
    )
    assert collect_purchase_reconciliation(first_run) == [(4, 3, 2, 1, 47.0)]
    second_run = run_refresh(
        spark,
        str(lake),
        write_landing_files(tmp_path / "early", FIRST_BATCH_FILES),
        database,
    )

    assert collect_purchase_reconciliation(second_run) == [(3, 4, 3, 3, 77.0)]
    assert purchases(spark, database) == EXPECTED_PURCHASES
    employees_df = spark.table(f"{database}.empleado").select("apellido", "cargo")
    assert collect_sorted_rows(employees_df) == [("Paz", "new"), ("Rey", "old")]
    assert collect_sorted_rows(
        second_run.rejected_files.select("file_path", "status")
    ) == [
        ("a/Gasto.csv", "no_delimiter"),
        ("b/Gasto.csv", "empty"),
    ]


def test_recovers_raw_table_after_interrupted_overwrite(
    spark, lake, tmp_path, database, monkeypatch
):
    landing_path = write_landing_files(
        tmp_path / "landing", FIRST_BATCH_FILES + SECOND_BATCH_FILES
    )

    def fail_during_overwrite(df, path):
        if replacement.STAGED_TABLES in path:
            return write_table(df, path)
        write_table(df.limit(0), path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(replacement, "write_table", fail_during_overwrite)
        run_refresh(spark, str(lake), landing_path, database)
    assert Zone(spark, str(lake / "raw")).read("compra").isEmpty()
    main(["refresh", str(lake), landing_path, database])
    assert purchases(spark, database) == EXPECTED_PURCHASES

    files_before = list_parquet_files(lake / "raw")
    rerun = run_refresh(spark, str(lake), landing_path, database)
    assert collect_purchase_reconciliation(rerun) == [(4, 4, 4, 3, 77.0)]
    assert rerun.rejected_files.count() == 2
    assert list_parquet_files(lake / "raw") == files_before
