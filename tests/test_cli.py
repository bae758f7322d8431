"""End-to-end CLI tests, from landing files to warehouse tables."""

import shutil
from pathlib import Path

import pytest

from lakeprep import retail
from lakeprep.cli import main
from lakeprep.plans import lake
from lakeprep.queries import QUERIES
from lakeprep.sources.catalog import Warehouse
from lakeprep.sources.zone import Zone
from tests.support import (
    delivered,
    collect_sorted_rows,
    write_landing_files,
    write_zone,
)

SALES_CSV = "IdVenta;Fecha;IdProducto; Precio ;Cantidad\n1;2025-01-02;7;10,5;2\n2;2025-01-03;7;;4\n"
LANDING_FILES = [
    delivered("2025/Venta.1.csv", SALES_CSV),
    delivered("sent again/Venta.1.csv", SALES_CSV),
    delivered("Producto.csv", "ID_PRODUCTO,Concepto,Tipo,Precio\n7,cable,A/V,11\n"),
    delivered("Cliente.csv", "ID,Provincia\n5,Ciudad de Buenos Aires\n"),
    delivered("Stock.csv", "item,units\n7,1\n"),
]


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    return write_landing_files(tmp_path / "landing", LANDING_FILES)


@pytest.mark.usefixtures("landing")
def test_restarted_lake_run_creates_no_duplicates(
    spark, run, tmp_path, database, monkeypatch
):
    def interrupt(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake, "run_publish", interrupt)
        run("lake", tmp_path, database)
    assert "warehouse_rows" in run("lake", tmp_path, database)

    assert len(spark.catalog.listTables(database)) == len(retail.TABLES)
    sales_df = spark.table(f"{database}.venta").select(
        "idproducto", "idventa", "precio"
    )
    products_df = spark.table(f"{database}.producto").drop("precio")
    assert collect_sorted_rows(sales_df.join(products_df, "idproducto")) == [
        (7, 1, 10.5, "cable", "A/V"),
        (7, 2, 10.5, "cable", "A/V"),
    ]
    duplicates_df = Zone(spark, str(tmp_path / "profile")).read("duplicates")
    assert collect_sorted_rows(duplicates_df.filter("surplus_rows > 0")) == [
        ("venta", 2, 2, 2)
    ]


def test_stages_run_individually(run, landing, tmp_path):
    assert "accepted" in run("ingest", landing, tmp_path / "raw")
    report = run(
        "profile", tmp_path / "raw", tmp_path / "report", "--tables", "venta", "stock"
    )
    assert "stray_characters: 1 rows" in report and "summary: 7 rows" in report
    assert "schema: 7 rows" in report and "sparse_rows: 2 rows" in report
    assert "bigint" in run(
        "clean", tmp_path / "raw", tmp_path / "cleaned", "--tables", "producto"
    )


def test_clean_accepts_stream_ingested_raw_zone(spark, run, tmp_path):
    duplicate_files = [
        LANDING_FILES[2],
        {**LANDING_FILES[2], "file_path": "again/Producto.csv"},
    ]
    landing_dir = write_landing_files(tmp_path / "landing", duplicate_files)
    raw_dir = tmp_path / "raw"
    run(
        "stream-ingest",
        landing_dir,
        raw_dir,
        tmp_path / "progress",
        "--files-per-batch",
        1,
    )
    run("clean", raw_dir, tmp_path / "cleaned")
    products_df = Zone(spark, str(tmp_path / "cleaned")).read("producto")
    assert collect_sorted_rows(products_df) == [(7, "cable", "A/V", 11.0)]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-quality {landing} {target} {progress}", "delivery_quality"),
        ("stream-alerts {landing} {target} {progress} {raw}", "outlier_alerts"),
        ("stream-catalog {landing} {target} {progress} {raw} {database}", "producto"),
        ("stream-clean {raw}/compra {target} {progress} compra", "compra"),
        ("stream-totals {raw}/venta {target} {progress}", "daily_venta_totals"),
    ],
)
def test_each_stream_command_writes_its_table(
    spark, run, landing, tmp_path, command, table
):
    sale = {"idproducto": 7, "fecha": "2024-01-01", "precio": 1}
    zone_dir = Path(write_zone(tmp_path / "stored", venta=[sale], compra=[sale]))
    for name in ("venta", "compra", "producto"):
        (tmp_path / "raw" / name).mkdir(parents=True)
        shutil.copy(zone_dir / f"{name}.parquet", tmp_path / "raw" / name)

    folders = {name: tmp_path / name for name in ("target", "progress", "raw")}
    run(
        *(
            arg.format(landing=landing, database=table, **folders)
            for arg in command.split()
        )
    )
    target_zone = Zone(spark, str(folders["target"]))
    sink = Warehouse(spark, table) if "{database}" in command else target_zone
    assert not sink.read(table).isEmpty()


def test_star_registers_table_in_catalog(spark, run, cleaned_zone, tmp_path, database):
    run("star", cleaned_zone, tmp_path, database)
    sales_df = Zone(spark, cleaned_zone).read("venta")
    assert spark.table(f"{database}.venta_star").count() == sales_df.count()


def test_merge_is_idempotent(run, landing, tmp_path, database):
    args = (
        "producto",
        landing,
        write_zone(tmp_path / "raw"),
        tmp_path / "merged",
        database,
    )
    assert "added=1" in run("merge", *args)
    assert run("merge", *args) == "no change\n"


def test_validate_routes_each_distinct_sale_to_one_table(
    spark, run, odd_zone, tmp_path
):
    assert "bad_price" in run("validate", odd_zone, tmp_path)
    counts = [df.count() for df in Zone(spark, str(tmp_path)).read_all().values()]
    assert len(counts) == 2 and all(counts)
    assert sum(counts) == Zone(spark, odd_zone).read("venta").distinct().count()


def test_history_writes_address_history(run, landing, tmp_path):
    assert "Buenos Aires" in run(
        "history", landing, write_zone(tmp_path / "raw"), tmp_path / "out"
    )


def test_query_result_can_be_saved(spark, run, small_zone, tmp_path):
    run("query", "clean_sucursal", small_zone, "--save-in", tmp_path)
    assert not Zone(spark, str(tmp_path)).read("clean_sucursal").isEmpty()


def test_all_queries_are_listed(run):
    assert [line.split(":")[0] for line in run("list").splitlines()] == list(QUERIES)


def test_missing_table_exits_with_clear_error(run, tmp_path):
    with pytest.raises(SystemExit, match="has no table venta"):
        run("publish", tmp_path, "retail")


@pytest.mark.parametrize(
    "name", ["venta_decimal_slips", "learned_price_imputation", "venta_anomaly_scores"]
)
def test_raw_price_queries_reject_cleaned_zone(run, cleaned_zone, name):
    with pytest.raises(SystemExit, match="already repaired"):
        run("query", name, cleaned_zone)
