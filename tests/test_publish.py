"""Tests for published warehouse tables: schemas, partition pruning and rerun behavior."""

import pytest

from lakeprep import retail
from lakeprep.plans.clean import run_clean
from lakeprep.plans.publish import run_publish
from lakeprep.sources.zone import Zone
from lakeprep.spec import MissingColumnError
from tests.support import (
    list_parquet_files,
    get_final_plan,
    collect_sorted_rows,
    write_zone,
)


@pytest.fixture
def publish(spark, tmp_path, database):
    """Return a function that cleans and publishes raw tables to the same location on every call."""

    def run(**tables):
        cleaned_path = str(tmp_path / "cleaned zone")
        run_clean(spark, write_zone(tmp_path / "raw", **tables), cleaned_path, tables)
        return run_publish(
            spark,
            cleaned_path,
            database,
            {name: retail.TABLES[name] for name in tables},
        )

    return run


def build_product_rows(*types):
    return [
        {"id_producto": n, "concepto": "x", "tipo": tipo}
        for n, tipo in enumerate(types)
    ]


def test_supports_arbitrary_string_partition_values(spark, publish, tmp_path, database):
    types = [
        "A/B",
        "a/b",
        " Año 50% ",
        "007",
        "x=y",
        "é" * 60,
        "é" * 300,
        "é" * 301,
        None,
    ]
    publish(producto=build_product_rows(*types, ""))
    df = spark.table(f"{database}.producto")
    expected = [(n, "x", tipo) for n, tipo in enumerate([*types, None])]
    assert (
        collect_sorted_rows(df.select("idproducto", "descripcion", "tipo")) == expected
    )
    assert len(list(tmp_path.rglob("tipo=*"))) == len(types)

    for pruned_file in tmp_path.rglob("tipo=007/*.parquet"):
        pruned_file.write_text("corrupted for the test")
    assert collect_sorted_rows(
        df.filter(df.tipo.isin(types[0], types[6])).select("idproducto")
    ) == [(0,), (6,)]
    assert (
        publish(producto=build_product_rows("short"))["producto"].columns == df.columns
    )


def test_partition_filter_prunes_other_partitions(spark, publish, tmp_path, database):
    publish(gasto=[{"idgasto": n, "idtipogasto": n} for n in (1, 2)])
    for pruned_file in tmp_path.rglob("idtipogasto=2/*.parquet"):
        pruned_file.write_text("corrupted for the test")
    filtered_df = spark.sql(
        f"SELECT idgasto FROM {database}.gasto WHERE idtipogasto = 1"
    )
    assert collect_sorted_rows(filtered_df) == [(1,)]


def test_rerun_removes_stale_partitions(spark, publish, database):
    publish(producto=build_product_rows("old", "kept"))
    publish(producto=build_product_rows("kept", "new"))
    partitions_df = spark.sql(f"SHOW PARTITIONS {database}.producto")
    assert collect_sorted_rows(partitions_df) == [("tipo=kept",), ("tipo=new",)]


def test_declares_varchar_length_without_truncating_values(spark, publish, database):
    df = publish(canaldeventa=[{"codigo": 1, "descripcion": "x" * 40}])["canal_venta"]
    assert collect_sorted_rows(df) == [(1, "x" * 40)]
    schema_df = spark.sql(f"DESCRIBE {database}.canal_venta")
    assert ("descripcion", "varchar(12)", None) in collect_sorted_rows(schema_df)
    assert "EqualTo(idcanalventa,1)" in get_final_plan(df.filter("idcanalventa = 1"))


def test_casts_column_to_published_type(publish):
    df = publish(tiposdegasto=[{"idtipogasto": 1, "monto_aproximado": 150}])[
        "tipo_gasto"
    ]
    assert dict(df.dtypes)["montoaproximado"] == "float"
    assert collect_sorted_rows(df) == [(1, None, 150.0)]


def test_dropping_table_preserves_data_files(spark, publish, tmp_path, database):
    publish(producto=build_product_rows("a"), compra=[{"idcompra": 1}])
    files_before = list_parquet_files(tmp_path)
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert list_parquet_files(tmp_path) == files_before


def test_raises_when_declared_column_is_missing(
    spark, cleaned_zone, tmp_path, database
):
    purchases_df = Zone(spark, cleaned_zone).read("compra")
    Zone(spark, str(tmp_path)).write("compra", purchases_df.drop("precio"))
    with pytest.raises(MissingColumnError, match="compra has no column precio"):
        run_publish(spark, str(tmp_path), database, {"compra": retail.COMPRA})
    assert not spark.catalog.databaseExists(database)
