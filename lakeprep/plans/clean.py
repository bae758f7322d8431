"""Cleaning job that casts, deduplicates and repairs the string-typed raw tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeprep import retail
from lakeprep.concurrency import run_concurrently
from lakeprep.functions.names import quoted
from lakeprep.operators.cleaning import clean_table, drop_empty_columns, require_columns
from lakeprep.operators.reshape import filled_count, aggregate_columns
from lakeprep.sources import files
from lakeprep.sources.scratch import unique_scratch_path
from lakeprep.sources.zone import MissingTableError, Zone
from lakeprep.spec import TableSpec


def run_clean(
    spark: SparkSession,
    raw_zone: str,
    cleaned_zone: str,
    tables: Iterable[str] | None = None,
    specs: Mapping[str, TableSpec] = retail.TABLES,
) -> dict[str, DataFrame]:
    """Clean the given raw zone tables (all by default) and return the written tables.

    Empty columns without a target type are dropped; beyond that, tables without a spec are only
    deduplicated. All tables are checked for their typed columns before any is written. Each write
    overwrites the whole table, so an interrupted job is safe to rerun.
    """
    files.require_no_overlap(spark, raw_zone, cleaned_zone)
    raw_tables = Zone(spark, raw_zone).read_all(tables)
    if not raw_tables:
        raise MissingTableError(f"{raw_zone} has no tables to clean")
    table_specs = {name: specs.get(name, TableSpec(name)) for name in raw_tables}
    typed_columns = {
        name: [column.raw_name for column in table_specs[name].typed_columns]
        for name in raw_tables
    }
    for name, df in raw_tables.items():
        require_columns(df, typed_columns[name], name)

    def clean(name: str) -> DataFrame:
        df = drop_empty_columns(raw_tables[name], keep=typed_columns[name])
        return Zone(spark, cleaned_zone).write(
            name, clean_table(df, table_specs[name], rescan=True)
        )

    return run_concurrently(spark, clean, raw_tables)


def describe_cleaned(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, row count and null count, plus the sum if it is int or float."""

    def sum_sql(name: str, data_type: str) -> str:
        is_measure = data_type in ("int", "float")
        return f"double(sum({quoted(name)}))" if is_measure else "double(NULL)"

    return aggregate_columns(
        tables, filled_count=filled_count, total=sum_sql
    ).selectExpr(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "row_count - filled_count AS null_count",
        "total",
    )


def clean_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all eleven tables and return summary statistics for every output column."""
    cleaned_tables = run_clean(
        spark, folder, unique_scratch_path(spark, "cleaned"), retail.TABLES
    )
    return describe_cleaned(cleaned_tables)


def clean_venta(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales: replace outliers and impute missing prices and quantities per product.

    Outliers are replaced with the mode first, so that they do not distort the mean used to impute
    missing values (null, zero or unparseable). Sales without a product are not repaired, and their
    zeros become null.
    """
    return _clean_and_write(spark, folder, "venta")


def clean_compra(spark: SparkSession, folder: str) -> DataFrame:
    """Clean purchases: deduplicate and cast columns, leaving outliers unchanged."""
    return _clean_and_write(spark, folder, "compra")


def clean_gasto(spark: SparkSession, folder: str) -> DataFrame:
    """Clean expenses: deduplicate and cast columns, leaving outliers unchanged."""
    return _clean_and_write(spark, folder, "gasto")


def clean_cliente(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers: deduplicate, nullify blanks, normalize provinces and parse coordinates."""
    return _clean_and_write(spark, folder, "cliente")


def clean_producto(spark: SparkSession, folder: str) -> DataFrame:
    """Clean products: deduplicate, nullify blanks and parse decimal-comma prices."""
    return _clean_and_write(spark, folder, "producto")


def clean_empleado(spark: SparkSession, folder: str) -> DataFrame:
    """Clean employees: deduplicate and parse salaries, keeping distinct rows that share an ID."""
    return _clean_and_write(spark, folder, "empleado")


def clean_sucursal(spark: SparkSession, folder: str) -> DataFrame:
    """Clean branches: deduplicate, normalize known place name variants and parse coordinates."""
    return _clean_and_write(spark, folder, "sucursal")


def clean_proveedor(spark: SparkSession, folder: str) -> DataFrame:
    """Clean suppliers: deduplicate, nullify blanks and standardize column names."""
    return _clean_and_write(spark, folder, "proveedor")


def _clean_and_write(spark: SparkSession, folder: str, table: str) -> DataFrame:
    spec = retail.TABLES[table]
    cleaned_zone = Zone(spark, unique_scratch_path(spark, "cleaned"))
    cleaned_df = clean_table(
        Zone(spark, folder).read(table), spec, list(spec.cleaned_types)
    )
    return cleaned_zone.write(table, cleaned_df)
