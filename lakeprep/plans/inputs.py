"""Readers that load the retail tables for reports, from either the cleaned or the raw zone.

For large datasets, the cleaning job runs once and reports read its output. When given the raw zone
instead, the readers clean the required columns on the fly.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeprep import retail
from lakeprep.functions.parsing import parse_double
from lakeprep.operators.cleaning import clean_table, standardize
from lakeprep.operators.filters import with_pushdown_barrier
from lakeprep.operators.joins import deduplicate_dimension, union_all
from lakeprep.operators.repeats import deduplicate
from lakeprep.operators.reshape import unpivot
from lakeprep.sources.zone import Zone
from lakeprep.spec import TableSpec


class RepairedInputError(ValueError):
    """Raised when a job that requires unrepaired source values is given the cleaned zone."""


def read_distinct(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read and deduplicate a raw table, keeping its columns as strings."""
    return deduplicate(Zone(spark, folder).read(table))


def read_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot raw measure columns into rows of ``table_name``, ``column_name`` and ``value``."""
    return union_all(
        unpivot(
            df, table, {name: parse_double(name) for name in retail.MEASURES[table]}
        )
        for table, df in Zone(spark, folder).read_all(retail.MEASURES).items()
    )


def read_cleaned(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    """Read the given typed columns (default: all) of a table, as the cleaning job writes them."""
    spec = retail.TABLES[table]
    df = Zone(spark, folder).read(table)
    selected_cols = list(columns or spec.cleaned_types)
    if _is_cleaned(df, spec):
        return df.select(selected_cols)
    return with_pushdown_barrier(clean_table(df, spec, selected_cols))


def read_typed(
    spark: SparkSession, folder: str, table: str, *columns: str, distinct: bool = False
) -> DataFrame:
    """Read typed columns like :func:`read_cleaned`, but skip the expensive cleaning steps.

    A raw table is not repaired, is deduplicated only if ``distinct`` is set, and keeps its decimals
    at full precision.
    """
    spec = retail.TABLES[table]
    df = Zone(spark, folder).read(table)
    selected_cols = list(columns or spec.cleaned_types)
    if _is_cleaned(df, spec):
        return df.select(selected_cols)
    raw_df = deduplicate(df) if distinct else df
    return with_pushdown_barrier(
        standardize(raw_df, spec, precise=True).select(selected_cols)
    )


def read_unrepaired(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    """Read the typed columns of a deduplicated raw table; raise if it is already cleaned."""
    if _is_cleaned(Zone(spark, folder).read(table), retail.TABLES[table]):
        raise RepairedInputError(
            f"{table} in {folder} is already repaired; give the raw zone"
        )
    return read_typed(spark, folder, table, *columns, distinct=True)


def read_dimension(
    spark: SparkSession, folder: str, table: str, key: str, **attributes: str
) -> DataFrame:
    """Read one row per key using :func:`deduplicate_dimension`; duplicate rows have no effect."""
    df = read_typed(spark, folder, table, key, *attributes.values())
    return deduplicate_dimension(df, key, **attributes)


def _is_cleaned(df: DataFrame, spec: TableSpec) -> bool:
    return spec.cleaned_types.items() <= set(df.dtypes)
