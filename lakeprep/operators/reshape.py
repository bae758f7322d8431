"""Reshape multiple tables to a common schema so that a single query plan can profile them all."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeprep.functions.names import quoted, text_array_literal, text_literal
from lakeprep.operators.joins import union_all

type Tables = Mapping[str, DataFrame]

# Builds a SQL aggregate expression from a column's name and data type.
type Figure = Callable[[str, str], str]

COLUMN_KEY = ["table_name", "column_name"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_spark_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def select_columns(
    tables: Tables, predicate: Callable[[str], bool]
) -> dict[str, DataFrame]:
    """Select the columns of each table whose names satisfy ``predicate``."""
    return {
        table: df.selectExpr([quoted(name) for name in df.columns if predicate(name)])
        for table, df in tables.items()
    }


def as_text_array(columns: Iterable[str]) -> str:
    """Return a SQL expression that combines the columns, in order, into a string array."""
    values = ", ".join(f"string({quoted(name)})" for name in columns)
    return f"CAST(array({values}) AS array<string>)"


def stack_rows(tables: Tables) -> DataFrame:
    """Union the rows of all tables as ``table_name``, ``column_names`` and ``row_values``."""
    return union_all(
        df.selectExpr(
            f"{text_literal(table)} AS table_name",
            f"{text_array_literal(df.columns)} AS column_names",
            f"{as_text_array(df.columns)} AS row_values",
        )
        for table, df in tables.items()
    )


def stack_cells(tables: Tables) -> DataFrame:
    """Return one row of ``table_name``, ``column_name`` and ``text`` per cell, including nulls."""
    return explode_cells(stack_rows(tables))


def explode_cells(stacked_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`stack_rows` into the format of :func:`stack_cells`."""
    cells_df = stacked_df.selectExpr("*", "posexplode(row_values) AS (index, text)")
    return cells_df.selectExpr(
        "table_name", "column_names[index] AS column_name", "text"
    )


def unpivot(
    df: DataFrame, table: str, values: Mapping[str, Column], *id_columns: Column | str
) -> DataFrame:
    """Unpivot ``values`` to ``table_name``, ``column_name`` and ``value``, plus ``id_columns``."""
    stack_args = [arg for name, value in values.items() for arg in (F.lit(name), value)]
    stack_expr = F.stack(F.lit(len(values)), *stack_args).alias("column_name", "value")
    return df.select(F.lit(table).alias("table_name"), stack_expr, *id_columns)


def aggregate_columns(tables: Tables, **metrics: Figure) -> DataFrame:
    """Aggregate every column of every table, in one scan per table and without shuffling rows.

    The result has ``table_name``, ``column_name``, ``position``, ``data_type``, ``row_count`` and
    one column per named metric.
    """

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        metric_arrays = (
            f"array({', '.join(starmap(metric, df.dtypes))}) AS {name}"
            for name, metric in metrics.items()
        )
        return df.selectExpr(
            f"{text_literal(table)} AS table_name",
            "count(*) AS row_count",
            f"{text_array_literal(df.columns)} AS column_name",
            f"{text_array_literal(dtype for _, dtype in df.dtypes)} AS data_type",
            *metric_arrays,
        )

    summaries_df = union_all(starmap(summarize_table, tables.items()))
    explode_expr = F.posexplode(F.arrays_zip("column_name", "data_type", *metrics))
    return summaries_df.select("table_name", "row_count", explode_expr).selectExpr(
        "table_name",
        "col.column_name",
        "pos + 1 AS position",
        "col.data_type",
        "row_count",
        *(f"col.{name}" for name in metrics),
    )


def filled_count(name: str, _data_type: str) -> str:
    """Return SQL that counts non-null values, as a metric for :func:`aggregate_columns`."""
    return f"count({quoted(name)})"
