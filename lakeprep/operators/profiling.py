"""Data profiling operators. Each profiles all tables in a mapping of names to DataFrames."""

from collections.abc import Callable, Collection, Iterable
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.concurrency import run_concurrently
from lakeprep.functions.names import quoted, text_literal
from lakeprep.functions.parsing import day, missing_condition, parse_double, whole
from lakeprep.functions.text import (
    extract_first_non_numeric,
    has_non_numeric_character,
    format_mask,
)
from lakeprep.operators.joins import lookup, semi_join, union_all
from lakeprep.operators.reshape import (
    COLUMN_KEY,
    Tables,
    as_text_array,
    explode_cells,
    create_literal_df,
    select_columns,
    aggregate_columns,
    get_spark_session,
    stack_cells,
    stack_rows,
)
from lakeprep.operators.windows import with_row_number
from lakeprep.sources.scratch import materialize


def preview(tables: Tables, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows of each table as ``row_no`` and a ``row_values`` array.

    Rows are collected eagerly because ``take`` stops scanning once it has enough, whereas a limit
    inside a query plan opens every file of the table.
    """
    spark = get_spark_session(tables)

    def take_first_rows(name: str) -> list:
        return (
            tables[name].selectExpr(as_text_array(tables[name].columns)).take(num_rows)
        )

    numbered_rows = (
        (name, row_no, row[0])
        for name, rows in run_concurrently(spark, take_first_rows, tables).items()
        for row_no, row in enumerate(rows, start=1)
    )
    return create_literal_df(
        spark, numbered_rows, "table_name string, row_no int, row_values array<string>"
    )


def profile_schemas(tables: Tables) -> DataFrame:
    """List each column's position, data type and nullability without reading any data."""
    fields = (
        (table, field.name, position, field.dataType.simpleString(), field.nullable)
        for table, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    )
    return create_literal_df(
        get_spark_session(tables),
        fields,
        "table_name string, column_name string, position int, data_type string, nullable boolean",
    )


def profile_shapes(tables: Tables) -> DataFrame:
    """Return each table's row count, column count, column names and all-null columns."""

    def is_all_null(name: str) -> str:
        return f"count(*) > 0 AND count({quoted(name)}) = 0"

    return union_all(
        df.selectExpr(
            f"{text_literal(table)} AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"{text_literal(','.join(df.columns))} AS column_names",
            f"{_concat_matching_names(df.columns, is_all_null)} AS empty_columns",
        )
        for table, df in tables.items()
    )


def profile_missing_values(tables: Tables) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` (null or NaN) and ``missing_pct`` per column.

    The percentage is rounded half up to two decimal places, and is null for an empty table.
    """

    def count_missing(name: str, _data_type: str) -> str:
        return f"count_if({missing_condition(name)})"

    counts = aggregate_columns(tables, missing_count=count_missing)
    basis_points = F.expr(
        "(20000 * missing_count + row_count) DIV nullif(2 * row_count, 0)"
    )
    return counts.withColumn("missing_pct", basis_points / 100)


def profile_missing_patterns(tables: Tables) -> DataFrame:
    """Count rows per table and combination of ``missing_columns``, including complete rows."""
    patterns = union_all(
        df.selectExpr(
            f"{text_literal(table)} AS table_name",
            f"{_concat_matching_names(df.columns, missing_condition)} AS missing_columns",
        )
        for table, df in tables.items()
    )
    return patterns.groupBy(*patterns.columns).agg(F.count("*").alias("row_count"))


def rows_with_nulls(tables: Tables, min_nulls: int = 2) -> DataFrame:
    """Return the id, null columns and values of each row with at least ``min_nulls`` nulls."""

    def select_sparse_rows(table: str, df: DataFrame) -> DataFrame:
        null_count = _null_count(df.columns)
        return df.filter(f"{null_count} >= {min_nulls}").selectExpr(
            f"{text_literal(table)} AS table_name",
            f"string({quoted(df.columns[0])}) AS row_id",
            f"{null_count} AS null_count",
            f"{_concat_matching_names(df.columns, _is_null)} AS null_columns",
            f"{as_text_array(df.columns)} AS row_values",
        )

    return union_all(starmap(select_sparse_rows, tables.items()))


def count_duplicates(tables: Tables) -> DataFrame:
    """Count the duplicate groups, distinct rows and surplus duplicate rows in each table.

    Rows are counted by hash first, and only those with a duplicate hash are compared in full.
    """
    keys = ["table_name", "hash"]
    hashed = stack_rows(tables).withColumn("hash", F.xxhash64("row_values"))
    hash_counts = hashed.groupBy(*keys).count()
    # Collapse the hashes that occur only once into a single null-hash group per table.
    hash_groups = hash_counts.groupBy(
        "table_name", F.expr("if(count > 1, hash, NULL) AS hash")
    )
    hash_groups = materialize(hash_groups.agg(F.sum("count").alias("rows")))
    candidate_counts = (
        semi_join(hashed, hash_groups, keys).groupBy("table_name", "row_values").count()
    )
    unique_counts = hash_groups.filter("hash IS NULL").selectExpr(
        "table_name", "1L AS count", "rows"
    )
    groups = candidate_counts.selectExpr(
        "table_name", "count", "1L AS rows"
    ).unionByName(unique_counts)
    counts = groups.groupBy("table_name").agg(
        F.count_if(F.col("count") > 1).alias("duplicate_groups"),
        F.sum("rows").alias("distinct_rows"),
        F.sum(F.col("count") - 1).alias("surplus_rows"),
    )
    return _fill_missing_tables(tables, counts)


def count_sparse_rows(tables: Tables, min_nulls: int = 2) -> DataFrame:
    """Compute ``sparse_rows`` (at least ``min_nulls`` nulls) and ``row_count`` per table."""
    return union_all(
        df.selectExpr(
            f"{text_literal(table)} AS table_name",
            f"count_if({_null_count(df.columns)} >= {min_nulls}) AS sparse_rows",
            "count(*) AS row_count",
        )
        for table, df in tables.items()
    )


def _is_null(name: str) -> str:
    return f"{quoted(name)} IS NULL"


def _null_count(names: Iterable[str]) -> str:
    return " + ".join(f"int({_is_null(name)})" for name in names)


def _fill_missing_tables(tables: Tables, counts: DataFrame) -> DataFrame:
    all_tables = create_literal_df(
        get_spark_session(tables), zip(tables), "table_name string"
    )
    return lookup(all_tables, counts, ["table_name"]).fillna(0)


def count_invalid_characters(
    tables: Tables, text_columns: Collection[str]
) -> DataFrame:
    """Count each column's values by their first non-numeric ``chars``, ranked most frequent first.

    Skips ``text_columns``. Most rows have no such characters, so a single check filters them out
    before the remaining rows are exploded into cells.
    """
    stacked = stack_rows(select_columns(tables, lambda name: name not in text_columns))
    cells = explode_cells(
        stacked.filter(has_non_numeric_character(F.concat_ws("", "row_values")))
    )
    counts = (
        cells.filter(has_non_numeric_character(F.col("text")))
        .groupBy(*COLUMN_KEY, extract_first_non_numeric("text").alias("chars"))
        .agg(F.count("*").alias("value_count"))
    )
    ranked = with_row_number(counts, COLUMN_KEY, [F.desc("value_count"), "chars"])
    return ranked.select(*counts.columns, F.col("position").cast("int"))


def count_value_formats(tables: Tables, text_columns: Collection[str]) -> DataFrame:
    """Return the count and length range per column and ``format``, skipping ``text_columns``."""
    cells = stack_cells(
        select_columns(tables, lambda name: name not in text_columns)
    ).dropna()
    return cells.groupBy(*COLUMN_KEY, format_mask(F.col("text")).alias("format")).agg(
        F.count("*").alias("value_count"),
        F.min(F.length("text")).alias("min_length"),
        F.max(F.length("text")).alias("max_length"),
    )


def get_distinct_values(tables: Tables, columns: Collection[str]) -> DataFrame:
    """Return the distinct values of ``columns``, including null, numbered in ascending order."""
    cells = stack_cells(select_columns(tables, lambda name: name in columns))
    counts = cells.groupBy(*COLUMN_KEY, F.col("text").alias("value")).count()
    return with_row_number(counts, COLUMN_KEY, ["value"]).select(
        *COLUMN_KEY,
        F.col("position").cast("int"),
        "value",
        F.col("count").alias("row_count"),
        F.col("group_size").alias("distinct_count"),
    )


def suggest_types(tables: Tables, min_match_pct: int = 95) -> DataFrame:
    """Count each column's values by parsed type and suggest a type that meets ``min_match_pct``.

    Unlike standard schema inference, this tolerates a small share of malformed values. Blank and
    NaN values are excluded from the counts.
    """
    type_names = ("whole", "decimal", "date", "other")
    inferred_type = (
        F.when(whole("text").isNotNull(), "whole")
        .when(parse_double("text").isNotNull(), "decimal")
        .when(day("text").isNotNull(), "date")
        .when(F.expr(f"NOT {missing_condition('text')} AND trim(text) != ''"), "other")
    )
    cells = stack_cells(tables).select(*COLUMN_KEY, inferred_type.alias("kind"))
    counts = cells.groupBy(*COLUMN_KEY).agg(
        *(
            F.count_if(F.col("kind") == name).alias(f"{name}_count")
            for name in type_names
        )
    )
    total = F.expr(" + ".join(f"{name}_count" for name in type_names))
    suggested_type = (
        F.when(total == 0, "empty")
        .when(F.expr("100 * whole_count") >= total * min_match_pct, "bigint")
        .when(
            F.expr("100 * (whole_count + decimal_count)") >= total * min_match_pct,
            "double",
        )
        .when(F.expr("100 * date_count") >= total * min_match_pct, "date")
        .otherwise("string")
    )
    all_columns = lookup(
        profile_schemas(tables).select(*COLUMN_KEY), counts, COLUMN_KEY
    ).fillna(0)
    return all_columns.withColumn("suggested_type", suggested_type)


def _concat_matching_names(
    names: Iterable[str], condition: Callable[[str], str]
) -> str:
    """Build SQL for a comma-separated list of the column names that satisfy ``condition``."""
    name_exprs = (
        f"if({condition(name)}, {text_literal(name)}, NULL)" for name in names
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"
