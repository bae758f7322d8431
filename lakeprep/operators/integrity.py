"""Checks of raw tables against what their specs and the warehouse will assume of them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.functions.parsing import read_as, whole
from lakeprep.operators.joins import lookup, matching, union_all
from lakeprep.operators.reshape import (
    COLUMN_KEY,
    Tables,
    literal_frame,
    session_of,
    stack_rows,
    unpivot,
)
from lakeprep.sources.scratch import reusable
from lakeprep.spec import TARGET_TYPES, ForeignKey, TableSpec

type Specs = Mapping[str, TableSpec]

# Habits of writing whose meaning is clear: the pattern of each, and its well-formed rewriting.
WRITING_HABITS = {
    "whole_with_decimals": (r"(-?\d+)[.,]0{1,2}", "$1"),
    "decimal_comma": (r"(-?\d+),(\d{1,2})", "$1.$2"),
    "thousands_points": (
        r"(-?\d{1,3})\.(\d{3})(?:\.(\d{3}))?(?:\.(\d{3}))?,(\d+)",
        "$1$2$3$4.$5",
    ),
    "currency_sign": (r"\$ *(-?\d+(?:\.\d{1,2})?)", "$1"),
    "unit_suffix": (r"(-?\d+) *u\.?", "$1"),
    "day_first": (r"(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1"),
}


def unreadable_values(tables: Tables, specs: Specs) -> DataFrame:
    """Each distinct non-null text that typing would turn into null, with its number of rows."""

    def failures(table: str) -> DataFrame:
        columns = [
            column for column in specs[table].typed_columns if column.type != "string"
        ]
        unreadable = {
            column.raw_name: F.when(
                F.isnull(
                    read_as(column.raw_name, column.type, comma=column.decimal_comma)
                ),
                F.expr(quoted(column.raw_name)),
            )
            for column in columns
        }
        return unpivot(tables[table], table, unreadable).dropna(subset="value")

    targets = literal_frame(
        session_of(tables),
        (
            (table, c.raw_name, c.type)
            for table in tables
            for c in specs[table].typed_columns
        ),
        "table_name string, column_name string, target_type string",
    )
    counts = union_all(map(failures, tables)).groupBy(*COLUMN_KEY, "value").count()
    return lookup(counts, targets, COLUMN_KEY).selectExpr(
        *COLUMN_KEY, "value AS raw_value", "target_type", "count AS row_count"
    )


def with_rewritings(failures: DataFrame) -> DataFrame:
    """The :func:`unreadable_values` that follow a known ``habit``, with a ``suggested_value``.

    A suggestion is made only if it reads as the target type, so the 30th of February gets none.
    """
    options = []
    for habit, (pattern, rewriting) in WRITING_HABITS.items():
        all_of_it = rf"\A *{pattern} *\z"
        suggestion = F.regexp_replace("raw_value", all_of_it, rewriting).alias(
            "suggested_value"
        )
        option = F.struct(F.lit(habit).alias("habit"), suggestion)
        options.append(F.when(F.col("raw_value").rlike(all_of_it), option))
    is_readable = (
        F.when(
            F.col("target_type") == kind, read_as("suggested_value", kind).isNotNull()
        )
        for kind in TARGET_TYPES
    )
    suggested = failures.select("*", F.inline(F.array(F.coalesce(*options))))
    return suggested.filter(F.coalesce(*is_readable))


def width_overflows(tables: Tables, specs: Specs) -> DataFrame:
    """Per column with a declared width: how many distinct rows exceed it, and by how much."""
    widths = [
        (table, column.raw_name, rows.columns.index(column.raw_name), column.width)
        for table, rows in tables.items()
        for column in specs[table].columns
        if column.width
    ]
    declared = literal_frame(
        session_of(tables),
        widths,
        "table_name string, column_name string, index int, width int",
    )
    lengths = (
        stack_rows(tables)
        .select("table_name", "row_values")
        .distinct()
        .selectExpr("table_name", "posexplode(row_values) AS (index, text)")
        .groupBy("table_name", "index", F.length("text").alias("length"))
        .count()
    )
    return (
        lookup(declared, lengths, ["table_name", "index"])
        .groupBy(*COLUMN_KEY, "width")
        .agg(
            F.max("length").alias("max_length"),
            F.expr("sum(if(length > width, count, 0)) AS overflow_count"),
            F.expr(
                "sum(if(length > width, count * (length - width), 0)) AS lost_chars"
            ),
        )
    )


def conflicting_ids(tables: Tables) -> DataFrame:
    """The ids, taken from each table's first column, whose rows differ in some other column.

    Few ids repeat at all. They are found from the id column alone, and only their rows are
    compared in full.
    """
    keys = ["table_name", "id"]
    rows = (
        stack_rows(tables)
        .withColumn("id", F.col("row_values")[0])
        .withColumn("id", whole("id"))
    )
    repeated = (
        rows.groupBy(*keys).agg(F.count("id").alias("copies")).filter("copies > 1")
    )
    versions = (
        matching(rows, reusable(repeated), keys)
        .groupBy(*keys, F.expr("slice(row_values, 2, size(row_values)) AS others"))
        .agg(F.count("*").alias("copies"))
    )
    columns = (
        versions.selectExpr(*keys, "copies", "posexplode(others) AS (index, text)")
        .groupBy(*keys, "index")
        .agg(
            F.count("*").alias("version_count"),
            F.sum("copies").alias("row_count"),
            F.expr(
                "min(text) != max(text) OR count(text) BETWEEN 1 AND count(*) - 1 AS differs"
            ),
        )
    )
    names = literal_frame(
        session_of(tables),
        (
            (table, *named)
            for table in tables
            for named in enumerate(tables[table].columns[1:])
        ),
        "table_name string, index int, name string",
    )
    in_order = F.sort_array(F.collect_list(F.struct("index", "name")))["name"]
    return (
        lookup(columns.filter("differs"), names, ["table_name", "index"])
        .groupBy(*keys, "version_count", "row_count")
        .agg(F.array_join(in_order, ",").alias("differing_columns"))
    )


def foreign_key_matches(
    tables: Tables, specs: Specs, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Per foreign key: its null, matched and orphan rows, and the distinct values of the orphans.

    Facts are counted per value before they meet the dimensions, so a hot value is one row there.
    """

    def comparable(table: str, name: str) -> Column:
        data_type = next(c.type for c in specs[table].columns if c.raw_name == name)
        value = read_as(name, data_type)
        return F.unix_date(value).cast("bigint") if data_type == "date" else value

    def value_counts(columns: Sequence[tuple[str, str]]) -> DataFrame:
        by_table: dict[str, dict[str, Column]] = {}
        for table, name in columns:
            by_table.setdefault(table, {})[name] = comparable(table, name)
        values = union_all(
            unpivot(tables[table], table, read) for table, read in by_table.items()
        )
        return values.groupBy(*COLUMN_KEY, "value").count()

    links = literal_frame(
        session_of(tables),
        ((key.table, key.column, key.dimension, key.dimension_column) for key in keys),
        "table_name string, column_name string, dimension string, dimension_column string",
    )
    used = value_counts([(key.table, key.column) for key in keys]).join(
        links, COLUMN_KEY
    )
    known = value_counts([(key.dimension, key.dimension_column) for key in keys]).toDF(
        "dimension", "dimension_column", "value", "known"
    )
    is_orphan = "value IS NOT NULL AND known IS NULL"
    counts = (
        lookup(used, known, ["dimension", "dimension_column", "value"])
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr(
                "sum(count) FILTER (WHERE value IS NOT NULL AND known > 0) AS matched_rows"
            ),
            F.expr(f"sum(count) FILTER (WHERE {is_orphan}) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS orphan_keys"),
        )
    )
    return lookup(links.select(*COLUMN_KEY), counts, COLUMN_KEY).fillna(0)
