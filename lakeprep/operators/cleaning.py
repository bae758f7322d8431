"""Cleaning steps for all-string tables, and pipelines that apply them from a table spec."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.functions.parsing import parse_as
from lakeprep.operators.joins import lookup
from lakeprep.operators.repair import repair
from lakeprep.operators.repeats import deduplicate
from lakeprep.spec import MissingColumnError, TableSpec


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`MissingColumnError` if any of ``columns`` is missing from ``df``."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnError(
            f"table {table_name} has no column {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def drop_empty_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop all-null columns that are not in ``keep``, unless no columns would remain.

    Runs one aggregation, which reads only the candidate columns.
    """
    candidates = [name for name in df.columns if name not in keep]
    if not candidates:
        return df
    non_null_counts = df.agg(*(F.count(quoted(name)) for name in candidates)).first()
    empty_cols = [
        name
        for name, count in zip(candidates, non_null_counts, strict=True)
        if count == 0
    ]
    return df if len(empty_cols) == len(df.columns) else df.drop(*empty_cols)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace strings of exactly one space with null, without trimming other values."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, ' ')") for name in string_cols}
    )


def normalize_synonyms(
    df: DataFrame, synonyms: Mapping[str, Mapping[str, Iterable[str]]]
) -> DataFrame:
    """Replace exact synonym matches with their canonical value in each named column."""

    def canonicalize(name: str) -> Column:
        text = F.col(quoted(name))
        rules = [
            F.when(text.isin(*variants), value)
            for value, variants in synonyms[name].items()
        ]
        return F.coalesce(*rules, text)

    return (
        df.withColumns({name: canonicalize(name) for name in synonyms})
        if synonyms
        else df
    )


def normalize_by_rules(df: DataFrame, column: str, rules_df: DataFrame) -> DataFrame:
    """Like :func:`normalize_synonyms`, using a table of unique ``spelling`` to ``canonical``."""
    mapping_df = rules_df.select(
        F.col("spelling").alias(column), F.col("canonical").alias("_canonical")
    )
    joined_df = lookup(df, mapping_df, [column])
    return joined_df.withColumn(column, F.coalesce("_canonical", quoted(column))).drop(
        "_canonical"
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], decimal_comma: Collection[str] = ()
) -> DataFrame:
    """Cast the named string columns to their target types; unparseable values become null."""
    return df.withColumns(
        {
            name: parse_as(name, data_type, comma=name in decimal_comma)
            for name, data_type in types.items()
        }
    )


def standardize(
    raw_df: DataFrame, spec: TableSpec, *, precise: bool = False
) -> DataFrame:
    """Apply a spec's row-level rules to a batch or streaming DataFrame.

    Replaces blanks with null, normalizes synonyms, casts types and renames columns. Columns outside
    the spec pass through. With ``precise``, float columns are parsed as doubles, for calculations
    that need full precision.
    """
    columns = spec.typed_columns
    require_columns(raw_df, [column.raw_name for column in columns], spec.name)
    types = {
        column.raw_name: "double" if precise and column.type == "float" else column.type
        for column in columns
    }
    df = blank_to_null(raw_df) if spec.blank_to_null else raw_df
    df = normalize_synonyms(df, {c.raw_name: c.synonyms for c in columns if c.synonyms})
    df = cast_columns(df, types, [c.raw_name for c in columns if c.decimal_comma])
    return df.withColumnsRenamed({c.raw_name: c.rename for c in columns if c.rename})


def clean_table(
    raw_df: DataFrame,
    spec: TableSpec,
    columns: Sequence[str] = (),
    *,
    rescan: bool = False,
) -> DataFrame:
    """Deduplicate and clean a raw table, returning ``columns`` (all columns by default).

    Deduplication compares entire raw rows, so rows that become equal only after cleaning are kept.
    With ``rescan``, a stored table is read several times instead of being shuffled and copied.
    """
    rules = spec.repair
    df = standardize(
        deduplicate(raw_df, rescan=rescan), spec, precise=rules is not None
    )
    columns = columns or df.columns
    if rules is not None:
        required_cols = dict.fromkeys([*columns, rules.segment, *rules.places])
        float_cols = [
            name for name in required_cols if spec.cleaned_types.get(name) == "float"
        ]
        df = repair(
            df.select(*map(quoted, required_cols)),
            rules.segment,
            rules.places,
            rescan=rescan,
        )
        df = df.withColumns({name: F.col(name).cast("float") for name in float_cols})
    return df.select(*map(quoted, columns))
