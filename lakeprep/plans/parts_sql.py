"""SQL fragments shared by the DuckDB reference queries that validate the plans.

The queries read the raw tables as views with the same names. They use naive algorithms, such as
ranking every row or comparing all pairs, so they share no optimizations with the Spark code.
"""

from collections.abc import Iterable

from lakeprep import retail

RAW_COLUMNS = {name: spec.raw_names for name, spec in retail.TABLES.items()}


def whole(text: str, data_type: str = "BIGINT") -> str:
    return _cast_if(text, "[+-]?[0-9]+", data_type)


def decimal(
    text: str, separators: str = ".,", data_type: str = "DECIMAL(24, 6)"
) -> str:
    return _cast_if(text, f"[+-]?[0-9]+([{separators}][0-9]+)?", data_type)


def double(text: str, separators: str = ".,") -> str:
    return decimal(text, separators, "DOUBLE")


def day(text: str) -> str:
    date_expr = _cast_if(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
    return f"(CASE WHEN trim({text}, ' ') NOT LIKE '0000%' THEN {date_expr} END)"


def missing(text: str) -> str:
    return f"({text} IS NULL OR lower(trim({text}, ' ')) = 'nan')"


def cents(amount: str) -> str:
    return f"(round({amount}::DOUBLE * 100)::DECIMAL(20, 0) * 0.01)"


def normalize_text_sql(text: str) -> str:
    unaccented = rf"regexp_replace(translate(upper({text}), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '\p{{M}}', '', 'g')"
    return f"nullif(trim(regexp_replace({unaccented}, ' +', ' ', 'g'), ' '), '')"


def quantile_sql(column: str, numerator: int, denominator: int) -> str:
    """Return a SQL aggregate for the nearest-rank quantile at ``numerator / denominator``."""
    rank_expr = f"(count({column}) * {numerator} + {denominator - 1}) // {denominator}"
    return f"(list({column} ORDER BY {column} NULLS LAST)[{rank_expr}])"


def in_country(longitude: str, latitude: str) -> str:
    return f"({longitude} BETWEEN -75 AND -53 AND {latitude} BETWEEN -56 AND -21)"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


def _cast_if(text: str, pattern: str, data_type: str) -> str:
    cast_expr = f"try_cast(replace(trim({text}, ' '), ',', '.') AS {data_type})"
    return (
        f"(CASE WHEN regexp_full_match({text}, ' *{pattern} *') THEN {cast_expr} END)"
    )


# Queries returning one row per raw column, raw row and raw cell, respectively.
ALL_COLUMNS = union_all(
    f"SELECT '{table}' AS table_name, unnest({columns}) AS column_name, "
    f"generate_subscripts({columns}, 1)::INT AS position"
    for table, columns in RAW_COLUMNS.items()
)
ALL_ROWS = union_all(
    f"SELECT '{table}' AS table_name, {columns} AS names, [{', '.join(columns)}] AS row_values "
    f"FROM {table}"
    for table, columns in RAW_COLUMNS.items()
)
ALL_CELLS = f"""
SELECT table_name, unnest(names) AS column_name, unnest(row_values) AS text FROM ({ALL_ROWS})
"""
