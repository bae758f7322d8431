"""Helpers for SQL identifiers and literals, which may come from files and contain any character."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a SQL identifier so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array_literal(values: Iterable[str]) -> str:
    """Build a SQL string array literal, avoiding the per-element Spark calls that ``lit`` makes."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
