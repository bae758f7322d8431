"""Strict parsers for raw string columns.

Spark's casts accept ``NaN``, ``1e3``, ``12d`` or ``2023-1``, and invalid input either fails the
job or becomes null depending on ANSI mode. These parsers validate the format first, ignoring
leading and trailing spaces, and return null for invalid input regardless of ANSI mode.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted

INTEGER_PATTERN = "[+-]?[0-9]+"
POINT_DECIMAL_PATTERN = "[+-]?[0-9]+(?:[.][0-9]+)?"
ANY_DECIMAL_PATTERN = "[+-]?[0-9]+(?:[.,][0-9]+)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
NAN_LITERALS = tuple(map("".join, product("Nn", "Aa", "Nn")))


def whole(column: str, data_type: str = "bigint") -> Column:
    """Parse an integer (optional sign and ASCII digits) within the range of ``data_type``."""
    return _cast_if(
        _matches_pattern_sql(column, INTEGER_PATTERN), quoted(column), data_type
    )


def parse_double(column: str, *, comma: bool = True) -> Column:
    """Parse a plain decimal as a double; ``comma`` also allows a comma as the decimal separator.

    Doubles keep decimals of up to 15 digits distinct and ordered, so they are safe to group and
    compare directly. Use :mod:`lakeprep.functions.exact` for arithmetic.
    """
    if not comma:
        return _cast_if(
            _matches_pattern_sql(column, POINT_DECIMAL_PATTERN),
            quoted(column),
            "double",
        )
    normalized_sql = f"replace({quoted(column)}, ',', '.')"
    return _cast_if(
        _matches_pattern_sql(column, ANY_DECIMAL_PATTERN), normalized_sql, "double"
    )


def day(column: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_if(_matches_pattern_sql(column, DATE_PATTERN), quoted(column), "date")


def parse_as(column: str, data_type: str, *, comma: bool = True) -> Column:
    """Parse the column as ``data_type``; ``string`` returns it unchanged."""
    match data_type:
        case "bigint" | "int":
            return whole(column, data_type)
        case "float" | "double":
            return parse_double(column, comma=comma).cast(data_type)
        case "date":
            return day(column)
        case "string":
            return F.expr(quoted(column))
    raise ValueError(f"cannot read {column} as {data_type}")


def missing_condition(column: str) -> str:
    """Build a SQL predicate for null or case-insensitive ``NaN``; blank strings are not missing."""
    return f"({quoted(column)} IS NULL OR trim({quoted(column)}) IN {NAN_LITERALS})"


def _matches_pattern_sql(column: str, pattern: str) -> str:
    return rf"{quoted(column)} RLIKE r'\A *{pattern} *\z'"


def _cast_if(condition: str, value_sql: str, data_type: str) -> Column:
    return F.expr(
        f"CASE WHEN {condition} THEN try_cast({value_sql} AS {data_type}) END"
    )
