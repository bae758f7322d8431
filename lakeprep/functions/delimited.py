"""Column expressions for parsing lines of delimited text.

Spark's CSV reader requires a single delimiter and column order per read. Both vary across landing
files, so these expressions take the delimiter and the header as regular columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate delimiters in priority order; the first one found in the header is used for the file.
DELIMITERS = (",", ";", "|")

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated lines on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def clean_header(first_line: Column) -> Column:
    """Strip the byte-order mark and trailing CR from a header line."""
    return F.regexp_replace(first_line, rf"\A{BYTE_ORDER_MARK}|\r\z", "")


def detect_delimiter(header: Column) -> Column:
    """Return the highest-priority delimiter in the header, or null if there is none."""
    return F.coalesce(
        *(F.when(header.contains(delimiter), delimiter) for delimiter in DELIMITERS)
    )


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into unquoted fields, keeping empty ones.

    A field counts as quoted only if fully enclosed in quotes; any other quote is a literal.
    """
    quote_aware_split = F.transform(_extract_raw_fields(line, delimiter), _unquote)
    simple_split = F.split(line, F.concat(F.lit("\\"), delimiter))
    return F.when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def count_fields(line: Column, delimiter: Column) -> Column:
    """Count the fields :func:`split_fields` returns, skipping the split for lines without quotes."""
    delimiter_count = F.octet_length(line) - F.octet_length(F.replace(line, delimiter))
    quote_aware_count = F.size(_extract_raw_fields(line, delimiter))
    return F.when(line.contains('"'), quote_aware_count).otherwise(delimiter_count + 1)


def column_names(header: Column, delimiter: Column) -> Column:
    """Parse a header into trimmed, lowercase column names."""
    return F.transform(
        split_fields(F.lower(header), delimiter), lambda name: F.trim(name)
    )


def field_by_name_sql(name_sql: str) -> str:
    """Build SQL that looks up a value in ``fields`` by the column name ``name_sql`` evaluates to.

    If ``column_names`` has duplicates, the first match is used. Missing or empty fields are null.
    """
    return f"nullif(get(fields, int(array_position(column_names, {name_sql})) - 1), '')"


def _extract_raw_fields(line: Column, delimiter: Column) -> Column:
    field_pattern = F.replace(
        F.lit(f"({QUOTED_FIELD_PATTERN}|[^@]*+)[@]"), F.lit("@"), delimiter
    )
    return F.regexp_extract_all(F.concat(line, delimiter), field_pattern, 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )
