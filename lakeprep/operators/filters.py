"""Helpers for controlling predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    Unlike ``dropna``, this filter can be pushed down to a Parquet scan.
    """
    conditions = (f"{quoted(name)} IS NOT NULL" for name in columns or df.columns)
    return df.filter(" AND ".join(conditions))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows through a no-op generator that blocks predicate pushdown.

    Spark inlines an expression into every filter on its result, so a column parsed from text would
    be reparsed for each filter. Generator output is referenced rather than inlined.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
