"""Quantiles and modes per group.

Exact statistics are computed from a frequency table with one row per group and distinct value. It
is pre-aggregated before the shuffle, so the cost of a skewed group depends only on its number of
distinct values, and no aggregation buffer has to hold all of a group's values.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import alias_columns
from lakeprep.operators.joins import lookup
from lakeprep.operators.windows import with_running_total
from lakeprep.sources.scratch import reusable

Q1 = Fraction(1, 4)
MEDIAN = Fraction(1, 2)
Q3 = Fraction(3, 4)


def value_counts(
    rows: DataFrame, keys: Sequence[str], column: str = "value"
) -> DataFrame:
    """Build a frequency table of the group keys, each non-null ``value`` and its ``frequency``."""
    grouped = rows.select(*keys, F.col(column).alias("value")).groupBy(*keys, "value")
    return grouped.agg(F.count("value").alias("frequency")).filter("frequency > 0")


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``running_total`` and ``group_total`` to a frequency table for computing quantiles."""
    return with_running_total(counts, keys, ["value"], "frequency")


def quantile(probability: Fraction) -> Column:
    """Aggregate cumulative counts to the value at rank ``ceil(probability * n)``."""
    reaches_rank = f"running_total * {probability.denominator} >= group_total * {probability.numerator}"
    return F.expr(f"min(CASE WHEN frequency > 0 AND {reaches_rank} THEN value END)")


def mode() -> Column:
    """Aggregate a frequency table to its most frequent value, choosing the smallest on ties."""
    return F.expr("min_by(value, struct(-frequency, value))")


def compute_group_stats(
    counts: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute named aggregates, which may include quantiles, per group of a frequency table."""
    return (
        with_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(*alias_columns(aggregates))
    )


def with_group_stats(
    counts: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join the result of :func:`compute_group_stats` back onto each row of a frequency table."""
    counts = reusable(counts)
    return lookup(
        counts, reusable(compute_group_stats(counts, keys, **aggregates)), keys
    )


def compute_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, **probabilities: Fraction
) -> DataFrame:
    """Compute the count ``n`` and the named exact quantiles per group with non-null values."""
    aggregates = {
        name: quantile(probability) for name, probability in probabilities.items()
    }
    return compute_group_stats(
        value_counts(rows, keys, column), keys, n=F.sum("frequency"), **aggregates
    )


def compute_quartiles(
    rows: DataFrame, keys: Sequence[str], column: str, accuracy: int | None = None
) -> DataFrame:
    """Compute the count ``n`` and the quartiles ``q1`` and ``q3`` per group with non-null values.

    Quartiles are not interpolated and are exact by default. If ``accuracy`` is set, they come from
    a mergeable sketch in a single shuffle, with a rank error of up to ``n / accuracy``.
    """
    if accuracy is None:
        return compute_quantiles(rows, keys, column, q1=Q1, q3=Q3)
    quartiles = F.percentile_approx(column, [float(Q1), float(Q3)], accuracy)
    return (
        rows.dropna(subset=column)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"), quartiles[0].alias("q1"), quartiles[1].alias("q3")
        )
    )


def compute_all_modes(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all modes of each group, treating null as a value.

    The result has the keys, the column, its ``frequency`` and the number of modes ``tied_count``.
    """
    counts = rows.groupBy(*keys, column).agg(F.count("*").alias("frequency"))
    max_frequencies = (
        counts.groupBy(*keys, "frequency")
        .count()
        .groupBy(*keys)
        .agg(
            F.max("frequency").alias("peak"),
            F.max_by("count", "frequency").alias("tied_count"),
        )
    )
    return lookup(counts, max_frequencies, keys).filter("frequency = peak").drop("peak")


def compute_column_modes(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group with each column's :func:`mode`. The columns must share a type."""
    cells = rows.unpivot(list(keys), list(columns), "column_name", "value")
    counts = cells.groupBy(*cells.columns).agg(F.count("value").alias("frequency"))
    modes = counts.groupBy(*keys, "column_name").agg(mode().alias("value"))
    return modes.groupBy(*keys).pivot("column_name", list(columns)).agg(F.max("value"))
