"""Per-group outlier detection using Tukey's fences (1.5 IQR below Q1 or above Q3)."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.exact import common_exponent, from_mantissa, mantissa
from lakeprep.operators.joins import lookup
from lakeprep.operators.quantiles import (
    Q1,
    Q3,
    compute_group_stats,
    mode,
    quantile,
    compute_quartiles,
)
from lakeprep.sources.scratch import reusable

IQR_MULTIPLIER = Decimal("1.5")

# Shifts that correct common misplaced decimal points, most likely first.
DECIMAL_SHIFTS = (-1, 1, -2, 2)


def tukey_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the exact lower and upper Tukey fences, each rounded to the nearest double."""
    exponent = common_exponent(q1, q3)
    q1_mantissa = mantissa(q1, exponent)
    q3_mantissa = mantissa(q3, exponent)
    lower, upper = (
        from_mantissa(
            quartile * F.lit(1 + IQR_MULTIPLIER) - opposite * F.lit(IQR_MULTIPLIER),
            exponent,
        )
        for quartile, opposite in (
            (q1_mantissa, q3_mantissa),
            (q3_mantissa, q1_mantissa),
        )
    )
    return F.least(lower, q1), F.greatest(upper, q3)


def with_fences(df: DataFrame, *, floor_zero: bool) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound``, computed from the ``q1`` and ``q3`` columns.

    A value that lies exactly on a fence compares as equal to it. ``floor_zero`` clamps a negative
    lower bound to zero, for measures that cannot be negative.
    """
    lower, upper = tukey_fences(F.col("q1"), F.col("q3"))
    lower = F.greatest(lower, F.lit(0.0)) if floor_zero else lower
    return df.withColumns({"lower_bound": lower, "upper_bound": upper})


def is_outside(column: str = "value") -> Column:
    """Check whether the column is strictly outside the row's fences; null if either is unknown."""
    value = F.col(column)
    return (value < F.col("lower_bound")) | (value > F.col("upper_bound"))


def fences(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *,
    floor_zero: bool = True,
    accuracy: int | None = None,
) -> DataFrame:
    """Compute ``n``, ``q1``, ``q3``, ``lower_bound`` and ``upper_bound`` per group.

    Groups with no non-null values are omitted.
    """
    return with_fences(
        compute_quartiles(df, keys, column, accuracy), floor_zero=floor_zero
    )


def exact_fences(
    counts: DataFrame, keys: Sequence[str], *, floor_zero: bool
) -> DataFrame:
    """Compute ``q1``, ``q3``, ``mode`` and both bounds for each group of a frequency table."""
    stats = compute_group_stats(
        counts, keys, q1=quantile(Q1), q3=quantile(Q3), mode=mode()
    )
    return with_fences(stats, floor_zero=floor_zero)


def filter_outside_fences(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the batch or streaming rows outside their group's ``bounds``, adding both bounds."""
    group_bounds = reusable(bounds).select(*keys, "lower_bound", "upper_bound")
    return lookup(df, group_bounds, keys).filter(is_outside(column))


def find_outliers(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *,
    floor_zero: bool = True,
    accuracy: int | None = None,
) -> DataFrame:
    """Return the rows that are outliers within their group. Null keys form their own group."""
    bounds = fences(df, keys, column, floor_zero=floor_zero, accuracy=accuracy)
    return filter_outside_fences(df, bounds, keys, column)


def with_decimal_shifts(outliers: DataFrame, column: str) -> DataFrame:
    """Return the outliers that fall within bounds after shifting the decimal point.

    Adds the ``shift`` applied and the corrected value as ``meant_<column>``.
    """

    def try_shift(shift: int) -> Column:
        shifted = from_mantissa(F.col(column), F.lit(shift))
        is_in_bounds = shifted.between(F.col("lower_bound"), F.col("upper_bound"))
        return F.when(is_in_bounds, F.struct(F.lit(shift), shifted))

    correction = F.inline(F.array(F.coalesce(*map(try_shift, DECIMAL_SHIFTS))))
    return outliers.select("*", correction.alias("shift", f"meant_{column}")).filter(
        "shift IS NOT NULL"
    )


def count_outliers(
    counts: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``outlier_count``, ``low_count`` and ``value_count`` per group.

    ``low_count`` is the number of values below the lower fence. Only a frequency table is needed,
    which avoids joining the source rows.
    """
    return (
        lookup(counts, bounds, keys)
        .groupBy(*keys)
        .agg(
            F.sum(F.when(is_outside(), F.col("frequency")).otherwise(0)).alias(
                "outlier_count"
            ),
            F.expr("sum(if(value < lower_bound, frequency, 0)) AS low_count"),
            F.sum("frequency").alias("value_count"),
        )
    )
