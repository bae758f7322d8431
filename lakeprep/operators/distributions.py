"""Per-group distribution statistics for numeric columns."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.exact import common_exponent, mantissa
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.quantiles import (
    MEDIAN,
    value_counts,
    quantile,
    with_group_stats,
)
from lakeprep.operators.windows import with_group_aggregates, with_running_total


def summarize(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation and exact median per group.

    Groups without values are omitted. The standard deviation uses the two-pass algorithm, which is
    numerically stable for large values.
    """
    aggregates = {"total": F.expr("sum(value * frequency)"), "n": F.sum("frequency")}
    counts_df = value_counts(df, keys, column)
    stats_df = with_group_stats(counts_df, keys, **aggregates, median=quantile(MEDIAN))
    with_mean_df = stats_df.withColumn("mean", F.col("total") / F.col("n"))
    sum_of_squares = F.expr("sum(frequency * pow(value - mean, 2))")
    return with_mean_df.groupBy(*keys).agg(
        F.sum("frequency").alias("n"),
        F.expr("sum(if(value = 0, frequency, 0)) AS zero_count"),
        F.expr("sum(if(value < 0, frequency, 0)) AS negative_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("mean").alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("frequency") - 1)).alias("stddev"),
        F.max("median").alias("median"),
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    bins: int = 20,
    tail: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Compute ``value_count``, ``min_value`` and ``max_value`` per group and non-empty ``bin``.

    Bins 1 to ``bins`` evenly divide the range between the ``tail`` and ``1 - tail`` quantiles, so
    a few outliers cannot flatten the chart. Each includes its lower edge, and the last also
    includes its upper edge. Bins 0 and ``bins + 1`` are the underflow and overflow bins.
    """
    counts_df = value_counts(df, keys, column)
    with_bounds_df = with_group_stats(
        counts_df, keys, low=quantile(tail), high=quantile(1 - tail)
    )

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    scaled, start, end = (
        mantissa(number, common_exponent(low, high)) for number in (value, low, high)
    )
    bin_offset = F.call_function("div", (scaled - start) * bins, end - start).cast(
        "int"
    )
    bin_number = (
        F.when(value < low, 0)
        .when(value > high, bins + 1)
        .when(value == high, bins)
        .otherwise(F.least(bin_offset + 1, F.lit(bins)))
    )
    return with_bounds_df.groupBy(*keys, bin_number.alias("bin")).agg(
        F.sum("frequency").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def ks_distance(
    first_df: DataFrame, second_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic of ``value`` per group.

    Returns the non-null counts ``first_count`` and ``second_count``, and ``distance``: the largest
    difference between the two empirical CDFs. It ranges from 0 to 1, and is null if either sample
    has no values.
    """
    combined_df = first_df.select(
        *keys, "value", F.lit(True).alias("is_first")
    ).unionByName(second_df.select(*keys, "value", F.lit(False).alias("is_first")))
    counts_df = (
        drop_nulls(combined_df, "value")
        .groupBy(*keys, "value")
        .agg(
            F.count_if("is_first").alias("firsts"),
            F.expr("count_if(NOT is_first) AS seconds"),
        )
    )
    totals = {"first_count": F.sum("firsts"), "second_count": F.sum("seconds")}
    with_totals_df = with_group_aggregates(counts_df, keys, **totals)
    pmf_diff = F.try_divide("firsts", "first_count") - F.try_divide(
        "seconds", "second_count"
    )
    cdf_diff_df = with_running_total(with_totals_df, keys, ["value"], pmf_diff)
    return cdf_diff_df.groupBy(*keys, *totals).agg(
        F.max(F.abs("running_total")).alias("distance")
    )
