"""Pearson and Spearman correlations, computed from frequency tables rather than individual rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.operators.filters import drop_nulls
from lakeprep.operators.joins import lookup
from lakeprep.operators.reshape import create_literal_df
from lakeprep.operators.windows import with_running_total
from lakeprep.sources.scratch import materialize

_SERIES_KEYS = ["pair", "side"]


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``pearson`` and ``spearman`` for every pair of the numeric ``measures``.

    Each pair, identified by ``measure_a`` and ``measure_b`` in sorted order, uses the ``n`` rows
    where both values are non-null. Ranks are exact, and ties get their average rank. The
    coefficients are null unless both measures vary over those rows.

    The input is scanned once, and each task pre-aggregates equal value pairs before the shuffle.
    """
    pairs = list(combinations(sorted(measures), 2))
    joint_df = materialize(_joint_frequencies(df, pairs))
    deviations_df = materialize(_deviations(joint_df))
    for side in ("x", "y"):
        side_df = deviations_df.filter(F.col("side") == side).selectExpr(
            "pair",
            f"value AS {side}",
            f"by_value AS {side}_value",
            f"by_rank AS {side}_rank",
        )
        joint_df = lookup(joint_df, side_df, ["pair", side])
    correlations_df = joint_df.groupBy("pair").agg(
        F.sum("count").alias("n"),
        _correlation_coefficient("x_value", "y_value").alias("pearson"),
        _correlation_coefficient("x_rank", "y_rank").alias("spearman"),
    )
    pairs_df = create_literal_df(
        df.sparkSession,
        ((index, *pair) for index, pair in enumerate(pairs)),
        "pair int, measure_a string, measure_b string",
    )
    return lookup(pairs_df, correlations_df, ["pair"]).fillna(0, ["n"]).drop("pair")


def _joint_frequencies(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, double({quoted(x_col)}), double({quoted(y_col)})"
        for index, (x_col, y_col) in enumerate(pairs)
    )
    stacked_df = df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
    return drop_nulls(stacked_df).groupBy("pair", "x", "y").count()


def _deviations(joint_df: DataFrame) -> DataFrame:
    """Compute mean-centred values and ranks for each side of each pair.

    Centring first avoids catastrophic cancellation when the mean is large relative to the spread.
    Scaling by the range prevents overflow when very large values are squared.
    """
    stacked_df = joint_df.selectExpr(
        "pair", "stack(2, 'x', x, 'y', y) AS (side, value)", "count"
    )
    counts_df = materialize(
        stacked_df.groupBy(*_SERIES_KEYS, "value").agg(F.sum("count").alias("count"))
    )
    stats_df = counts_df.groupBy(*_SERIES_KEYS).agg(
        F.expr("sum(value * count) / sum(count) AS mean"),
        F.expr("max(value) - min(value) AS spread"),
    )
    ranked_df = with_running_total(counts_df, _SERIES_KEYS, ["value"], "count")
    return lookup(ranked_df, stats_df, _SERIES_KEYS).selectExpr(
        *_SERIES_KEYS,
        "value",
        "try_divide(value - mean, spread) AS by_value",
        "running_total - (count + group_total) / 2 AS by_rank",
    )


def _correlation_coefficient(x: str, y: str) -> Column:
    norm = f"sqrt(sum(count * {x} * {x}) * sum(count * {y} * {y}))"
    return F.expr(f"try_divide(sum(count * {x} * {y}), {norm})")
