"""Correct outliers and impute missing values using per-segment statistics.

Outliers are replaced with the segment's mode, and missing values (null or zero) with its mean. The
row count is preserved: tied modes resolve to the smallest value, and rows with a null segment have
no statistics, so they keep their values, except that zero becomes null.
"""

from collections.abc import Iterable, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.exact import rounded_mean
from lakeprep.functions.names import quoted
from lakeprep.operators.bitmaps import split_by_hash
from lakeprep.operators.joins import lookup
from lakeprep.operators.outliers import exact_fences, fences, is_outside
from lakeprep.operators.quantiles import value_counts, mode
from lakeprep.sources.scratch import materialize, reusable

_CORRECTION_STATS = ("lower_bound", "upper_bound", "mode")


def correct_outliers(
    df: DataFrame, segment: str, column: str, *, accuracy: int | None = None
) -> DataFrame:
    """Replace the column's outliers with their segment's mode. The lower fence may be negative.

    Adds ``old_<column>``, ``is_outlier`` and the segment's ``q1`` and ``q3``. If ``accuracy`` is
    set, the quartiles are approximate; the mode is always exact.
    """
    df = reusable(df)
    values = _unpivot_measures(df, segment, [column])
    keys = ["segment"]
    counts = value_counts(values, keys)
    if accuracy is None:
        bounds = reusable(exact_fences(counts, keys, floor_zero=False))
    else:
        # Materialize the bounds: sketches depend on merge order, so recomputing could change them.
        modes = counts.groupBy(*keys).agg(mode().alias("mode"))
        approx_bounds = fences(
            values, keys, "value", floor_zero=False, accuracy=accuracy
        )
        bounds = materialize(approx_bounds.drop("n").join(modes, keys))

    rules = bounds.withColumnsRenamed({"segment": segment, "mode": "_mode"})
    is_outlier = F.coalesce(is_outside(column), F.lit(False))
    corrected = F.when(is_outlier, F.col("_mode")).otherwise(F.col(column))
    updates = {
        f"old_{column}": F.col(column),
        column: _cast_to_column_type(corrected, df, column),
        "is_outlier": is_outlier,
    }
    corrected_df = lookup(df, rules, [segment]).withColumns(updates)
    return corrected_df.drop("_mode", "lower_bound", "upper_bound")


def impute_mean(df: DataFrame, segment: str, column: str, places: int) -> DataFrame:
    """Replace null and zero with the segment's non-zero mean, rounded to ``places`` decimals.

    Adds ``old_<column>`` and ``is_imputed``. Missing values become null if the segment has no mean.
    """
    df = reusable(df)
    counts = value_counts(
        _unpivot_measures(df, segment, [column]).filter("value != 0"), ["segment"]
    )
    means = counts.groupBy(F.col("segment").alias(segment)).agg(
        rounded_mean("value", "frequency", places).alias("_mean")
    )
    nonzero_value = F.nullifzero(column)
    updates = {
        f"old_{column}": F.col(column),
        column: _cast_to_column_type(F.coalesce(nonzero_value, "_mean"), df, column),
        "is_imputed": nonzero_value.isNull() & F.col("_mean").isNotNull(),
    }
    return lookup(df, reusable(means), [segment]).withColumns(updates).drop("_mean")


def repair(
    df: DataFrame, segment: str, places: Mapping[str, int], *, rescan: bool = False
) -> DataFrame:
    """Correct outliers, then impute missing values, for every measure in ``places``.

    Equivalent to :func:`correct_outliers` followed by :func:`impute_mean` for each measure, but all
    measures and both steps share one frequency table and one join. Adds ``old_<measure>`` (the
    original value) and ``corrected_<measure>`` (after outlier correction, before imputation).

    With ``rescan``, the input is scanned several times instead of being materialized, and only rows
    that may contain an outlier or a missing value are joined.
    """
    df = df if rescan else reusable(df)
    value_stats = _compute_value_stats(df, segment, places)
    rules = reusable(_build_repair_rules(value_stats, segment, places))
    if rescan:
        candidates, valid_df = _split_repair_candidates(
            df, segment, places, value_stats.filter(is_outside())
        )
        joined = lookup(candidates, rules, [segment]).unionByName(
            valid_df, allowMissingColumns=True
        )
    else:
        joined = lookup(df, rules, [segment])
    updates = {}
    for index, measure in enumerate(places):
        value, rule = quoted(measure), f"_rule_{index}"
        is_outlier = f"{value} < {rule}.lower_bound OR {value} > {rule}.upper_bound"
        corrected = F.expr(f"if({is_outlier}, {rule}.mode, {value})")
        updates[f"old_{measure}"] = F.col(value)
        updates[f"corrected_{measure}"] = corrected
        updates[measure] = _cast_to_column_type(
            F.coalesce(F.nullifzero(corrected), f"{rule}.mean"), df, measure
        )
    return joined.withColumns(updates).drop(*rules.columns[1:])


def _split_repair_candidates(
    df: DataFrame, segment: str, measures: Iterable[str], outliers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have an outlier or missing value and those known to be valid."""

    def hash_value(key: str, index: Column, value: Column) -> Column:
        return F.when(
            (value != 0) & ~F.isnan(value), F.xxhash64(key, index, value)
        ).otherwise(0)

    hashes = [
        hash_value(quoted(segment), F.lit(index), F.col(quoted(measure)).cast("double"))
        for index, measure in enumerate(measures)
    ]
    missing_value_hash = df.sparkSession.range(1, numPartitions=1)
    outlier_hashes = outliers.select(
        hash_value("segment", F.col("measure"), F.col("value"))
    )
    return split_by_hash(df, hashes, outlier_hashes.union(missing_value_hash))


def _compute_value_stats(
    df: DataFrame, segment: str, places: Mapping[str, int]
) -> DataFrame:
    """Build a frequency table per segment and measure, with fences and mode.

    The ``usable`` column holds the value after outlier correction, with zero replaced by null.
    """
    keys = ["segment", "measure"]
    counts = materialize(value_counts(_unpivot_measures(df, segment, places), keys))
    bounds = materialize(exact_fences(counts, keys, floor_zero=False))
    corrected = F.when(is_outside(), F.col("mode")).otherwise(F.col("value"))
    return lookup(counts, bounds, keys).withColumn("usable", F.nullifzero(corrected))


def _build_repair_rules(
    value_stats: DataFrame, segment: str, places: Mapping[str, int]
) -> DataFrame:
    """Build a ``_rule_<n>`` struct of fences, mode and corrected mean per segment and measure."""

    def build_rule(index: int, decimal_places: int) -> Column:
        def filter_to_measure(name: str) -> str:
            return f"if(measure = {index}, {name}, NULL)"

        stats = (
            F.expr(f"max({filter_to_measure(name)}) AS {name}")
            for name in _CORRECTION_STATS
        )
        mean = rounded_mean(filter_to_measure("usable"), "frequency", decimal_places)
        return F.struct(*stats, mean.alias("mean")).alias(f"_rule_{index}")

    rules = starmap(build_rule, enumerate(places.values()))
    return value_stats.groupBy(F.col("segment").alias(segment)).agg(*rules)


def _unpivot_measures(
    df: DataFrame, segment: str, measures: Iterable[str]
) -> DataFrame:
    """Unpivot the measures into non-null rows of ``segment``, ``measure`` index and ``value``.

    Nulls are dropped after ``posexplode`` so that the filter is not pushed down into the scan. This
    lets the statistics and the rows they are joined to reuse the same shuffles.
    """
    values = ", ".join(f"double({quoted(name)})" for name in measures)
    explode_expr = f"posexplode(array({values})) AS (measure, value)"
    return df.selectExpr(f"{quoted(segment)} AS segment", explode_expr).dropna()


def _cast_to_column_type(value: Column, df: DataFrame, column: str) -> Column:
    return value.cast(df.schema[column].dataType.simpleString())
