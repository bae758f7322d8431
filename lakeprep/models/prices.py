"""A model that estimates an item's price in a given month.

Prices follow a shared index, with a per-item intercept (``level``) and slope (``pace``):
``log price = level + pace * index(month)``. Discounts and misplaced decimal separators are common,
so the model is fitted to monthly medians, excluding each item's outlier months. If an item's month
has enough observations and is not an outlier, its median is used directly.

The index has one row per month and all windows run over monthly rows, so both are bounded by the
number of months.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.operators.joins import lookup
from lakeprep.operators.reshape import create_literal_df
from lakeprep.sources.scratch import materialize

MEDIAN_ACCURACY = 200
# Maximum log-price deviation from an item's level before a month is treated as an outlier.
TOLERANCE = 0.2
# Minimum number of prices required to prefer a month's observed median over the model.
MIN_OBSERVATIONS = 3
# Ridge penalty that shrinks the slope of items with little history towards that of the index.
SLOPE_PRIOR = 0.02
# Clamps log prices so that estimates stay positive and finite for any input.
LOG_LIMIT = 700


@dataclass(frozen=True)
class PriceModel:
    """Fitted model tables. Per-item tables stay distributed to support any number of items."""

    index: DataFrame
    items: DataFrame
    medians: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit the model to rows of ``item``, ``month`` and a positive or null ``price``."""
        monthly_df = materialize(
            df.groupBy("item", "month").agg(
                _median(F.log("price")).alias("observed"),
                F.count("price").alias("prices"),
            )
        )
        index_df = _build_price_index(monthly_df)
        joined_df = lookup(monthly_df.dropna(), index_df, ["month"])
        deflated_df = joined_df.withColumn("real", F.col("observed") - F.col("index"))
        item_median = _median(F.col("real")).over(Window.partitionBy("item"))
        inliers_df = deflated_df.withColumn("typical", item_median).filter(
            f"abs(real - typical) <= {TOLERANCE}"
        )
        medians_df = inliers_df.filter(F.col("prices") >= MIN_OBSERVATIONS).select(
            "item", "month", "observed"
        )
        return cls(index_df, _fit_item_regressions(inliers_df), medians_df)

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` per ``item`` and ``month``; unknown items get the monthly median."""
        joined_df = lookup(lookup(df, self.index, ["month"]), self.items, ["item"])
        modelled = F.expr("level + pace * coalesce(index, 0)")
        log_price = F.coalesce("observed", modelled, "usual_price", F.lit(0.0))
        clamped = F.greatest(F.least(log_price, F.lit(LOG_LIMIT)), F.lit(-LOG_LIMIT))
        prices_df = lookup(joined_df, self.medians, ["item", "month"])
        return prices_df.select(*df.columns, F.exp(clamped).alias("estimate"))

    def median_relative_error(self, df: DataFrame) -> float | None:
        """Return the median relative error of rows with a ``price``, or None if there are none."""
        error = F.abs(F.col("estimate") / F.col("price") - 1)
        return self.estimate(df).agg(_median(error)).first()[0]


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)


def _build_price_index(monthly_df: DataFrame) -> DataFrame:
    """Compute each month's median deviation from item medians, and its median log price.

    Months without prices are forward-filled, or backfilled if no earlier month has prices.
    """
    item_median = _median(F.col("observed")).over(Window.partitionBy("item"))
    deviations_df = monthly_df.withColumn("deviation", F.col("observed") - item_median)
    index_df = deviations_df.groupBy("month").agg(
        _median(F.col("deviation")).alias("index"),
        _median(F.col("observed")).alias("usual_price"),
    )
    sorted_rows = sorted(index_df.collect())
    fill_values = next(
        (row[1:] for row in sorted_rows if row.usual_price is not None), (None, None)
    )
    filled_rows = []
    for row in sorted_rows:
        fill_values = fill_values if row.usual_price is None else row[1:]
        filled_rows.append((row.month, *fill_values))
    return create_literal_df(
        monthly_df.sparkSession,
        filled_rows,
        "month date, index double, usual_price double",
    )


def _fit_item_regressions(monthly_df: DataFrame) -> DataFrame:
    """Fit a ridge regression of monthly log prices on the index for each item."""
    excess_slope = f"regr_sxy(real, index) / (regr_sxx(real, index) + {SLOPE_PRIOR})"
    return monthly_df.groupBy("item").agg(
        F.expr(f"avg(real) - avg(index) * {excess_slope} AS level"),
        F.expr(f"1 + {excess_slope} AS pace"),
    )
