"""Seasonal forecasting of monthly demand across many items.

Most items sell too little to estimate their own seasonality or trend, so both are learned from
total demand. Seasonal factors compare each month with the twelve months before the forecast origin
in every prior year. A damped trend performs better on short or non-seasonal history, and a backtest
on the latest known months selects between the two. The total is then allocated to items by share.
Shares of slow sellers are noisy and are estimated over a long history, while fast sellers rely on
their trailing year.
"""

from collections.abc import Callable, Mapping
from itertools import accumulate, combinations
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_PER_YEAR = 12
# Weight of a year's seasonal ratios, relative to the following year.
SEASONAL_DECAY = 0.8
# Fraction of one month's growth that carries over to the next.
TREND_DAMPING = 0.9
# Weight of a month in an item's long-run share, relative to the following month.
DECAY_FACTOR = 0.97
# Annual units at which an item's trailing-year and long-run shares are weighted equally.
FAST_SELLER_UNITS = 2000

type Totals = Mapping[int, float]


def forecast_total_demand(totals: Totals, origin: int, horizon: int) -> list[float]:
    """Forecast total units for ``horizon`` months from ``origin``, using earlier months only.

    Months are consecutive integers. Medians make the forecast robust to an outlier month or year.
    """

    def backtest_error(method: Callable[[Totals, int, int], list[float]]) -> float:
        return sum(
            abs(predicted - totals.get(month, 0))
            for start in range(
                origin - horizon - MONTHS_PER_YEAR + 1, origin - horizon + 1
            )
            for month, predicted in enumerate(method(totals, start, horizon), start)
        )

    return min(_forecast_seasonal, _forecast_damped_trend, key=backtest_error)(
        totals, origin, horizon
    )


def _trailing_year_totals(totals: Totals, end: int) -> dict[int, float]:
    return {
        month: totals[month]
        for month in range(end - MONTHS_PER_YEAR, end)
        if month in totals
    }


def _forecast_seasonal(totals: Totals, origin: int, horizon: int) -> list[float]:
    def level(end: int) -> float:
        return median(_trailing_year_totals(totals, end).values() or [0.0])

    def seasonal_factor(step: int) -> float:
        ratios = sorted(
            (
                totals[start + step] / level(start),
                SEASONAL_DECAY ** ((origin - start) / MONTHS_PER_YEAR),
            )
            for start in range(
                origin - MONTHS_PER_YEAR, min(totals, default=origin), -MONTHS_PER_YEAR
            )
            if level(start) and start + step in totals and start + step < origin
        )
        cum_weights = list(accumulate(weight for _, weight in ratios))
        return next(
            (r for (r, _), w in zip(ratios, cum_weights) if 2 * w >= cum_weights[-1]),
            1.0,
        )

    return [level(origin) * seasonal_factor(step) for step in range(horizon)]


def _forecast_damped_trend(totals: Totals, origin: int, horizon: int) -> list[float]:
    """Fit a Theil-Sen line to the trailing year and extrapolate it with a damped slope."""
    history = _trailing_year_totals(totals, origin).items()
    slope = median(
        [(b - a) / (j - i) for (i, a), (j, b) in combinations(history, 2)] or [0.0]
    )
    level = median(
        [units + slope * (origin - 1 - month) for month, units in history] or [0.0]
    )
    cumulative_growth = accumulate(
        slope * TREND_DAMPING ** (step + 1) for step in range(horizon)
    )
    return [max(level + growth, 0.0) for growth in cumulative_growth]


def forecast(
    demand_df: DataFrame, totals: Totals, origin: int, horizon: int
) -> DataFrame:
    """Return a ``forecast`` per ``item`` and ``month`` for items with demand before ``origin``.

    ``demand_df`` holds positive ``units`` per ``item`` and ``month``; ``totals`` holds their
    monthly sums.
    """
    history = {month: units for month, units in totals.items() if month < origin}
    recent_total = sum(
        units for month, units in history.items() if month >= origin - MONTHS_PER_YEAR
    )
    decayed_total = sum(
        units * DECAY_FACTOR ** (origin - month) for month, units in history.items()
    )

    month, units = F.col("month"), F.col("units")
    recent = F.sum(F.when(month >= origin - MONTHS_PER_YEAR, units).otherwise(0))
    decayed = F.sum(units * F.pow(DECAY_FACTOR, origin - month))
    weight = recent / (recent + FAST_SELLER_UNITS)
    share = weight * recent / (recent_total or 1) + (1 - weight) * decayed / (
        decayed_total or 1
    )
    total_forecast = F.posexplode(
        F.lit(
            [float(total) for total in forecast_total_demand(history, origin, horizon)]
        )
    )
    return (
        demand_df.filter(month < origin)
        .groupBy("item")
        .agg(share.alias("share"))
        .select("item", "share", total_forecast.alias("step", "total"))
        .selectExpr("item", f"{origin} + step AS month", "share * total AS forecast")
    )
