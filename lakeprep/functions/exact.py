"""Exact arithmetic for results that must not depend on floating-point rounding or row order.

Numbers are stored as doubles. The original decimal values are recovered, at any magnitude, before
computing outlier bounds, bin edges or rounded means.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One integer digit, plus headroom for sums and small multiples within Spark's 38-digit precision.
MANTISSA_TYPE = "decimal(31,29)"
COUNT_TYPE = "decimal(13,0)"


def common_exponent(low: Column, high: Column) -> Column:
    """Return the base-10 exponent of the bound with the larger absolute value."""
    return F.zeroifnull(
        F.floor(F.log10(F.greatest(-low.cast("double"), high))).try_cast("int")
    )


def mantissa(value: Column, exponent: Column) -> Column:
    """Return the original decimal value divided by ``10 ** exponent``.

    Keeps 29 decimal places, 12 more than a double can distinguish.
    """
    return _shift_decimal_point(value.cast("double"), -exponent).try_cast(MANTISSA_TYPE)


def from_mantissa(value: Column, exponent: Column) -> Column:
    """Return the double nearest to ``value * 10 ** exponent``."""
    return _shift_decimal_point(value, exponent).try_cast("double")


def rounded_mean(value: str, weight: str, scale: int) -> Column:
    """Aggregate non-null values into a weighted mean, rounded half away from zero.

    No decimal type is wide enough for a value times a count, so integer and fractional parts are
    summed separately, and values with over 24 integer digits are summed as doubles. Decimal
    division rounds its result, and double rounding can push a value just below a half upwards. To
    avoid this, only the evenly divisible part is divided, and any remainder adds a sticky digit.
    """
    int_part = f"try_cast({value} - {value} % 1 AS decimal(24,0))"
    frac_part = f"try_cast({value} AS decimal(38,21)) % 1"
    count = f"CAST(sum(if({value} IS NULL, NULL, {weight})) AS {COUNT_TYPE})"
    int_sum, frac_sum = (
        f"coalesce(sum({part} * CAST({weight} AS {COUNT_TYPE})), 0)"
        for part in (int_part, frac_part)
    )
    carry = f"({int_sum} % {count} + {frac_sum})"
    remainder = f"{carry} % ({count} * 1e-{scale + 1}BD)"
    carry_mean = (
        f"({carry} - {remainder}) / {count} + int(sign({remainder})) * 1e-{scale + 2}BD"
    )
    mean = (
        f"CAST(({int_sum} - {int_sum} % {count}) / {count} AS decimal(24,0))"
        f" + CAST({carry_mean} AS decimal({scale + 3},{scale + 2}))"
    )
    overflow_mean = (
        f"sum(if({int_part} IS NULL, double({value}) * {weight}, 0)) / {count}"
    )
    return F.expr(f"double(round({mean}, {scale})) + round({overflow_mean}, {scale})")


def to_cents(column: str) -> Column:
    """Convert a float monetary column to whole cents, rounding half away from zero.

    The result is a double to avoid overflow; sums are exact up to 2**53 cents.
    """
    offset_cents = F.col(column).cast("double") * 100 + F.signum(column) / 2
    return offset_cents - F.nanvl(offset_cents % 1, F.lit(0.0))


def line_cents(price_col: str = "precio", quantity_col: str = "cantidad") -> Column:
    """Return the amount of a cleaned sale or purchase line item, in cents."""
    return to_cents(price_col) * F.col(quantity_col)


def from_cents(cents: Column | str) -> Column:
    return (F.col(cents) if isinstance(cents, str) else cents) / 100


def _shift_decimal_point(number: Column, places: Column) -> Column:
    """Format the number in scientific notation, adding ``places`` to its exponent."""
    parts = F.split(number.cast("string"), "E")
    exponent = F.zeroifnull(F.get(parts, 1).cast("int")) + places
    return F.concat(
        parts[0], F.lit("E"), F.when(number == 0, 0).otherwise(exponent).cast("string")
    )
