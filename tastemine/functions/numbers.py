"""Numeric expressions that make floating-point results safe to compare."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare weights, distances and errors at nine decimal places so that floating-point summation error never breaks a tie.
SCALE = 1e9
EPSILON = 1e-9


def round_for_comparison(value: Column) -> Column:
    """Round ``value`` to the comparison precision. Adding zero normalizes -0.0 to 0.0."""
    return F.rint(value * SCALE) / SCALE + 0.0


def floor_to_scaled_units(value: Column, decimals: int, tolerance: float) -> Column:
    """Scale ``value`` by ``10**decimals`` and floor it. ``tolerance`` keeps 2.9999999999 from losing a unit."""
    return F.floor((value + tolerance) * 10**decimals)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null and NaN return null rather than one of the bounds."""
    return F.when(
        value.isNotNull() & ~F.isnan(value),
        F.least(F.greatest(value, F.lit(low)), F.lit(high)),
    )


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is infinite, NaN or null."""
    return (value > float("-inf")) & (value < float("inf"))


def root_mean_square(error: Column) -> Column:
    """Aggregate the non-null errors into their root mean square (RMSE), or null if there are none."""
    return F.sqrt(F.avg(error * error))
