"""Test the shared column expressions."""

import math

from pyspark.sql import functions as F
from tastemine.functions.numbers import (
    clamp,
    floor_to_scaled_units,
    round_for_comparison,
)
from tastemine.functions.vectors import euclidean_distance


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def test_clamp_returns_null_for_null_and_nan(spark):
    values = [None, math.nan, -math.inf, 2.5, 7.0]
    assert evaluate(
        spark, *(clamp(F.lit(x).cast("double"), 0.0, 5.0) for x in values)
    ) == [None, None, 0.0, 2.5, 5.0]


def test_comparisons_ignore_floating_point_error(spark):
    rounded, zero, floored = evaluate(
        spark,
        round_for_comparison(F.lit(0.1 + 0.2)),
        round_for_comparison(F.lit(-1e-17)),
        floor_to_scaled_units(F.lit(2.9999999999), 1, 1e-7),
    )
    assert (rounded, str(zero), floored) == (0.3, "0.0", 30)


def test_euclidean_distance(spark):
    assert evaluate(
        spark, euclidean_distance([F.lit(1.0), F.lit(-1.0)], [4.0, 3.0])
    ) == [5.0]
