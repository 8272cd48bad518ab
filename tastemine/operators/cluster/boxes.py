"""A bounding-box tree over points, for nearest-neighbour search at any distance in a few joins.

Points are sorted along a Z-order curve and packed into boxes of equal counts, which are packed recursively (Kamel and
Faloutsos, 1993). This avoids skewed boxes, and the tree's depth depends on the number of points, not on their distances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemine.functions.numbers import EPSILON
from tastemine.functions.vectors import vector_from_columns, euclidean_distance
from tastemine.operators.ranking import with_position
from tastemine.scratch import materialize

FAN_OUT = 32
_Z_ORDER_BITS = 30
# Beyond this many dimensions, a single split per axis already gives more cells than there are points.
_Z_ORDER_MAX_DIMS = 48


def with_z_order_position(
    points: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the materialized input ``points`` with a 1-based Z-order ``position``, and the point count."""
    features = features[:_Z_ORDER_MAX_DIMS]
    n_points, *quartiles = points.agg(
        F.count("*"),
        *(F.percentile_approx(name, [0.25, 0.5, 0.75], 200) for name in features),
    ).first()
    return (
        with_position(
            points.withColumn("curve", _z_order_key(features, quartiles)),
            ["curve", "id"],
        ),
        n_points,
    )


def find_nearest_candidates(
    probes: DataFrame, targets: DataFrame, features: Sequence[str], eligible: Column
) -> DataFrame:
    """Join each probe to candidate targets (``other_*`` columns) that include all its nearest ``eligible`` ones.

    A box is pruned if it is farther from the probe than an eligible target that has already been seen.
    """
    positioned, n_targets = with_z_order_position(targets, features)
    target_cols = [F.col(name).alias(f"other_{name}") for name in ("id", *features)]
    bounds = [
        F.col(name).alias(f"{bound}_{name}")
        for bound in ("low", "high")
        for name in features
    ]
    levels = [
        materialize(
            positioned.select(
                F.expr("position - 1 AS box"),
                F.struct(*target_cols).alias("sample"),
                *bounds,
            )
        )
    ]
    while FAN_OUT ** len(levels) < n_targets:
        bounds = [F.min(f"low_{name}").alias(f"low_{name}") for name in features]
        bounds += [F.max(f"high_{name}").alias(f"high_{name}") for name in features]
        by_parent = levels[-1].groupBy(F.expr(f"box div {FAN_OUT} AS box"))
        levels.append(
            materialize(by_parent.agg(F.min("sample").alias("sample"), *bounds))
        )

    point = vector_from_columns(features)
    closest_in_box = [
        F.least(F.greatest(name, f"low_{name}"), f"high_{name}") for name in features
    ]
    best_distance = F.min(
        F.when(
            eligible, euclidean_distance(point, vector_from_columns(features, "other_"))
        )
    ).over(Window.partitionBy("id"))
    # The top level has at most FAN_OUT boxes, all children of box 0.
    frontier, levels[-1] = probes.withColumn("outer", F.lit(0)), F.broadcast(levels[-1])
    for level in reversed(levels):
        child_box = F.explode(
            F.sequence(F.col("outer") * FAN_OUT, (F.col("outer") + 1) * FAN_OUT - 1)
        ).alias("box")
        candidates = frontier.select(*probes.columns, child_box).join(
            level.select("*", "sample.*"), "box"
        )
        in_range = (
            euclidean_distance(point, closest_in_box)
            <= F.col("seen") * (1 + EPSILON) + 2 * EPSILON
        )
        frontier = (
            candidates.withColumn("seen", best_distance)
            .filter(F.coalesce(in_range, F.lit(True)))
            .withColumnRenamed("box", "outer")
        )
    return candidates.select(*probes.columns, "sample.*")


def _z_order_key(
    features: Sequence[str], quartiles: Sequence[Sequence[float] | None]
) -> Column:
    """Build a locality-preserving sort key. Arctangent scaling spreads the bulk of the points despite extreme outliers."""
    cells = []
    for name, (q1, median, q3) in zip(
        features, (values or (0.0, 0.0, 0.0) for values in quartiles)
    ):
        normalized = f"atan((`{name}` - double('{median}')) / double('{q3 - q1 or 1.0}')) / 3.2 + 0.5"
        cells.append(f"floor(nanvl({normalized}, 0) * {2**_Z_ORDER_BITS})")
    digit = " + ".join(
        f"getbit(cells[{axis}], bit) * {2**axis}" for axis in range(len(features))
    )
    digits = f"transform(sequence({_Z_ORDER_BITS - 1}, 0), bit -> {digit})"
    return F.expr(f"transform(array(array({', '.join(cells)})), cells -> {digits})[0]")
