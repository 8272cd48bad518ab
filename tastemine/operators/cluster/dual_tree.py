"""Closest-pair search in any number of dimensions, by self-joining a bounding-box tree.

Points are packed along a space-filling curve into leaves of equal counts. The pairs within leaves give an upper bound on
the n-th smallest distance. Box pairs are then expanded from the root down, and pruned once they exceed that bound
(Gray and Moore, 2001). For each remaining leaf pair, only the points within range of the other leaf's box are compared.
No data is replicated per dimension, and leaves stay balanced for any point distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.functions.numbers import EPSILON, SCALE
from tastemine.operators.cluster.boxes import with_z_order_position
from tastemine.operators.ranking import top_k
from tastemine.scratch import materialize, materialize_with_metrics
from tastemine.session import repartition_for_workload

MAX_LEAF_POINTS = 256
FAN_OUT = 16

_PAIR_SORT_COLUMNS = ["distance", "id", "other_id"]


def find_closest_pairs(
    points: DataFrame,
    features: Sequence[str],
    n: int,
    leaf_points: int = MAX_LEAF_POINTS,
) -> DataFrame:
    """Return ``(rank, id, other_id, distance)`` for the ``n`` closest pairs with ``id < other_id``.

    Ties go to lower ids, so among duplicate points only the ``n + 1`` lowest ids can appear in the result.
    """
    axes = range(len(features))
    candidates = materialize(
        top_k(points.select("id", *features), features, ["id"], n + 1, rank="_copy")
    )
    positioned, n_points = with_z_order_position(candidates, features)
    point = F.array(*features).cast("array<double>")
    point_boxes = positioned.select(
        F.expr("position - 1 AS box"), "id", point.alias("low"), point.alias("high")
    )
    bounds = [
        F.array(*(agg_fn(F.col(bound)[axis]) for axis in axes)).alias(bound)
        for bound, agg_fn in (("low", F.min), ("high", F.max))
    ]
    members = F.collect_list(F.struct("id", F.col("low").alias("point"))).alias(
        "points"
    )
    leaves = materialize(
        point_boxes.groupBy(F.expr(f"box div {leaf_points} AS box")).agg(
            *bounds, members
        )
    )
    levels = [leaves.drop("points")]
    while leaf_points * FAN_OUT ** len(levels) < n_points:
        levels.append(
            materialize(
                levels[-1].groupBy(F.expr(f"box div {FAN_OUT} AS box")).agg(*bounds)
            )
        )

    def search_leaves(leaf_rows: DataFrame, reach: float) -> DataFrame:
        schema = points.selectExpr("0D AS distance", "id", "id AS other_id").schema
        return leaf_rows.mapInArrow(
            partial(_find_closest_pairs_local, n, reach), schema
        )

    intra_leaf_pairs = (
        search_leaves(leaves.select("points"), math.inf)
        .orderBy(*_PAIR_SORT_COLUMNS)
        .limit(n)
    )
    intra_leaf_pairs, metrics = materialize_with_metrics(
        intra_leaf_pairs, farthest=F.max("distance")
    )
    reach = (
        metrics.farthest * (1 + EPSILON) + EPSILON
        if metrics.n_rows == n > 0
        else math.inf
    )
    closest_pairs = (
        intra_leaf_pairs.union(
            search_leaves(_find_nearby_leaf_pairs(leaves, levels, axes, reach), reach)
        )
        .orderBy(*_PAIR_SORT_COLUMNS)
        .limit(n)
    )
    return top_k(closest_pairs, [], _PAIR_SORT_COLUMNS, n).select(
        "rank", "id", "other_id", "distance"
    )


def _find_nearby_leaf_pairs(
    leaves: DataFrame, levels: list[DataFrame], axes: range, reach: float
) -> DataFrame:
    """Return ``(points, others)`` for distinct leaves, keeping only points within distance ``reach`` of the other box.

    Spark underestimates the size of exploded data, so every join has a merge hint to prevent a broadcast.
    """

    def build_range_predicate(low: str, high: str, box: str) -> str:
        gaps = (
            f"greatest({low}[{axis}] - {box}.high[{axis}], {box}.low[{axis}] - {high}[{axis}], 0)"
            for axis in axes
        )
        return (
            f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)}) <= double('{reach}')"
        )

    pairs = leaves.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    for level in reversed(levels):
        for side in "ab":
            child_box = F.expr(
                f"explode(sequence({side} * {FAN_OUT}, ({side} + 1) * {FAN_OUT} - 1))"
            )
            boxes = level.selectExpr(
                f"box AS {side}", f"struct(low, high) AS box_{side}"
            ).hint("merge")
            pairs = (
                pairs.drop(f"box_{side}").withColumn(side, child_box).join(boxes, side)
            )
        pairs = pairs.filter(
            f"a <= b AND {build_range_predicate('box_a.low', 'box_a.high', 'box_b')}"
        )
    pairs = pairs.filter("a < b")
    for side, other_side, name in (("a", "b", "points"), ("b", "a", "others")):
        leaf_members = leaves.selectExpr(f"box AS {side}", f"points AS {name}").hint(
            "merge"
        )
        nearby_points = F.expr(
            f"filter({name}, member -> {build_range_predicate('member.point', 'member.point', f'box_{other_side}')})"
        )
        pairs = (
            repartition_for_workload(pairs, side)
            .join(leaf_members, side)
            .withColumn(name, nearby_points)
            .filter(F.size(name) > 0)
        )
    return pairs.select("points", "others")


def _find_closest_pairs_local(
    n: int, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``n`` closest pairs between ``points`` and ``others``, or within ``points`` if it is the only column.

    The distance bound ``reach`` tightens as closer pairs are found.
    """
    best = None
    for batch in batches:
        for sides in zip(*batch.columns):
            ids, other_ids = (
                side.values.field("id").to_numpy(zero_copy_only=False)
                for side in (sides[0], sides[-1])
            )
            coords, other_coords = (
                side.values.field("point").flatten().to_numpy()
                for side in (sides[0], sides[-1])
            )
            by_axis = zip(
                coords.reshape(len(ids), -1).T,
                other_coords.reshape(len(other_ids), -1).T,
            )
            distances = (
                np.rint(
                    np.sqrt(sum(np.subtract.outer(x, y) ** 2 for x, y in by_axis))
                    * SCALE
                )
                / SCALE
            )
            rows, columns = np.nonzero(
                np.triu(distances <= reach, 1)
                if len(sides) == 1
                else distances <= reach
            )
            pair_ids = ids[rows], other_ids[columns]
            candidates = [
                distances[rows, columns],
                np.minimum(*pair_ids),
                np.maximum(*pair_ids),
            ]
            best = (
                candidates
                if best is None
                else [np.concatenate(arrays) for arrays in zip(best, candidates)]
            )
            order = np.lexsort(best[::-1])[:n]
            best = [column[order] for column in best]
            reach = best[0][-1] if len(order) == n > 0 else reach
    if best is not None:
        yield pa.record_batch(best, names=_PAIR_SORT_COLUMNS)
