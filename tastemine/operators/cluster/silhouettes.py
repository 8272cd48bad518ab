"""Silhouette scores (Rousseeuw, 1987): an unsupervised measure of how well each point fits its cluster."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.functions.numbers import EPSILON
from tastemine.functions.vectors import vector_from_columns, euclidean_distance
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.operators.subsets import (
    MAX_WORK_PER_TILE,
    prepare_tiled_join_side,
    tile_keys,
)
from tastemine.scratch import materialize


def with_silhouette_scores(
    points: DataFrame, features: Sequence[str], tile_work: int = MAX_WORK_PER_TILE
) -> DataFrame:
    """Add ``own_distance``, ``other_distance`` and ``silhouette`` to materialized ``(id, group, cluster_id, *features)``.

    These are the point's mean distance to the rest of its cluster, its mean distance to the nearest other cluster in
    its group, and their difference divided by the larger one. A distance is null if there are no such points, and the
    silhouette is then 0.

    By definition this needs all pairwise distances within a group. Points are deduplicated and the self-join is split
    into tiles that shuffle only partial sums, so a large group is spread across all tasks.
    """
    point_keys = ["group", "cluster_id", *features]
    unique_points = aggregate_for_skew_join(
        points, point_keys, F.min("id").alias("place"), F.count("*").alias("n")
    )
    unique_points = materialize(
        unique_points.join(
            aggregate_for_skew_join(
                unique_points, ["group"], F.count("*").alias("n_places")
            ),
            "group",
        )
    )
    join_keys = tile_keys("group", 2)
    block_counts = [F.ceil(F.col("n_places") / math.isqrt(tile_work))] * 2
    left, right = (
        prepare_tiled_join_side(unique_points, "group", "place", axis, block_counts)
        for axis in (0, 1)
    )
    right = right.select(
        *join_keys,
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("cluster_id", "n", *features)
        ),
    )
    distance = euclidean_distance(
        vector_from_columns(features), vector_from_columns(features, "other_")
    )
    totals = (
        left.join(right, join_keys)
        .groupBy("place", "cluster_id", "other_cluster_id")
        .agg(
            F.sum(distance * F.col("other_n")).alias("total"),
            F.sum("other_n").alias("n"),
        )
    )
    means = totals.groupBy("place").agg(
        F.expr(
            "max(if(cluster_id = other_cluster_id, try_divide(total, n - 1), NULL)) AS own_distance"
        ),
        F.expr(
            "min(if(cluster_id != other_cluster_id, total / n, NULL)) AS other_distance"
        ),
    )
    margin = F.col("other_distance") - F.col("own_distance")
    score = F.when(
        F.abs(margin) >= EPSILON, margin / F.greatest("own_distance", "other_distance")
    ).otherwise(0.0)
    scored = (
        unique_points.select("place", *point_keys)
        .join(means, "place")
        .withColumn("silhouette", score)
        .drop("place")
    )
    return points.join(scored, point_keys)
