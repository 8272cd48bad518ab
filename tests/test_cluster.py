"""Test linkage and proximity operators against brute force on points with many ties and duplicates."""

import math
import random
from itertools import combinations
from pathlib import Path

import pytest
from tastemine.operators.cluster.dual_tree import find_closest_pairs
from tastemine.operators.cluster.naming import label_clusters
from tastemine.operators.cluster.silhouettes import with_silhouette_scores
from tests.helpers import assert_rows_equal, get_executed_plan, table, work_done

XY = ["x", "y"]


def make_points_df(spark, points, group_fn=lambda _: 0):
    rows = [
        (group_fn(point_id), point_id, float(x), float(y))
        for point_id, (x, y) in points.items()
    ]
    return table(spark, rows, "group bigint, id bigint, x double, y double")


def make_lattice_points(n, grid_size, seed=0):
    rng = random.Random(seed)
    return {
        point_id: (rng.randrange(grid_size) / 10, rng.randrange(grid_size) / 10)
        for point_id in rng.sample(range(-99, 10**12), n)
    }


def select_history_columns(history_df):
    return history_df.select(
        "group", "step", "cluster_a", "cluster_b", "distance", "n_points"
    )


@pytest.fixture(scope="module")
def uneven_points():
    """Return a lattice with duplicates, a dense cluster, sparse points, zero-distance ties and extreme outliers."""
    rng = random.Random(4)
    points = make_lattice_points(300, 20)
    points.update(
        {-100 - n: (5 + rng.random() / 100, 5 + rng.random() / 100) for n in range(150)}
    )
    points.update(
        {-300 - n: (rng.uniform(-30, 30), rng.uniform(-30, 30)) for n in range(150)}
    )
    points.update({-900: (9.0, 9.0), -901: (9.0, 9.0), -902: (9.0, 9.0 + 1e-12)})
    return points | {-903: (4e4, -1e3), -904: (1e30, 0.0)}


def brute_force_closest_pairs(points, n):
    sorted_pairs = sorted(
        (round(math.dist(points[a], points[b]), 9), a, b)
        for a, b in combinations(sorted(points), 2)
    )
    return [
        (rank, a, b, distance)
        for rank, (distance, a, b) in enumerate(sorted_pairs[:n], 1)
    ]


@pytest.mark.parametrize(("n_points", "side"), [(3, 50), (200, 5), (400, 10**5)])
def test_closest_pairs(spark, n_points, side):
    points = make_lattice_points(n_points, side)
    assert_rows_equal(
        find_closest_pairs(make_points_df(spark, points), XY, 10),
        brute_force_closest_pairs(points, 10),
    )


@pytest.mark.parametrize(("leaf_points", "n"), [(1, 5), (2, 150)])
def test_closest_pairs_across_leaves_of_deep_tree(spark, leaf_points, n):
    points = {**make_lattice_points(600, 60), -100: (1e12, -1e12)}
    assert_rows_equal(
        find_closest_pairs(make_points_df(spark, points), XY, n, leaf_points),
        brute_force_closest_pairs(points, n),
    )


def test_closest_pairs_in_twelve_dimensions_without_broadcast(spark):
    rng = random.Random(12)
    features = [f"f{axis}" for axis in range(12)]
    points = {point_id: [rng.gauss(0, 1) for _ in features] for point_id in range(1500)}
    schema = f"id bigint, {', '.join(f'{name} double' for name in features)}"
    pairs_df = find_closest_pairs(
        table(
            spark, [(point_id, *point) for point_id, point in points.items()], schema
        ),
        features,
        10,
    )
    assert_rows_equal(pairs_df, brute_force_closest_pairs(points, 10))
    assert "Broadcast" not in get_executed_plan(pairs_df)


def test_distant_bounding_boxes_are_pruned(spark, tmp_path):
    points_df = make_points_df(spark, make_lattice_points(8000, 10**5))
    with work_done(spark, tmp_path) as metrics:
        find_closest_pairs(points_df, XY, 10, leaf_points=2).collect()
    assert sum(metrics.shuffled) < math.comb(4000, 2) / 10


def test_silhouette_scores_are_independent_of_tile_size(spark):
    points_df = make_points_df(
        spark, make_lattice_points(200, 9), lambda point_id: point_id % 2
    ).selectExpr("*", "id % 6 AS cluster_id")
    assert_rows_equal(
        with_silhouette_scores(points_df, XY, tile_work=49),
        with_silhouette_scores(points_df, XY),
    )
