import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tastemine.llm import clustering, queries, queries_sql
from tastemine.llm.clustering import DistanceBounds, CentroidHistory
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import make_parquet_df, write_table

COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "cluster": pa.string(),
    "point": pa.string(),
}


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans(points, centroids, n_iterations):
    for _ in range(n_iterations):
        nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
        clusters = [
            points[nearest == cluster_id] for cluster_id in range(len(centroids))
        ]
        centroids = np.array(
            [
                members.sum(axis=0) // len(members) if len(members) else previous
                for members, previous in zip(clusters, centroids)
            ]
        )
    distances = pairwise_squared_distances(points, centroids)
    return centroids, zip(
        range(len(points)),
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )


def make_points_df(spark, points):
    return make_parquet_df(
        spark,
        list(enumerate(points.tolist())),
        vec_id=pa.int64(),
        point=pa.list_(pa.int64()),
    )


@given(st.integers(0, 10**6), st.integers(1, 7), st.sampled_from([2, 30, 10**8]))
@settings(deadline=None, max_examples=200)
def test_bounds_never_prune_a_closer_or_tied_centroid(seed, n_groups, max_coord):
    rng = np.random.default_rng(seed)
    points = rng.integers(-max_coord, max_coord, (80, 3))
    history = [rng.integers(-max_coord, max_coord, (7, 3))]
    bounds = DistanceBounds.unknown(len(points), n_groups)
    for _ in range(8):
        bounds.assign(points, CentroidHistory.of(history, n_groups))
        assert (
            bounds.cluster.tolist()
            == pairwise_squared_distances(points, history[-1]).argmin(axis=1).tolist()
        )
        history.append(
            history[-1]
            + rng.integers(-1, 2, (7, 3)) * rng.integers(0, 2 + max_coord // 4, (7, 1))
        )


def test_oscillating_centroids_need_no_distance_computations():
    points = np.array([[0], [2], [98], [100]])
    history = [np.array([[0], [100]])]
    bounds = DistanceBounds.unknown(4, 2)
    bounds.assign(points, CentroidHistory.of(history, 2))
    # The cumulative movement is 400, four times the distance between the centroids.
    for iteration in range(1, 21):
        history.append(history[0] + 20 * (iteration % 2))
        assert bounds.assign(points, CentroidHistory.of(history, 2)) == 0


@pytest.mark.parametrize("max_groups", [1, 5, 64])
def test_clusters_match_reference_kmeans_with_fewer_distance_computations(
    spark, max_groups
):
    rng = np.random.default_rng(3)
    centres = rng.integers(-500, 500, (12, 8))
    points = centres[np.minimum(np.arange(3000) % 17, 11)] + rng.integers(
        -40, 40, (3000, 8)
    )
    result = clustering.cluster_points(
        make_points_df(spark, points), points[:12], 4, max_groups
    )
    centroids, assignments = reference_kmeans(points, points[:12], 4)
    assert_rows_equal(result.assignments, assignments)
    assert (
        result.centroids.tolist() == centroids.tolist() and result.sizes.sum() == 3000
    )
    assert result.n_distances[0] >= 3000 * 12 > 20 * sum(result.n_distances[1:-1])


def test_distances_are_exact_beyond_double_precision(spark):
    points = np.array([[10**9, 1], [-(10**9), 0], [-(10**9) + 1, 7]])
    result = clustering.cluster_points(
        make_points_df(spark, points), points[:1], rounds=0
    )
    assert_rows_equal(result.assignments, reference_kmeans(points, points[:1], 0)[1])
    with pytest.raises(PythonException, match="smaller scale"):
        clustering.cluster_points(
            make_points_df(spark, 2 * points), points[:1], rounds=0
        )


@pytest.mark.parametrize("n_plain", [0, 3, 200])
def test_query_matches_sql_on_edge_cases(spark, tmp_path, n_plain):
    valid_vectors = (
        np.random.default_rng(4).integers(-2, 2, (n_plain, 64)) / 300
    ).tolist()
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([value] + [0.5] * 63 for value in (None, np.nan, np.inf, -np.inf)),
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors + valid_vectors[:1] * 60, -5),
        *[(None, vector) for vector in valid_vectors[:2]],
    ]
    data_dir = write_table(
        tmp_path,
        "embeddings",
        [(*row, "other", None) for row in rows + rows[7:10]],
        **COLUMNS
    )
    assert_matches_sql(
        queries.embedding_clusters(spark, data_dir),
        data_dir,
        queries_sql.EMBEDDING_CLUSTERS,
    )


def test_empty_table(spark, tmp_path):
    assert (
        queries.embedding_clusters(
            spark, write_table(tmp_path, "embeddings", [], **COLUMNS)
        ).collect()
        == []
    )


def test_query_matches_sql(spark, larger_dir):
    assert_matches_sql(
        queries.embedding_clusters(spark, larger_dir),
        larger_dir,
        queries_sql.EMBEDDING_CLUSTERS,
    )
