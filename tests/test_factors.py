"""Test the factor model's holdout accuracy, exact top-k retrieval and downstream analyses."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from tastemine.operators.recommend.evaluation import ERROR_BUCKETS, accuracy_metrics
from tastemine.plans import recommenders, recommenders_sql
from tastemine.plans.common_sql import LATEST_RATINGS_CTE
from tastemine.sources.tables import read_table
from tests import datasets
from tests.helpers import assert_matches_sql, assert_rows_equal, fetch_sql_rows, table

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def collect_factor_vectors(factors_df):
    """Return one ``{id: vector}`` mapping for users and one for movies."""
    rows = factors_df.collect()
    return [
        {row.entity_id: np.array(row.factors) for row in rows if row.side == side}
        for side in ("user", "movie")
    ]


def brute_force_top_unrated(factors_df, rated_pairs, k):
    user_factors, movie_factors = collect_factor_vectors(factors_df)
    rows = []
    for user, user_vector in user_factors.items():
        ranked = sorted(
            (-float(user_vector @ movie_factors[movie]), movie)
            for movie in movie_factors
            if (user, movie) not in rated_pairs
        )
        rows += [
            (user, rank, movie, -neg_score)
            for rank, (neg_score, movie) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_factor_recommender_job_covers_every_target(spark, data_dir):
    actual = recommenders.factor_recommender_job(spark, data_dir)
    assert_matches_sql(
        actual.drop("prediction"), data_dir, recommenders_sql.PREDICTION_TARGETS
    )
    for row in actual.collect():
        assert (
            row.prediction == row.user_mean
            if row.fallback
            else 0 <= row.prediction <= 5
        )


def test_factor_error_histogram_matches_job_errors(spark, sample_dir):
    predictions = (
        recommenders.factor_recommender_job(spark, sample_dir).dropna().collect()
    )
    errors = np.round([row.actual - row.prediction for row in predictions], 9)
    signed_counts, absolute_counts = (
        np.histogram(values, [-9, 1, 2, 3, 4, 9])[0].tolist()
        for values in (errors, abs(errors))
    )
    assert_rows_equal(
        recommenders.factor_error_histogram(spark, sample_dir),
        zip(ERROR_BUCKETS, signed_counts, absolute_counts),
    )


def test_factor_predictions_correlate_with_held_out_ratings(spark, larger_dir):
    assert (
        recommenders.factor_recommender_job(spark, larger_dir)
        .dropna()
        .corr("prediction", "actual")
        > 0
    )


def test_factor_top_movies_match_brute_force_on_stored_factors(
    spark, data_dir, tmp_path
):
    actual = recommenders.factor_top_movies(spark, data_dir, tmp_path)
    rated_pairs = set(
        fetch_sql_rows(
            data_dir, f"WITH {LATEST_RATINGS_CTE} SELECT user_id, movie_id FROM latest"
        )
    )
    assert_rows_equal(
        actual,
        brute_force_top_unrated(
            spark.read.parquet(str(tmp_path / "factors")), rated_pairs, 10
        ),
    )


def test_folded_in_user_factors_match_least_squares_solution(spark, data_dir, tmp_path):
    actual = recommenders.folded_in_user_factors(spark, data_dir, tmp_path).collect()
    _, movie_factors = collect_factor_vectors(
        spark.read.parquet(str(tmp_path / "factors"))
    )
    ratings = [
        row
        for row in fetch_sql_rows(data_dir, recommenders_sql.UPDATED_USERS_RATINGS)
        if row[1] in movie_factors
    ]
    assert_rows_equal(
        [row[:2] for row in actual], Counter(user for user, *_ in ratings).items()
    )
    for user, n_ratings, factors in actual:
        vectors, user_ratings = zip(
            *(
                (movie_factors[movie], rating)
                for rater, movie, rating in ratings
                if rater == user
            )
        )
        penalty = math.sqrt(0.01 * n_ratings) * np.eye(5)
        expected, *_ = np.linalg.lstsq(
            np.vstack([vectors, penalty]), [*user_ratings, *[0.0] * 5], rcond=None
        )
        assert factors == pytest.approx(expected, abs=1e-5)


def test_parameter_search_marks_one_best_row(spark, data_dir):
    rows = recommenders.factor_parameter_search(spark, data_dir).collect()
    baseline_query = f"SELECT n, rmse FROM ({recommenders_sql.MEAN_BASELINE_RMSE}) WHERE method = 'user_mean'"
    [(n, baseline_rmse)] = fetch_sql_rows(data_dir, baseline_query)
    expected = [
        (rank, regularization, n, baseline_rmse)
        for rank in (5, 10)
        for regularization in (0.01, 0.1, 0.3)
    ]
    assert_rows_equal(
        [
            (row.factor_rank, row.regularization, row.n, row.baseline_rmse)
            for row in rows
        ],
        expected,
    )
    assert [row for row in rows if row.best] == [
        min(rows, key=lambda row: (row.test_rmse or 0, *row[:2]))
    ]


def test_best_parameters_beat_user_mean_baseline(spark, larger_dir):
    for row in recommenders.factor_parameter_search(spark, larger_dir).collect():
        assert row.train_rmse < row.test_rmse
        assert not row.best or row.test_rmse < row.baseline_rmse


def test_recommender_comparison(spark, data_dir):
    actual = recommenders.recommender_comparison(spark, data_dir)
    assert_matches_sql(
        actual.drop("factor_rmse"),
        data_dir,
        recommenders_sql.NEIGHBOR_ERROR_BY_ACTIVITY,
    )
    assert all(0 <= row.factor_rmse <= 5 for row in actual.collect())


def test_every_rated_movie_is_assigned_one_taste_cluster(spark, data_dir):
    rows = recommenders.movie_taste_clusters(spark, data_dir).collect()
    assert_rows_equal(
        [row[:1] for row in rows],
        fetch_sql_rows(
            data_dir, f"WITH {LATEST_RATINGS_CTE} SELECT DISTINCT movie_id FROM latest"
        ),
    )
    cluster_sizes = Counter(row.cluster_id for row in rows)
    assert len(cluster_sizes) == min(12, len(rows))
    assert all(
        row.n_movies == cluster_sizes[row.cluster_id] and row.cluster_id <= row.movie_id
        for row in rows
    )


def test_taste_clusters_recover_ground_truth_groups(spark, tmp_path):
    """Ratings are synthetic: twelve movie groups have distinct latent directions, and users have random preferences."""
    rng = np.random.default_rng(5)
    directions = np.array([a - b for a, b in permutations(np.eye(4), 2)])
    raw_ratings = (
        3
        + rng.normal(0, 0.6, (400, 4)) @ directions[np.arange(240) % 12].T
        + rng.normal(0, 0.2, (400, 240))
    )
    rounded_ratings = np.clip(np.rint(2 * raw_ratings) / 2, 0.5, 5)
    rated_pairs = np.argwhere(rng.random(raw_ratings.shape) < 0.3).tolist()
    ratings = [
        (user, movie, rounded_ratings[user, movie], 0) for user, movie in rated_pairs
    ]
    input_dir = datasets.write_tables(tmp_path, {"ratings": ratings})
    actual = recommenders.movie_taste_clusters(spark, input_dir).collect()
    assert sum(row.cluster_id == row.movie_id % 12 for row in actual) >= 0.95 * 240
