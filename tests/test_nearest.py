"""Test nearest-neighbour search against brute force on data with several hot movies. All ratings are synthetic."""

import random
from collections import defaultdict
from statistics import StatisticsError, correlation, fmean

import pytest
from pyspark.sql import functions as F

from tastemine.operators.recommend.holdout import split_ratings
from tastemine.operators.recommend.nearest import (
    find_nearest_members,
    find_nearest_users,
)
from tastemine.operators.recommend.neighbors import (
    find_nearest_raters,
    predict_from_neighbors,
)
from tastemine.scratch import materialize
from tests.helpers import assert_rows_equal, table, work_done

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def make_ratings_with_hot_movies(n_users, n_hot_movies, rating_values, seed=0):
    """Generate ratings where most users rate each hot movie and all rate three of their cluster's five movies."""
    rng = random.Random(seed)
    ratings_by_user = defaultdict(dict)
    for user in range(n_users):
        cluster_movies = [user // 8 * 5 + offset for offset in rng.sample(range(5), 3)]
        for movie in [
            -i for i in range(1, n_hot_movies + 1) if rng.random() < 0.8
        ] + cluster_movies:
            ratings_by_user[user * 7919 % 100_003][movie] = rng.choice(rating_values)
    return ratings_by_user


def make_ratings_df(spark, ratings_by_user):
    return table(
        spark,
        [
            (user, *rating)
            for user in ratings_by_user
            for rating in ratings_by_user[user].items()
        ],
        RATING_SCHEMA,
    )


def brute_force_nearest(ratings_by_user, user, candidates, k):
    weights = []
    for other in set(candidates) - {user}:
        co_ratings = [
            (rating, ratings_by_user[other][movie])
            for movie, rating in ratings_by_user[user].items()
            if movie in ratings_by_user[other]
        ]
        try:
            weights.append(
                (
                    correlation([a for a, _ in co_ratings], [b for _, b in co_ratings]),
                    other,
                )
            )
        except StatisticsError:
            continue
    ranked = sorted(weights, key=lambda pair: (-round(pair[0], 9), pair[1]))
    return [(rank, other, weight) for rank, (weight, other) in enumerate(ranked[:k], 1)]


@pytest.mark.parametrize(
    ("n_hits", "stars", "max_hits"),
    [
        (3, [1.0, 4.5], 32),
        (5, [0.5, 2.0, 3.5, 4.0, 5.0], 32),
        (4, [1.0, 2.0, 5.0], 2),
        (1, [1.0, 2.0, 5.0], 32),
    ],
    ids=["large classes", "small classes", "more hits than a profile holds", "one hit"],
)
def test_nearest_members_match_brute_force_including_ties(
    spark, monkeypatch, n_hits, stars, max_hits
):
    monkeypatch.setattr("tastemine.operators.recommend.nearest.TILE_CLASSES", 30)
    monkeypatch.setattr("tastemine.operators.recommend.nearest.TILE_MEMBERS", 50)
    ratings_by_user = make_ratings_with_hot_movies(120, n_hits, stars)
    ratings_by_user[-5] = {movie: stars[movie % 2] for movie in range(-2, 75)}
    ratings_by_user[-6] = {-n_hits: stars[0]}
    query_pairs = [
        (user, movie)
        for user in ratings_by_user
        for movie in {-1, -n_hits, user % 75, 999}
    ]
    ratings = make_ratings_df(spark, ratings_by_user)
    members = ratings.selectExpr("movie_id AS set_id", "user_id AS neighbor_id")
    requests = table(spark, [*query_pairs, (-99, -1)], "user_id bigint, set_id bigint")
    actual = find_nearest_members(
        ratings, requests, members, 4, crowd=20, max_hits=max_hits
    )
    expected = [
        (user, movie, *row)
        for user, movie in query_pairs
        for row in brute_force_nearest(
            ratings_by_user,
            user,
            [other for other in ratings_by_user if movie in ratings_by_user[other]],
            4,
        )
    ]
    assert_rows_equal(
        actual.select("user_id", "set_id", "rank", "neighbor_id", "weight"), expected
    )


def make_ratings_with_secondary_hot_movies(n_users, n_secondary):
    """Generate ratings with one main hot movie, plus one secondary hot movie per user (two for every fifth user)."""
    ratings_by_user = make_ratings_with_hot_movies(n_users, 1, [1.0, 2.5, 4.0])
    rng = random.Random(5)
    for user_index, user in enumerate(ratings_by_user):
        for movie_index in rng.sample(range(n_secondary), 1 + (user_index % 5 == 0)):
            ratings_by_user[user][-2 - movie_index] = rng.choice([1.0, 3.0, 4.5])
    return ratings_by_user


def test_nearest_users_match_brute_force_with_secondary_hot_movies_and_heavy_user(
    spark, monkeypatch
):
    monkeypatch.setattr("tastemine.operators.recommend.nearest.TASK_MOVIES", 50)
    ratings_by_user = make_ratings_with_secondary_hot_movies(700, 70)
    ratings_by_user[-5] = {movie: 1.0 + movie % 4 for movie in range(-71, 200)}
    actual = find_nearest_users(make_ratings_df(spark, ratings_by_user), 3, crowd=7)
    expected = [
        (user, *row)
        for user in ratings_by_user
        for row in brute_force_nearest(ratings_by_user, user, ratings_by_user, 3)
    ]
    assert_rows_equal(
        actual.select("user_id", "rank", "neighbor_id", "weight"), expected
    )


def test_secondary_hot_movies_do_not_cause_pair_explosion(spark, tmp_path):
    ratings = make_ratings_df(spark, make_ratings_with_secondary_hot_movies(8000, 70))
    with work_done(spark, tmp_path) as metrics:
        assert find_nearest_users(ratings, 3, crowd=20).count() > 2 * 8000
    assert sum(metrics.shuffled) + sum(metrics.stored) < 80 * 8000


def test_nearest_users_match_brute_force(spark):
    ratings_by_user = make_ratings_with_hot_movies(100, 3, [1.0, 3.0, 4.0])
    actual = find_nearest_users(make_ratings_df(spark, ratings_by_user), 3, crowd=20)
    expected = [
        (user, *row, fmean(ratings_by_user[row[1]].values()))
        for user in ratings_by_user
        for row in brute_force_nearest(ratings_by_user, user, ratings_by_user, 3)
    ]
    assert_rows_equal(
        actual.select("user_id", "rank", "neighbor_id", "weight", "neighbor_mean"),
        expected,
    )


def test_io_scales_linearly_with_raters_of_three_hot_movies(spark, tmp_path):
    io_row_counts = []
    for n_users in (1500, 6000):
        ratings_by_user, rng = make_ratings_with_hot_movies(
            n_users, 3, [half_stars / 2 for half_stars in range(1, 11)]
        ), random.Random(1)
        held_out = [
            (user, movie)
            for user in ratings_by_user
            for movie in list(ratings_by_user[user])
            if rng.random() < 0.1
        ]
        for user, movie in held_out:
            del ratings_by_user[user][movie]
        train = make_ratings_df(spark, ratings_by_user)
        pairs = table(spark, held_out, "user_id bigint, movie_id bigint")
        with work_done(spark, tmp_path) as metrics:
            assert len(find_nearest_raters(train, pairs).collect()) > 2 * len(held_out)
        io_row_counts.append(sum(metrics.shuffled) + sum(metrics.stored))
    assert io_row_counts[1] < 4.5 * io_row_counts[0] and io_row_counts[1] < 100 * 6000


def make_clustered_ratings_df(spark, n_users):
    """Generate clusters of 20 users who rate their own 20 movies. IDs are hashed so they do not reveal the cluster."""
    movies_expr = (
        "explode(transform(sequence(0, 19), n -> xxhash64(id div 20, n))) AS movie_id"
    )
    user_movies = spark.range(n_users).selectExpr(
        "xxhash64(id) AS user_id", movies_expr
    )
    return materialize(
        user_movies.selectExpr("*", "pmod(xxhash64(*), 10) / 2 + 0.5D AS rating")
    )


def test_rater_lists_are_shuffled_once_for_users_with_same_movies(spark, tmp_path):
    ratings = make_clustered_ratings_df(spark, 2000)
    with work_done(spark, tmp_path) as metrics:
        assert find_nearest_users(ratings, 1).count() == 2000
    assert sum(metrics.shuffled) < 1.75 * 40_000


def test_non_half_star_ratings_keep_precision_in_small_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    ratings_by_user = make_ratings_with_hot_movies(100, 2, [1.125, 3.25, 4.75, 900.0])
    actual = find_nearest_users(make_ratings_df(spark, ratings_by_user), 3, crowd=20)
    expected = [
        (user, *row)
        for user in ratings_by_user
        for row in brute_force_nearest(ratings_by_user, user, ratings_by_user, 3)
    ]
    assert_rows_equal(
        actual.select("user_id", "rank", "neighbor_id", "weight"), expected
    )


def test_predictions_do_not_materialize_unused_candidate_neighbors(spark, tmp_path):
    ratings = make_clustered_ratings_df(spark, 2000)
    held_out = ratings.groupBy("user_id").agg(
        F.expr("min_by(movie_id, xxhash64(user_id, movie_id)) AS movie_id")
    )
    holdout = split_ratings(ratings, held_out)
    with work_done(spark, tmp_path) as metrics:
        assert (
            predict_from_neighbors(holdout, denominators=["absolute"])
            .filter("n_neighbors = 4")
            .count()
            == 2000
        )
    # Each user has 19 candidate neighbours.
    assert sum(metrics.stored) < 10 * 2000


def test_finds_neighbors_of_heavy_users_in_small_and_large_rater_sets(
    spark, monkeypatch
):
    monkeypatch.setattr("tastemine.operators.recommend.nearest.TASK_MOVIES", 20)
    ratings_by_user = make_ratings_with_hot_movies(80, 2, [1.0, 2.5, 4.0])
    ratings_by_user |= {
        heavy_user: {movie: 1.0 + movie * heavy_user % 4 for movie in range(-2, 50)}
        for heavy_user in (-5, -7)
    }
    query_pairs = [(user, movie) for user in (-5, -7, 0) for movie in range(-2, 50)]
    actual = find_nearest_raters(
        make_ratings_df(spark, ratings_by_user),
        table(spark, query_pairs, "user_id bigint, movie_id bigint"),
        3,
        crowd=20,
    )
    expected = [
        (
            user,
            movie,
            *row,
            ratings_by_user[row[1]][movie] - fmean(ratings_by_user[row[1]].values()),
        )
        for user, movie in query_pairs
        for row in brute_force_nearest(
            ratings_by_user,
            user,
            [other for other in ratings_by_user if movie in ratings_by_user[other]],
            3,
        )
    ]
    assert_rows_equal(actual, expected)


def test_raters_of_queried_movies_are_shuffled_once(spark, tmp_path):
    ratings = make_clustered_ratings_df(spark, 2000)
    held_out = ratings.groupBy("user_id").agg(
        F.expr("min_by(movie_id, xxhash64(user_id, movie_id)) AS movie_id")
    )
    holdout = split_ratings(ratings, held_out)
    with work_done(spark, tmp_path) as metrics:
        assert (
            len(find_nearest_raters(holdout.train, holdout.test).collect()) == 4 * 2000
        )
    assert sum(metrics.shuffled) < 1.75 * 40_000


@pytest.mark.parametrize(
    "stars", [[1.0, 2.5, 4.0], [1.125, 3.25, 4.75]], ids=["half stars", "finer ratings"]
)
def test_ranks_raters_sharing_only_hot_movies_with_query_user(spark, settings, stars):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    ratings_by_user = make_ratings_with_hot_movies(120, 3, stars)
    query_pairs = [
        (user, movie)
        for user in ratings_by_user
        for movie in {-1, -3, user % 75, max(ratings_by_user[user]) - 1, 999}
    ]
    pairs = table(
        spark, [*query_pairs, (0, None), (None, 0)], "user_id bigint, movie_id bigint"
    )
    expected = [
        (
            user,
            movie,
            *row,
            ratings_by_user[row[1]][movie] - fmean(ratings_by_user[row[1]].values()),
        )
        for user, movie in query_pairs
        for row in brute_force_nearest(
            ratings_by_user,
            user,
            [other for other in ratings_by_user if movie in ratings_by_user[other]],
            3,
        )
    ]
    assert_rows_equal(
        find_nearest_raters(
            make_ratings_df(spark, ratings_by_user), pairs, 3, crowd=20
        ),
        expected,
    )
