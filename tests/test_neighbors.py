"""Test the neighbour-based recommender on a dataset small enough to verify by hand."""

import math
import random

import pytest

from tastemine.operators.recommend.evaluation import accuracy_metrics, error_histogram
from tastemine.operators.recommend.holdout import split_ratings
from tastemine.operators.recommend.neighbors import (
    predict_from_neighbors,
    recommend_from_neighbors,
)
from tastemine.operators.similarity import pearson_weights
from tests.helpers import assert_rows_equal, table

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"
TRAIN = {
    1: {1: 5, 2: 3, 3: 1},
    2: {1: 4, 2: 3, 3: 2, 4: 5},
    3: {1: 1, 2: 5, 4: 2, 5: 4},
    4: {1: 2, 2: 2, 6: 5},
}
HELD_OUT = [(1, 4, 2.0), (1, 5, 5.0), (1, 6, 3.0), (9, 1, 4.0)]


@pytest.fixture(scope="module")
def holdout(spark):
    train = [
        (user, movie, float(rating))
        for user, user_ratings in TRAIN.items()
        for movie, rating in user_ratings.items()
    ]
    return split_ratings(
        table(spark, train + HELD_OUT, RATING_SCHEMA),
        table(spark, HELD_OUT * 2, RATING_SCHEMA),
    )


def test_user_with_zero_variance_on_shared_movies_has_no_weights(holdout):
    assert_rows_equal(
        pearson_weights(holdout.train),
        [(1, 2, 3, 1.0), (1, 3, 2, -1.0), (2, 3, 3, -math.sqrt(27 / 52))],
    )


def test_predictions_handle_cancelling_weights_negative_weight_and_fallback(holdout):
    predictions = predict_from_neighbors(holdout, denominators=["signed", "absolute"])
    expected_signed = [
        ("signed", 4, 5.0, False),
        ("signed", 5, 4.0, False),
        ("signed", 6, 3.0, True),
    ]
    expected_absolute = [
        ("absolute", 4, 4.25, False),
        ("absolute", 5, 2.0, False),
        ("absolute", 6, 3.0, True),
    ]
    assert_rows_equal(
        predictions.select("denominator", "movie_id", "prediction", "fallback"),
        expected_signed + expected_absolute,
    )


def test_overpredictions_fall_into_first_signed_error_bucket(holdout):
    predictions = predict_from_neighbors(holdout)
    assert_rows_equal(
        predictions.agg(*accuracy_metrics()), [(3, 10 / 3, math.sqrt(10 / 3))]
    )
    expected_buckets = [
        ("<1", 2, 1),
        ("[1,2)", 1, 1),
        ("[2,3)", 0, 0),
        ("[3,4)", 0, 1),
        (">=4", 0, 0),
    ]
    assert_rows_equal(error_histogram(predictions), expected_buckets)


@pytest.mark.parametrize("options", [{"ks": [0]}, {"denominators": ["squared"]}])
def test_rejects_invalid_options(holdout, options):
    with pytest.raises(ValueError):
        predict_from_neighbors(holdout, **options)


def test_truncating_long_histories_does_not_change_recommendations(spark):
    rng = random.Random(6)
    history_sizes = {0: 400, 1: 150, **dict.fromkeys(range(2, 60), 4)}
    rows = [
        (user, movie, rng.randrange(1, 11) / 2)
        for user, size in history_sizes.items()
        for movie in rng.sample(range(max(size, 25)), size)
    ]
    ratings = table(spark, rows, RATING_SCHEMA)
    assert_rows_equal(
        recommend_from_neighbors(ratings, 5, long_history=3),
        recommend_from_neighbors(ratings, 5),
    )
