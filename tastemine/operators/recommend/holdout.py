"""Train/test splitting of ratings, and the fallback prediction shared by both recommenders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.functions.numbers import clamp
from tastemine.operators.ratings import (
    MAX_RATING,
    RATING_KEYS,
    mean_ratings,
    swap_user_and_movie,
)
from tastemine.scratch import materialize

MIN_PREDICTION = 0.0


@dataclass(frozen=True)
class Holdout:
    """A train/test split. ``test`` holds the distinct held-out pairs, with a null rating for unrated pairs."""

    train: DataFrame
    test: DataFrame

    def held_out_ratings(self) -> DataFrame:
        """Return the test pairs that have a rating."""
        return self.test.filter(F.col("rating").isNotNull())

    def transposed(self) -> Holdout:
        """Return the split with users and movies swapped, for running user-based methods on movies."""
        return Holdout(swap_user_and_movie(self.train), swap_user_and_movie(self.test))

    def targets(self) -> DataFrame:
        """Return ``(user_id, movie_id, actual, user_mean, n_train)`` for test pairs whose user has training ratings."""
        user_means = mean_ratings(self.train, "user_id", "user_mean", "n_train")
        return self.test.select(*RATING_KEYS, F.col("rating").alias("actual")).join(
            user_means, "user_id"
        )


def split_ratings(ratings: DataFrame, test_pairs: DataFrame) -> Holdout:
    """Hold out ``test_pairs`` from ratings that have one row per user and movie. The split is materialized once."""
    test_flags = (
        test_pairs.select(*RATING_KEYS).distinct().withColumn("held_out", F.lit(True))
    )
    joined = materialize(
        ratings.join(test_flags, RATING_KEYS, "full").fillna({"held_out": False})
    )
    return Holdout(
        joined.filter("NOT held_out").drop("held_out"),
        joined.filter("held_out").drop("held_out"),
    )


def with_fallback(targets: DataFrame, estimate: Column) -> DataFrame:
    """Add ``prediction`` (the clamped ``estimate``, or the user's mean if it is null) and a ``fallback`` flag."""
    clamped = clamp(estimate, MIN_PREDICTION, MAX_RATING)
    return targets.withColumn("prediction", clamped).withColumns(
        {
            "prediction": F.coalesce("prediction", "user_mean"),
            "fallback": F.col("prediction").isNull(),
        }
    )


def cold_start_pairs(train: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, missing, fallback)`` for test rows whose user or movie has no training rating."""
    is_cold_user = F.col("n_movies").isNull()
    is_cold_movie = F.col("n_users").isNull()
    missing = (
        F.when(is_cold_user & is_cold_movie, "both")
        .when(is_cold_user, "user")
        .otherwise("movie")
    )
    return (
        test_pairs.join(
            mean_ratings(train, "user_id", "fallback", "n_movies"), "user_id", "left"
        )
        .join(
            mean_ratings(train, "movie_id", "movie_mean", "n_users"), "movie_id", "left"
        )
        .filter(is_cold_user | is_cold_movie)
        .select(*RATING_KEYS, missing.alias("missing"), "fallback")
    )
