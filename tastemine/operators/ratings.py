"""Cleaning, splitting and centring of rating events ``(user_id, movie_id, rating, rated_at)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.operators.skew import aggregate_for_skew_join

RATING_KEYS = ["user_id", "movie_id"]
MIN_RATING = 0.5
MAX_RATING = 5.0


def has_valid_rating() -> Column:
    """Return whether the rating is within the valid range; false for null and NaN."""
    return F.col("rating").isNotNull() & F.col("rating").between(MIN_RATING, MAX_RATING)


def filter_valid_ratings(events: DataFrame) -> DataFrame:
    """Return the events with a valid rating, without deduplicating them."""
    return events.filter(has_valid_rating())


def recency_key() -> Column:
    """Return the sort key for deduplication: timestamp first, with same-second ties going to the higher rating."""
    return F.struct("rated_at", "rating")


def current_ratings(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid event per user and movie, also grouping by any columns in ``within``."""
    latest = (
        filter_valid_ratings(events)
        .groupBy(*RATING_KEYS, *within)
        .agg(F.max(recency_key()).alias("winner"))
    )
    return latest.select(*RATING_KEYS, *within, "winner.rating", "winner.rated_at")


def distinct_rated_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs, whether or not their ratings are valid."""
    return events.select(*RATING_KEYS).distinct()


def swap_user_and_movie(df: DataFrame) -> DataFrame:
    """Swap the values of the ``user_id`` and ``movie_id`` columns."""
    return df.withColumns({"user_id": F.col("movie_id"), "movie_id": F.col("user_id")})


def filter_by_gender(
    events: DataFrame, users: DataFrame, genders: Sequence[str] = ("F", "M")
) -> DataFrame:
    """Keep the events of users whose gender exactly matches one of ``genders``, and add the ``gender`` column."""
    return events.join(
        users.filter(F.col("gender").isin(*genders)).select("user_id", "gender"),
        "user_id",
    )


def mean_ratings(
    ratings: DataFrame,
    key: str,
    mean_col: str = "mean_rating",
    count_col: str = "n_ratings",
) -> DataFrame:
    """Return the rating count and mean rating per ``key`` (user or movie)."""
    return aggregate_for_skew_join(
        ratings, [key], F.count("*").alias(count_col), F.avg("rating").alias(mean_col)
    )


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Return each rating with its deviation from the user's mean and from the movie's mean.

    The means are aggregated and joined back, because a window would put all of a hot movie's rows in one task.
    """
    return (
        ratings.join(
            mean_ratings(ratings, "user_id", "user_mean", "n_movies"), "user_id"
        )
        .join(mean_ratings(ratings, "movie_id", "movie_mean", "n_users"), "movie_id")
        .select(
            *RATING_KEYS,
            "rating",
            (F.col("rating") - F.col("user_mean")).alias("user_deviation"),
            (F.col("rating") - F.col("movie_mean")).alias("movie_deviation"),
        )
    )
