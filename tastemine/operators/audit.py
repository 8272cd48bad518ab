"""Data quality checks that count the raw lines and rating events that violate the jobs' assumptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.operators.ratings import RATING_KEYS, has_valid_rating


def audit_ratings(
    events: DataFrame, users: DataFrame, movies: DataFrame, min_movies: int = 20
) -> DataFrame:
    """Return one ``(check_name, n)`` row per check, including checks with a zero count.

    * ``rows``, ``null_rating``, ``bad_rating``: all events, those with a null rating, those with an invalid rating.
    * ``repeated_rows``: exact duplicate events, excluding the first occurrence.
    * ``repeated_pairs``: user-movie pairs with more than one event.
    * ``unknown_user``, ``unknown_movie``: events whose user or movie is missing from its dimension table.
    * ``thin_users``: users with fewer than ``min_movies`` distinct movies.
    """
    event_counts = events.groupBy(*RATING_KEYS, "rating", "rated_at").agg(
        F.count("*").alias("rows")
    )
    is_null_rating = F.col("rating").isNull()
    pair_stats = event_counts.groupBy(*RATING_KEYS).agg(
        _total("rows").alias("rows"),
        _count_rows_where(is_null_rating).alias("null_rating"),
        _count_rows_where(~is_null_rating & ~has_valid_rating()).alias("bad_rating"),
        _total(F.col("rows") - 1).alias("repeated_rows"),
    )
    pair_stats = pair_stats.withColumn(
        "repeated_pairs", (F.col("rows") > 1).cast("bigint")
    )
    check_totals = [
        _total(check).alias(check)
        for check in pair_stats.columns
        if check not in RATING_KEYS
    ]
    user_stats = pair_stats.groupBy("user_id").agg(
        *check_totals, F.count("*").alias("n_movies")
    )
    user_checks = user_stats.join(
        users.select("user_id", F.lit(True).alias("known")), "user_id", "left"
    ).agg(
        *check_totals,
        _count_rows_where(F.col("known").isNull()).alias("unknown_user"),
        F.count_if(F.col("n_movies") < min_movies).alias("thin_users"),
    )
    unknown_movies = (
        events.groupBy("movie_id")
        .agg(F.count("*").alias("rows"))
        .join(movies, "movie_id", "left_anti")
    )
    movie_check = unknown_movies.agg(F.lit("unknown_movie"), _total("rows"))
    return user_checks.unpivot([], user_checks.columns, "check_name", "n").union(
        movie_check
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Summarize lines by ``status`` in a single ``(n_lines, n_ok, n_blank, n_malformed, first_malformed)`` row."""
    status_counts = (
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in ("ok", "blank", "malformed")
    )
    first_malformed = F.min(F.when(F.col("status") == "malformed", F.col("line_id")))
    return lines.agg(
        F.count("*").alias("n_lines"),
        *status_counts,
        first_malformed.alias("first_malformed"),
    )


def _total(count: Column | str) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def _count_rows_where(condition: Column) -> Column:
    return _total(F.when(condition, F.col("rows")))
