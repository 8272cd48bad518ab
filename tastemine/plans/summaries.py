"""Mean ratings and audience sizes by movie, genre, user and cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemine.jobs import means
from tastemine.operators import summaries
from tastemine.operators.ratings import (
    center_ratings,
    current_ratings,
    filter_by_gender,
    mean_ratings,
    filter_valid_ratings,
)
from tastemine.scratch import materialize
from tastemine.sources.tables import read_table, table_path


def movie_gender_means_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each movie's mean rating by gender from the raw text files and write a sorted file.

    Every well-formed rating line is included, without deduplication. Gender comes from each user's last line, and
    ratings with no matching user are dropped.
    """
    paths = (table_path(data_dir, name) for name in ("ratings_dat", "users_dat"))
    return means.movie_gender_means(spark, *paths, output)


def genres_gender_means_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each genre combination's mean rating by gender from the raw text files and write a sorted file.

    A combination is a movie's raw genre string, so ``Spy|Farce`` and ``Farce|Spy`` are separate groups. The mean is
    taken over ratings, not over movies.
    """
    paths = (
        table_path(data_dir, name)
        for name in ("ratings_dat", "users_dat", "movies_dat")
    )
    return means.genres_gender_means(spark, *paths, output)


def single_genre_gender_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each individual genre by gender, counting a movie under all of its genres.

    Every valid rating by an ``F`` or ``M`` user is included, without deduplication. ``n_movies`` is the number of
    distinct movies that contribute to each mean.
    """
    return summaries.single_genre_means(
        _load_ratings_with_gender(spark, data_dir),
        read_table(spark, data_dir, "movies"),
    )


def age_and_occupation_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each genre combination by age band and by occupation.

    Every valid rating is counted once under ``age`` and once under ``occupation``, unless the user's code for that
    attribute is null.
    """
    viewers = read_table(spark, data_dir, "viewers")
    ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings")).join(
        viewers, "user_id"
    )
    return summaries.genres_attribute_means(
        ratings, read_table(spark, data_dir, "movies"), ["age", "occupation"]
    )


def movie_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's female and male mean ratings and the difference between them.

    ``gap`` is the female mean minus the male mean. Movies rated by only one gender are excluded.
    """
    return summaries.gender_gap(_load_ratings_with_gender(spark, data_dir))


def top_movies_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated movies per gender, among those with at least ten ratings from that gender.

    The threshold prevents a single high rating from putting a movie first. Movies missing from the catalogue are still
    ranked, with a null title.
    """
    movies = read_table(spark, data_dir, "movies")
    return summaries.best_rated_movies(
        _load_ratings_with_gender(spark, data_dir), movies, k=5, min_ratings=10
    )


def approximate_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count per genre and gender, regardless of rating value.

    ``n_ratings`` is exact. ``approx_users`` is exact for small audiences and typically within 1% for large ones.
    """
    events = filter_by_gender(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "viewers")
    )
    return summaries.genre_audience(events, read_table(spark, data_dir, "movies"))


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean current rating, which both recommenders use as their fallback."""
    return mean_ratings(
        current_ratings(read_table(spark, data_dir, "ratings")), "user_id"
    )


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current rating's deviation from the user mean and from the movie mean.

    Mean-centering removes user bias or movie bias so that ratings are comparable.
    """
    return center_ratings(
        materialize(
            current_ratings(read_table(spark, data_dir, "ratings")).drop("rated_at")
        )
    )


def _load_ratings_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_gender(
        filter_valid_ratings(read_table(spark, data_dir, "ratings")),
        read_table(spark, data_dir, "viewers"),
    )
