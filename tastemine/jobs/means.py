"""Mean ratings by gender, read from ``::``-delimited files and written as sorted text. Ratings are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.jobs.inputs import job_inputs
from tastemine.operators.summaries import genres_cohort_means, movie_cohort_means
from tastemine.sinks.output import OutputFolder
from tastemine.sinks.reports import comma_line
from tastemine.sources.dimensions import build_movie_table
from tastemine.sources.layouts import MOVIES_DAT


def movie_gender_means(
    spark: SparkSession,
    ratings: str,
    users: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write each movie's mean rating by gender as lines like ``7,F,3.0``, sorted by movie and gender."""
    folder = OutputFolder(spark, output)
    with job_inputs(folder) as inputs:
        means = movie_cohort_means(inputs.gendered_ratings(ratings, users))
        return _write_means(folder, means, "movie_id", single_file)


def genres_gender_means(
    spark: SparkSession,
    ratings: str,
    users: str,
    movies: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write mean ratings grouped and sorted by genre combination and gender, as lines like ``Chase|Spy,F,3.5``."""
    folder = OutputFolder(spark, output)
    with job_inputs(folder) as inputs:
        movie_table = build_movie_table(inputs.records("movies", movies, MOVIES_DAT))
        means = genres_cohort_means(
            inputs.gendered_ratings(ratings, users), movie_table
        )
        return _write_means(folder, means, "genres", single_file)


def _write_means(
    folder: OutputFolder, means: DataFrame, group_col: str, single_file: bool
) -> DataFrame:
    """Write the means as a table and as text, cast to 32-bit floats so that only significant digits are printed."""
    table = folder.write_table(
        "means", means.select(group_col, "gender", F.col("avg_rating").cast("float"))
    )
    folder.write_text(
        "means.txt",
        table,
        [group_col, "gender"],
        comma_line(*table.columns),
        single_file=single_file,
    )
    return table
