"""Build the user and movie dimension tables from parsed text records, keeping the last line for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.functions.catalogue import bare_title, genre_list, release_year


def get_latest_records(
    records: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, taking ``columns`` from the highest ``line_id`` and counting records in ``n_lines``."""
    latest_exprs = [F.max_by(column, "line_id").alias(column) for column in columns]
    return records.groupBy(*keys).agg(*latest_exprs, F.count("*").alias("n_lines"))


def build_user_table(records: DataFrame) -> DataFrame:
    """Return ``(user_id, gender, age, occupation, zip, n_lines)``. Unparseable attributes become null."""
    users = get_latest_records(
        records, ["user_id"], ["gender", "age", "occupation", "zip"]
    )
    return users.withColumns(
        {
            "age": _parse_int_code("age"),
            "occupation": _parse_int_code("occupation"),
            "zip": F.nullif("zip", F.lit("")),
        }
    )


def build_movie_table(records: DataFrame) -> DataFrame:
    """Return ``(movie_id, title, release_year, genres, genre_list)`` from the latest record for each movie."""
    return get_latest_records(records, ["movie_id"], ["heading", "genres"]).select(
        "movie_id",
        bare_title("heading").alias("title"),
        release_year("heading").alias("release_year"),
        "genres",
        genre_list("genres").alias("genre_list"),
    )


def _parse_int_code(col_name: str) -> Column:
    return F.when(
        F.col(col_name).rlike(r"\A[0-9]{1,9}\z"), F.col(col_name).try_cast("int")
    )
