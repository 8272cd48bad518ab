"""Jobs that load text files into typed tables.

Malformed lines are written unchanged to ``<table>_quarantine``. Loads are idempotent: a rerun overwrites both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemine.session import run_concurrently
from tastemine.sinks.output import OutputFolder
from tastemine.sources import layouts
from tastemine.sources.dimensions import build_movie_table, build_user_table
from tastemine.sources.lines import get_first_line, read_lines


def load_ratings(
    spark: SparkSession, ratings: str, output: str | None = None
) -> DataFrame:
    """Load a ``::``-delimited ratings file into the ``ratings`` table. Returns every line's ``status`` and fields."""
    return _parse_and_store_lines(
        OutputFolder(spark, output),
        "ratings",
        read_lines(spark, ratings),
        layouts.RATINGS_DAT,
    )


def load_users(spark: SparkSession, users: str, output: str | None = None) -> DataFrame:
    """Load a ``::``-delimited users file into the ``users`` table, one row per user, and return it."""
    lines = read_lines(spark, users)
    layout = layouts.USERS_DAT
    return _write_table(
        OutputFolder(spark, output),
        "users",
        build_user_table(layout.records(lines)),
        layout.rejects(lines),
    )


def load_movies(
    spark: SparkSession, movies: str, output: str | None = None
) -> DataFrame:
    """Load a ``::``-delimited movies file into the ``movies`` table, one row per movie, and return it."""
    lines = read_lines(spark, movies)
    layout = layouts.MOVIES_DAT
    return _write_table(
        OutputFolder(spark, output),
        "movies",
        build_movie_table(layout.records(lines)),
        layout.rejects(lines),
    )


def load_points(
    spark: SparkSession, points: str, output: str | None = None, dimensions: int = 4
) -> DataFrame:
    """Load files of labelled points into the ``points`` table, keeping duplicates, and return it."""
    lines = read_lines(spark, points)
    layout = layouts.build_points_layout(dimensions)
    return _write_table(
        OutputFolder(spark, output),
        "points",
        layout.records(lines).drop("line"),
        layout.rejects(lines),
    )


def load_holdout_files(
    spark: SparkSession, ratings: str, test_pairs: str, output: str | None = None
) -> list[DataFrame]:
    """Load ratings and test pairs from CSV files into the ``ratings`` and ``test_pairs`` tables.

    A file's first line, and any repeat of it, is treated as a header. Returns one DataFrame per file with every line's
    ``status`` and fields.
    """
    folder = OutputFolder(spark, output)

    def load_csv(name: str, path: str, layout: layouts.RecordLayout) -> DataFrame:
        lines = read_lines(spark, path)
        return _parse_and_store_lines(
            folder, name, lines, layout, get_first_line(lines)
        )

    return run_concurrently(
        spark,
        lambda: load_csv("ratings", ratings, layouts.RATINGS_CSV),
        lambda: load_csv("test_pairs", test_pairs, layouts.TEST_PAIRS_CSV),
    )


def _parse_and_store_lines(
    folder: OutputFolder,
    name: str,
    lines: DataFrame,
    layout: layouts.RecordLayout,
    header: str | None = None,
) -> DataFrame:
    classified = layout.classify(lines, header)
    field_names = [field.name for field in layout.fields]
    _write_table(
        folder,
        name,
        classified.filter("status = 'ok'").select("line_id", *field_names),
        classified.drop(*field_names),
    )
    return classified.select("line_id", "status", *field_names)


def _write_table(
    folder: OutputFolder, name: str, valid_rows: DataFrame, classified_lines: DataFrame
) -> DataFrame:
    table, _ = run_concurrently(
        folder.spark,
        lambda: folder.write_table(name, valid_rows),
        lambda: folder.write_table(
            f"{name}_quarantine",
            classified_lines.filter("status = 'malformed'").drop("status"),
        ),
    )
    return table
