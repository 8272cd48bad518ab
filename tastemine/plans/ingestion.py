"""Ingestion, data quality audits and exports for the raw data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.jobs import loads
from tastemine.operators.audit import audit_lines, audit_ratings
from tastemine.operators.ranking import sort_with_position
from tastemine.operators.ratings import current_ratings, filter_valid_ratings
from tastemine.sinks.output import OutputFolder
from tastemine.sinks.reports import comma_line
from tastemine.sources import layouts
from tastemine.sources.lines import read_lines
from tastemine.sources.tables import read_table, table_path

_LAYOUTS = {
    "ratings_dat": layouts.RATINGS_DAT,
    "users_dat": layouts.USERS_DAT,
    "movies_dat": layouts.MOVIES_DAT,
    "ratings_csv": layouts.RATINGS_CSV,
    "test_pairs_csv": layouts.TEST_PAIRS_CSV,
    "specimens_csv": layouts.build_points_layout(),
}


def load_ratings_dat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ``::``-delimited ratings and classify each line as ok, blank or malformed.

    Valid lines are written to a typed table and malformed lines are quarantined. In the result, the parsed fields of
    blank and malformed lines are null.
    """
    return loads.load_ratings(spark, table_path(data_dir, "ratings_dat"), output)


def load_users_dat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ``::``-delimited users and deduplicate them to one row per user.

    Keeps each user's last well-formed line; ``n_lines`` is their number of well-formed lines. An age or occupation that
    cannot be parsed becomes null.
    """
    return loads.load_users(spark, table_path(data_dir, "users_dat"), output)


def load_movies_dat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ``::``-delimited movies into a table with title, year and genres.

    Keeps each movie's last well-formed line. A trailing year such as ``(1999)`` is moved from the title into
    ``release_year``.
    """
    return loads.load_movies(spark, table_path(data_dir, "movies_dat"), output)


def load_headered_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ratings and test pairs CSV files and return the parse status of every line.

    The first line of each file is its header. Repeated headers, as found in concatenated exports, are also detected.
    """
    sources = ("ratings_csv", "test_pairs_csv")
    loaded_dfs = loads.load_holdout_files(
        spark, *(table_path(data_dir, source) for source in sources), output
    )
    ratings, pairs = (
        lines.select(F.lit(source).alias("source"), "*")
        for source, lines in zip(sources, loaded_dfs)
    )
    return ratings.unionByName(pairs, allowMissingColumns=True)


def load_specimens_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all files of labelled points into one table.

    Duplicate points are preserved. Lines missing the label or any of the four numeric features are quarantined.
    """
    return loads.load_points(spark, table_path(data_dir, "specimens_csv"), output)


def raw_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, blank and malformed lines in each raw file before loading. Headers count as malformed."""

    def audit_source(source: str) -> DataFrame:
        status_df = read_lines(spark, table_path(data_dir, source)).withColumn(
            "status", _LAYOUTS[source].status()
        )
        return audit_lines(status_df).select(F.lit(source).alias("source"), "*")

    return reduce(DataFrame.union, map(audit_source, _LAYOUTS))


def ratings_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and unmatched ratings, and users with fewer than 20 movies.

    The other analyses silently drop such rows, so this audit shows how much data they exclude. A row may be counted by
    more than one check.
    """
    return audit_ratings(
        *(
            read_table(spark, data_dir, name)
            for name in ("ratings", "viewers", "movies")
        )
    )


def enriched_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join valid ratings with user and movie attributes and write the result for cohort analysis.

    Duplicate ratings are preserved. Ratings with no matching user or movie are dropped.
    """
    enriched_df = (
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
        .join(read_table(spark, data_dir, "viewers"), "user_id")
        .join(read_table(spark, data_dir, "movies"), "movie_id")
        .select(
            "user_id",
            "movie_id",
            "rating",
            "rated_at",
            "gender",
            "age",
            "occupation",
            "title",
            "genres",
        )
    )
    return OutputFolder(spark, output).write_table("enriched_ratings", enriched_df)


def sorted_ratings_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export current ratings as text sorted by movie, descending rating and user, and return them with row numbers.

    Reading the part files in filename order yields the rows in ``row_no`` order. Set ``single_file`` to write a single
    part file instead.
    """
    ratings = current_ratings(read_table(spark, data_dir, "ratings")).select(
        "movie_id", "rating", "user_id"
    )
    sorted_df = sort_with_position(
        ratings, ["movie_id", F.desc("rating"), "user_id"], "row_no"
    )
    folder = OutputFolder(spark, output)
    line_expr = comma_line(*ratings.columns)
    if single_file:
        folder.write_text(
            "ratings.csv", sorted_df, ["row_no"], line_expr, single_file=True
        )
    else:
        folder.write_text_as_sorted("ratings.csv", sorted_df, line_expr)
    return sorted_df.select("row_no", *ratings.columns)
