"""Incremental tables fed by batch deliveries and streams. Each job resumes when rerun with the same ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemine.jobs import deliveries
from tastemine.plans.itemsets import MIN_SUPPORT
from tastemine.sources.lines import stream_lines
from tastemine.sources.tables import read_table, stream_table, table_path
from tastemine.streaming.pairs import maintain_frequent_pairs
from tastemine.streaming.ratings import (
    maintain_current_ratings,
    maintain_daily_errors,
    maintain_movie_means,
)


def merge_rating_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all deliveries and return the current rating and merge outcome for each user and movie.

    The latest rating takes precedence, so deliveries may arrive out of order or be replayed. ``outcome`` is ``kept``,
    ``updated`` or ``inserted``.
    """
    return deliveries.merge_deliveries(
        *_load_ratings_and_updates(spark, data_dir), output
    )


def refresh_movie_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each movie's mean current rating after every delivery that contains the movie.

    An updated rating replaces the previous value in the mean. Stale and duplicate rows have no effect.
    """
    return deliveries.refresh_means(*_load_ratings_and_updates(spark, data_dir), output)


def incremental_graph_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the edges that deliveries add to the co-rating graph, each with the delivery that created it.

    New edges are added to the stored graph built from the base ratings. ``n_common`` is the number of co-rated movies
    after the last delivery.
    """
    return deliveries.extend_graph(*_load_ratings_and_updates(spark, data_dir), output)


def community_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each delivery's changes to the user graph's connected components: ``born``, ``grown`` or ``merged``.

    Also updates each user's stored component. ``previous_ids`` lists the earlier components that a component contains,
    and ``n_joined`` counts its previously unassigned members. Components with unchanged membership are omitted.
    """
    return deliveries.trace_groups(*_load_ratings_and_updates(spark, data_dir), output)


def refresh_user_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the user-user Pearson weights that each delivery inserts, updates or deletes.

    Also updates the neighbour recommender's stored weights. A weight is null if the two users have fewer than two
    co-rated movies, or if either user's ratings of those movies have zero variance.
    """
    return deliveries.refresh_weights(
        *_load_ratings_and_updates(spark, data_dir), output
    )


def stream_movie_gender_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each movie's mean rating by gender from the ratings stream.

    Every valid rating is included, no matter how late it arrives. Gender values are used as is, and users with a null
    gender are excluded.
    """
    return maintain_movie_means(
        stream_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "viewers"),
        output,
    )


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie from a stream of ``::``-delimited rating lines.

    A late-arriving line never overwrites a newer one, but is still counted in ``n_lines``. Malformed lines are
    quarantined.
    """
    return maintain_current_ratings(
        stream_lines(spark, table_path(data_dir, "ratings_dat")), output
    )


def stream_daily_prediction_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the daily RMSE of the stored user means as predictions for the streamed rating updates.

    A rising error, or more updates from users without a mean (``n_unscored``), indicates that the means are stale.
    """
    updates = stream_table(spark, data_dir, "rating_updates")
    return maintain_daily_errors(
        updates, read_table(spark, data_dir, "ratings"), output
    )


def stream_frequent_movie_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the frequent movie pairs in the ratings stream, with the time each became frequent.

    The minimum support is 12 users. ``frequent_since`` is the event time at which the twelfth user had rated both
    movies, so late events can move it earlier.
    """
    return maintain_frequent_pairs(
        stream_table(spark, data_dir, "ratings"), MIN_SUPPORT, output
    )


def _load_ratings_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table(
        spark, data_dir, "rating_updates"
    )
