"""Current ratings, movie means and prediction errors from streams of rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.ratings import (
    RATING_KEYS,
    current_ratings,
    mean_ratings,
    recency_key,
    filter_valid_ratings,
)
from tastemine.scratch import materialize
from tastemine.sinks.keyed_table import KeyedTable
from tastemine.sinks.output import OutputFolder
from tastemine.sources.layouts import RATINGS_DAT
from tastemine.streaming.upserts import upsert_stream, union_with_stored_rows

_SECONDS_PER_DAY = 86_400
# 0001-01-01 and 9999-12-31, as days since the Unix epoch.
_VALID_EPOCH_DAY_RANGE = -719_162, 2_932_896
# Placeholder for days outside the valid range, since a keyed table cannot have null keys.
_NULL_DAY_SENTINEL = 2**32


def maintain_movie_means(
    events: DataFrame,
    viewers: DataFrame,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain ``(movie_id, gender, n_ratings, avg_rating)`` over all valid events from users with a known gender.

    The stored counts and sums are the only state. A streaming aggregation would disable adaptive query execution,
    which is needed to split skewed user keys in the join with ``viewers``.
    """
    genders = viewers.filter(F.col("gender").isNotNull()).select("user_id", "gender")

    def transform_batch(
        batch_df: DataFrame, batch_id: int, table: KeyedTable
    ) -> DataFrame:
        incoming_df = filter_valid_ratings(batch_df).join(genders, "user_id")
        totals = _add_to_running_totals(
            incoming_df.selectExpr(*table.keys, "1 AS n_ratings", "rating AS stars"),
            table,
            batch_id,
        )
        return totals.withColumn("avg_rating", F.col("stars") / F.col("n_ratings"))

    folder = OutputFolder(events.sparkSession, output)
    return upsert_stream(
        events,
        folder,
        "movie_gender_means",
        ["movie_id", "gender"],
        transform_batch,
        trigger_interval,
    ).drop("stars")


def maintain_current_ratings(
    lines: DataFrame, output: str | None = None, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain ``(user_id, movie_id, rating, rated_at, n_lines)`` from a stream of ``::``-delimited rating lines.

    The stored table is the only state. Lines that fail validation are written to ``quarantine``, partitioned by batch.
    """
    folder = OutputFolder(lines.sparkSession, output)

    def transform_batch(
        batch_df: DataFrame, batch_id: int, table: KeyedTable
    ) -> DataFrame:
        folder.write_table(
            f"quarantine/batch={batch_id}", RATINGS_DAT.rejects(batch_df)
        )
        incoming_df = _get_latest_ratings(
            RATINGS_DAT.records(batch_df).withColumn("n_lines", F.lit(1))
        )
        return _get_latest_ratings(union_with_stored_rows(incoming_df, table, batch_id))

    return upsert_stream(
        lines, folder, "current_ratings", RATING_KEYS, transform_batch, trigger_interval
    )


def maintain_daily_errors(
    events: DataFrame,
    history: DataFrame,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain ``(rated_on, n_scored, n_unscored, rmse)`` per UTC day, using user means in ``history`` as predictions.

    The means are stored on the first run and never updated. Each batch is deduplicated against the stored
    ``distinct_events``, so resent events count once no matter how late they arrive. Events outside the years 1 to
    9999, such as those mistakenly timestamped in milliseconds, are aggregated into one row with a null ``rated_on``.
    """
    folder = OutputFolder(events.sparkSession, output)
    user_means = folder.keyed_table("user_means", ["user_id"])
    user_means.start_with(lambda: mean_ratings(current_ratings(history), "user_id"))
    seen_events = folder.keyed_table(
        "distinct_events", [*RATING_KEYS, "rating", "rated_at"]
    )
    error = F.col("rating") - F.col("mean_rating")

    def transform_batch(
        batch_df: DataFrame, batch_id: int, table: KeyedTable
    ) -> DataFrame:
        new_events = materialize(
            filter_valid_ratings(batch_df).select(*seen_events.keys).distinct()
        )
        if batch_id > 0:
            new_events = materialize(
                new_events.join(
                    seen_events.read(batch_id - 1, wanted=new_events),
                    seen_events.keys,
                    "left_anti",
                )
            )
        seen_events.upsert(new_events, batch_id)
        epoch_day = F.floor(F.col("rated_at") / _SECONDS_PER_DAY)
        scored_df = new_events.join(user_means.read(0), "user_id", "left").select(
            F.when(epoch_day.between(*_VALID_EPOCH_DAY_RANGE), epoch_day)
            .otherwise(_NULL_DAY_SENTINEL)
            .alias("day"),
            error.isNotNull().cast("int").alias("n_scored"),
            error.isNull().cast("int").alias("n_unscored"),
            (error * error).alias("squares"),
        )
        rated_on = F.date_from_unix_date(F.col("day").try_cast("int"))
        rmse = F.sqrt(F.try_divide("squares", "n_scored"))
        return _add_to_running_totals(scored_df, table, batch_id).withColumns(
            {"rated_on": rated_on, "rmse": rmse}
        )

    daily_errors = upsert_stream(
        events, folder, "daily_errors", ["day"], transform_batch, trigger_interval
    )
    return daily_errors.select("rated_on", "n_scored", "n_unscored", "rmse")


def _add_to_running_totals(
    increments: DataFrame, table: KeyedTable, batch_id: int
) -> DataFrame:
    """For each key in ``increments``, sum the non-key columns over this batch and all previous batches."""
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.columns if name not in table.keys
    ]
    batch_totals = increments.groupBy(*table.keys).agg(*sum_exprs)
    return (
        union_with_stored_rows(batch_totals, table, batch_id)
        .groupBy(*table.keys)
        .agg(*sum_exprs)
    )


def _get_latest_ratings(df: DataFrame) -> DataFrame:
    latest_df = df.groupBy(*RATING_KEYS).agg(
        F.max(recency_key()).alias("winner"), F.sum("n_lines").alias("n_lines")
    )
    return latest_df.select(*RATING_KEYS, "winner.rating", "winner.rated_at", "n_lines")
