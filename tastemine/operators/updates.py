"""Incremental updates to stored ratings, movie means and the co-rating graph from deliveries of rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemine.operators.overlap import flag_selected, shared_entries
from tastemine.operators.ranking import top_k
from tastemine.operators.ratings import RATING_KEYS, current_ratings, recency_key
from tastemine.operators.skew import skew_safe_semi_join
from tastemine.scratch import materialize

# Sentinel delivery number for the base ratings; sorts before every real delivery.
BASE_DELIVERY = -(2**63)


def changed_ratings(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``updates`` that are new or supersede the ``stored`` rating, with their upsert ``outcome``.

    ``updates`` must have one row per user and movie.
    """
    existing = stored.select(*RATING_KEYS, recency_key().alias("stored"), "outcome")
    outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise("inserted")
    return (
        updates.join(existing, RATING_KEYS, "left")
        .filter(F.col("stored").isNull() | (recency_key() > F.col("stored")))
        .select(*RATING_KEYS, "rating", "rated_at", outcome.alias("outcome"))
    )


def rating_steps(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, delivery, rating, rated_at, previous)`` for each user-movie pair in each delivery.

    ``rating`` is the pair's current rating after that delivery, and ``previous`` is the rating before it, if any.
    Updates are deduplicated first, so the window holds one row per delivery however often a pair is sent.
    """
    preceding_window = (
        Window.partitionBy(*RATING_KEYS)
        .orderBy("delivery")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        current_ratings(
            updates.withColumn("delivery", F.col("delivery").cast("bigint")),
            within=["delivery"],
        )
        .join(
            stored.select(*RATING_KEYS, recency_key().alias("stored")),
            RATING_KEYS,
            "left",
        )
        .withColumn(
            "before", F.greatest("stored", F.max(recency_key()).over(preceding_window))
        )
        .withColumn("after", F.greatest("before", recency_key()))
        .selectExpr(
            *RATING_KEYS,
            "delivery",
            "after.rating",
            "after.rated_at",
            "before.rating AS previous",
        )
    )


def compute_incremental_means(means: DataFrame, rating_changes: DataFrame) -> DataFrame:
    """Apply ``rating_changes`` to ``means`` and return the new ``(movie_id, delivery, n_ratings, stars, avg_rating)`` rows."""
    latest_means = top_k(
        skew_safe_semi_join(means, rating_changes, "movie_id"),
        ["movie_id"],
        [F.desc("delivery")],
        1,
    )
    deltas = rating_changes.groupBy("movie_id", "delivery").agg(
        F.expr("count_if(previous IS NULL) AS more_ratings"),
        F.expr("sum(rating - coalesce(previous, 0)) AS more_stars"),
    )
    cumulative_window = Window.partitionBy("movie_id").orderBy("delivery")
    return (
        deltas.join(latest_means.drop("delivery"), "movie_id", "left")
        .select(
            "movie_id",
            "delivery",
            (
                F.coalesce("n_ratings", F.lit(0))
                + F.sum("more_ratings").over(cumulative_window)
            ).alias("n_ratings"),
            (
                F.coalesce("stars", F.lit(0))
                + F.sum("more_stars").over(cumulative_window)
            ).alias("stars"),
        )
        .withColumn("avg_rating", F.col("stars") / F.col("n_ratings"))
    )


def compute_user_edges(
    entries: DataFrame, users: DataFrame, min_common: int
) -> DataFrame:
    """Return ``(src, dst, n_common, delivery)`` for the edges of ``users``, from ``(user_id, movie_id, since)`` entries.

    ``delivery`` is the first delivery at which the two users share ``min_common`` movies, or null if they already do in
    the base ratings.
    """
    counts_by_delivery = (
        shared_entries(get_related_entries(entries, users), min_common)
        .selectExpr(
            "owner_a AS src", "owner_b AS dst", "greatest(value_a, value_b) AS since"
        )
        .groupBy("src", "dst", "since")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("src", "dst").orderBy("since")
    )
    return (
        counts_by_delivery.withColumn("n_common", running_count)
        .filter(F.col("n_common") >= min_common)
        .groupBy("src", "dst")
        .agg(F.max("n_common").alias("n_common"), F.min("since").alias("delivery"))
        .withColumn("delivery", F.nullif("delivery", F.lit(BASE_DELIVERY)).cast("int"))
    )


def get_related_entries(entries: DataFrame, users: DataFrame) -> DataFrame:
    """Materialize the ``(user_id, movie_id, since)`` entries for all movies rated by ``users``.

    The result has columns ``(owner, feature, value, wanted)``. ``wanted`` flags ``users``, so that only pairs involving
    them are generated.
    """
    flagged = flag_selected(
        skew_safe_semi_join(
            entries, skew_safe_semi_join(entries, users, "user_id"), "movie_id"
        ),
        users,
        "user_id",
    )
    return materialize(
        flagged.selectExpr(
            "user_id AS owner", "movie_id AS feature", "since AS value", "wanted"
        )
    )
