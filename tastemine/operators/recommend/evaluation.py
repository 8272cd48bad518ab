"""Evaluation metrics for rows with ``actual`` and ``prediction`` columns. Rows where either is null are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.functions.numbers import round_for_comparison, root_mean_square
from tastemine.operators.ratings import RATING_KEYS, mean_ratings
from tastemine.operators.recommend.holdout import Holdout

ERROR_BUCKETS = ("<1", "[1,2)", "[2,3)", "[3,4)", ">=4")


def prediction_error(prediction_col: str = "prediction") -> Column:
    """Return the actual rating minus ``prediction_col``."""
    return F.col("actual") - F.col(prediction_col)


def accuracy_metrics(prediction_col: str = "prediction") -> list[Column]:
    """Return the ``n``, ``mse`` and ``rmse`` aggregate expressions for ``prediction_col``."""
    error = prediction_error(prediction_col)
    return [
        F.count(error).alias("n"),
        F.avg(error * error).alias("mse"),
        root_mean_square(error).alias("rmse"),
    ]


def bucket_counts(absolute: bool = False) -> list[Column]:
    """Return one count per ``ERROR_BUCKETS`` entry. With signed errors, all over-predictions fall in the first."""
    error = round_for_comparison(
        F.abs(prediction_error()) if absolute else prediction_error()
    )
    bounds = [float("-inf"), *range(1, len(ERROR_BUCKETS)), float("inf")]
    return [
        F.count_if((error >= low) & (error < high))
        for low, high in zip(bounds, bounds[1:])
    ]


def error_histogram(predictions: DataFrame) -> DataFrame:
    """Return ``(bucket, n_signed, n_absolute)`` for every bucket in ``ERROR_BUCKETS``, including empty ones."""
    buckets = (
        F.struct(
            F.lit(name).alias("bucket"),
            signed.alias("n_signed"),
            absolute.alias("n_absolute"),
        )
        for name, signed, absolute in zip(
            ERROR_BUCKETS, bucket_counts(), bucket_counts(absolute=True)
        )
    )
    return predictions.agg(F.array(*buckets).alias("buckets")).select(
        F.inline("buckets")
    )


def baseline_errors(holdout: Holdout) -> DataFrame:
    """Return ``(method, n, mse, rmse)`` for the user, movie and global mean baselines on the held-out ratings."""
    train = holdout.train
    predictions = (
        holdout.held_out_ratings()
        .select(*RATING_KEYS, F.col("rating").alias("actual"))
        .join(
            mean_ratings(train, "user_id", "user_mean", "n_movies"), "user_id", "left"
        )
        .join(
            mean_ratings(train, "movie_id", "movie_mean", "n_users"), "movie_id", "left"
        )
        .withColumn("global_mean", train.agg(F.avg("rating")).scalar())
    )
    method_metrics = (
        F.struct(F.lit(method).alias("method"), *accuracy_metrics(method))
        for method in ("user_mean", "movie_mean", "global_mean")
    )
    return predictions.agg(F.array(*method_metrics).alias("methods")).select(
        F.inline("methods")
    )


def compare_by_activity(
    factor_predictions: DataFrame, neighbor_predictions: DataFrame, heavy_from: int
) -> DataFrame:
    """Return ``(activity, n, factor_rmse, neighbor_rmse, user_mean_rmse)`` for two recommenders on the same targets.

    Users with at least ``heavy_from`` training ratings are labelled ``heavy`` and the others ``light``.
    """
    joined = factor_predictions.withColumnRenamed("prediction", "factor").join(
        neighbor_predictions.select(
            *RATING_KEYS, F.col("prediction").alias("neighbor")
        ),
        RATING_KEYS,
    )
    activity = (
        F.when(F.col("n_train") >= heavy_from, "heavy")
        .otherwise("light")
        .alias("activity")
    )
    rmse_cols = (
        root_mean_square(prediction_error(name)).alias(f"{name}_rmse")
        for name in ("factor", "neighbor", "user_mean")
    )
    return (
        joined.filter("actual IS NOT NULL")
        .groupBy(activity)
        .agg(F.count("*").alias("n"), *rmse_cols)
    )


def hit_rates(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return one ``(n_users, n_recommended, n_hits, precision, recall)`` row for distinct ``(user_id, movie_id)`` pairs.

    A hit is a recommended pair that also appears in ``held_out``. Only users with ``held_out`` ratings are
    evaluated, and ``n_users`` counts those who received at least one recommendation.
    """
    recommended = recommendations.select(*RATING_KEYS, F.lit(True).alias("offered"))
    user_counts = (
        recommended.join(
            held_out.select(*RATING_KEYS, F.lit(True).alias("rated")),
            RATING_KEYS,
            "full",
        )
        .groupBy("user_id")
        .agg(
            F.count("offered").alias("n_offered"),
            F.count("rated").alias("n_rated"),
            F.count_if(F.col("offered") & F.col("rated")).alias("n_hits"),
        )
    )
    return user_counts.filter("n_rated > 0").agg(
        F.expr("count_if(n_offered > 0) AS n_users"),
        F.expr("coalesce(sum(n_offered), 0) AS n_recommended"),
        F.expr("coalesce(sum(n_hits), 0) AS n_hits"),
        F.expr("try_divide(sum(n_hits), sum(n_offered)) AS precision"),
        F.expr("try_divide(sum(n_hits), sum(n_rated)) AS recall"),
    )
