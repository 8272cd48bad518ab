"""Recommender jobs that read CSV files, predict held-out pairs, and write a prediction file and an error report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.functions.numbers import clamp
from tastemine.jobs.inputs import job_inputs
from tastemine.operators.ratings import MAX_RATING, RATING_KEYS
from tastemine.operators.recommend.factors import RANK, REGULARIZATION, FactorModel
from tastemine.operators.recommend.holdout import MIN_PREDICTION
from tastemine.operators.recommend.neighbors import NEIGHBORS, predict_from_neighbors
from tastemine.operators.recommend.training import ITERATIONS, factorize
from tastemine.session import run_concurrently
from tastemine.sinks.output import OutputFolder
from tastemine.sinks.reports import PREDICTION_HEADER, comma_line, error_lines
from tastemine.sources.layouts import TEST_PAIRS_CSV


def factor_recommender(
    spark: SparkSession,
    ratings: str,
    test_pairs: str,
    output: str | None = None,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    regularization: float = REGULARIZATION,
    single_file: bool = False,
) -> DataFrame:
    """Predict ratings for the test pairs by matrix factorization and report the errors.

    The model is saved as ``factors``. Returns ``(user_id, movie_id, prediction, fallback, user_mean, actual)``.
    """
    folder = OutputFolder(spark, output)
    with job_inputs(folder, uses_python=True) as inputs:
        holdout = inputs.holdout(ratings, test_pairs)
    write_factors = partial(folder.write_table, "factors")
    model = factorize(
        holdout.train, rank, regularization, iterations, store=write_factors
    )
    return _publish_predictions(folder, model.predict(holdout.targets()), single_file)


def score_pairs(
    spark: SparkSession,
    factors: str,
    pairs: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score a file of (user, movie) pairs with a saved factor model, without retraining.

    Returns ``(user_id, movie_id, prediction)``. Cold-start pairs, whose user or movie was not seen in training, get a
    null prediction and are omitted from the prediction file.
    """
    folder = OutputFolder(spark, output)
    prediction = clamp(F.col("score"), MIN_PREDICTION, MAX_RATING).alias("prediction")
    with job_inputs(folder) as inputs:
        distinct_pairs = (
            inputs.records("pairs", pairs, TEST_PAIRS_CSV)
            .select(*RATING_KEYS)
            .distinct()
        )
        scored = FactorModel.load(spark, factors).score(distinct_pairs)
        table = folder.write_table(
            "predictions", scored.select(*RATING_KEYS, prediction)
        )
    _write_predictions(folder, table.filter("prediction IS NOT NULL"), single_file)
    return table


def neighbor_recommender(
    spark: SparkSession,
    ratings: str,
    test_pairs: str,
    output: str | None = None,
    neighbors: int = NEIGHBORS,
    denominator: str = "signed",
    single_file: bool = False,
) -> DataFrame:
    """Predict ratings for the test pairs by user-based collaborative filtering and report the errors.

    Returns ``(user_id, movie_id, prediction, fallback, user_mean, actual)``.
    """
    folder = OutputFolder(spark, output)
    with job_inputs(folder) as inputs:
        holdout = inputs.holdout(ratings, test_pairs)
    return _publish_predictions(
        folder, predict_from_neighbors(holdout, [neighbors], [denominator]), single_file
    )


def _publish_predictions(
    folder: OutputFolder, predictions: DataFrame, single_file: bool
) -> DataFrame:
    columns = [*RATING_KEYS, "prediction", "fallback", "user_mean", "actual"]
    table = folder.write_table("predictions", predictions.select(*columns))
    run_concurrently(
        folder.spark,
        lambda: _write_predictions(folder, table, single_file),
        lambda: folder.write_text(
            "errors.txt", error_lines(table), ["line_no"], single_file=True
        ),
    )
    return table


def _write_predictions(
    folder: OutputFolder, predictions: DataFrame, single_file: bool
) -> None:
    folder.write_text(
        "predictions.csv",
        predictions,
        RATING_KEYS,
        comma_line(*RATING_KEYS, "prediction"),
        PREDICTION_HEADER,
        single_file,
    )
