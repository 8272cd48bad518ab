"""Grid search over the factor model's rank and regularization, scored on a holdout set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.functions.numbers import root_mean_square
from tastemine.operators.ratings import RATING_KEYS
from tastemine.operators.recommend.blocks import pack_blocks
from tastemine.operators.recommend.evaluation import prediction_error
from tastemine.operators.recommend.holdout import Holdout
from tastemine.operators.recommend.training import fit_blocks
from tastemine.scratch import materialize, materialize_step
from tastemine.session import run_concurrently, with_settings

# Models are trained concurrently only if their combined rating count stays within this limit.
MAX_CONCURRENT_RATINGS = 2_000_000

# Without this setting, a completed query's shuffle files stay on disk until they are garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def search_parameters(
    holdout: Holdout, ranks: Sequence[int], regularizations: Sequence[float]
) -> DataFrame:
    """Return ``(factor_rank, regularization, n, train_rmse, test_rmse, baseline_rmse, best)`` for every combination.

    The ratings are packed into blocks once. Large models are then trained and evaluated sequentially, and only their
    metrics are kept on disk. The baseline always predicts the user's mean. ``best`` flags the lowest test RMSE; ties
    are broken by lower rank, then by lower regularization.
    """
    spark = holdout.train.sparkSession
    train_df = holdout.train.selectExpr(
        *RATING_KEYS, "rating AS actual", "NULL AS user_mean", "false AS held_out"
    )
    test_df = (
        holdout.targets()
        .filter("actual IS NOT NULL")
        .selectExpr(*RATING_KEYS, "actual", "user_mean", "true")
    )

    def fit_and_evaluate(rank: int, regularization: float) -> DataFrame:
        predictions = fit_blocks(*blocks, rank, regularization).predict(eval_pairs)
        return predictions.agg(
            F.lit(rank).alias("factor_rank"),
            F.lit(float(regularization)).alias("regularization"),
            F.count_if("held_out").alias("n"),
            root_mean_square(F.when(~F.col("held_out"), prediction_error())).alias(
                "train_rmse"
            ),
            root_mean_square(F.when(F.col("held_out"), prediction_error())).alias(
                "test_rmse"
            ),
            root_mean_square(prediction_error("user_mean")).alias("baseline_rmse"),
        )

    trials = [
        partial(materialize_step, fit_and_evaluate, *params)
        for params in product(ranks, regularizations)
    ]
    batch_size = max(1, MAX_CONCURRENT_RATINGS // max(holdout.train.count(), 1))
    trial_metrics = []
    with with_settings(spark, _SHUFFLE_CLEANUP_CONF):
        blocks = pack_blocks(holdout.train)
        eval_pairs = train_df.union(materialize(test_df))
        for start in range(0, len(trials), batch_size):
            trial_metrics += run_concurrently(
                spark, *trials[start : start + batch_size]
            )
    results = reduce(DataFrame.union, trial_metrics)
    sort_key = F.struct("test_rmse", "factor_rank", "regularization")
    return results.withColumn("best", sort_key == results.agg(F.min(sort_key)).scalar())
