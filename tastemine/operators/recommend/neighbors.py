"""User-based collaborative filtering with Pearson weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemine.functions.numbers import (
    EPSILON,
    floor_to_scaled_units,
    round_for_comparison,
    root_mean_square,
)
from tastemine.operators.overlap import HOT_KEY_THRESHOLD, symmetrize_pairs
from tastemine.operators.ranking import join_top_n, top_k, with_position
from tastemine.operators.ratings import RATING_KEYS
from tastemine.operators.recommend.evaluation import prediction_error
from tastemine.operators.recommend.holdout import Holdout, with_fallback
from tastemine.operators.recommend.nearest import (
    TASK_MOVIES,
    similarity_order,
    find_nearest_among_raters,
    find_nearest_users,
)
from tastemine.operators.similarity import pearson_weights
from tastemine.operators.skew import skew_safe_semi_join
from tastemine.scratch import materialize, materialize_with_metrics
from tastemine.session import repartition_for_workload

NEIGHBORS = 4
DENOMINATORS = ("signed", "absolute")
# A neighbour with more ratings than this has its history pruned to the top-rated movies.
LONG_HISTORY_THRESHOLD = 1000


def neighbor_weights(ratings: DataFrame) -> DataFrame:
    """Return the Pearson weights between users as ``(user_id, neighbor_id, weight)``, in both directions."""
    weights = materialize(pearson_weights(ratings).drop("n_common"))
    return symmetrize_pairs(weights, "user_a", "user_b", "user_id", "neighbor_id")


def rank_neighbors(weights: DataFrame) -> DataFrame:
    """Rank each user's neighbours by descending similarity, returning ``(user_id, neighbor_id, weight, rank)``."""
    ranked = with_position(weights, similarity_order(), ["user_id"], "rank")
    return ranked.withColumns(
        {
            "weight": round_for_comparison(F.col("weight")),
            "rank": F.col("rank").cast("int"),
        }
    )


def find_nearest_raters(
    train: DataFrame,
    pairs: DataFrame,
    k: int = NEIGHBORS,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``(user_id, movie_id, rank, neighbor_id, weight, deviation)`` for distinct ``pairs``.

    The neighbours are the ``k`` users most similar to the pair's user among those who rated its movie. ``deviation``
    is the neighbour's rating of the movie minus the mean of all their ratings.
    """
    nearest = find_nearest_among_raters(
        train, pairs.selectExpr("user_id", "movie_id AS set_id"), k, crowd
    )
    deviation = "rating - neighbor_mean AS deviation"
    return nearest.selectExpr(
        "user_id", "set_id AS movie_id", "rank", "neighbor_id", "weight", deviation
    )


def predict_from_neighbors(
    holdout: Holdout,
    ks: Sequence[int] = (NEIGHBORS,),
    denominators: Sequence[str] = ("signed",),
) -> DataFrame:
    """Return the holdout targets with ``n_neighbors``, ``prediction`` and ``fallback`` per ``k`` and ``denominator``.

    A prediction is the user's mean plus the weighted sum of the neighbours' deviations, divided by the sum of
    their ``signed`` or ``absolute`` weights. Signed weights may sum to zero: the prediction is then clamped to the
    minimum or maximum according to the numerator's sign, or falls back to the user's mean if the numerator is also
    zero. The neighbour search runs once for all parameter combinations.
    """
    if not ks or min(ks) < 1:
        raise ValueError(f"neighbour counts must be at least 1, got {list(ks)}")
    if not denominators or not set(denominators) <= set(DENOMINATORS):
        raise ValueError(
            f"denominators must be among {DENOMINATORS}, got {list(denominators)}"
        )
    exploded_k = F.explode(F.lit(list(ks)))
    sums = (
        find_nearest_raters(holdout.train, holdout.test, max(ks))
        .withColumn("k", exploded_k)
        .filter("rank <= k")
        .groupBy(*RATING_KEYS, "k")
        .agg(
            F.count("*").cast("int").alias("n_neighbors"),
            F.sum(F.col("weight") * F.col("deviation")).alias("pull"),
            F.sum("weight").alias("signed"),
            F.sum(F.abs("weight")).alias("absolute"),
        )
    )
    expanded_targets = (
        holdout.targets()
        .withColumn("k", exploded_k)
        .join(sums, [*RATING_KEYS, "k"], "left")
        .fillna({"n_neighbors": 0})
        .withColumn("denominator", F.explode(F.lit(list(denominators))))
    )
    numerator = F.col("pull")
    weight_sum = F.expr("if(denominator = 'signed', signed, absolute)")
    offset = F.when(F.abs(weight_sum) >= EPSILON, numerator / weight_sum).when(
        F.abs(numerator) >= EPSILON, numerator * float("inf")
    )
    return with_fallback(expanded_targets, F.col("user_mean") + offset).drop(
        "pull", *DENOMINATORS
    )


def sweep_neighbor_counts(holdout: Holdout, ks: Sequence[int]) -> DataFrame:
    """Return ``(k, denominator, n, n_fallback, rmse)`` on the held-out ratings, for each ``k`` and both denominators."""
    predictions = predict_from_neighbors(holdout, ks, DENOMINATORS).filter(
        "actual IS NOT NULL"
    )
    metrics = predictions.groupBy("k", "denominator").agg(
        F.count("*").alias("n"),
        F.count_if("fallback").alias("n_fallback"),
        root_mean_square(prediction_error()).alias("rmse"),
    )
    param_grid = (
        predictions.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(ks))).alias("k"))
        .withColumn("denominator", F.explode(F.lit(list(DENOMINATORS))))
    )
    return param_grid.join(metrics, ["k", "denominator"], "left").fillna(
        {"n": 0, "n_fallback": 0}
    )


def recommend_from_neighbors(
    ratings: DataFrame,
    k: int,
    n_neighbors: int = NEIGHBORS,
    long_history: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Return ``(user_id, rank, movie_id, score)`` for each user's top ``k`` unrated movies.

    The score is the user's mean plus the weighted mean deviation of the positively weighted neighbours who rated the
    movie. Scores are compared at six decimals; ties go to the lower movie id.
    """
    nearest = find_nearest_users(ratings, n_neighbors).withColumn(
        "weight", round_for_comparison(F.col("weight"))
    )
    has_coarse_ratings = F.bool_and(
        F.expr("rating = rint(rating * 1000) / 1000")
    ).alias("coarse")
    users, user_metrics = materialize_with_metrics(
        ratings.groupBy("user_id").agg(
            F.count("*").alias("n_own"),
            F.avg("rating").alias("user_mean"),
            has_coarse_ratings,
        ),
        n_heavy=F.count_if(F.col("n_own") > TASK_MOVIES),
    )
    user_window = Window.partitionBy("user_id")
    has_longest_history = (
        F.row_number().over(user_window.orderBy(F.desc("n_movies"), "neighbor_id")) == 1
    )
    neighbors, neighbor_metrics = materialize_with_metrics(
        nearest.filter("weight > 0")
        .drop("rank")
        .join(
            users.drop("user_mean").toDF("neighbor_id", "n_movies", "coarse"),
            "neighbor_id",
        )
        .join(users.drop("coarse"), "user_id")
        .withColumn(
            "n_wanted",
            k
            + F.col("n_own")
            + F.sum("n_movies").over(user_window)
            - F.col("n_movies"),
        )
        .withColumn(
            "is_long",
            has_longest_history & F.col("coarse") & (F.col("n_movies") > long_history),
        ),
        n_long=F.count_if("is_long"),
        n_votes=F.sum(F.expr("if(is_long, least(n_wanted, n_movies), n_movies)")),
    )
    histories = ratings.selectExpr("user_id AS neighbor_id", "movie_id", "rating")
    votes = neighbors.filter("NOT is_long").join(histories, "neighbor_id")
    if neighbor_metrics.n_long:
        votes = votes.unionByName(
            _get_long_history_votes(neighbors.filter("is_long"), histories, votes)
        )
    # Null-weight rows mark the movies a user already rated. One shuffle by user suffices unless a history is too long.
    votes = votes.unionByName(ratings.select(*RATING_KEYS), allowMissingColumns=True)
    votes = repartition_for_workload(
        votes,
        *(RATING_KEYS if user_metrics.n_heavy else ["user_id"]),
        n_rows=neighbor_metrics.n_votes or 0,
    )
    score = F.expr(
        "max(user_mean) + sum(weight * (rating - neighbor_mean)) / sum(weight)"
    )
    scores = votes.groupBy(*RATING_KEYS).agg(
        score.alias("score"), F.expr("every(weight IS NOT NULL) AS is_new")
    )
    score_order = [floor_to_scaled_units(F.col("score"), 6, EPSILON).desc(), "movie_id"]
    recommendations = top_k(scores.filter("is_new"), ["user_id"], score_order, k)
    return recommendations.select("user_id", "rank", "movie_id", "score")


def _get_long_history_votes(
    neighbors: DataFrame, histories: DataFrame, other_votes: DataFrame
) -> DataFrame:
    """Return only the votes that can affect the top ``k`` from each user's single long-history neighbour.

    Movies rated only by this neighbour rank in the order of its ratings, provided those are coarse enough to stay
    distinct when scores are compared at six decimals. Its top ``n_wanted`` movies include at least ``k`` such movies,
    so the rest matter only if another neighbour also rated them.
    """
    long_histories = materialize(
        skew_safe_semi_join(histories, neighbors, "neighbor_id")
    )
    ranked = with_position(
        long_histories, [F.desc("rating"), "movie_id"], ["neighbor_id"]
    )
    top_votes = join_top_n(neighbors, ranked, "neighbor_id", "n_wanted")
    voted_pairs = other_votes.select(*RATING_KEYS).distinct()
    overlapping_votes = voted_pairs.join(neighbors, "user_id").join(
        histories, ["neighbor_id", "movie_id"]
    )
    return top_votes.unionByName(overlapping_votes).distinct()
