"""Top-k retrieval of unrated movies from a factor model, without scoring every user against every movie.

This is an exact maximum inner product search in two passes.

1. Score all users against a fixed-size shortlist of the movies with the largest factor norms. This gives each user a
   score threshold.
2. A dot product is at most the product of the two norms (Teflioudi, Gemulla and Mykytiuk, 2015), so only movies with
   a large enough norm can reach the threshold. Users whose factors have a similar direction are bucketed into a *cone*.
   Those movies are checked against an upper bound once per cone, and each user scores only their cone's candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.functions.numbers import EPSILON
from tastemine.functions.vectors import sum_columns, dot, vector_from_array, l2_norm
from tastemine.operators.ranking import top_k
from tastemine.operators.ratings import RATING_KEYS
from tastemine.operators.recommend.factors import FactorModel
from tastemine.scratch import materialize, materialize_with_metrics
from tastemine.session import repartition_for_workload

SHORTLIST_SIZE = 2048
# Other movies are bucketed by descending norm into bands 1/32 wide on a log scale; the last band holds all the rest.
_BANDS_PER_LOG_UNIT = 32
_MAX_BAND = 255
# Cones are the cells of a grid of this width over the users' unit vectors.
_CONE_WIDTH = 0.2
_USERS_PER_MATMUL = 64


def recommend_from_factors(
    model: FactorModel,
    rated_pairs: DataFrame,
    k: int,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies as ``(user_id, rank, movie_id, score)``; ties go to the lower movie id."""
    movies = model.factors_of("movie").withColumn(
        "length", l2_norm(vector_from_array("movie_factors", model.rank))
    )
    shortlist, shortlist_metrics = materialize_with_metrics(
        movies.orderBy(F.desc("length"), "movie_id").limit(max(shortlist_size, k)),
        cutoff=F.min("length"),
    )
    cutoff = shortlist_metrics.cutoff or 0.0

    # Users with fewer than k shortlist candidates accept any score. min_norm is the threshold over the user's norm.
    score_threshold = F.coalesce(F.get("scores", k - 1) - EPSILON, F.lit(-math.inf))
    min_norm = F.coalesce(
        F.try_divide(
            score_threshold, l2_norm(vector_from_array("user_factors", model.rank))
        ),
        F.lit(-math.inf),
    )
    needs_second_pass = F.col("needed") <= cutoff
    users, first_pass_metrics = materialize_with_metrics(
        _search_shortlist(model, shortlist, rated_pairs, k).withColumns(
            {"to_beat": score_threshold, "needed": min_norm}
        ),
        n_unsettled=F.count_if(needs_second_pass),
    )
    candidates = users.select(
        "user_id",
        F.inline(F.arrays_zip("movie_ids", "scores")).alias("movie_id", "score"),
    )
    if first_pass_metrics.n_unsettled:
        remaining_movies = movies.join(F.broadcast(shortlist), "movie_id", "left_anti")
        cone_candidates = _search_cones(
            users.where(needs_second_pass), remaining_movies, model.rank, cutoff
        )
        candidates = candidates.union(
            cone_candidates.join(rated_pairs, RATING_KEYS, "left_anti")
        )
    recommendations = top_k(
        candidates.where(F.col("score") > -math.inf),
        ["user_id"],
        [F.desc("score"), "movie_id"],
        k,
    )
    return recommendations.select("user_id", "rank", "movie_id", "score")


def _search_shortlist(
    model: FactorModel, shortlist: DataFrame, rated_pairs: DataFrame, k: int
) -> DataFrame:
    """Return ``(user_id, user_factors, movie_ids, scores)`` by descending score. Unfilled slots score ``-inf``."""
    rows = sorted(shortlist.select("movie_id", "movie_factors").collect())
    movie_ids = np.array([row.movie_id for row in rows], dtype=np.int64)
    vectors = np.array([row.movie_factors for row in rows], dtype=np.float64).reshape(
        -1, model.rank
    )
    seen = (
        rated_pairs.join(F.broadcast(shortlist), "movie_id", "left_semi")
        .groupBy("user_id")
        .agg(F.collect_set("movie_id").alias("seen"))
    )
    users = (
        model.factors_of("user")
        .join(seen, "user_id", "left")
        .withColumn("seen", F.coalesce("seen", F.array()))
    )
    return repartition_for_workload(users).mapInPandas(
        partial(_top_k_from_shortlist, movie_ids, vectors, min(k, len(rows))),
        "user_id bigint, user_factors array<float>, movie_ids array<bigint>, scores array<double>",
    )


def _top_k_from_shortlist(
    movie_ids: np.ndarray, vectors: np.ndarray, k: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        user_factors, seen = (
            np.stack(batch["user_factors"]).astype(np.float64),
            batch["seen"].to_numpy(),
        )
        top_idx = np.empty((len(batch), k), dtype=np.int64)
        top_scores = np.empty((len(batch), k))
        for start in range(0, len(batch), _USERS_PER_MATMUL):
            user_slice = slice(start, start + _USERS_PER_MATMUL)
            scores = user_factors[user_slice] @ vectors.T
            rows = np.arange(len(scores))
            seen_rows = np.repeat(rows, [len(movies) for movies in seen[user_slice]])
            scores[
                seen_rows, np.searchsorted(movie_ids, np.concatenate(seen[user_slice]))
            ] = -np.inf
            for position in range(k):
                max_idx = scores.argmax(axis=1)
                top_idx[user_slice, position], top_scores[user_slice, position] = (
                    max_idx,
                    scores[rows, max_idx],
                )
                scores[rows, max_idx] = -np.inf
        yield batch[["user_id", "user_factors"]].assign(
            movie_ids=list(movie_ids[top_idx]), scores=list(top_scores)
        )


def _search_cones(
    users: DataFrame, movies: DataFrame, rank: int, cutoff: float
) -> DataFrame:
    """Return ``(user_id, movie_id, score)`` for the ``movies`` that reach the user's score threshold, ``to_beat``."""
    user_vector = vector_from_array("user_factors", rank)
    movie_vector = vector_from_array("movie_factors", rank)
    unit_vector = [
        F.coalesce(F.try_divide(x, "user_length"), F.lit(0.0)) for x in user_vector
    ]
    cone_key = F.xxhash64(
        *(F.floor(x / _CONE_WIDTH) for x in unit_vector), F.col("needed") > 0
    )
    users = users.withColumn("user_length", l2_norm(user_vector)).withColumn(
        "cone", cone_key
    )
    cones = users.groupBy("cone").agg(
        F.min("needed").alias("needed"),
        F.array(*map(F.min, unit_vector)).alias("low"),
        F.array(*map(F.max, unit_vector)).alias("high"),
    )
    component_bounds = zip(
        movie_vector, vector_from_array("low", rank), vector_from_array("high", rank)
    )
    upper_bound = sum_columns(
        F.greatest(x * low, x * high) for x, low, high in component_bounds
    )
    candidates = materialize(
        repartition_for_workload(cones)
        .withColumn(
            "band", F.explode(F.sequence(F.lit(0), _norm_band(F.col("needed"), cutoff)))
        )
        .join(movies.withColumn("band", _norm_band(F.col("length"), cutoff)), "band")
        .where(upper_bound >= F.col("needed"))
        .select("cone", "movie_id", "movie_factors")
    )
    scored = users.join(candidates, "cone").withColumn(
        "score", dot(user_vector, movie_vector)
    )
    return scored.where("score >= to_beat").select(*RATING_KEYS, "score")


def _norm_band(norm: Column, cutoff: float) -> Column:
    band = F.floor(_BANDS_PER_LOG_UNIT * F.log(F.try_divide(F.lit(cutoff), norm)))
    return F.least(band, F.lit(_MAX_BAND))
