"""K-core filtering of ratings: iteratively remove users with too few movies and movies with too few raters.

Removals propagate in iterations, each triggered by the previous one, and usually converge quickly. An iteration
shuffles only the ratings it removes and decrements the counts of their other endpoints. The remaining ratings are
joined once.

However, removal cascades can be arbitrarily long, so one Spark job per step is impractical. Cascades pass through
users and movies with low *slack*, the number of ratings they have above the minimum. If propagation does not converge,
each connected subgraph of low-slack vertices is sent to one task, which peels it locally to completion. A task starts
from the true counts, so it may miss removals but never makes an incorrect one, and rounds repeat until all counts meet
their minimums. The slack margin adapts to what fits in a task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.components import connected_components
from tastemine.operators.ratings import RATING_KEYS
from tastemine.scratch import fold_materialized, materialize, materialize_with_metrics
from tastemine.session import get_parallelism

log = logging.getLogger(__name__)

# Approximate limit on the number of ratings peeled by one task.
MAX_RATINGS_PER_TASK = 1_000_000
# Upper bound on the margin at or below which a user or movie counts as low-slack.
_MAX_MARGIN = 256
# Maximum number of users and movies to broadcast in one iteration.
BROADCAST_ENDS = 250_000
# Removal sets small enough to broadcast must halve within this many iterations. Larger ones shuffle the ratings, so
# they must halve every iteration.
_CONVERGENCE_WINDOW = 6

_VERTEX_KEYS = ["is_movie", "id"]


def compute_dense_core(
    ratings: DataFrame,
    min_movies: int,
    min_raters: int,
    task_ratings: int = MAX_RATINGS_PER_TASK,
) -> DataFrame:
    """Return the largest subset of ``ratings`` with at least ``min_movies`` per user and ``min_raters`` per movie.

    ``ratings`` must have one row per user and movie. The result adds the counts within that subset as ``n_movies`` and
    ``n_raters``.
    """
    slack = {
        "user_id": F.col("n_movies") - min_movies,
        "movie_id": F.col("n_raters") - min_raters,
    }
    min_count = F.when(F.col("is_movie"), min_raters).otherwise(min_movies)
    # Each round that does not converge appends a margin, which schedules another round.
    margins = [1]

    def run_peeling_round(remaining_ratings: DataFrame, margin: int) -> DataFrame:
        remaining_ratings = remaining_ratings.select(*ratings.columns)
        counts, has_converged = _propagate_removals(remaining_ratings, min_count)
        ratings_with_counts = (
            remaining_ratings.join(
                counts.filter("NOT is_movie").selectExpr(
                    "id AS user_id", "count AS n_movies"
                ),
                "user_id",
            )
            .join(
                counts.filter("is_movie").selectExpr(
                    "id AS movie_id", "count AS n_raters"
                ),
                "movie_id",
            )
            .select(*ratings.columns, "n_movies", "n_raters")
        )
        if has_converged:
            return ratings_with_counts
        retained_ratings, all_subgraphs_fit = _peel_subgraphs(
            materialize(ratings_with_counts), slack, margin, task_ratings
        )
        margins.append(
            min(8 * margin + 1, _MAX_MARGIN) if all_subgraphs_fit else margin // 4
        )
        return retained_ratings

    return fold_materialized(run_peeling_round, margins, materialize(ratings))


def _propagate_removals(
    ratings: DataFrame, min_count: Column
) -> tuple[DataFrame, bool]:
    """Iteratively remove vertices with fewer than ``min_count`` ratings.

    Returns materialized ``(is_movie, id, count)`` rows for the remaining vertices, and whether all counts now meet the
    minimum.
    """
    unpivot_expr = "stack(2, false, user_id, true, movie_id) AS (is_movie, id)"
    id_type = ratings.selectExpr("coalesce(user_id, movie_id)").schema[0].dataType
    ratings = ratings.select(
        *(F.col(key).cast(id_type) for key in RATING_KEYS)
    ).dropna()
    # A vertex's count is the sum of its rows in this table. Each iteration appends negative deltas.
    counts, metrics = materialize_with_metrics(
        ratings.selectExpr(unpivot_expr).groupBy(*_VERTEX_KEYS).count(),
        n_ratings=F.expr("coalesce(sum(count) div 2, 0)"),
        n_lost=F.count_if(F.col("count") < min_count),
    )
    log.info(
        "%d ratings are left, and %d of their users and movies must go",
        metrics.n_ratings,
        metrics.n_lost,
    )
    removed_vertices, removal_counts = counts.filter(F.col("count") < min_count), [
        metrics.n_lost
    ]
    while removal_counts[-1] and _is_converging(removal_counts):
        removed_user_ratings, removed_movie_ratings = (
            ratings.join(
                _broadcast_if_small(
                    removed_vertices.filter(condition).selectExpr(f"id AS {key}"),
                    removal_counts[-1],
                ),
                key,
                "left_semi",
            )
            for key, condition in zip(RATING_KEYS, ["NOT is_movie", "is_movie"])
        )
        affected_vertices = removed_user_ratings.selectExpr(
            "true AS is_movie", "movie_id AS id"
        ).union(removed_movie_ratings.selectExpr("false", "user_id"))
        deltas, (n_affected,) = materialize_with_metrics(
            affected_vertices.groupBy(*_VERTEX_KEYS).agg((-F.count("*")).alias("loss"))
        )
        previous_counts = (
            counts.join(_broadcast_if_small(deltas, n_affected), _VERTEX_KEYS)
            .groupBy(*_VERTEX_KEYS, "loss")
            .agg(F.sum("count").alias("count"))
        )
        drops_below_min = (F.col("count") >= min_count) & (
            F.col("count") + F.col("loss") < min_count
        )
        removed_vertices, (n_removed,) = materialize_with_metrics(
            previous_counts.filter(drops_below_min).selectExpr(
                *_VERTEX_KEYS, "count + loss AS count"
            )
        )
        counts = counts.union(deltas)
        removal_counts.append(n_removed)
    retained_vertices = (
        counts.groupBy(*_VERTEX_KEYS)
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    # Include the last iteration's vertices, since their ratings have not been subtracted from the counts yet.
    return (
        materialize(retained_vertices.union(removed_vertices)),
        not removal_counts[-1],
    )


def _is_converging(removal_counts: list[int]) -> bool:
    window = _CONVERGENCE_WINDOW if removal_counts[-1] <= BROADCAST_ENDS else 1
    return (
        len(removal_counts) <= window
        or 2 * removal_counts[-1] <= removal_counts[-1 - window]
    )


def _broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= BROADCAST_ENDS else df


def _peel_subgraphs(
    ratings_with_counts: DataFrame,
    slack: dict[str, Column],
    margin: int,
    task_ratings: int,
) -> tuple[DataFrame, bool]:
    """Return the ratings left after one round of local peeling, and whether every subgraph fit in a single task.

    Oversized subgraphs are split across tasks by vertex.
    """
    # These hashes only determine which rows are peeled together, so collisions are harmless.
    user_hash, movie_hash = (F.xxhash64(F.lit(key), key) for key in RATING_KEYS)
    any_low_slack, both_low_slack = (
        bound_fn(*slack.values()) <= margin for bound_fn in (F.least, F.greatest)
    )
    subgraphs = connected_components(
        ratings_with_counts.filter(both_low_slack).select(
            user_hash.alias("src"), movie_hash.alias("dst")
        )
    )
    candidates = (
        ratings_with_counts.filter(any_low_slack)
        .withColumn(
            "_vertex",
            F.when(slack["user_id"] <= margin, user_hash).otherwise(movie_hash),
        )
        .join(subgraphs.toDF("_vertex", "_patch"), "_vertex", "left")
        .withColumn("_patch", F.coalesce("_patch", "_vertex"))
    )
    subgraph_sizes, metrics = materialize_with_metrics(
        candidates.groupBy("_patch").agg(F.count("*").alias("_size")),
        total=F.sum("_size"),
        largest=F.max("_size"),
    )
    partition_key = F.when(F.col("_size").isNull(), F.col("_patch")).otherwise(
        F.col("_vertex")
    )
    partitioned = candidates.join(
        subgraph_sizes.filter(F.col("_size") > task_ratings), "_patch", "left"
    ).repartition(
        max(
            get_parallelism(ratings_with_counts.sparkSession),
            math.ceil((metrics.total or 0) / task_ratings),
        ),
        partition_key,
    )
    slack_columns = [value.alias(f"_spare_{key}") for key, value in slack.items()]
    retained_ratings = partitioned.select(
        *ratings_with_counts.columns, *slack_columns
    ).mapInArrow(
        partial(_peel_batches, ratings_with_counts.columns), ratings_with_counts.schema
    )
    return (
        ratings_with_counts.filter(~any_low_slack).union(retained_ratings),
        (metrics.largest or 0) <= task_ratings,
    )


def _peel_batches(
    columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    input_batches = list(batches)
    if not input_batches:
        return
    ratings = pa.Table.from_batches(input_batches)
    user_indices, movie_indices = (
        np.unique(ratings[key].to_numpy(), return_inverse=True)[1]
        for key in RATING_KEYS
    )
    endpoints = np.concatenate([user_indices, movie_indices + user_indices.max() + 1])
    slack = np.zeros(endpoints.max() + 1, np.int64)
    slack[endpoints] = np.concatenate(
        [ratings[f"_spare_{key}"].to_numpy() for key in RATING_KEYS]
    )
    neighbors = np.roll(endpoints, len(ratings))[np.argsort(endpoints)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(endpoints))])
    removal_queue = np.flatnonzero(slack < 0).tolist()
    slack = slack.tolist()
    for vertex in removal_queue:
        for neighbor in neighbors[offsets[vertex] : offsets[vertex + 1]].tolist():
            slack[neighbor] -= 1
            if slack[neighbor] == -1:
                removal_queue.append(neighbor)
    is_retained = (np.array(slack) >= 0)[endpoints].reshape(2, -1).all(axis=0)
    yield from ratings.select(columns).filter(is_retained).to_batches()
