"""Sufficient statistics for user-user Pearson weights, updated incrementally for each delivery (batch of updates).

A changed rating only affects pairs of its user with the movie's other raters, so a small delivery loads only those
users. Pairs are never shuffled: each is aggregated in the task where ``co_raters`` colocates its two users, for all
deliveries at once. Two users who share two movies still match if each defers their hottest one, which avoids pairing
all raters of a hot movie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.functions.numbers import round_for_comparison
from tastemine.operators import co_raters
from tastemine.operators.co_raters import (
    CoRatings,
    CoRatingProcessor,
    expand_ranges,
    stars,
)
from tastemine.operators.overlap import HOT_KEY_THRESHOLD
from tastemine.operators.ranking import top_k
from tastemine.operators.ratings import RATING_KEYS, current_ratings
from tastemine.operators.similarity import (
    MOMENTS,
    SUMS,
    correlation_from_sums,
    compute_sum_terms,
    sums_by_pair,
)
from tastemine.operators.skew import skew_safe_semi_join, aggregate_for_skew_join
from tastemine.operators.updates import rating_steps
from tastemine.scratch import materialize, materialize_with_metrics

USER_PAIR_KEYS = ["user_a", "user_b"]
# Approximate number of stored ratings read per update. If the updates would read all of them, use a full scan instead.
_REACH = 100
_SUMS_TYPE = (
    f"struct<n_common bigint, {', '.join(f'{name} double' for name in MOMENTS)}>"
)

Lookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredState:
    """The state before the deliveries: a full scan (``all_events``, roughly ``n_events`` rows) and keyed lookups.

    Each lookup takes a DataFrame of keys that is cheap to read. ``events`` returns the given users' rating events, and
    ``raters`` returns the users who rated the given movies. ``sizes`` returns ``(movie_id, n_raters)`` rows whose sum
    per movie is an upper bound on its number of raters.
    """

    all_events: Callable[[], DataFrame]
    n_events: int
    events: Lookup
    raters: Lookup
    sizes: Lookup


def pair_sums(ratings: DataFrame, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return ``(user_a, user_b, sums)`` for users who share at least two movies. Pass materialized ``ratings``."""
    return _map_user_pairs(
        ratings.select(*RATING_KEYS, "rating"),
        F.lit(True),
        crowd,
        _compute_pair_sums,
        f"sums {_SUMS_TYPE}",
    )


def weight_from_sums(sums_col: str) -> Column:
    """Compute the Pearson weight from the struct column ``sums_col``, rounded to nine decimals."""
    return round_for_comparison(correlation_from_sums(f"{sums_col}."))


def compute_pair_sum_changes(
    state: StoredState, updates: DataFrame, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return ``(delivery, user_a, user_b, old_sums, new_sums, is_last)`` where ``updates`` change the ``pair_sums``.

    Users are paired once for all deliveries: both users' rating histories for each shared movie determine the delta
    per delivery. ``old_sums`` is null if the pair had no previous sums. ``is_last`` marks the pair's final change.
    """
    use_full_scan = _REACH * updates.count() >= state.n_events
    events = (
        state.all_events()
        if use_full_scan
        else state.events(materialize(updates.select("user_id").distinct()))
    )
    base_ratings = (
        current_ratings(events)
        if use_full_scan
        else materialize(current_ratings(events))
    )
    steps = rating_steps(base_ratings, updates).where(
        "rating IS DISTINCT FROM previous"
    )
    changes = F.sort_array(F.collect_list(F.struct("delivery", "rating"))).alias(
        "changes"
    )
    changed_ratings = materialize(steps.groupBy(*RATING_KEYS).agg(changes))
    if not use_full_scan:
        base_ratings = _load_related_ratings(
            state,
            materialize(
                _build_rating_histories(
                    skew_safe_semi_join(base_ratings, changed_ratings, "user_id"),
                    changed_ratings,
                )
            ),
        )
    result_schema = (
        f"delivery int, old_sums {_SUMS_TYPE}, new_sums {_SUMS_TYPE}, is_last boolean"
    )
    pair_changes = _map_user_pairs(
        materialize(_build_rating_histories(base_ratings, changed_ratings)),
        F.count("changes") > 0,
        crowd,
        _compute_pair_changes,
        result_schema,
    )
    return pair_changes.select(
        "delivery", *USER_PAIR_KEYS, "old_sums", "new_sums", "is_last"
    )


def _build_rating_histories(
    base_ratings: DataFrame, changed_ratings: DataFrame
) -> DataFrame:
    """Return ``(user_id, movie_id, rating, changes)``: the initial rating and its changes. Either may be null."""
    return base_ratings.select(*RATING_KEYS, "rating").join(
        changed_ratings, RATING_KEYS, "full"
    )


def _load_related_ratings(state: StoredState, histories: DataFrame) -> DataFrame:
    """Load the stored ratings of the movies in ``histories``, for its users and their affected co-raters.

    A co-rater is affected if they share a changed movie and at least one other. If a changed movie is hot enough to
    have more raters than all of the user's other movies combined, the raters of those other movies are read instead.
    """
    histories = histories.selectExpr(*RATING_KEYS, "changes IS NOT NULL AS is_changed")
    rater_estimates = state.sizes(histories.select("movie_id").distinct()).union(
        histories.selectExpr("movie_id", "bigint(is_changed)")
    )
    with_rater_counts = histories.join(
        aggregate_for_skew_join(
            rater_estimates, ["movie_id"], F.sum("n_raters").alias("n_raters")
        ),
        "movie_id",
    )
    top_movie = F.max(F.struct("n_raters", "movie_id", "is_changed")).alias("top")
    lookup_movies = materialize(
        with_rater_counts.join(
            aggregate_for_skew_join(
                with_rater_counts,
                ["user_id"],
                top_movie,
                F.sum("n_raters").alias("n_all"),
            ),
            "user_id",
        )
        .where(
            "if(top.is_changed AND 2 * top.n_raters > n_all, movie_id != top.movie_id, is_changed)"
        )
        .select("movie_id")
        .distinct()
    )
    users = materialize(
        state.raters(lookup_movies)
        .select("user_id")
        .union(histories.select("user_id"))
        .distinct()
    )
    return current_ratings(
        skew_safe_semi_join(state.events(users), histories, "movie_id")
    )


def _map_user_pairs(
    ratings: DataFrame,
    is_wanted: Column,
    crowd: int,
    processor: CoRatingProcessor,
    result_schema: str,
) -> DataFrame:
    """Apply ``processor`` to the pairs in which at least one user satisfies the aggregate expression ``is_wanted``.

    The output has the ``USER_PAIR_KEYS`` followed by the columns of ``result_schema``. Each rating passed to
    ``processor`` includes its user's deferred movie as ``held``, and that movie's values in ``held_*`` columns.
    """
    ratings, value_cols, is_hot = (
        ratings.dropna(subset=RATING_KEYS),
        ratings.columns[len(RATING_KEYS) :],
        F.col("n_raters") > crowd,
    )
    rater_counts, movie_metrics = materialize_with_metrics(
        ratings.groupBy("movie_id").agg(
            F.count("*").alias("n_raters"), co_raters.all_half_star_ratings()
        ),
        in_halves=F.bool_and("in_halves"),
        n_meetings=F.sum(F.when(~is_hot, F.col("n_raters") * F.col("n_raters"))),
    )
    hot_movies = materialize(rater_counts.where(is_hot).drop("in_halves"))
    ratings = ratings.withColumn(
        "rating", co_raters.encode_rating(movie_metrics.in_halves)
    )
    deferred = top_k(
        ratings.join(hot_movies, "movie_id"),
        ["user_id"],
        [F.desc("n_raters"), "movie_id"],
        1,
    )
    deferred = deferred.selectExpr(
        "user_id",
        "movie_id AS held",
        *(f"{name} AS held_{name}" for name in value_cols),
    )
    is_heavy = (F.count("*") > co_raters.TASK_MOVIES).alias("is_heavy")
    users = materialize(
        ratings.join(hot_movies, "movie_id", "left")
        .groupBy("user_id")
        .agg(
            co_raters.user_partition_key(F.col("n_raters").isNotNull()),
            is_heavy,
            is_wanted.alias("wanted"),
        )
        .join(deferred, "user_id", "left")
    )
    deferred_counts = users.groupBy(F.col("held").alias("movie_id")).agg(
        F.count("*").alias("n_holders")
    )
    hot_movies, hot_metrics = materialize_with_metrics(
        hot_movies.join(deferred_counts, "movie_id", "left").fillna({"n_holders": 0}),
        n_meetings=F.expr("sum(n_raters * n_raters - n_holders * n_holders)"),
    )
    # Users who defer a movie are assigned to its last blocks, which are not joined with each other.
    joinable_ratings = (
        ratings.join(hot_movies, "movie_id", "left")
        .fillna({"n_raters": 1, "n_holders": 0})
        .where("n_raters > n_holders")
    )
    n_active_blocks, n_deferred_blocks = (
        F.ceil(F.expr(count_expr) / crowd)
        for count_expr in ("n_raters - n_holders", "n_holders")
    )
    is_deferred = F.expr("held <=> movie_id")
    user_hash = F.xxhash64("user_id")
    block_id = F.when(
        is_deferred, n_active_blocks + F.pmod(user_hash, n_deferred_blocks)
    ).otherwise(F.pmod(user_hash, n_active_blocks))
    entries = co_raters.replicate_ratings_to_tiles(
        joinable_ratings.join(users, "user_id"),
        block_id,
        F.when(is_deferred, n_active_blocks).otherwise(
            n_active_blocks + n_deferred_blocks
        ),
    )
    id_type = ratings.schema["user_id"].dataType.simpleString()
    n_co_ratings = (
        (movie_metrics.n_meetings or 0) + (hot_metrics.n_meetings or 0)
    ) // 2
    schema = f"user_a {id_type}, user_b {id_type}, {result_schema}"
    return co_raters.meet_at_homes(
        entries,
        [*value_cols, *deferred.columns[1:]],
        n_co_ratings,
        processor,
        schema,
        once=True,
    )


def _iter_co_ratings_with_deferred(
    entries: pa.RecordBatch, chunks: Iterator[CoRatings]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(user_rows, pair_idx, rows_a, rows_b)`` for each chunk, with the lower user of each pair first.

    ``user_rows`` holds one index into ``entries`` for each user of each pair. The other arrays hold the pair index and
    the two row indices of each co-rating. A movie deferred by both users counts as an extra co-rating, whose row
    indices are offset by ``len(entries)``.
    """
    deferred_codes = (
        entries["held"].dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    for chunk in chunks:
        is_ordered = (chunk.asker < chunk.other)[chunk.pair]
        rows_a = np.where(is_ordered, chunk.a, chunk.b)
        rows_b = np.where(is_ordered, chunk.b, chunk.a)
        user_rows = np.zeros((2, len(chunk.asker)), np.int64)
        user_rows[0, chunk.pair], user_rows[1, chunk.pair] = rows_a, rows_b
        deferred_pairs = np.flatnonzero(
            (deferred_codes[user_rows[0]] == deferred_codes[user_rows[1]])
            & (deferred_codes[user_rows[0]] >= 0)
        )
        yield user_rows, np.concatenate([chunk.pair, deferred_pairs]), *np.hstack(
            [[rows_a, rows_b], user_rows[:, deferred_pairs] + len(entries)]
        )


def _compute_pair_sums(
    entries: pa.RecordBatch, chunks: Iterator[CoRatings]
) -> Iterator[pa.RecordBatch]:
    ratings = np.concatenate([stars(entries["rating"]), stars(entries["held_rating"])])
    for user_rows, pair_idx, rows_a, rows_b in _iter_co_ratings_with_deferred(
        entries, chunks
    ):
        sums = sums_by_pair(
            pair_idx, ratings[rows_a], ratings[rows_b], user_rows.shape[1]
        )
        has_min_overlap = sums[0] >= 2
        yield pa.record_batch(
            {
                **_ids(entries, user_rows[:, has_min_overlap]),
                "sums": _sums_to_struct(sums[:, has_min_overlap]),
            }
        )


def _compute_pair_changes(
    entries: pa.RecordBatch, chunks: Iterator[CoRatings]
) -> Iterator[pa.RecordBatch]:
    ratings = np.concatenate([stars(entries["rating"]), stars(entries["held_rating"])])
    changes = pa.concat_arrays([entries["changes"], entries["held_changes"]])
    n_changes = changes.value_lengths().fill_null(0).to_numpy()
    change_offsets = np.cumsum(n_changes) - n_changes
    change_deliveries, new_ratings = (
        values.to_numpy() for values in changes.flatten().flatten()
    )
    deliveries, delivery_codes = np.unique(change_deliveries, return_inverse=True)
    n_deliveries = len(deliveries)
    change_keys = (
        np.repeat(np.arange(len(changes)), n_changes) * n_deliveries + delivery_codes
    )

    def get_rating_as_of(
        rows: np.ndarray, delivery_idx: np.ndarray, side: str
    ) -> np.ndarray:
        """Return each row's rating just before (``side="left"``) or just after (``side="right"``) a delivery."""
        position = np.searchsorted(
            change_keys, rows * n_deliveries + delivery_idx, side
        )
        return np.where(
            position > change_offsets[rows], new_ratings[position - 1], ratings[rows]
        )

    for user_rows, pair_idx, rows_a, rows_b in _iter_co_ratings_with_deferred(
        entries, chunks
    ):
        expanded_changes = (
            expand_ranges(change_offsets[rows], n_changes[rows])
            for rows in (rows_a, rows_b)
        )
        co_rating_idx, delivery_idx = np.divmod(
            np.union1d(
                *(
                    idx * n_deliveries + delivery_codes[change_idx]
                    for idx, change_idx in expanded_changes
                )
            ),
            n_deliveries,
        )
        old_terms, new_terms = (
            compute_sum_terms(
                *(
                    get_rating_as_of(rows[co_rating_idx], delivery_idx, side)
                    for rows in (rows_a, rows_b)
                )
            )
            for side in ("left", "right")
        )
        is_shared = new_terms[0] > 0
        step_keys, step_idx = np.unique(
            (pair_idx[co_rating_idx] * n_deliveries + delivery_idx)[is_shared],
            return_inverse=True,
        )
        if not len(step_keys):
            continue
        deltas = np.column_stack(
            [np.bincount(step_idx, delta[is_shared]) for delta in new_terms - old_terms]
        )
        step_pairs, delivery_idx = np.divmod(step_keys, n_deliveries)
        initial_sums = np.array(
            [
                np.bincount(pair_idx, terms)[step_pairs]
                for terms in compute_sum_terms(ratings[rows_a], ratings[rows_b])
            ]
        )
        new_sums = (
            initial_sums
            + pd.DataFrame(deltas).groupby(step_pairs).cumsum().to_numpy().T
        )
        old_sums = np.where(
            np.diff(step_pairs, prepend=-1) > 0,
            initial_sums,
            np.roll(new_sums, 1, axis=1),
        )
        has_min_overlap = new_sums[0] >= 2
        yield pa.record_batch(
            {
                **_ids(entries, user_rows[:, step_pairs[has_min_overlap]]),
                "delivery": deliveries[delivery_idx[has_min_overlap]].astype(np.int32),
                "old_sums": _sums_to_struct(old_sums[:, has_min_overlap]),
                "new_sums": _sums_to_struct(new_sums[:, has_min_overlap]),
                "is_last": (np.diff(step_pairs, append=-1) != 0)[has_min_overlap],
            }
        )


def _ids(entries: pa.RecordBatch, user_rows: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: entries["user_id"].take(indices)
        for name, indices in zip(USER_PAIR_KEYS, user_rows)
    }


def _sums_to_struct(sums: np.ndarray) -> pa.StructArray:
    """Convert the sums to a struct array, with nulls for pairs that share fewer than two movies."""
    return pa.StructArray.from_arrays(
        [sums[0].astype(np.int64), *sums[1:]], list(SUMS), mask=pa.array(sums[0] < 2)
    )
