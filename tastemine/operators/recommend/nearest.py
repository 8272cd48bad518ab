"""Nearest-neighbour search within given sets of users, avoiding a skewed self-join on hot movies.

Two users who share a non-hot movie are *direct* candidates. They are paired by ``co_raters``, which also routes the
small sets that a user requests to the same task, so those are aggregated and ranked without another shuffle.

For any other pair, the weight depends only on the users' *profiles*: their ratings of the hot movies. Users with the
same profile form an equivalence class, and a large set is ranked once per requesting class, with one weight per pair
of classes. That ranking is wrong only for direct candidates who also share at least two hot movies with the requester,
so each request over-fetches by an upper bound on the number of such candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tastemine.functions.numbers import SCALE, round_for_comparison
from tastemine.operators.co_raters import (
    TASK_MOVIES,
    TILE_KEYS,
    CoRatings,
    all_half_star_ratings,
    encode_rating,
    user_partition_key,
    replicate_ratings_to_tiles,
    meet_at_homes,
    stars,
)
from tastemine.operators.overlap import (
    HOT_KEY_THRESHOLD,
    find_common_members,
    flag_selected,
)
from tastemine.operators.ranking import join_top_n, top_k, with_position
from tastemine.operators.similarity import (
    SUMS,
    correlation_from_sum_arrays,
    compute_sum_terms,
    sums_by_pair,
)
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.operators.subsets import replicate_to_tiles, tile_keys
from tastemine.scratch import materialize, materialize_with_metrics

# Caps the profile size. Popular movies outside this top N go through the join, which affects runtime but not results.
MAX_HOT_MOVIES = 4096
# Approximate maximum number of requesting classes, and of set members, per tile.
TILE_CLASSES = 1024
TILE_MEMBERS = 32_768

_REQUEST_KEYS = ["user_id", "set_id"]
# Each entry carries the user's rating of the hottest movie (top) and a bitmask of their other hot movies (marks).
_PAYLOAD_COLUMNS = ["rating", "top", "marks"]
# Bit flags: the user requests a large set; the user's pairs are split across several tasks.
_WANTS_ALL, _IS_DEALT = 1, 2


def similarity_order() -> list[Column | str]:
    """Return the sort order for neighbours: descending weight rounded to nine decimals, then id."""
    return [round_for_comparison(F.col("weight")).desc(), "neighbor_id"]


def find_nearest_members(
    ratings: DataFrame,
    requests: DataFrame,
    members: DataFrame,
    k: int,
    crowd: int = HOT_KEY_THRESHOLD,
    max_hits: int = MAX_HOT_MOVIES,
) -> DataFrame:
    """Find the ``k`` most similar ``(set_id, neighbor_id)`` members for each ``(user_id, set_id)`` request.

    Returns those columns with ``rank``, the Pearson ``weight``, the ``neighbor_mean`` of all of the neighbour's ratings
    and any extra columns of ``members``. All three inputs are read several times and must not contain duplicate rows.
    """
    return _nearest(
        ratings,
        requests.select(*_REQUEST_KEYS),
        members,
        k,
        crowd,
        max_hits,
        among="members",
    )


def find_nearest_among_raters(
    ratings: DataFrame, requests: DataFrame, k: int, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Like ``find_nearest_members``, but each set is a movie and its members are its raters, with their ``rating``.

    The raters are already grouped by movie, so these sets do not need to be shuffled separately.
    """
    raters = ratings.selectExpr(
        "movie_id AS set_id", "user_id AS neighbor_id", "double(rating) AS rating"
    )
    return _nearest(
        ratings,
        requests.select(*_REQUEST_KEYS),
        raters,
        k,
        crowd,
        MAX_HOT_MOVIES,
        among="raters",
    )


def find_nearest_users(
    ratings: DataFrame, k: int, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return ``(user_id, neighbor_id, neighbor_mean, weight, rank)`` for each user's ``k`` most similar users."""
    all_users = materialize(
        ratings.select("user_id", F.lit(0).alias("set_id")).distinct()
    )
    members = all_users.toDF("neighbor_id", "set_id")
    return _nearest(
        ratings, all_users, members, k, crowd, MAX_HOT_MOVIES, among="all"
    ).drop("set_id")


def _nearest(
    ratings: DataFrame,
    requests: DataFrame,
    members: DataFrame,
    k: int,
    crowd: int,
    max_hits: int,
    among: str,
) -> DataFrame:
    """Return the top ``k`` neighbours per request, from direct candidates and users who share only hot movies.

    ``among`` selects what the sets contain: arbitrary ``members``, each movie's ``raters``, or ``all`` users as set 0.
    """
    is_popular = F.col("count") > crowd
    movie_counts, metrics = materialize_with_metrics(
        ratings.groupBy("movie_id").agg(
            F.count("*").alias("count"), all_half_star_ratings()
        ),
        in_halves=F.bool_and("in_halves"),
        n_ratings=F.sum("count"),
        n_crowded=F.count_if(is_popular),
        n_meetings=F.sum(F.when(~is_popular, F.col("count") * F.col("count"))),
    )
    popular_movies = movie_counts.where(is_popular).drop("in_halves")
    popularity_order = [F.desc("count"), "movie_id"]
    hot_movies = top_k(
        popular_movies.orderBy(*popularity_order).limit(max_hits),
        [is_popular],
        popularity_order,
        max_hits,
        "hit",
    )
    popular_movies = materialize(
        popular_movies.join(hot_movies.drop("count"), "movie_id", "left")
    )
    tagged_ratings = ratings.select(
        "user_id", "movie_id", F.col("rating").cast("double")
    ).join(popular_movies, "movie_id", "left")
    encoded_rating = encode_rating(metrics.in_halves)
    users = tagged_ratings.groupBy("user_id").agg(
        F.expr("avg(rating) AS mean"),
        F.max(F.when(F.col("hit") == 1, encoded_rating)).alias("top"),
        F.expr("bit_or(if(hit > 1, shiftleft(1L, hit % 64), 0L)) AS marks"),
        user_partition_key(F.col("count").isNotNull()),
        (F.count("*") > TASK_MOVIES).alias("is_heavy"),
    )
    non_hot_ratings = tagged_ratings.where("hit IS NULL").withColumn(
        "rating", encoded_rating
    )
    columns = ["user_id", *members.columns]
    map_pairs = partial(
        meet_at_homes,
        n_meetings=metrics.n_meetings or 0,
        n_entries=metrics.n_ratings or 0,
    )
    if among == "all":
        users = materialize(users.withColumn("wanted", F.lit(True)))
        entries = _build_rater_entries(non_hot_ratings, users, crowd)
        direct_pairs = map_pairs(
            entries,
            _PAYLOAD_COLUMNS,
            work=partial(_compute_user_weights, k),
            schema=_candidate_schema(entries),
        )
        ranked = None
        candidates = direct_pairs.withColumn("set_id", F.lit(0))
    else:
        requests, members = requests.dropna(), members.dropna(
            subset=["set_id", "neighbor_id"]
        )
        large_sets = (
            popular_movies.selectExpr("movie_id AS set_id")
            if among == "raters"
            else _find_large_sets(members, crowd)
        )
        (small_requests, requests), (small_members, members) = (
            [df.join(large_sets, "set_id", how) for how in ("left_anti", "left_semi")]
            for df in (requests, members)
        )
        users = materialize(_with_request_flags(users, small_requests, requests))
        entries = _build_rater_entries(non_hot_ratings, users, crowd)
        request_entries = _build_request_entries(small_requests, users)
        if among == "raters":
            direct_pairs = _find_candidate_raters(
                map_pairs, entries, request_entries, k, metrics.in_halves
            )
        else:
            direct_pairs = _find_candidate_members(
                map_pairs,
                entries,
                request_entries,
                _build_member_entries(small_members, users),
                k,
            )
        ranked = direct_pairs.where("rank IS NOT NULL")
        candidates = _get_unranked_candidates(direct_pairs, requests, members)
    if min(metrics.n_crowded, max_hits) > 1:
        candidates = _merge_hot_movie_candidates(
            materialize(candidates),
            tagged_ratings.where("hit IS NOT NULL"),
            requests,
            members,
            k,
        )
    nearest = top_k(
        candidates.where("weight IS NOT NULL").drop("sums"),
        _REQUEST_KEYS,
        similarity_order(),
        k,
    )
    if ranked is not None:
        nearest = nearest.unionByName(ranked.drop("sums"))
    neighbor_means = users.selectExpr("user_id AS neighbor_id", "mean AS neighbor_mean")
    return nearest.join(neighbor_means, "neighbor_id").select(
        *columns, "neighbor_mean", "weight", "rank"
    )


def _build_rater_entries(ratings: DataFrame, users: DataFrame, crowd: int) -> DataFrame:
    n_blocks = F.ceil(F.coalesce("count", F.lit(1)) / crowd)
    return replicate_ratings_to_tiles(
        ratings.join(users, "user_id"),
        F.pmod(F.xxhash64("user_id"), n_blocks),
        n_blocks,
    )


def _candidate_schema(entries: DataFrame) -> str:
    """Return the pair schema: ``weight`` is set for disjoint bitmasks, otherwise ``sums`` (excluding hot movies)."""
    id_type = entries.schema["user_id"].dataType.simpleString()
    sum_fields = ", ".join(f"{name} double" for name in SUMS)
    return f"user_id {id_type}, neighbor_id {id_type}, weight double, sums struct<{sum_fields}>"


def _find_large_sets(members: DataFrame, crowd: int) -> DataFrame:
    return materialize(
        members.groupBy("set_id").count().where(F.col("count") > crowd).select("set_id")
    )


def _with_request_flags(
    users: DataFrame, small_requests: DataFrame, large_requests: DataFrame
) -> DataFrame:
    """Add the ``flags`` bit field and ``wanted``, which is true for users who request any set."""
    request_flags = small_requests.withColumn("wish", F.lit(0)).union(
        large_requests.withColumn("wish", F.lit(_WANTS_ALL))
    )
    flagged_users = users.join(
        request_flags.groupBy("user_id").agg(F.max("wish").alias("wish")),
        "user_id",
        "left",
    )
    flags_expr = f"tinyint(coalesce(wish, 0) + if(is_heavy, {_IS_DEALT}, 0)) AS flags"
    return flagged_users.selectExpr(
        *users.columns, "wish IS NOT NULL AS wanted", flags_expr
    )


def _build_request_entries(requests: DataFrame, users: DataFrame) -> DataFrame:
    role_exprs = "0L AS asking", "0L AS listed", "true AS asks", "false AS is_listed"
    return requests.join(users, "user_id").selectExpr(
        "*", "set_id AS asked", *role_exprs
    )


def _build_member_entries(members: DataFrame, users: DataFrame) -> DataFrame:
    member_struct = F.struct(
        *(name for name in members.columns if name != "neighbor_id")
    ).alias("member")
    entries = members.select(
        "set_id", F.col("neighbor_id").alias("user_id"), member_struct
    ).join(users, "user_id")
    return entries.selectExpr(
        "*", "0L AS asking", "0L AS listed", "false AS asks", "true AS is_listed"
    )


def _find_candidate_raters(
    map_pairs: Callable,
    rater_entries: DataFrame,
    request_entries: DataFrame,
    k: int,
    half_stars: bool,
) -> DataFrame:
    """Pair each request with its movie's raters, reusing the rater lists that are shuffled for co-rater pairing."""
    entries = rater_entries.unionByName(
        request_entries.withColumnRenamed("set_id", "movie_id"),
        allowMissingColumns=True,
    )
    rating = F.col("member") / (2.0 if half_stars else 1.0)
    return (
        _materialize_member_weights(map_pairs, entries, TILE_KEYS, "rating", k)
        .withColumn("rating", rating)
        .drop("member")
    )


def _find_candidate_members(
    map_pairs: Callable,
    rater_entries: DataFrame,
    request_entries: DataFrame,
    member_entries: DataFrame,
    k: int,
) -> DataFrame:
    """Pair each request with its set's members, treating them as the raters of an additional movie."""
    entries = rater_entries.unionByName(
        request_entries, allowMissingColumns=True
    ).unionByName(member_entries, allowMissingColumns=True)
    candidates = _materialize_member_weights(
        map_pairs, entries, [*TILE_KEYS, "set_id"], "member", k
    )
    return candidates.drop("set_id").select("*", "member.*").drop("member")


def _materialize_member_weights(
    map_pairs: Callable, entries: DataFrame, tile_cols: list[str], member: str, k: int
) -> DataFrame:
    """Materialize the output of ``_compute_member_weights``, with the neighbour's value of the column ``member``."""
    set_type, member_type = (
        entries.schema[name].dataType.simpleString() for name in ("asked", member)
    )
    schema = f"{_candidate_schema(entries)}, set_id {set_type}, member {member_type}, rank int"
    payload_cols = list(dict.fromkeys([*_PAYLOAD_COLUMNS, "flags", "asked", member]))
    return materialize(
        map_pairs(
            entries,
            payload_cols,
            work=partial(_compute_member_weights, k, member),
            schema=schema,
            tile=tile_cols,
        )
    )


def _get_unranked_candidates(
    direct_pairs: DataFrame, large_requests: DataFrame, large_members: DataFrame
) -> DataFrame:
    """Return candidates not ranked within a task. Direct candidates are looked up in large sets to avoid replicating them."""
    unassigned_pairs = direct_pairs.where("set_id IS NULL").select(
        "user_id", "neighbor_id", "weight", "sums"
    )
    large_set_pairs = find_common_members(
        large_requests,
        unassigned_pairs,
        "user_id",
        large_members,
        "set_id",
        "neighbor_id",
    )
    return (
        direct_pairs.where("set_id IS NOT NULL AND rank IS NULL")
        .drop("rank")
        .unionByName(large_set_pairs)
    )


class _PairWeights:
    """Pearson weights for the user pairs in a ``CoRatings`` chunk, from the rows that ``movie_rows`` selects.

    A pair is pending (``is_unsettled``) if the users' bitmasks overlap, since its sums may be missing hot movies.
    """

    def __init__(
        self,
        payload: list[np.ndarray],
        chunk: CoRatings,
        movie_rows: np.ndarray | slice,
    ):
        (ratings, top_ratings, bitmasks), a, b, pair = (
            payload,
            chunk.a[movie_rows],
            chunk.b[movie_rows],
            chunk.pair[movie_rows],
        )
        self.own, self.other = np.zeros((2, len(chunk.asker)), np.int64)
        self.own[chunk.pair], self.other[chunk.pair] = chunk.a, chunk.b
        self.sums = sums_by_pair(pair, ratings[a], ratings[b], len(chunk.asker))
        self.weights = correlation_from_sum_arrays(
            *(
                self.sums
                + compute_sum_terms(top_ratings[self.own], top_ratings[self.other])
            )
        )
        self.is_unsettled = (bitmasks[self.own] & bitmasks[self.other]) != 0
        self.is_weighed = ~self.is_unsettled & ~np.isnan(self.weights)

    def best(self, pairs: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
        """Return indices into ``pairs`` for each group's top ``k`` final weights, followed by all pending pairs."""
        final_idx = np.flatnonzero(self.is_weighed[pairs])
        top_idx = final_idx[
            _top_k_indices(groups[final_idx], self.weights[pairs[final_idx]], k)
        ]
        return np.concatenate([top_idx, np.flatnonzero(self.is_unsettled[pairs])])

    def columns(self, user_ids: pa.Array, pairs: np.ndarray) -> dict[str, pa.Array]:
        """Return the given ``pairs`` as Arrow columns matching ``_candidate_schema``."""
        is_pending = self.is_unsettled[pairs]
        return {
            "user_id": user_ids.take(self.own[pairs]),
            "neighbor_id": user_ids.take(self.other[pairs]),
            "weight": pa.array(self.weights[pairs], mask=is_pending),
            "sums": pa.StructArray.from_arrays(
                list(self.sums[:, pairs]), list(SUMS), mask=pa.array(~is_pending)
            ),
        }


def _extract_payload(entries: pa.RecordBatch) -> list[np.ndarray]:
    return [
        stars(entries["rating"]),
        stars(entries["top"]),
        entries["marks"].to_numpy(),
    ]


def _compute_user_weights(
    k: int, entries: pa.RecordBatch, chunks: Iterator[CoRatings]
) -> Iterator[pa.RecordBatch]:
    payload = _extract_payload(entries)
    for chunk in chunks:
        pair_weights = _PairWeights(payload, chunk, slice(None))
        yield pa.record_batch(
            pair_weights.columns(
                entries["user_id"],
                pair_weights.best(np.arange(len(chunk.asker)), chunk.asker, k),
            )
        )


def _compute_member_weights(
    k: int, member: str, entries: pa.RecordBatch, chunks: Iterator[CoRatings]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` members and all pending members for each small-set request.

    For users who request a large set, also yield all direct candidates with a null ``set_id``. A requester with an
    empty bitmask whose pairs are not split across tasks has no candidates elsewhere, so its rows get their ``rank``.
    """
    payload = _extract_payload(entries)
    is_request = entries["asked"].is_valid().to_numpy(zero_copy_only=False)
    flags = entries["flags"].to_numpy()
    requests_large_set = (flags & _WANTS_ALL) > 0
    needs_merge = ((flags & _IS_DEALT) > 0) | (entries["marks"].to_numpy() != 0)
    for chunk in chunks:
        pair_weights = _PairWeights(
            payload, chunk, np.flatnonzero(~is_request[chunk.a])
        )
        request_rows = np.flatnonzero(is_request[chunk.a])
        selected_rows = request_rows[
            pair_weights.best(chunk.pair[request_rows], chunk.a[request_rows], k)
        ]
        request_idx = chunk.a[selected_rows]
        positions = np.arange(len(selected_rows), dtype=np.int32)
        group_starts = np.maximum.accumulate(
            positions * (np.diff(request_idx, prepend=-1) != 0)
        )
        set_cols = {
            "set_id": entries["asked"].take(request_idx),
            "member": entries[member].take(chunk.b[selected_rows]),
            "rank": pa.array(
                positions - group_starts + 1, pa.int32(), mask=needs_merge[request_idx]
            ),
        }
        yield pa.record_batch(
            pair_weights.columns(entries["user_id"], chunk.pair[selected_rows])
            | set_cols
        )
        unassigned_pairs = np.flatnonzero(
            requests_large_set[pair_weights.own]
            & (pair_weights.is_weighed | pair_weights.is_unsettled)
        )
        null_set_cols = {
            name: pa.nulls(len(unassigned_pairs), values.type)
            for name, values in set_cols.items()
        }
        yield pa.record_batch(
            pair_weights.columns(entries["user_id"], unassigned_pairs) | null_set_cols
        )


def _top_k_indices(groups: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each group's ``k`` highest weights, rounded to nine decimals. Ties go to the lower index."""
    order = np.argsort(
        (groups << 32) - np.rint(weights * SCALE).astype(np.int64), kind="stable"
    )
    groups = groups[order]
    return order[
        groups
        != np.concatenate([np.full(min(k, len(groups)), -1), groups])[: len(groups)]
    ]


def _merge_hot_movie_candidates(
    direct_pairs: DataFrame,
    hot_ratings: DataFrame,
    requests: DataFrame,
    members: DataFrame,
    k: int,
) -> DataFrame:
    """Finalize the pending weights in ``direct_pairs`` and add the candidates who share only hot movies."""
    profile = F.sort_array(F.collect_list(F.struct("hit", "rating"))).alias("profile")
    profiles = materialize(
        hot_ratings.groupBy("user_id")
        .agg(profile)
        .where("element_at(profile, -1).hit > 1")
    )
    pending = direct_pairs.where("sums IS NOT NULL")
    finalized = (
        pending.join(profiles.toDF("user_id", "own"), "user_id")
        .join(profiles.toDF("neighbor_id", "other"), "neighbor_id")
        .withColumn(
            "weight", F.arrow_udf(_settle, DoubleType())("sums", "own", "other")
        )
    )
    hot_only = (
        _find_hot_only_candidates(
            profiles.where("size(profile) > 1"), requests, members, pending, k
        )
        .join(pending, [*_REQUEST_KEYS, "neighbor_id"], "left_anti")
        .join(members, ["set_id", "neighbor_id"])
    )
    columns = ["user_id", *members.columns, "weight"]
    return (
        direct_pairs.where("sums IS NULL")
        .select(columns)
        .union(finalized.select(columns))
        .union(hot_only.select(columns))
    )


def _find_hot_only_candidates(
    profiles: DataFrame,
    requests: DataFrame,
    members: DataFrame,
    pending: DataFrame,
    k: int,
) -> DataFrame:
    """Return ``(user_id, set_id, neighbor_id, weight)`` rows that include each request's top ``k`` outside ``pending``."""
    user_classes = materialize(
        profiles.join(
            aggregate_for_skew_join(
                profiles, ["profile"], F.min("user_id").alias("class_id")
            ),
            "profile",
        )
    )
    neighbors = user_classes.withColumnRenamed("user_id", "neighbor_id")
    members = materialize(
        members.select("set_id", "neighbor_id").join(neighbors, "neighbor_id")
    )
    requesters = materialize(
        requests.join(user_classes, "user_id").join(
            aggregate_for_skew_join(
                pending, _REQUEST_KEYS, F.count("*").alias("n_misplaced")
            ),
            _REQUEST_KEYS,
            "left",
        )
        # Fetch one extra row because the requester may also be a member of the set.
        .withColumn("depth", k + 1 + F.coalesce("n_misplaced", F.lit(0)))
    )
    ranking_key = F.struct("set_id", "class_id").alias("ranking")
    class_weights = (
        _rank_by_class(requesters, members)
        .groupBy(ranking_key, "neighbor_id")
        .agg(F.max("weight").alias("weight"))
    )
    ranked = with_position(materialize(class_weights), similarity_order(), ["ranking"])
    candidates = join_top_n(
        requesters.select(*_REQUEST_KEYS, "depth", ranking_key),
        ranked,
        "ranking",
        "depth",
    )
    return candidates.select(*_REQUEST_KEYS, "neighbor_id", "weight").where(
        "user_id != neighbor_id"
    )


def _rank_by_class(requesters: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(set_id, class_id, neighbor_id, weight)`` for each tile's top members, up to the class's maximum ``depth``.

    Uses prefix filtering: of two shared hot movies, the less rated cannot be first in either profile. Classes and
    members are therefore joined on every hot movie but their first, which can produce duplicate pairs.
    """
    classes = materialize(
        requesters.groupBy("set_id", "class_id", "profile").agg(
            F.max("depth").alias("depth")
        )
    )
    classes, members = (
        df.selectExpr("*", "explode(slice(profile.hit, 2, size(profile))) AS hit")
        .withColumn("place", F.struct("set_id", "hit"))
        .drop("hit")
        for df in (classes, members)
    )
    class_blocks, member_blocks = (
        df.groupBy("place").agg(
            F.ceil(F.count("*") / block_size).alias(f"blocks_{axis}")
        )
        for axis, (df, block_size) in enumerate(
            [(classes, TILE_CLASSES), (members, TILE_MEMBERS)]
        )
    )
    grids = materialize(class_blocks.join(member_blocks, "place"))
    block_counts = [F.col("blocks_0"), F.col("blocks_1")]
    keys = tile_keys("place", 2)
    sides = (
        replicate_to_tiles(df.join(grids, "place"), "place", id_col, axis, block_counts)
        for axis, (df, id_col) in enumerate(
            [(classes, "class_id"), (members, "neighbor_id")]
        )
    )
    grouped_classes, grouped_members = (
        side.toDF(*side.columns).groupBy(*keys) for side in sides
    )
    schema = (
        classes.select("set_id", "class_id")
        .schema.add(members.schema["neighbor_id"])
        .add("weight", "double")
    )
    return grouped_classes.cogroup(grouped_members).applyInArrow(_rank_tile, schema)


def _rank_tile(classes: pa.Table, members: pa.Table) -> pa.Table:
    members = members.sort_by("neighbor_id")
    _, first_idx, member_class = np.unique(
        members["class_id"].to_numpy(), return_index=True, return_inverse=True
    )
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(classes) and len(members):
        entries = _flatten_profiles(members["profile"].take(first_idx).combine_chunks())
        movie_order = np.argsort(entries[1], kind="stable")
        other_idx, other_movies, other_ratings = (
            values[movie_order] for values in entries
        )
        own_idx, own_movies, own_ratings = _flatten_profiles(
            classes["profile"].combine_chunks()
        )
        starts, ends = (
            np.searchsorted(other_movies, own_movies, side)
            for side in ("left", "right")
        )
        for row, depth in enumerate(classes["depth"].to_pylist()):
            own_slice = slice(*np.searchsorted(own_idx, [row, row + 1]))
            matches = np.concatenate(
                list(map(np.arange, starts[own_slice], ends[own_slice]))
            )
            a = np.repeat(own_ratings[own_slice], ends[own_slice] - starts[own_slice])
            weights = correlation_from_sum_arrays(
                *sums_by_pair(
                    other_idx[matches], a, other_ratings[matches], len(first_idx)
                )
            )[member_class]
            top_idx = np.flatnonzero(~np.isnan(weights))
            if len(top_idx) > depth:
                sort_keys = top_idx - np.rint(weights[top_idx] * SCALE).astype(
                    np.int64
                ) * len(members)
                top_idx = top_idx[np.argpartition(sort_keys, depth)[:depth]]
            results.append((np.full(len(top_idx), row), top_idx, weights[top_idx]))
    rows, top_idx, weights = map(np.concatenate, zip(*results))
    pairs = classes.select(["set_id", "class_id"]).take(rows)
    return pairs.append_column(
        "neighbor_id", members["neighbor_id"].take(top_idx)
    ).append_column("weight", [weights])


def _settle(sums: pa.Array, own: pa.Array, other: pa.Array) -> pa.Array:
    """Compute final weights by adding the hot movies shared by the two profiles to the partial ``SUMS``."""
    (own_pairs, own_movies, a), (other_pairs, other_movies, b) = _flatten_profiles(
        own
    ), _flatten_profiles(other)
    keys = (own_pairs << 32) + own_movies, (other_pairs << 32) + other_movies
    _, own_idx, other_idx = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    hot_sums = sums_by_pair(own_pairs[own_idx], a[own_idx], b[other_idx], len(sums))
    weights = correlation_from_sum_arrays(
        *(
            partial_sum.to_numpy() + hot_sum
            for partial_sum, hot_sum in zip(sums.flatten(), hot_sums)
        )
    )
    return pa.array(weights, mask=np.isnan(weights))


def _flatten_profiles(profiles: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten profiles into parallel arrays of profile index, hot movie rank and rating."""
    movie_ranks, ratings = (
        values.to_numpy() for values in profiles.flatten().flatten()
    )
    return (
        np.repeat(np.arange(len(profiles)), profiles.value_lengths().to_numpy()),
        movie_ranks,
        ratings,
    )
