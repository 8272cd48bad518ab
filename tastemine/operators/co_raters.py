"""Bringing users together with the other raters of their movies, without shuffling their pairs.

Every user has a *home*, a min-hash of their movies, which users with the same movies tend to share. A movie's raters
are sent as one *parcel* to each home that asks for them, however many users live there. All the movies that two users
share thus arrive in one place, where the pair is worked out and never has to travel.

The raters of a crowded movie are cut into pieces, of which each two make a *tile*. The pairs of a *heavy* user, who has
too many movies for one task, are dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.session import repartition_for_workload

TILE_KEYS = ["movie_id", "asking", "listed"]
# A user with more movies than this is heavy.
TASK_MOVIES = 2000
# A user with more movies than this lives alone, which bounds the parcels of a home.
_MAX_PARTITION_KEY_MOVIES = 64
# About how many entries are packed, or meetings worked out, at once.
_CHUNK_SIZE = 2**16
# Meetings are never rows, so a task takes this many for each row that it would take.
_CO_RATINGS_PER_ROW = 4
_ROLE_COLUMNS = ["home", "is_heavy", "wanted", "asks", "is_listed"]


@dataclass(frozen=True)
class CoRatings:
    """All meetings of some pairs. Each has its ``pair``, and the places ``a`` and ``b`` of its two entries.

    Pairs are numbered in the order of their ``asker`` and then their ``other`` user, which are numbers in id order.
    """

    a: np.ndarray
    b: np.ndarray
    pair: np.ndarray
    asker: np.ndarray
    other: np.ndarray


CoRatingProcessor = Callable[
    [pa.RecordBatch, Iterator[CoRatings]], Iterator[pa.RecordBatch]
]


def user_partition_key(is_crowded: Column) -> Column:
    """Aggregate over a user's ratings: their ``home``. Crowded movies have no say, or a home would be crowded too."""
    lowest = F.min(F.when(~is_crowded, F.hash("movie_id")))
    return F.coalesce(
        F.when(F.count("*") <= _MAX_PARTITION_KEY_MOVIES, lowest), F.hash("user_id")
    ).alias("home")


def all_half_star_ratings() -> Column:
    """Aggregate: whether every rating is a number of half stars that fits into a byte."""
    return F.expr("bool_and(2 * rating = rint(2 * rating) AND abs(rating) < 64)").alias(
        "in_halves"
    )


def encode_rating(in_halves: bool) -> Column:
    """The rating in the narrowest form that loses nothing. ``stars`` reads it."""
    return F.expr("tinyint(2 * rating)" if in_halves else "double(rating)")


def stars(ratings: pa.Array) -> np.ndarray:
    """The values of a ``compact_rating``, with NaN for null."""
    return ratings.to_numpy(zero_copy_only=False).astype(np.float64) / (
        2 if pa.types.is_int8(ratings.type) else 1
    )


def replicate_ratings_to_tiles(
    rated: DataFrame, piece: Column, n_met: Column
) -> DataFrame:
    """Each rating in the tiles that its ``piece`` makes with the first ``n_met``, where it ``asks`` or is listed."""
    return (
        rated.withColumn("piece", piece)
        .withColumn(
            "other", F.explode(F.when(n_met > 0, F.sequence(F.lit(0), n_met - 1)))
        )
        .selectExpr(
            "*",
            "stack(2, piece, other, nullif(other, piece), piece) AS (asking, listed)",
        )
        .where("asking IS NOT NULL")
        .withColumns(
            {
                "asks": F.expr("wanted AND piece = asking"),
                "is_listed": F.expr("piece = listed"),
            }
        )
    )


def meet_at_homes(
    entries: DataFrame,
    carried: Sequence[str],
    n_meetings: int,
    work: CoRatingProcessor,
    schema: str,
    tile: Sequence[str] = TILE_KEYS,
    once: bool = False,
    n_entries: int = 0,
) -> DataFrame:
    """The rows that ``work`` makes of the meetings of those who ask in a ``tile`` with the others listed in it.

    ``home``, ``is_heavy`` and ``wanted`` must be equal in all ``entries`` of an asker. ``work`` is given the
    ``user_id`` and the ``carried`` columns of some entries, and their meetings in chunks. With ``once``, two wanted
    users meet at the home of only one of them, so a parcel is half as long. A caller that knows about how many
    entries there are passes ``n_entries``, so that no task has more of them than it can sort in memory.
    """
    columns = ["user_id", *carried]
    lists = ", ".join(
        f"{name} array<{entries.schema[name].dataType.simpleString()}>"
        for name in columns
    )
    tiles = repartition_for_workload(
        entries.select(*tile, *_ROLE_COLUMNS, *columns), *tile, n_rows=n_entries
    ).sortWithinPartitions(*tile)
    parcels = tiles.mapInArrow(
        partial(_pack_rating_blocks, tile, columns, once),
        f"home int, n_askers int, n_peers int, {lists}",
    )
    arrived = repartition_for_workload(
        parcels, "home", n_rows=n_meetings // _CO_RATINGS_PER_ROW
    ).sortWithinPartitions("home")
    return arrived.mapInArrow(partial(_process_rating_blocks, columns, work), schema)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every number in the given ranges, which range it is in, and the number."""
    which = np.repeat(np.arange(len(starts)), lengths)
    return which, np.arange(len(which)) + (starts - np.cumsum(lengths) + lengths)[which]


def _pack_rating_blocks(
    tile: Sequence[str],
    columns: Sequence[str],
    once: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """A parcel lists its ``n_askers`` and then those they meet, of whom the first ``n_peers`` ask for them in turn."""
    for rows, tiles in _iter_complete_groups(batches, tile):
        homes, is_heavy, wanted, asks, is_listed = (
            rows[name].to_numpy(zero_copy_only=False) for name in _ROLE_COLUMNS
        )
        # Of two who meet once, the one with the lower key asks.
        keys = (tiles << 33) + np.where(
            wanted & ~is_heavy, homes.astype(np.int64) + 2**31, 2**32 + ~wanted
        )
        order = np.argsort(keys, kind="stable")
        askers = order[asks[order]]
        listed = order[is_listed[order]]
        first = np.flatnonzero(
            (np.diff(keys[askers], prepend=-1) > 0) | is_heavy[askers]
        )
        leaders = askers[first]
        low = np.searchsorted(
            keys[listed], keys[leaders] if once else tiles[leaders] << 33
        )
        peers_end = (
            np.searchsorted(keys[listed], keys[leaders], "right") if once else low
        )
        high = np.searchsorted(keys[listed], (tiles[leaders] + 1) << 33)

        group, start = expand_ranges(
            low, np.where(is_heavy[leaders], high - low, high > low)
        )
        is_dealt = is_heavy[leaders[group]]
        n_askers = np.diff(first, append=len(askers))[group]
        n_listed = np.where(is_dealt, 1, high[group] - start)
        hashes = pd.util.hash_array(
            rows["user_id"].to_numpy(zero_copy_only=False)
        ).astype(np.int32)
        heads = {
            "home": np.where(
                is_dealt,
                hashes[leaders[group]] + hashes[listed[start]],
                homes[leaders[group]],
            ),
            "n_askers": n_askers,
            "n_peers": np.clip(peers_end[group] - start, 0, n_listed),
        }
        is_sent = (n_askers + n_listed > 2) | (leaders[group] != listed[start])
        heads = {
            name: values[is_sent].astype(np.int32) for name, values in heads.items()
        }
        starts = np.column_stack([first[group], len(askers) + start])[is_sent]
        lengths = np.column_stack([n_askers, n_listed])[is_sent]
        both = np.concatenate([askers, listed])
        for some in _iter_chunk_slices(lengths.sum(axis=1), np.arange(len(lengths))):
            taken = both[expand_ranges(starts[some].ravel(), lengths[some].ravel())[1]]
            offsets = np.concatenate(
                [[0], np.cumsum(lengths[some].sum(axis=1))]
            ).astype(np.int32)
            lists = {
                name: pa.ListArray.from_arrays(offsets, rows[name].take(taken))
                for name in columns
            }
            yield pa.record_batch(
                {name: values[some] for name, values in heads.items()} | lists
            )


def _process_rating_blocks(
    columns: Sequence[str], work: CoRatingProcessor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for parcels, _ in _iter_complete_groups(batches, ["home"]):
        yield from work(
            pa.record_batch({name: parcels[name].flatten() for name in columns}),
            _iter_co_ratings(parcels),
        )


def _iter_co_ratings(parcels: pa.RecordBatch) -> Iterator[CoRatings]:
    lengths = parcels["user_id"].value_lengths().to_numpy()
    n_askers = parcels["n_askers"].to_numpy()
    users, ids = pd.factorize(
        parcels["user_id"].flatten().to_numpy(zero_copy_only=False), sort=True
    )
    starts = np.cumsum(lengths) - lengths
    is_peer = np.zeros(len(users), bool)
    is_peer[expand_ranges(starts + n_askers, parcels["n_peers"].to_numpy())[1]] = True
    parcel, askers = expand_ranges(starts, n_askers)
    by_user = np.argsort(users[askers])
    askers = askers[by_user]
    first = (starts + n_askers)[parcel[by_user]]
    n_met = (lengths - n_askers)[parcel[by_user]]
    for some in _iter_chunk_slices(n_met, users[askers]):
        which, b = expand_ranges(first[some], n_met[some])
        a = askers[some][which]
        own, other = users[a], users[b]
        kept = np.flatnonzero((own < other) | ((own > other) & ~is_peer[b]))
        keys = (own * len(ids) + other)[kept]
        order = np.argsort(keys)
        keys, kept = keys[order], kept[order]
        is_first = np.diff(keys, prepend=-1) > 0
        if len(kept):
            yield CoRatings(
                a[kept],
                b[kept],
                np.cumsum(is_first) - 1,
                own[kept[is_first]],
                other[kept[is_first]],
            )


def _iter_chunk_slices(sizes: np.ndarray, groups: np.ndarray) -> Iterator[slice]:
    """Slices whose ``sizes`` add up to about a chunk, and which split none of the ascending ``groups``."""
    before = (np.cumsum(sizes) - sizes)[np.searchsorted(groups, groups)]
    starts = np.flatnonzero(np.diff(before // _CHUNK_SIZE, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``keys``, with the numbers of their groups. A batch's last group waits for the next batch."""
    waiting = []
    for batch in filter(len, batches):
        (rows,) = pa.Table.from_batches([*waiting, batch]).combine_chunks().to_batches()
        groups = np.concatenate(
            [
                [0],
                np.cumsum(
                    np.any([_differs_from_next(rows[key]) for key in keys], axis=0)
                ),
            ]
        )
        n_whole = np.searchsorted(groups, groups[-1])
        if n_whole:
            yield rows[:n_whole], groups[:n_whole]
        waiting = [rows[n_whole:]]
    for rows in waiting:
        yield rows, np.zeros(len(rows), np.int64)


def _differs_from_next(values: pa.Array) -> np.ndarray:
    this, following = values[:-1], values[1:]
    differs = pc.coalesce(
        pc.not_equal(this, following), pc.xor(this.is_null(), following.is_null())
    )
    return differs.to_numpy(zero_copy_only=False)
