"""Pack documents into training sequences using hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly full
bins are final. The rest become the items of the next round, which packs them the same way in fewer groups, until no two
fit together or all remaining candidates were packed in one group. Packing uses only the lengths, so tokens are shuffled
once, in the final join.

Two bins that are more than half full never fit together, and best-fit leaves at most one light (at most half full) bin
per group. Every merge therefore needs a light bin, and n light bins can merge with at most n of the emptiest other
bins. The rest are also final, so each round shrinks the input by a factor of about half the group size.

Edge cases: a null text is treated as empty and yields one piece containing only the end id. Rows are packed
independently, so duplicate rows and rows with null ids each get their own pieces. Ties in length are broken
deterministically. Empty input produces empty output. Other document columns are ignored, and a piece column with the
same name as an output column is overwritten.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    release_memory,
)
from tastemine.llm.frames import (
    doc_id,
    repartition_if_small,
    passthrough_columns,
    materialize_with_stats,
)
from tastemine.llm.parcels import Batches
from tastemine.llm.tokenizing import TextEncoder, sanitized_text
from tastemine.operators.ranking import with_position

log = logging.getLogger(__name__)

# Approximate maximum number of items packed per task.
GROUP_ITEMS = 20_000
# A bin is finalized immediately if at most this fraction of its capacity is unused.
SLACK = 0.002

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "item long, bin long, offset long, fill long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)`` with ``ids`` as little-endian unsigned 32-bit integers. Only a
    document's first piece can be shorter than ``capacity``.
    """
    encoder = TextEncoder(tokenizer_file, end_id).broadcast(docs.sparkSession)
    return (
        repartition_if_small(docs)
        .select(doc_id(), sanitized_text())
        .mapInArrow(partial(_split_documents, encoder, capacity), _PIECES_SCHEMA)
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    group_items: int = GROUP_ITEMS,
    slack: float = SLACK,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. Every ``length`` must be between 0 and ``capacity``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    """
    if group_items < 4:
        raise ValueError(
            f"rounds need groups of at least 4 items to get smaller, got {group_items}"
        )
    length = F.col("length").cast("long").alias("length")
    numbered = pieces.select(
        F.monotonically_increasing_id().alias("item"),
        length,
        F.struct("*").alias("row"),
    )
    materialized, stats = materialize_with_stats(
        numbered,
        n_fitting=F.count_if(F.col("length").between(0, capacity)),
        n_short=F.count_if(F.col("length") < capacity),
    )
    if stats.n_fitting < stats.n_rows:
        raise ValueError(
            f"{stats.n_rows - stats.n_fitting} pieces have no length between 0 and {capacity}"
        )
    short_pieces = materialized.filter(F.col("length") < capacity)
    placements = _assign_bins(
        short_pieces.select("item", "length"),
        stats.n_short,
        capacity,
        group_items,
        int(slack * capacity),
    )
    full_pieces = materialized.filter(F.col("length") == capacity).withColumns(
        {"bin": F.col("item"), "offset": F.lit(0)}
    )
    packed = short_pieces.join(placements, "item").unionByName(full_pieces)
    columns = passthrough_columns(pieces, "row", ["sequence_id", "offset"])
    return packed.select(*columns, F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, length, ids, doc_ids, offsets)``, with each piece's start offset."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    boundary_columns = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), *boundary_columns
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can hold it.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            free_size, bin_id = capacity, item
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bin_ids, offsets


def _split_documents(encoder: Broadcast, capacity: int, batches: Batches) -> Batches:
    for batch, ids, offsets in encoder.value.encode(batches):
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        row_index = segment_ids(n_pieces)
        piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = n_tokens[row_index] - (n_pieces[row_index] - 1 - piece_index) * capacity
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(
                    ids.astype("<u4"), lengths_to_offsets(end - start)
                ),
            }
        )
    release_memory()


def _assign_bins(
    items: DataFrame,
    n_items: int,
    capacity: int,
    group_items: int,
    slack_tokens: int,
    level: int = 0,
) -> DataFrame:
    """Return ``(item, bin, offset)`` for each ``(item, length)``. A bin's id is the id of its first item."""
    n_groups = max(1, math.ceil(n_items / group_items))
    log.info("packing round %d: %d items in %d groups", level, n_items, n_groups)
    group_id = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(n_groups)).cast("int")
    is_underfull = (F.col("item") == F.col("bin")) & (
        F.col("fill") < capacity - slack_tokens
    )
    packed = items.repartitionById(n_groups, group_id).mapInArrow(
        partial(_pack_group, capacity), _PLACEMENTS_SCHEMA
    )
    n_light = F.count_if(is_underfull & (2 * F.col("fill") <= capacity))
    placements, stats = materialize_with_stats(
        packed, n_underfull=F.count_if(is_underfull), n_light=n_light
    )
    n_to_repack = min(stats.n_underfull, 2 * stats.n_light)
    if n_groups == 1 or n_to_repack < 2:
        return placements.drop("fill")
    underfull_bins = with_position(
        placements.filter(is_underfull).selectExpr("bin AS item", "fill AS length"),
        ["length", "item"],
    )
    emptiest_bins = underfull_bins.filter(F.col("position") <= n_to_repack).drop(
        "position"
    )
    outer_placements = _assign_bins(
        emptiest_bins, n_to_repack, capacity, group_items, slack_tokens, level + 1
    )
    joined = placements.join(
        outer_placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
    )
    return joined.selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def _pack_group(capacity: int, batches: Batches) -> Batches:
    input_batches = list(batches)
    if not input_batches:
        return
    group = pa.Table.from_batches(input_batches).sort_by(
        [("length", "descending"), ("item", "ascending")]
    )
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bin_indices, offsets = (
        np.array(column, np.int64) for column in best_fit(lengths.tolist(), capacity)
    )
    bin_fills = np.bincount(bin_indices, lengths).astype(np.int64)
    yield pa.record_batch(
        {
            "item": items,
            "bin": items[bin_indices],
            "offset": offsets,
            "fill": bin_fills[bin_indices],
        }
    )
