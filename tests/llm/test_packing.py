import math
import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tastemine.llm import packing, queries
from tastemine.llm.tokenizing import resolve_vocabulary_path
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import (
    documents,
    make_parquet_df,
    prose,
    read_stored_rows,
    make_corpus_with_duplicates,
)


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, encode_with_reference_tokenizer([text for _, text in rows], 2)
    ):
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def make_pieces_df(spark, lengths):
    return make_parquet_df(
        spark,
        [(length, 1, 1) for length in lengths],
        length=pa.int64(),
        item=pa.int64(),
        offset=pa.int64(),
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert packing.best_fit([6, 7, 3, 4, 10], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_split_pack_and_assemble_are_lossless_on_edge_cases(spark):
    rows = [
        *make_corpus_with_duplicates(),
        (1, prose(1, 20_000)),
        (2, " a" * 63),
        (3, " a" * 64),
    ]
    pieces_df = packing.tokenize_and_split(
        documents(spark, rows), resolve_vocabulary_path(queries.TOKENIZER), 64, end_id=2
    )
    packed_df = packing.pack(pieces_df, 64)
    assert_rows_equal(packed_df.select(*pieces_df.columns), expected_pieces(rows, 64))
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_sequences(packed_df.collect(), 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_repacking_rounds_reclaim_space_wasted_by_small_groups(spark):
    lengths = random.Random(0).choices(range(200), k=3000)
    packed_rows = packing.pack(
        make_pieces_df(spark, lengths), 1024, group_items=40
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    # Packed independently, each of the 75 groups would waste half a sequence, or 13% overall.
    assert count_sequences(packed_rows, 1024) <= 1.04 * sum(lengths) / 1024


@pytest.mark.parametrize(
    ("few", "n_sequences"),
    [([300] * 3, 60_001), ([500, 520], 60_001), ([500] * 3 + [510, 600], 60_003)],
)
def test_rare_short_pieces_are_packed_together_among_many_nearly_full_sequences(
    spark, few, n_sequences
):
    packed_df = packing.pack(make_pieces_df(spark, [1020] * 60_000 + few), 1024)
    assert count_sequences(packed_df.collect(), 1024) == n_sequences


def test_packing_terminates_when_no_pieces_fit_together(spark):
    assert (
        count_sequences(
            packing.pack(
                make_pieces_df(spark, [6] * 200), 10, group_items=20
            ).collect(),
            10,
        )
        == 200
    )


@pytest.mark.parametrize("length", [11, -1, None])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(make_pieces_df(spark, [5, length]), 10)


def test_empty_table(spark):
    assert (
        packing.pack(
            queries.build_training_pieces(documents(spark, [])), 1024
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, larger_dir):
    packed_rows = queries.packed_pieces(spark, larger_dir).collect()
    expected = [
        (*piece[:-1], crc32(piece[-1]))
        for piece in expected_pieces(read_stored_rows(larger_dir), 1024)
    ]
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert count_sequences(packed_rows, 1024) <= math.ceil(
        1.01 * sum(row.length for row in packed_rows) / 1024
    )
