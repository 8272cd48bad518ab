from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tastemine.llm import queries
from tastemine.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tastemine.llm.token_files import read_token_files, write_token_files
from tastemine.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    make_corpus_with_duplicates,
)

ENCODER = TextEncoder(resolve_vocabulary_path(queries.TOKENIZER), end_id=0)


def bits_per_id(ids, alphabet_size):
    block = encode_block(ids, alphabet_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@given(
    st.integers(0, 10**6),
    st.integers(0, 1500),
    st.sampled_from([1, 2, 300, 50_257, MAX_ALPHABET]),
)
@settings(deadline=None, max_examples=30)
def test_blocks_round_trip(seed, n_ids, alphabet_size):
    ids = (
        alphabet_size
        - 1
        - (np.random.default_rng(seed).zipf(1.3, n_ids) - 1) % alphabet_size
    )
    assert np.array_equal(decode_block(encode_block(ids, alphabet_size)), ids)


def test_order_0_model_approaches_entropy_of_independent_ids():
    assert (
        6
        < bits_per_id(np.random.default_rng(0).integers(0, 64, 400_000) * 700, 50_257)
        < 6.4
    )


def test_order_1_model_learns_deterministic_transitions():
    assert (
        bits_per_id(np.tile(np.random.default_rng(0).permutation(1021), 200), 50_257)
        < 0.8
    )


def test_order_2_model_learns_second_order_dependencies():
    ids = [0, 1]
    while len(ids) < 200_000:
        ids.append((ids[-1] + 3 * ids[-2]) % 47)
    assert len(set(zip(ids, ids[1:]))) > 10 * 47
    assert bits_per_id(np.array(ids), 50_257) < 0.8


@pytest.mark.parametrize("at", [0, 9, 21, 300, -1])
def test_corrupt_block_raises(at):
    # Simulate corruption by flipping a single bit.
    block = bytearray(encode_block(np.arange(1000), 1000))
    block[at] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block))


@given(
    st.lists(
        st.text("the's Aà1.,\n\t \xa0\u2028東", max_size=60), min_size=1, max_size=8
    )
)
@settings(deadline=None, max_examples=300)
def test_deduplicated_chunk_encoding_matches_reference_tokenizer(texts):
    [(_, ids, offsets)] = ENCODER.encode(iter([pa.record_batch({"text": texts})]))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(texts, 0)


def test_out_of_range_token_id_raises():
    with pytest.raises(ValueError):
        encode_block(np.array([5]), 5)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path, name):
    rows = [*make_corpus_with_duplicates(), (77, prose(1, 30_000))]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        path,
        resolve_vocabulary_path(name),
        end_id=3,
        n_shards=5,
        block_tokens=500,
    )
    actual = read_token_files(spark, path).orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        encode_with_reference_tokenizer([text for _, text in rows], 3, name),
    )
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        expected,
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_file_count_scales_with_input_size(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, "word " * 200) for doc_id in range(24)])
    path = tmp_path / "tokens"
    write_token_files(
        docs_df,
        str(path),
        resolve_vocabulary_path(queries.TOKENIZER),
        end_id=0,
        shard_bytes=4000,
    )
    assert len(list(path.glob("*.parquet"))) == 6
    [ids] = encode_with_reference_tokenizer(["word " * 200], 0)
    offsets_df = read_token_files(spark, str(path)).select("doc_id", "start")
    assert_rows_equal(offsets_df, [(doc_id, doc_id * len(ids)) for doc_id in range(24)])


def test_empty_table_round_trips_and_is_not_overwritten(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        resolve_vocabulary_path(queries.TOKENIZER),
        0,
    )
    write_token_files(*write_args)
    assert read_token_files(spark, write_args[1]).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(*write_args)


def test_query_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(*sorted(read_stored_rows(sample_dir)))
    token_ids = encode_with_reference_tokenizer(texts, 0)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        (crc32(np.array(ids, "<u4")) for ids in token_ids),
    )
    assert_rows_equal(queries.token_file_round_trip(spark, sample_dir), expected)
