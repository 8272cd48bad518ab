from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemine.llm import bpe, queries
from tastemine.llm.parcels import ButterflyRouter
from tastemine.llm.tokenizing import resolve_vocabulary_path
from tastemine.llm.words import dictionary_encode_chunks
from tests.helpers import assert_rows_equal, get_executed_plan, work_done
from tests.llm.brute_force import tiktoken_encoder
from tests.llm.corpora import (
    documents,
    make_parquet_df,
    prose,
    read_stored_rows,
    make_corpus_with_duplicates,
)

RANKS = bpe.read_ranks(resolve_vocabulary_path(queries.RANKS))
reference_encode = tiktoken_encoder(RANKS)


@given(
    st.text("ab's t1.,\n\t \x1c\x85\xa0 　é—東", max_size=40)
    | st.text("aeht", max_size=200)
)
@settings(deadline=None, max_examples=400)
def test_chunked_encoding_matches_tiktoken_on_full_text(text):
    chunks, codes, _ = dictionary_encode_chunks(pa.array([text]))
    words = [
        word
        for chunk in chunks.take(codes).to_pylist()
        for word in regex.findall(bpe.SPLIT_PATTERN, chunk)
    ]
    assert [
        token for word in words for token in bpe.encode_word(word.encode(), RANKS)
    ] == reference_encode(text)


@pytest.mark.parametrize(
    "layout", [(bpe.BLOCK_BYTES,), (60_000,), (60_000, 4), (80_000, 2)]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, layout):
    rows = [*make_corpus_with_duplicates(), (9000, prose(1, 120_000))]
    encoded_df = bpe.encode(documents(spark, rows), RANKS, *layout).selectExpr(
        "*", "ids AS row"
    )
    expected_ids = [np.array(reference_encode(text or ""), "<u4") for _, text in rows]
    expected = [
        (doc_id, len(ids), ids.tobytes(), (text or "").encode())
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_rows_equal(bpe.decode(encoded_df, RANKS), expected)


def test_decode_handles_null_and_unknown_ids(spark):
    rows = [
        (None, "other"),
        (b"", None),
        (np.array([RANKS[b"a"], 10**6], "<u4").tobytes(), None),
    ]
    encoded_df = make_parquet_df(spark, rows, ids=pa.binary(), decoded=pa.string())
    assert_rows_equal(
        bpe.decode(encoded_df, RANKS),
        [(b"",), (b"",), ("a\N{REPLACEMENT CHARACTER}".encode(),)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert_rows_equal(
        bpe.decode(bpe.encode(documents(spark, rows), RANKS), RANKS),
        [(doc_id, 0, b"") for doc_id, _ in rows],
    )


def test_texts_are_split_and_shuffled_only_once(spark):
    assert "ReusedExchange" in get_executed_plan(
        bpe.encode(documents(spark, [(1, "some text")]), RANKS)
    )


@given(st.integers(1, 10**7), st.integers(2, 300))
@settings(deadline=None)
def test_butterfly_router_reaches_any_target_within_fan_out_limit(n_tasks, fan_out):
    router = ButterflyRouter.over(n_tasks, fan_out)
    current_tasks, target_tasks = np.random.default_rng(n_tasks).integers(
        0, router.n_tasks, (2, 2000)
    )
    for hop in range(len(router.bases)):
        assert len(set(router.step(hop, current_tasks[0], target_tasks))) <= fan_out
        current_tasks = router.step(hop, current_tasks, target_tasks)
    assert (
        np.array_equal(current_tasks, target_tasks)
        and n_tasks <= router.n_tasks < 2 * n_tasks
    )


def test_shuffle_bytes_per_block_do_not_grow_with_corpus_size():
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (60_000, 7), np.uint8
    )
    batch = pa.record_batch(
        {"doc_id": [1], "text": [b" ".join(map(bytes, letters)).decode()]}
    )
    routers = (
        ButterflyRouter.over(size // (2 * bpe.BLOCK_BYTES), bpe.FAN_OUT)
        for size in (10**9, 10**12, 10**14)
    )
    baseline_bytes, *large_corpus_bytes = (
        bpe._build_block_rows(router, 5, batch).nbytes for router in routers
    )
    assert max(large_corpus_bytes) < 1.1 * baseline_bytes


def test_frequent_word_does_not_cause_shuffle_skew(spark, tmp_path):
    docs = documents(spark, [(doc_id, " the" * 250) for doc_id in range(72)])
    with work_done(spark, tmp_path) as metrics:
        assert_rows_equal(
            bpe.encode(docs, RANKS, 1000, fan_out=6).drop("ids"),
            [(doc_id, 250) for doc_id in range(72)],
        )
    assert max(metrics.fetched) < 72 / 3


def test_query_matches_tiktoken(spark, sample_dir):
    rows = [
        (doc_id, np.array(reference_encode(text), "<u4"), text.encode())
        for doc_id, text in read_stored_rows(sample_dir)
    ]
    expected = [
        (doc_id, len(ids), sha256(ids).hexdigest(), sha256(data).hexdigest())
        for doc_id, ids, data in rows
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)
