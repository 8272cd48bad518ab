from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemine.llm import queries
from tastemine.llm.arrays import mix64
from tastemine.llm.recompression import window_symbols
from tastemine.llm.substring_dedup import remove_repeated_windows
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import without_repeated_windows
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    make_corpus_with_duplicates,
)


@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 3, 50]),
    st.sampled_from([2, 9, 35, 80]),
)
@settings(deadline=None, max_examples=40)
def test_window_symbol_is_independent_of_context(seed, alphabet_size, length):
    tokens = mix64(
        np.random.default_rng(seed)
        .integers(1, alphabet_size + 1, length + 40)
        .astype(np.uint64)
    )
    for start, (symbol, position) in enumerate(
        zip(*window_symbols(tokens, np.arange(41), length))
    ):
        assert window_symbols(
            tokens[start : start + length], np.array([0]), length
        ) == (symbol, position - start)


def test_text_has_far_fewer_distinct_symbols_than_windows():
    symbols, _ = window_symbols(
        mix64(np.arange(10_034, dtype=np.uint64)), np.arange(10_000), 35
    )
    assert len(set(symbols.tolist())) < 1500


@pytest.mark.parametrize(
    "length, task_stretches", [(35, 2**18), (35, 100), (6, 500), (1, 2**18)]
)
def test_deduplication_matches_brute_force_on_edge_cases(spark, length, task_stretches):
    rows = make_corpus_with_duplicates(length)
    result_df = remove_repeated_windows(documents(spark, rows), length, task_stretches)
    assert_rows_equal(result_df, without_repeated_windows(rows, length))


def test_minimum_duplicate_length_is_one_window_in_long_documents(spark):
    words = prose(1, 80_000).split()
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[-35:])),
        (3, " ".join(words[500:534])),
        (4, "a " * 50_000),
    ]
    result_df = remove_repeated_windows(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(result_df, [(1, 35), (2, 35), (3, 0), (4, 50_000)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_and_null_or_empty_text(spark, rows):
    assert_rows_equal(
        remove_repeated_windows(documents(spark, rows)),
        [(doc_id, 0, 0, "") for doc_id, _ in rows],
    )


def test_query_matches_brute_force(spark, larger_dir):
    expected = without_repeated_windows(read_stored_rows(larger_dir), 35)
    expected_hashed = [
        (*row[:-1], sha256(row[-1].encode()).hexdigest()) for row in expected
    ]
    assert_rows_equal(
        queries.repeated_words_removed(spark, larger_dir), expected_hashed
    )
