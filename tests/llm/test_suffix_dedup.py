from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemine.llm import queries, suffix_dedup
from tastemine.llm.arrays import segment_ids
from tastemine.llm.loser_tree import as_byte_strings, merge_runs
from tastemine.llm.parcels import filter_by_kind
from tastemine.llm.spans import SPAN_DTYPE
from tastemine.llm.suffix_dedup import remove_repeated_substrings, deduplicate_text
from tastemine.llm.suffixes import DecodedRuns, SuffixLayout, Suffixes
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import find_duplicate_byte_offsets
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    make_corpus_with_duplicates,
)

WIDTH = 24
STRINGS = st.text("ab\x00", max_size=WIDTH - 1).map(
    lambda text: text.encode() + b"\x01"
)


def make_suffixes(strings):
    keys = np.frombuffer(
        b"".join(string.ljust(WIDTH, b"\0") for string in strings), np.uint8
    ).reshape(-1, WIDTH)
    return Suffixes(
        keys,
        np.array(
            [(doc_id, 0, 7, 6 + len(string)) for doc_id, string in enumerate(strings)],
            SPAN_DTYPE,
        ),
    )


def assert_merges(runs):
    sorted_runs = [make_suffixes(sorted(run)) for run in runs]
    suffixes = Suffixes.joined(sorted_runs)
    lcp = np.concatenate([run.shared_lengths() for run in sorted_runs])
    order, lcp = merge_runs(
        suffixes.keys, lcp, segment_ids(np.array([len(run) for run in runs]))
    )
    merged = [bytes(key) for key in suffixes.keys[order]]
    assert sorted(order) == list(range(len(suffixes))) and merged == sorted(merged)
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


def expected_rows(rows, length):
    for (doc_id, text), removed in zip(rows, find_duplicate_byte_offsets(rows, length)):
        data = (text or "").encode()
        n_spans = sum(offset - 1 not in removed for offset in removed)
        yield doc_id, len(data), len(removed), n_spans, bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )


def select_summary_columns(trimmed_df):
    return trimmed_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )


@given(st.lists(st.lists(STRINGS, min_size=1, max_size=12), min_size=1, max_size=40))
@settings(deadline=None, max_examples=60)
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(runs):
    assert_merges(runs)


@pytest.mark.parametrize("n_runs", [2, 17, 300])
def test_loser_tree_merges_many_key_ranges_across_multiple_levels(n_runs):
    rng = np.random.default_rng(n_runs)
    runs = rng.choice([1, 2], (n_runs, 6000 // n_runs, 20), p=[0.9, 0.1]).astype(
        np.uint8
    )
    assert_merges([[bytes(row) for row in run] for run in runs])


@given(st.lists(STRINGS, min_size=2, max_size=40))
@settings(deadline=None, max_examples=60)
def test_front_coding_round_trip(strings):
    run = make_suffixes(strings).sorted()
    decoded = DecodedRuns.of(
        run.front_coded(np.array([0, len(run) // 2, len(run)])).to_pylist(), WIDTH
    )
    assert np.array_equal(np.repeat(decoded.keys, decoded.counts, axis=0), run.keys)
    assert np.array_equal(decoded.spans, run.spans)


@pytest.mark.parametrize(
    "length, options",
    [
        (50, {}),
        (50, {"run_suffixes": 300, "max_ranges": 12}),
        (12, {"anchor_bytes": 3, "run_suffixes": 4000}),
        (20, {"anchor_bytes": 5, "run_suffixes": 1000}),
        (7, {}),
    ],
)
def test_deduplication_matches_brute_force_on_edge_cases(spark, length, options):
    rows = make_corpus_with_duplicates(length)
    assert_rows_equal(
        select_summary_columns(
            remove_repeated_substrings(documents(spark, rows), length, **options)
        ),
        expected_rows(rows, length),
    )


@pytest.mark.parametrize("n_ranges", [16, 64, 256])
def test_range_partitioning_routes_every_suffix_and_keeps_messages_large(n_ranges):
    strings = [
        bytes(row)
        for row in np.random.default_rng(0).integers(1, 256, (2**15, 12), np.uint8)
    ]
    suffixes = make_suffixes(strings)
    bounds = sorted(strings)[:: len(strings) // n_ranges][1:]
    splitters = suffix_dedup._Splitters(
        as_byte_strings(make_suffixes(bounds).keys), np.full(len(bounds), len(strings))
    )
    input_batches = map(suffixes.take, np.split(np.arange(len(strings)), 64))
    output_batches = suffix_dedup._DistributedSort(
        SuffixLayout(12, 3), 2048, 1
    ).send_runs(iter, splitters, input_batches)
    messages = [
        message
        for batch in output_batches
        for message in filter_by_kind(batch, suffix_dedup._RUN).to_pylist()
    ]
    routed_runs = [
        (message["bucket"], Suffixes.decoded(message["data"], WIDTH))
        for message in messages
    ]
    assert len(strings) / len(messages) > 80
    assert all(
        set(np.searchsorted(splitters.keys, as_byte_strings(run.keys), "right"))
        == {bucket}
        for bucket, run in routed_runs
    )
    assert sorted(
        doc_id for _, run in routed_runs for doc_id in run.spans["doc_id"]
    ) == list(range(len(strings)))


def test_long_and_periodic_texts_are_matched_across_slice_boundaries(spark):
    long_text = prose(1, 30_000)
    rows = [
        (1, long_text[20_000:90_000]),
        (2, long_text),
        (3, "ab" * 100_000),
        (4, "ba" * 100_000 + "c"),
        (5, "x" * 70_000),
    ]
    assert_rows_equal(
        select_summary_columns(
            remove_repeated_substrings(documents(spark, rows), run_suffixes=8000)
        ),
        expected_rows(rows, 50),
    )


def test_deduplication_respects_utf8_boundaries_and_drops_fully_duplicated_rows(spark):
    passage = prose(2, 20)
    docs_df = documents(
        spark,
        [(1, f"é{passage}é"), (2, f"aĩ{passage}èb"), (3, passage), (4, None), (5, "")],
    )
    trimmed_df = deduplicate_text(docs_df)
    assert trimmed_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        trimmed_df.select("doc_id", "text"),
        [(1, f"é{passage}é"), (2, "ab"), (4, None), (5, "")],
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (*row[:-1], sha256(row[-1]).hexdigest())
        for row in expected_rows(read_stored_rows(sample_dir), 50)
    ]
    assert_rows_equal(queries.repeated_bytes_removed(spark, sample_dir), expected)
