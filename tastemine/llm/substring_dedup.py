"""Exact substring deduplication: remove long word sequences that occur more than once, found using recompression.

Recompression assigns each window of words a high-level symbol, and the windows that select the same one form a segment.
Only one record per segment is shuffled, keyed by symbol. If a symbol occurs once, all of its windows are unique. A
shared symbol indicates a candidate duplicate, which is verified with a 128-bit digest of the words: segments with equal
digests are full duplicates, while segments that share only the symbol are marked as contested and verified window by
window in a second pass.

Each task deduplicates map-side and emits at most two segments per symbol, so frequent passages do not cause skew.

Edge cases: null text has no words. Rows with a null id are excluded from matching and keep all of their words. Every
other row counts as an occurrence, so duplicate rows remove each other's windows; rows that share only an id are treated
as distinct. Texts are never truncated, other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tastemine.llm import frames
from tastemine.llm.arrays import (
    batch_by_size,
    split_batches_by_bytes,
    changes,
    concat_ranges,
)
from tastemine.llm.parcels import (
    PARCEL_SCHEMA,
    Batches,
    sort_deterministically,
    filter_by_kind,
    pack,
    apply_per_bucket,
    unpack,
)
from tastemine.llm.recompression import window_symbols
from tastemine.llm.spans import (
    SPAN_DTYPE,
    uncovered_mask,
    absolute_span_bounds,
    pack_spans,
    build_spans,
    with_spans,
)
from tastemine.llm.words import Words

WINDOW_WORDS = 35
# Approximate maximum number of segments that a task sorts at once.
SEGMENTS_PER_TASK = 2**18

# ``span`` is a range of windows, each indexed by the position of its first word.
_SEGMENT_DTYPE = np.dtype(
    [("symbol", "<u8"), ("digest", "<u8", 2), ("span", SPAN_DTYPE)]
)
_OPEN, _REPEATED, _CONTESTED = range(3)
_BYTES_PER_SEGMENT = 48
_SCAN_BATCH_BYTES = 2**18


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    segments_per_task: int = SEGMENTS_PER_TASK,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that is duplicated within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed. Returns
    ``(doc_id, n_words, n_removed, text)`` for each row, where ``text`` is the remaining words joined by single spaces.
    """
    if not 1 <= window_words < 2**16:
        raise ValueError("a window must have between 1 and 65,535 words")
    input_df = docs.select(frames.doc_id(), frames.variant(docs), frames.text())
    n_buckets = frames.compute_num_partitions(
        docs.sparkSession,
        frames.total_text_bytes(docs) / _BYTES_PER_SEGMENT,
        segments_per_task,
    )
    search = _DuplicateSegmentSearch(window_words, segments_per_task, n_buckets)
    segment_matches_df = search.compare(
        frames.repartition_if_small(input_df.filter(F.col("doc_id").isNotNull())),
        search.stretches,
    )
    matches_df, stats = frames.materialize_with_stats(
        segment_matches_df, n_contested=F.count_if(F.col("kind") == _CONTESTED)
    )
    if stats.n_contested:
        window_matches_df = search.compare(
            with_spans(input_df, matches_df, _CONTESTED, n_buckets, "inner"),
            search.contested_windows,
        )
        matches_df = matches_df.union(
            frames.materialize_with_stats(window_matches_df)[0]
        )
    annotated_df = with_spans(input_df, matches_df, _REPEATED, n_buckets)
    return annotated_df.mapInArrow(
        _remove_covered_words, "doc_id long, n_words long, n_removed long, text string"
    )


@dataclass(frozen=True)
class _DuplicateSegmentSearch:
    """Map and reduce steps for finding duplicate segments. All methods except ``compare`` run on executors."""

    window_words: int
    task_stretches: int
    n_buckets: int

    def compare(
        self, df: DataFrame, extract_segments: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Return parcels of duplicate word spans and of contested windows that need further verification."""
        mapped_df = sort_deterministically(df).mapInArrow(
            partial(self._send, extract_segments), PARCEL_SCHEMA
        )
        return apply_per_bucket(mapped_df, self.n_buckets, self._receive, PARCEL_SCHEMA)

    def stretches(self, batch: pa.RecordBatch) -> np.ndarray:
        """Group all windows in a batch into segments keyed by symbol."""
        words = Words.of(batch["text"])
        n_windows = np.maximum(np.diff(words.offsets) - self.window_words + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        symbols, positions = window_symbols(words.hashes(), starts, self.window_words)
        run_starts = np.flatnonzero(changes(symbols, positions))
        ends = starts[run_starts] + np.diff(run_starts, append=len(starts))
        # The windows that select a symbol may not be contiguous. Its segment spans from the first to the last of them.
        order = np.lexsort((symbols[run_starts], positions[run_starts]))
        run_starts, ends = run_starts[order], ends[order]
        is_segment_start = changes(symbols[run_starts], positions[run_starts])
        segments = self._describe(
            batch,
            words,
            starts[run_starts[is_segment_start]],
            ends[np.roll(is_segment_start, -1)],
        )
        segments["symbol"] = symbols[run_starts[is_segment_start]]
        return segments

    def contested_windows(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return one segment per window within the batch's spans, keyed by its digest."""
        words = Words.of(batch["text"])
        span_starts, span_ends = absolute_span_bounds(batch, words.offsets)
        starts = concat_ranges(span_starts, span_ends - span_starts)
        segments = self._describe(batch, words, starts, starts + 1)
        segments["symbol"] = segments["digest"][:, 0]
        return segments

    def _describe(
        self, batch: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        joined, offsets = words.joined()
        byte_ranges = zip(
            offsets[starts].tolist(), offsets[ends + self.window_words - 1].tolist()
        )
        digests = b"".join(
            [xxh3_128_digest(joined[start:end]) for start, end in byte_ranges]
        )
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        segments = np.empty(len(starts), _SEGMENT_DTYPE)
        segments["digest"] = np.frombuffer(digests, "<u8").reshape(-1, 2)
        segments["span"] = build_spans(
            batch,
            row_indices,
            starts - words.offsets[row_indices],
            ends - words.offsets[row_indices],
        )
        return segments

    def _send(
        self, extract_segments: Callable[[pa.RecordBatch], np.ndarray], batches: Batches
    ) -> Batches:
        for segment_arrays in batch_by_size(
            map(extract_segments, split_batches_by_bytes(batches, _SCAN_BATCH_BYTES)),
            self.task_stretches,
        ):
            matches, representatives = self._settle(np.concatenate(segment_arrays))
            yield from matches
            yield pack(
                _OPEN,
                representatives,
                representatives["symbol"] % np.uint64(self.n_buckets),
            )

    def _receive(self, batches: Batches) -> Batches:
        representatives = np.empty(0, _SEGMENT_DTYPE)
        for batch_group in batch_by_size(
            batches,
            2 * self.task_stretches * _SEGMENT_DTYPE.itemsize,
            lambda batch: batch.nbytes,
        ):
            yield from (
                filter_by_kind(batch, kind)
                for batch in batch_group
                for kind in (_REPEATED, _CONTESTED)
            )
            unresolved = [
                unpack(filter_by_kind(batch, _OPEN), _SEGMENT_DTYPE)
                for batch in batch_group
            ]
            matches, representatives = self._settle(
                np.concatenate([representatives, *unresolved])
            )
            yield from matches

    def _settle(self, segments: np.ndarray) -> tuple[list[pa.RecordBatch], np.ndarray]:
        """Return the duplicate and contested spans among ``segments``, and up to two distinct segments per symbol.

        Two are enough: any later segment must differ from at least one of them, so it is also marked as contested.
        """
        segments = segments.take(_argsort_by_symbol_and_digest(segments))
        is_new_symbol = changes(segments["symbol"])
        is_new_digest = is_new_symbol | changes(*segments["digest"].T)
        duplicate_spans = segments["span"].compress(
            _duplicate_group_mask(is_new_digest)
        )
        duplicate_spans["end"] += self.window_words - 1
        distinct_segments = segments.compress(is_new_digest)
        is_new_symbol = is_new_symbol[is_new_digest]
        contested_spans = distinct_segments["span"].compress(
            _duplicate_group_mask(is_new_symbol)
        )
        matches = [
            pack_spans(_REPEATED, duplicate_spans, self.n_buckets),
            pack_spans(_CONTESTED, contested_spans, self.n_buckets),
        ]
        return matches, distinct_segments.compress(
            is_new_symbol | np.roll(is_new_symbol, 1)
        )


def _duplicate_group_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that belong to a group of two or more."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _argsort_by_symbol_and_digest(segments: np.ndarray) -> np.ndarray:
    """Return the indices that sort by symbol and digest. Most symbols are unique, so only ties need the slower sort."""
    order = np.argsort(segments["symbol"])
    tie_indices = np.flatnonzero(
        _duplicate_group_mask(changes(segments["symbol"][order]))
    )
    tied_segments = segments.take(order[tie_indices])
    order[tie_indices] = order[tie_indices][
        np.lexsort((*tied_segments["digest"].T, tied_segments["symbol"]))
    ]
    return order


def _remove_covered_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SCAN_BATCH_BYTES):
        words = Words.of(batch["text"])
        keep_mask, filtered_offsets = uncovered_mask(batch, words.offsets)
        joined, offsets = words.joined(keep_mask)
        byte_offsets = offsets[filtered_offsets].tolist()
        texts = [
            bytes(joined[start : max(start, end - 1)])
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - filtered_offsets),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )
