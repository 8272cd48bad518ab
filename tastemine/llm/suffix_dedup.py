"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

Each task sorts the suffixes of its texts into runs, range-partitions the runs at sampled splitters and front-codes the
pieces. One task per key range merges its pieces with loser trees, producing that part of the suffix array and its
longest common prefix (LCP) lengths (Bingmann, Sanders and Schimek, 2020). Equal strings are then adjacent.

The sort is sparse: each suffix represents a segment of consecutive windows (see ``suffixes``). A segment that appears
in full in an earlier document is removed. Segments that share only their anchor may still share windows, so their
suffixes are sorted at every window: locally if the range contains all of them, otherwise in a second distributed sort.
The result is exact, since hashes only select where suffixes start and every match compares the actual bytes.

As the number of ranges grows, each receives less of any one run. To avoid tiny parcels, a task buffers enough encoded
runs to fill them, then re-sorts the buffer section by section into runs that each cover only a few ranges.

Hot keys do not cause skew. A run emits a string only for its first document, and a string frequent enough to become a
splitter is emitted only for documents up to the first one in the sample.

Edge cases: null text is treated as empty and stays null. Rows with a null id are skipped and returned unchanged. Rows
that share an id are never deduplicated against each other, and each is evaluated on its own text. Long texts are
sliced, never truncated. Empty input gives empty output, and result columns overwrite input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.llm import frames
from tastemine.llm.arrays import (
    batch_by_size,
    to_binary_array,
    split_batches_by_bytes,
    changes,
    flatten_binary_column,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
)
from tastemine.llm.loser_tree import as_byte_strings, merge_runs
from tastemine.llm.parcels import (
    PARCEL_SCHEMA,
    Batches,
    sort_deterministically,
    filter_by_kind,
    build_parcel_batch,
    apply_per_bucket,
)
from tastemine.llm.spans import pack_spans, with_spans
from tastemine.llm.suffixes import DecodedRuns, SuffixLayout, Suffixes

MIN_LENGTH = 50
# Long enough that unrelated texts rarely share an anchor, and short enough that anchors are sparse.
ANCHOR_BYTES = 21
# Approximate limit on the suffixes a task sorts or merges at once. Each takes about 600 bytes of memory.
SUFFIXES_PER_RUN = 2**18
# Caps the splitter count and sample size. Larger corpora are sorted in multiple passes, each over a subset of anchors.
MAX_RANGES = 2**15

# Target minimum suffixes per parcel, and the maximum runs buffered to reach it (about 30 bytes per buffered suffix).
_SUFFIXES_PER_PARCEL = 128
_MAX_BUFFERED_RUNS = 16
_SECTIONS_PER_RUN = 8
_SAMPLES_PER_RANGE = 32
_SAMPLE_FRACTION = 1 / 64
_SLICE_BYTES = 2**15
_SCAN_BATCH_BYTES = 2**16
_DEFERRED_PER_PARCEL = 256
_RUN, _REMOVED, _DEFERRED = range(3)

SuffixExtractor = Callable[[Batches], Iterator[Suffixes]]


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    anchor_bytes: int = ANCHOR_BYTES,
    run_suffixes: int = SUFFIXES_PER_RUN,
    max_ranges: int = MAX_RANGES,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Each row keeps its columns
    and gains ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and the remaining ``kept_bytes``. ``text`` is
    replaced by those bytes, excluding partially removed characters. The other parameters only affect performance.
    """
    marked = _mark_repeated_spans(
        docs, min_length, anchor_bytes, run_suffixes, max_ranges
    )
    result_columns = _result_columns()
    return marked.withColumns(result_columns).select(
        *frames.passthrough_columns(docs, "row", list(result_columns)), *result_columns
    )


def deduplicate_text(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Update only ``text`` as ``remove_repeated_substrings`` does, and drop rows whose text is entirely removed."""
    deduplicated = _mark_repeated_spans(
        docs, min_length, ANCHOR_BYTES, SUFFIXES_PER_RUN, MAX_RANGES
    ).withColumn("text", _result_columns()["text"])
    remaining = deduplicated.filter(F.col("starts").isNull() | (F.col("text") != ""))
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _mark_repeated_spans(
    docs: DataFrame,
    min_length: int,
    anchor_bytes: int,
    run_suffixes: int,
    max_ranges: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with the ``starts`` and ``ends`` of the spans to remove."""
    layout = SuffixLayout(
        min_length, min(min_length, max(anchor_bytes, min_length - 128))
    )
    rows = docs.select(
        frames.doc_id(), frames.variant(docs), F.struct("*").alias("row")
    )
    n_suffixes = frames.total_text_bytes(docs) * layout.density
    sorter = _DistributedSort(
        layout,
        run_suffixes,
        frames.compute_num_partitions(docs.sparkSession, n_suffixes, 4 * run_suffixes),
    )
    slices = _split_into_slices(
        frames.repartition_if_small(rows.select("doc_id", "variant", "row.text")),
        min_length,
    )
    n_passes = max(1, math.ceil(n_suffixes / (run_suffixes * max_ranges)))
    parcel_dfs = []
    for part in range(n_passes):
        extract = partial(_anchored_suffixes, layout, part, n_passes)
        parcels, n_deferred = _find_repeats(
            sorter, slices, extract, n_suffixes / n_passes, sparse=True
        )
        parcel_dfs.append(parcels)
        if n_deferred:
            deferred = parcels.filter(F.col("kind") == _DEFERRED)
            n_windows = n_deferred / layout.density
            parcel_dfs.append(
                _find_repeats(
                    sorter,
                    deferred,
                    partial(_window_suffixes, layout),
                    n_windows,
                    sparse=False,
                )[0]
            )
    return with_spans(
        rows, reduce(DataFrame.union, parcel_dfs), _REMOVED, sorter.n_span_buckets
    )


def _find_repeats(
    sorter: _DistributedSort,
    source: DataFrame,
    extract: SuffixExtractor,
    expected_suffixes: float,
    sparse: bool,
) -> tuple[DataFrame, int]:
    """Return the materialized parcels of removed spans and deferred segments, and the number of deferred segments."""
    splitters = _choose_splitters(sorter, source, extract, max(expected_suffixes, 1))
    runs = sort_deterministically(source).mapInArrow(
        partial(sorter.send_runs, extract, splitters), PARCEL_SCHEMA
    )
    parcels = apply_per_bucket(
        runs,
        len(splitters.keys) + 1,
        partial(sorter.merge_range, sparse),
        PARCEL_SCHEMA,
    )
    # Deferred parcels are not shuffled directly, so their bucket field is reused to store their size.
    materialized, stats = frames.materialize_with_stats(
        parcels, n_deferred=F.sum(F.when(F.col("kind") == _DEFERRED, F.col("bucket")))
    )
    return materialized, stats.n_deferred or 0


def _choose_splitters(
    sorter: _DistributedSort,
    source: DataFrame,
    extract: SuffixExtractor,
    expected_suffixes: float,
) -> _Splitters:
    suffixes_per_range = expected_suffixes / frames.compute_num_partitions(
        source.sparkSession, expected_suffixes, sorter.run_suffixes
    )
    row_fraction = min(
        1.0,
        max(
            _SAMPLE_FRACTION,
            sorter.run_suffixes / expected_suffixes,
            _SAMPLES_PER_RANGE / suffixes_per_range,
        ),
    )
    suffix_fraction = min(1.0, _SAMPLES_PER_RANGE / (row_fraction * suffixes_per_range))
    sample = source.sample(row_fraction, seed=0).mapInArrow(
        partial(sorter.sample, extract, suffix_fraction), "key binary, id long"
    )
    sample = sample.toArrow().sort_by([("key", "ascending"), ("id", "ascending")])
    keys = as_byte_strings(
        flatten_binary_column(sample["key"])[0].reshape(-1, sorter.layout.width)
    )
    splitter_indices = np.unique(
        np.searchsorted(keys, keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
    )
    return _Splitters(keys[splitter_indices], sample["id"].to_numpy()[splitter_indices])


@dataclass(frozen=True)
class _Splitters:
    """Sorted lower-bound keys of all ranges but the first, each with the id of a document known to contain it."""

    keys: np.ndarray
    doc_ids: np.ndarray


@dataclass(frozen=True)
class _DistributedSort:
    """Executor-side steps of the distributed sort."""

    layout: SuffixLayout
    run_suffixes: int
    n_span_buckets: int

    def _sorted_runs(
        self, suffixes: Iterator[Suffixes]
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Yield sorted runs, each with a mask of the suffixes that also occur in an earlier document of that run."""
        for parts in batch_by_size(filter(len, suffixes), self.run_suffixes):
            run = Suffixes.joined(parts)
            parts.clear()
            run = run.sorted()
            yield run, _later_document_mask(
                run.spans, run.shared_lengths() < self.layout.width
            )

    def sample(
        self, extract: SuffixExtractor, fraction: float, batches: Batches
    ) -> Batches:
        for run, is_duplicate in self._sorted_runs(extract(batches)):
            draws = np.random.default_rng(run.spans[:1].view(np.uint32)).random(
                len(run)
            )
            sampled = run.take(np.flatnonzero(~is_duplicate & (draws < fraction)))
            keys = to_binary_array(
                as_byte_strings(sampled.keys), np.arange(len(sampled) + 1)
            )
            yield pa.record_batch({"key": keys, "id": sampled.spans["doc_id"]})

    def _by_section(
        self, suffixes: Iterator[Suffixes], splitters: _Splitters
    ) -> Iterator[Suffixes]:
        """Regroup suffixes by key section, so that each run covers few enough ranges to fill their parcels."""
        n_buffered = min(
            math.ceil(_SUFFIXES_PER_PARCEL * len(splitters.keys) / self.run_suffixes),
            _MAX_BUFFERED_RUNS,
        )
        if n_buffered <= 1:
            yield from suffixes
            return
        section_bounds = splitters.keys[
            :: math.ceil(len(splitters.keys) / (_SECTIONS_PER_RUN * n_buffered))
        ]

        def encode_sections(run: Suffixes) -> list[tuple[int, bytes]]:
            offsets = np.concatenate(
                [
                    [0],
                    np.searchsorted(as_byte_strings(run.keys), section_bounds),
                    [len(run)],
                ]
            )
            return list(
                zip(
                    np.flatnonzero(np.diff(offsets)),
                    run.front_coded(np.unique(offsets)).to_pylist(),
                )
            )

        encoded_runs = (encode_sections(run) for run, _ in self._sorted_runs(suffixes))
        while buffered := sorted(
            chain.from_iterable(islice(encoded_runs, n_buffered)), key=itemgetter(0)
        ):
            while buffered:
                yield Suffixes.decoded(buffered.pop()[1], self.layout.width)

    def send_runs(
        self, extract: SuffixExtractor, splitters: _Splitters, batches: Batches
    ) -> Batches:
        for run, is_duplicate in self._sorted_runs(
            self._by_section(extract(batches), splitters)
        ):
            starts, ends = (
                np.searchsorted(as_byte_strings(run.keys), splitters.keys, side)
                for side in ("left", "right")
            )
            splitter_rows = concat_ranges(starts, ends - starts)
            is_duplicate[splitter_rows] |= run.spans["doc_id"][
                splitter_rows
            ] > np.repeat(splitters.doc_ids, ends - starts)
            yield pack_spans(
                _REMOVED, run.spans.compress(is_duplicate), self.n_span_buckets
            )
            remaining_rows = np.flatnonzero(~is_duplicate)
            range_offsets = np.searchsorted(
                remaining_rows, np.concatenate([[0], starts, [len(run)]])
            )
            run = run.take(remaining_rows)
            yield build_parcel_batch(
                _RUN,
                np.flatnonzero(np.diff(range_offsets)),
                run.front_coded(np.unique(range_offsets)),
            )

    def merge_range(self, sparse: bool, batches: Batches) -> Batches:
        encoded_runs = []
        for batch in batches:
            yield filter_by_kind(batch, _REMOVED)
            encoded_runs += filter_by_kind(batch, _RUN)["data"].to_pylist()
        if not encoded_runs:
            return
        decoded = DecodedRuns.of(encoded_runs, self.layout.width)
        order, key_lcp = merge_runs(decoded.keys, decoded.shared, decoded.runs)
        counts = decoded.counts[order]
        key_rows = np.repeat(order, counts)
        spans = decoded.spans.take(
            concat_ranges(lengths_to_offsets(decoded.counts)[order], counts)
        )
        lcp = np.full(len(spans), self.layout.width, np.int16)
        lcp[lengths_to_offsets(counts)[:-1]] = key_lcp
        is_duplicate = _later_document_mask(spans, lcp < self.layout.width)
        removed_spans = [spans.compress(is_duplicate)]
        if sparse:
            remaining_rows = np.flatnonzero(~is_duplicate)
            anchor_ids = np.cumsum(lcp < self.layout.anchor)[remaining_rows]
            candidates, group_sizes, deferred = self._triage(
                anchor_ids, spans["doc_id"][remaining_rows]
            )

            def take_segments(indices: np.ndarray) -> Suffixes:
                return Suffixes(
                    decoded.keys.take(key_rows[remaining_rows[indices]], axis=0),
                    spans.take(remaining_rows[indices]),
                )

            group_offsets = lengths_to_offsets(group_sizes)
            for start, end in chunk_ranges(group_offsets, self._stretches_at_once):
                windows = self.layout.windows(
                    take_segments(candidates[group_offsets[start] : group_offsets[end]])
                )
                removed_spans += [
                    run.spans.compress(duplicate_mask)
                    for run, duplicate_mask in self._sorted_runs(iter([windows]))
                ]
            for start in range(0, len(deferred), self.run_suffixes):
                segments = take_segments(deferred[start : start + self.run_suffixes])
                parcel_offsets = np.append(
                    np.arange(0, len(segments), _DEFERRED_PER_PARCEL), len(segments)
                )
                yield build_parcel_batch(
                    _DEFERRED,
                    np.diff(parcel_offsets),
                    segments.front_coded(parcel_offsets),
                )
        yield pack_spans(_REMOVED, np.concatenate(removed_spans), self.n_span_buckets)

    def _triage(
        self, anchor_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segments to compare locally, their anchor group sizes, and the segments for the second sort.

        A group is deferred if it is large, or if it is at either end of the range and may continue in an adjacent one.
        """
        group_starts = np.flatnonzero(changes(anchor_ids))
        sizes = np.diff(group_starts, append=len(anchor_ids))
        is_deferred = sizes > self._stretches_at_once
        is_deferred[[0, -1]] = True
        is_candidate = ~is_deferred & (
            np.minimum.reduceat(doc_ids, group_starts)
            < np.maximum.reduceat(doc_ids, group_starts)
        )
        return (
            concat_ranges(group_starts[is_candidate], sizes[is_candidate]),
            sizes[is_candidate],
            concat_ranges(group_starts[is_deferred], sizes[is_deferred]),
        )

    @property
    def _stretches_at_once(self) -> int:
        return max(2, int(self.run_suffixes * self.layout.density / 8))


def _later_document_mask(spans: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    group_starts = np.flatnonzero(is_group_start)
    return spans["doc_id"] > np.repeat(
        np.minimum.reduceat(spans["doc_id"], group_starts),
        np.diff(group_starts, append=len(spans)),
    )


def _split_into_slices(rows: DataFrame, window: int) -> DataFrame:
    """Split texts into ``(doc_id, variant, start, text)`` slices that overlap so each window is in exactly one."""
    binary_docs = rows.select(
        "doc_id", "variant", frames.text().cast("binary").alias("text")
    )
    eligible_docs = binary_docs.filter(
        F.col("doc_id").isNotNull() & (F.length("text") >= window)
    )
    starts = F.explode(
        F.sequence(
            F.lit(0),
            F.greatest(F.length("text") - window, F.lit(0)),
            F.lit(_SLICE_BYTES),
        )
    )
    text_slice = F.substring(
        "text", F.col("start") + 1, F.lit(_SLICE_BYTES + window - 1)
    )
    return eligible_docs.withColumn("start", starts).select(
        "doc_id", "variant", "start", text_slice.alias("text")
    )


def _anchored_suffixes(
    layout: SuffixLayout, part: int, n_parts: int, batches: Batches
) -> Iterator[Suffixes]:
    return (
        layout.anchored(batch, part, n_parts)
        for batch in split_batches_by_bytes(batches, _SCAN_BATCH_BYTES)
    )


def _window_suffixes(layout: SuffixLayout, batches: Batches) -> Iterator[Suffixes]:
    for batch in batches:
        for encoded_run in batch["data"].to_pylist():
            yield layout.windows(Suffixes.decoded(encoded_run, layout.width))


def _result_columns() -> dict[str, Column]:
    starts, ends = (
        F.coalesce(name, F.array().cast("array<int>")) for name in ("starts", "ends")
    )
    original_text = F.col("row.text").cast("string")
    original_bytes = F.coalesce(original_text, F.lit("")).cast("binary")

    def strip_spans(max_shift: int) -> Column:
        """Concatenate the gaps between spans, moving each end inward by up to ``max_shift`` to a UTF-8 boundary."""

        def align_to_char_boundary(data: Column, position: Column, step: int) -> Column:
            positions = [position + step * shift for shift in range(max_shift + 1)]
            continuation_flags = [
                F.substring(data, pos + 1, F.lit(1)).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )
                for pos in positions
            ]
            return F.coalesce(
                *(
                    F.when(~is_continuation, pos)
                    for is_continuation, pos in zip(continuation_flags[:-1], positions)
                ),
                positions[-1],
            )

        def concat_gaps(data: Column) -> Column:
            def extract_gap(start: Column, end: Column) -> Column:
                start = align_to_char_boundary(data, start, 1)
                end = align_to_char_boundary(data, end, -1)
                return F.substring(
                    data, start + 1, F.greatest(end - start, F.lit(0))
                ).cast("string")

            return F.array_join(
                F.zip_with(
                    F.array_prepend(ends, 0),
                    F.array_append(starts, F.length(data)),
                    extract_gap,
                ),
                "",
            )

        return F.when(
            F.size(starts) > 0, frames.let(original_bytes, concat_gaps)
        ).otherwise(original_text)

    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return {
        "text": strip_spans(3),
        "kept_bytes": F.coalesce(strip_spans(0), F.lit("")).cast("binary"),
        "removed_spans": spans,
        "n_bytes": F.length(original_bytes).cast("long"),
        "n_removed": n_removed,
    }
