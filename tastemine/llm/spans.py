"""Utilities for merging the document spans that an operator has flagged and joining them back to their documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.llm.arrays import (
    batch_by_size,
    changes,
    span_mask,
    flatten_list_column,
    to_list_array,
    segment_ids,
    mix64,
)
from tastemine.llm.parcels import Batches, pack, apply_per_bucket, unpack

# A half-open range of bytes or words in the text identified by ``(doc_id, variant)``.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("end", "<i4")]
)

_SPAN_LISTS_SCHEMA = "doc_id long, variant long, starts array<int>, ends array<int>"
_MAX_BUFFERED_SPANS = 2**20


def build_spans(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build ``SPAN_DTYPE`` records for the given rows of a batch with ``doc_id`` and ``variant`` columns."""
    spans = np.empty(len(row_indices), SPAN_DTYPE)
    spans["doc_id"], spans["variant"] = (
        batch["doc_id"].to_numpy()[row_indices],
        batch["variant"].to_numpy()[row_indices],
    )
    spans["start"], spans["end"] = starts, ends
    return spans


def union(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by document and start."""
    if not len(spans):
        return spans
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc_id"])))
    doc_offsets = np.cumsum(changes(spans["doc_id"], spans["variant"])) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        np.append(True, doc_offsets[1:] + spans["start"][1:] > running_max_end[:-1])
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def pack_spans(kind: int, spans: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Merge ``spans`` and pack them into parcels, hash-partitioned so that a document's spans share one bucket."""
    spans = union(spans)
    keys = (spans["doc_id"] ^ spans["variant"]).view(np.uint64)
    return pack(kind, spans, mix64(keys) % np.uint64(n_buckets))


def with_spans(
    docs: DataFrame, parcels: DataFrame, kind: int, n_buckets: int, how: str = "left"
) -> DataFrame:
    """Join the merged spans of one ``kind`` to ``docs`` on ``(doc_id, variant)``, adding ``starts`` and ``ends``."""
    spans_df = apply_per_bucket(
        parcels.filter(F.col("kind") == kind),
        n_buckets,
        _group_spans_by_document,
        _SPAN_LISTS_SCHEMA,
    )
    # Spark cannot estimate the size of Python output, so hint a sort-merge join to avoid an unsafe broadcast.
    return docs.join(spans_df.hint("merge"), ["doc_id", "variant"], how)


def absolute_span_bounds(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the starts and ends added by ``with_spans`` to positions in a batch whose rows start at ``offsets``."""
    starts, list_offsets = flatten_list_column(batch["starts"])
    row_offsets = offsets[segment_ids(np.diff(list_offsets))]
    return starts + row_offsets, flatten_list_column(batch["ends"])[0] + row_offsets


def uncovered_mask(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the batch positions that no span covers, and the row offsets after applying that mask."""
    starts, ends = absolute_span_bounds(batch, offsets)
    n_removed_before = np.append(0, np.cumsum(ends - starts))[
        np.searchsorted(starts, offsets)
    ]
    return ~span_mask(offsets[-1], starts, ends), offsets - n_removed_before


def _group_spans_by_document(batches: Batches) -> Batches:
    spans = np.empty(0, SPAN_DTYPE)
    for span_arrays in batch_by_size(
        (unpack(batch, SPAN_DTYPE) for batch in batches), _MAX_BUFFERED_SPANS
    ):
        spans = union(np.concatenate([spans, *span_arrays]))
    doc_starts = np.flatnonzero(changes(spans["doc_id"], spans["variant"]))
    offsets = np.append(doc_starts, len(spans))
    yield pa.record_batch(
        {
            "doc_id": spans["doc_id"][doc_starts],
            "variant": spans["variant"][doc_starts],
            "starts": to_list_array(spans["start"], offsets),
            "ends": to_list_array(spans["end"], offsets),
        }
    )
