"""Suffix sort keys: extraction from text, sorting into runs, and front coding of the runs.

Sorting the suffix at every byte would move each byte about fifty times. Instead, every window of ``window`` bytes
selects an anchor: the position of its ``anchor``-byte substring with the lowest hash (a minimizer; Roberts et al.,
2004). Equal windows select equal anchors, and adjacent windows usually select the same one. The windows sharing an
anchor form a segment. Its key is the bytes from the anchor to the segment's end, then the bytes before the anchor, then
the length of that prefix plus one. The last byte is never zero, so zero-padded keys are equal only for equal segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tastemine.llm.arrays import (
    LOW_BYTE_MASKS,
    changes,
    flatten_binary_column,
    sliding_byte_view,
    segment_ids,
    concat_ranges,
    mix64,
)
from tastemine.llm.loser_tree import as_byte_strings
from tastemine.llm.spans import SPAN_DTYPE, build_spans

_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("length", "<i2"),
        ("shared", "<i2"),
    ]
)
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes: one zero-padded key per row of ``keys``, with its source text segment in ``spans``."""

    keys: np.ndarray
    spans: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[Suffixes]) -> Suffixes:
        """Concatenate ``parts`` into one batch."""
        return cls(
            np.concatenate([part.keys for part in parts]),
            np.concatenate([part.spans for part in parts]),
        )

    @classmethod
    def decoded(cls, encoded_run: bytes, width: int) -> Suffixes:
        """Decode a single value produced by ``front_coded``."""
        run = DecodedRuns.of([encoded_run], width)
        return cls(np.repeat(run.keys, run.counts, axis=0), run.spans)

    def __len__(self) -> int:
        return len(self.spans)

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at the given indices."""
        return Suffixes(self.keys.take(indices, axis=0), self.spans.take(indices))

    def sorted(self) -> Suffixes:
        """Return the suffixes sorted by key. A numeric presort on the first eight bytes speeds up the string sort."""
        prefix_order = np.argsort(self.keys.view(">u8")[:, 0].astype(np.uint64))
        return self.take(
            prefix_order[
                np.argsort(as_byte_strings(self.keys).take(prefix_order), kind="stable")
            ]
        )

    def shared_lengths(self) -> np.ndarray:
        """Return each key's longest common prefix (LCP) length with the previous key, or the full width if equal."""
        lcp = np.zeros(len(self), np.int16)
        mismatches = self.keys[1:] != self.keys[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp[1:] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, self.keys.shape[1]
        )
        return lcp

    def front_coded(self, offsets: np.ndarray) -> pa.Array:
        """Compress each run between ``offsets`` into one value, omitting the prefix each key shares with the previous."""
        entries = np.empty(len(self), _ENTRY_DTYPE)
        for name in ("doc_id", "variant", "start"):
            entries[name] = self.spans[name]
        entries["length"], entries["shared"] = (
            self.spans["end"] - self.spans["start"] + 1,
            self.shared_lengths(),
        )
        entries["shared"][offsets[:-1]] = 0
        compress = zstandard.ZstdCompressor(level=1).compress
        runs = []
        for start, end in pairwise(offsets.tolist()):
            # Transpose the entries into byte planes so that their constant bytes compress to almost nothing.
            header = compress(
                entries[start:end].view(np.uint8).reshape(end - start, -1).T.tobytes()
            )
            tails = self.keys[start:end][
                _tail_mask(entries[start:end], self.keys.shape[1])
            ]
            runs.append(len(header).to_bytes(4, "little") + header + compress(tails))
        return pa.array(runs, pa.binary())


@dataclass(frozen=True)
class DecodedRuns:
    """Runs with keys deduplicated per run: key ``i`` belongs to run ``runs[i]`` and has ``counts[i]`` ``spans``."""

    keys: np.ndarray
    shared: np.ndarray
    runs: np.ndarray
    counts: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, encoded_runs: Sequence[bytes], width: int) -> DecodedRuns:
        """Decode runs produced by ``Suffixes.front_coded``."""
        decompress = zstandard.ZstdDecompressor().decompress
        planes = []
        tails = []
        for run in map(memoryview, encoded_runs):
            header_end = 4 + int.from_bytes(run[:4], "little")
            planes.append(
                np.frombuffer(decompress(run[4:header_end]), np.uint8).reshape(
                    _ENTRY_DTYPE.itemsize, -1
                )
            )
            tails.append(decompress(run[header_end:]))
        entries = np.ascontiguousarray(np.hstack(planes).T).view(_ENTRY_DTYPE).ravel()
        spans = np.empty(len(entries), SPAN_DTYPE)
        for name in ("doc_id", "variant", "start"):
            spans[name] = entries[name]
        spans["end"] = entries["start"] + entries["length"] - 1

        distinct_rows = np.flatnonzero(entries["shared"] < width)
        entries = entries.take(distinct_rows)
        keys = np.zeros((len(distinct_rows), width), np.uint8)
        keys[_tail_mask(entries, width)] = np.frombuffer(b"".join(tails), np.uint8)
        lcp = entries["shared"].copy()
        _fill_prefixes(keys, lcp)
        run_ids = segment_ids(np.array([plane.shape[1] for plane in planes]))[
            distinct_rows
        ]
        return cls(keys, lcp, run_ids, np.diff(distinct_rows, append=len(spans)), spans)


@dataclass(frozen=True)
class SuffixLayout:
    """Byte lengths of the substrings to match (``window``) and of the minimizers within them (``anchor``)."""

    window: int
    anchor: int

    def __post_init__(self) -> None:
        if not (1 <= self.anchor <= self.window <= min(self.anchor + 254, 10_000)):
            raise ValueError(
                "the window must be at most 10,000 bytes long, and at most 254 longer than its anchor"
            )

    @property
    def width(self) -> int:
        """The maximum key length in bytes, rounded up to whole 64-bit words."""
        return (2 * self.window - self.anchor + 8) // 8 * 8

    @property
    def density(self) -> float:
        """The expected number of anchors per byte."""
        return 2 / (self.window - self.anchor + 2)

    def anchored(
        self, texts: pa.RecordBatch, part: int = 0, n_parts: int = 1
    ) -> Suffixes:
        """Extract the segments whose anchor hashes to partition ``part`` of ``n_parts``.

        ``texts`` has ``(doc_id, variant, start, text)`` rows, and each text must be at least one window long.
        """
        data, offsets = flatten_binary_column(texts["text"])
        minimizers = self._picks(data)
        window_ends = offsets[1:] - self.window + 1
        is_boundary = changes(minimizers)
        is_boundary[offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        minimizers = minimizers[boundaries[:-1]]
        in_partition = (minimizers >> np.uint64(32)).astype(np.uint32) % n_parts == part
        selected = np.flatnonzero((boundaries[:-1] < window_ends[rows]) & in_partition)
        rows = rows[selected]
        starts = boundaries[selected]
        ends = boundaries[selected + 1] + self.window - 1
        shift = (texts["start"].to_numpy() - offsets[:-1])[rows]
        keys = self._keys(
            data, starts, (minimizers[selected] & _POSITION_MASK).view(np.int64), ends
        )
        return Suffixes(keys, build_spans(texts, rows, starts + shift, ends + shift))

    def windows(self, segments: Suffixes) -> Suffixes:
        """Expand segments into one suffix per window, truncated to the window length."""
        lengths = (segments.spans["end"] - segments.spans["start"]).astype(np.int64)
        keys = segments.keys.ravel()
        starts = np.arange(len(segments)) * self.width
        ends = starts + lengths
        texts = self._keys(keys, starts, ends - keys[ends] + 1, ends).ravel()
        segment_indices = segment_ids(lengths - self.window + 1)
        window_offsets = concat_ranges(
            np.zeros_like(lengths), lengths - self.window + 1
        )
        spans = segments.spans.take(segment_indices)
        starts = starts[segment_indices] + window_offsets
        spans["start"] += window_offsets
        spans["end"] = spans["start"] + self.window
        return Suffixes(self._keys(texts, starts, starts, starts + self.window), spans)

    def _picks(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer, with its hash in the high 32 bits and its position in the low 32 bits."""
        words = (
            sliding_byte_view(np.append(data, np.zeros(self.window, np.uint8)), "<u8")
            & LOW_BYTE_MASKS[min(self.anchor, 8)]
        )
        words ^= words >> np.uint64(29)
        n_candidates = self.window - self.anchor + 1
        minimizers = np.zeros(len(data) + n_candidates, np.uint64)
        word_offsets = [*range(0, self.anchor - 8, 8), max(self.anchor - 8, 0)]
        for offset, multiplier in zip(
            word_offsets,
            mix64(np.arange(1, len(word_offsets) + 1, dtype=np.uint64)) | np.uint64(1),
        ):
            minimizers += words[offset : offset + len(minimizers)] * multiplier
        minimizers = minimizers & ~_POSITION_MASK | np.arange(
            len(minimizers), dtype=np.uint64
        )
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        return minimizers

    def _keys(
        self, data: np.ndarray, starts: np.ndarray, pivots: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Build one key per row from ``data[pivot:end]``, ``data[start:pivot]`` and the byte ``pivot - start + 1``."""
        rows = sliding_byte_view(
            np.append(np.zeros(self.width, np.uint8), data), f"V{self.width}"
        )
        prefix_masks = (
            np.tri(self.width + 1, self.width, -1, np.uint8) * np.uint8(255)
        ).view(np.uint64)
        n_words = self.width // 8
        suffix_lengths = ends - pivots
        lengths = ends - starts
        keys = rows[self.width + starts - suffix_lengths].view(np.uint64).reshape(
            -1, n_words
        ) & prefix_masks.take(lengths, axis=0)
        keys ^= (
            keys ^ rows[self.width + pivots].view(np.uint64).reshape(-1, n_words)
        ) & prefix_masks.take(suffix_lengths, axis=0)
        keys = keys.view(np.uint8)
        keys[np.arange(len(keys)), lengths] = pivots - starts + 1
        return keys


def _tail_mask(entries: np.ndarray, width: int) -> np.ndarray:
    positions = np.arange(width, dtype=np.int16)
    return (positions >= entries["shared"][:, None]) & (
        positions < entries["length"][:, None]
    )


def _fill_prefixes(keys: np.ndarray, lcp: np.ndarray) -> None:
    """Restore omitted prefixes in place by forward-filling each byte from the last row that stored it."""
    rows = np.arange(len(keys))
    for column in range(lcp.max(initial=0)):
        rows = rows[lcp[rows] > column]
        group_starts = np.flatnonzero(changes(rows - np.arange(len(rows))))
        keys[:, column][rows] = np.repeat(
            keys[:, column][rows[group_starts] - 1],
            np.diff(group_starts, append=len(rows)),
        )
