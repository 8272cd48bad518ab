"""Vectorized whitespace splitting for batches of text, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastemine.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    to_binary_array,
    span_mask,
    flatten_binary_column,
    lengths_to_offsets,
    sliding_byte_view,
    concat_ranges,
    mix64,
)

SPACE = 0x20


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Maximal runs of non-whitespace bytes. Text ``i`` contains words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_ascii: bool = False) -> Words:
        """Split ``texts`` into words. A null text has no words."""
        data, text_offsets = flatten_binary_column(texts)
        # Insert a space before each text and after the last one so that no word spans two texts.
        data = np.insert(data, text_offsets, SPACE)
        if lower_ascii:
            data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
        whitespace_mask = is_whitespace(data)
        boundaries = np.flatnonzero(whitespace_mask[1:] != whitespace_mask[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        blocks = sliding_byte_view(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = (
            mix64(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks)
        extra_blocks = (
            blocks[self.starts[word_indices] + block_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(extra_blocks) + block_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes)

    def joined(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[memoryview, np.ndarray]:
        """Concatenate the selected words, each followed by one space, and return the bytes and word offsets."""
        starts = self.starts[selection]
        ends = self.ends[selection] + 1
        data = self.data[span_mask(len(self.data), starts, ends)]
        offsets = lengths_to_offsets(ends - starts)
        data[offsets[1:] - 1] = SPACE
        return data.data, offsets


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe chunk boundaries over every position in UTF-8 text, including its end.

    A boundary falls before ASCII whitespace that follows a non-whitespace character, and before a comma or period that
    follows a-z. No match of a GPT-2-style pre-tokenizer regex crosses such a position or looks past it.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes = data[:-1]
    next_bytes = data[1:]
    is_boundary[1 : len(data)] = is_whitespace(next_bytes) & (prev_bytes > SPACE)
    # Non-ASCII whitespace is either two bytes starting with 0xC2, or three starting with 0xE1, 0xE2 or 0xE3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    punctuation = np.flatnonzero((next_bytes == ord(",")) | (next_bytes == ord(".")))
    is_boundary[punctuation + 1] = (prev_bytes[punctuation] >= ord("a")) & (
        prev_bytes[punctuation] <= ord("z")
    )
    return is_boundary


def dictionary_encode_chunks(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ``safe_split_mask`` boundaries and deduplicate the chunks, so each is tokenized only once.

    Returns the distinct chunks as strings, each chunk's dictionary index, and each text's offset into those indices.
    """
    data, text_offsets = flatten_binary_column(texts)
    is_boundary = safe_split_mask(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary.view(pa.string()),
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def expand_codes(
    lists: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``codes[offsets[0] : offsets[-1]]`` in ``lists``; return the flattened values and remapped offsets."""
    expanded = lists.take(codes[offsets[0] : offsets[-1]])
    return expanded.flatten().to_numpy(), expanded.offsets.to_numpy()[
        offsets - offsets[0]
    ].astype(np.int64)
