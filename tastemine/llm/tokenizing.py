"""Tokenization with a ``tokenizers`` file, shared by the operators that pack or store token ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tastemine.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    flatten_binary_column,
    to_list_array,
    lengths_to_offsets,
    chunk_ranges,
)
from tastemine.llm.frames import broadcast, text
from tastemine.llm.parcels import Batches
from tastemine.llm.words import dictionary_encode_chunks, expand_codes, safe_split_mask

# Words are deduplicated within batches of this size, so each is encoded only once per batch.
_SHARED_BYTES = 16 * 2**20
_OUTPUT_BATCH_BYTES = 2**20
# A space followed by Latin letters, which is always exactly one match of the pre-tokenizer regex.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"
_CHUNKS_PER_STRING = 32
_STRINGS_PER_CALL = 16
# Matches a byte-level token that contains spaces only in its leading whitespace.
_SINGLE_WORD_PATTERN = re.compile("(?:[ĠĉĊč]|Âł)*[^Ġ]*")

# A batch of rows, their concatenated token ids, and each row's offset into those ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def sanitized_text() -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text()).alias("text")


class TextEncoder:
    """Tokenizes whole texts and appends ``end_id`` to each. Special token strings are encoded as ordinary text."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(end_id, *vocabulary.values()) + 1
        self._by_chunks = _is_plain_byte_level(self._tokenizer)
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so executors do not need the tokenizer file. Its size is bounded by the vocabulary."""
        return broadcast(spark, self)

    def encode(self, batches: Batches) -> Iterator[EncodedBatch]:
        """Tokenize the ``text`` column, yielding one batch per megabyte or so of text."""
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer.encode_special_tokens = True
        encode_batch = self._encode_by_chunks if self._by_chunks else self._encode_whole
        for batch in split_batches_by_bytes(batches, _SHARED_BYTES):
            for rows, ids, offsets in encode_batch(batch):
                yield rows, np.insert(
                    ids, offsets[1:], self.end_id
                ), offsets + np.arange(len(offsets))

    def _encode_whole(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        for rows in split_batches_by_bytes([batch], _OUTPUT_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                rows["text"].to_pylist(), add_special_tokens=False
            )
            yield rows, _concat_token_ids(encodings), lengths_to_offsets(
                np.array([len(encoding) for encoding in encodings])
            )

    def _encode_by_chunks(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        chunks, codes, offsets = dictionary_encode_chunks(batch["text"])
        chunk_token_ids = self._encode_chunks(chunks)
        for start, end in chunk_ranges(
            flatten_binary_column(batch["text"])[1], _OUTPUT_BATCH_BYTES
        ):
            yield batch.slice(start, end - start), *expand_codes(
                chunk_token_ids, codes, offsets[start : end + 1]
            )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk. Most chunks are a single plain word and skip the pre-tokenizer regex."""
        is_word = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._encode_strung(chunks.filter(is_word != use_regex), use_regex)
            for use_regex in (False, True)
        ]
        indices = (
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _encode_strung(self, chunks: pa.Array, use_regex: bool) -> pa.Array:
        """Tokenize chunks, concatenating them where safe, which is much faster than encoding them one by one."""
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=use_regex
        )
        data, offsets = flatten_binary_column(chunks)
        is_string_boundary = ~safe_split_mask(data)[offsets]
        is_string_boundary[::_CHUNKS_PER_STRING] = True
        strings = to_binary_array(data, offsets[is_string_boundary]).view(pa.string())
        id_arrays = [np.zeros(0, np.int32)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            string_batch = strings.slice(start, _STRINGS_PER_CALL).to_pylist()
            id_arrays.append(
                _concat_token_ids(
                    self._tokenizer.encode_batch_fast(
                        string_batch, add_special_tokens=False
                    )
                )
            )
        ids = np.concatenate(id_arrays)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _concat_token_ids(encodings: list) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the text's bytes exactly and never cross a ``safe_split_mask`` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and all(
            map(
                _SINGLE_WORD_PATTERN.fullmatch,
                tokenizer.get_vocab(with_added_tokens=False),
            )
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
