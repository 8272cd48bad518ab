"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

Texts are split into pre-tokens, referred to here as words. Each block of texts is dictionary-encoded: it stores a
dictionary index per word position and sends only its distinct words to a global shuffle. Each word is encoded there,
and its token ids are joined back to the requesting blocks, which reassemble their texts by position. A word is
therefore shuffled once per block regardless of its frequency. Decoding joins the ids to a vocabulary-sized lookup table
of token bytes, which is broadcast and joined batch by batch without a shuffle.

The shuffle is routed by a ``ButterflyRouter``, so that messages stay large regardless of the number of tasks. Each
intermediate task deduplicates the requested words, forwards them, and relays the ids back to every requester. This
limits the fan-in for a frequent word to a few hundred senders per task.

Edge cases: a null text is treated as empty and produces no ids. Null ids decode to empty bytes, and an
out-of-vocabulary id decodes to U+FFFD. Rows are processed independently, so duplicate rows and null document ids are
preserved. Texts and words are never truncated, and empty input produces empty output. Encoding ignores other columns;
decoding preserves them, except that an existing ``decoded`` column is overwritten.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from tastemine.llm import frames
from tastemine.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    changes,
    flatten_binary_column,
    to_list_array,
    lengths_to_offsets,
    chunk_ranges,
)
from tastemine.llm.parcels import Batches, ButterflyRouter
from tastemine.llm.tokenizing import sanitized_text
from tastemine.llm.words import Words, dictionary_encode_chunks, expand_codes

# GPT-2 pre-tokenization pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 4 * 2**20
# Maximum number of tasks that one block or task sends words to. Two hops cover 500 GB, and three cover 140 TB.
FAN_OUT = 256
_BLOCKS_PER_TASK = 2

# Request phase: a row with a ``block`` id holds that block's positions; other rows hold words requested by ``sender``.
# Response phase: each row returns the words' token ids to the requesting block or task.
_ROUTED_SCHEMA = pa.schema(
    [
        ("task", pa.int32()),
        ("block", pa.int64()),
        ("sender", pa.int64()),
        ("sizes", pa.binary()),
        ("data", pa.binary()),
    ]
)
_NO_BLOCK = -1
# 2**16 divided by the golden ratio (Fibonacci hashing). Spreads a partition's blocks evenly over any number of tasks.
_BLOCK_STRIDE = 40_503
_ENCODED_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
)
_SPLIT_BATCH_SIZE = 2**15
_DECODE_BATCH_SIZE = 2**18


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Load a vocabulary file in which each line holds a Base64 token and its rank, which is also its token id."""
    with open(ranks_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} lacks a token for some byte")
    return ranks


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no pair is in the vocabulary."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        # Skip stale entries where either part has since been merged. An absorbed part has its end set to 0.
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(word[previous[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Tokenize each row into ``(doc_id, n_tokens, ids)``, with ``ids`` packed as little-endian uint32 values.

    ``block_bytes`` and ``fan_out`` only affect how the work is partitioned, not the result.
    """
    spark = docs.sparkSession
    routed_schema = from_arrow_schema(_ROUTED_SCHEMA)
    n_bytes = frames.total_text_bytes(docs)
    route = ButterflyRouter.over(
        frames.compute_num_partitions(spark, n_bytes, _BLOCKS_PER_TASK * block_bytes),
        fan_out,
    )
    block_bytes = min(block_bytes, n_bytes // route.n_tasks + 1)
    vocabulary = spark.sparkContext.broadcast(ranks)

    def shuffle_by_task(df: DataFrame) -> GroupedData:
        return df.repartitionById(route.n_tasks, "task").groupBy("task", "block")

    def resolve_requests(requests: GroupedData, hop: int) -> GroupedData:
        if hop == len(route.bases):
            return shuffle_by_task(
                requests.applyInArrow(
                    lambda rows: _encode_bucket(vocabulary, route, rows), routed_schema
                )
            )
        forwarded = shuffle_by_task(
            requests.applyInArrow(
                lambda rows: _forward_requests(route, hop, rows), routed_schema
            )
        )
        cogrouped = requests.cogroup(resolve_requests(forwarded, hop + 1))
        return shuffle_by_task(
            cogrouped.applyInArrow(
                lambda rows, answers: _relay_responses(route, hop, rows, answers),
                routed_schema,
            )
        )

    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts = (
        frames.repartition_if_small(docs)
        .select(frames.doc_id(), sanitized_text())
        .sortWithinPartitions("doc_id", "text")
    )
    # Both sides of the cogroup reuse this shuffle, so the positions are written once and never reshuffled.
    exploded = shuffle_by_task(
        texts.mapInArrow(partial(_split_into_blocks, block_bytes, route), routed_schema)
    )
    return exploded.cogroup(resolve_requests(exploded, 1)).applyInArrow(
        _reassemble_documents, from_arrow_schema(_ENCODED_SCHEMA)
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace the ``ids`` column produced by ``encode`` with a ``decoded`` column of the corresponding bytes."""
    token_bytes = pa.table(
        {
            "id": pa.array(ranks.values(), pa.uint32()),
            "token": pa.array(ranks, pa.binary()),
        }
    )
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(token_bytes)

    @F.arrow_udf(BinaryType())
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _join_tokens(ids, broadcast_tokens.value)

    return encoded.withColumn("decoded", decode_ids("ids")).drop("ids")


def _split_into_blocks(
    block_bytes: int, route: ButterflyRouter, batches: Batches
) -> Batches:
    for block_index, batch in enumerate(split_batches_by_bytes(batches, block_bytes)):
        yield from _build_block_rows(
            route, TaskContext.get().partitionId() << 32 | block_index, batch
        ).to_batches()


def _build_block_rows(
    route: ButterflyRouter, block_id: int, texts: pa.RecordBatch
) -> pa.Table:
    """Build the block's positions row and the request rows for its distinct words."""
    owner_task, (words, codes, offsets) = _task_for_block(
        block_id, route.n_tasks
    ), _dictionary_encode_words(texts["text"])
    tasks = _next_hop_tasks(route, 0, owner_task, words)
    doc_ids = texts["doc_id"].fill_null(0).to_numpy()
    null_mask = np.asarray(texts["doc_id"].is_null())
    header = np.concatenate(
        [[len(texts)], doc_ids, null_mask, np.diff(offsets), tasks % route.bases[0]]
    )
    positions = pa.table(
        [
            [owner_task],
            [block_id],
            [block_id],
            [_compress_ints(header)],
            [_compress_ints(codes)],
        ],
        schema=_ROUTED_SCHEMA,
    )
    return pa.concat_tables([positions, _build_requests(block_id, words, tasks)])


def _next_hop_tasks(
    route: ButterflyRouter, hop: int, task: int, words: pa.Array
) -> np.ndarray:
    data, offsets = flatten_binary_column(words)
    hashes = Words(data, offsets[:-1], offsets[1:], np.array([0, len(words)])).hashes()
    return route.step(hop, task, (hashes % np.uint64(route.n_tasks)).view(np.int64))


def _build_requests(sender: int, words: pa.Array, tasks: np.ndarray) -> pa.Table:
    """Build one request row per destination task, preserving the order of its words."""
    order = np.argsort(tasks, kind="stable")
    (data, offsets), tasks = flatten_binary_column(words.take(order)), tasks[order]
    starts = np.flatnonzero(changes(tasks))
    ranges = list(pairwise([*starts, len(tasks)]))
    sizes = [
        _compress_ints(np.diff(offsets[start : end + 1]).astype(np.int32))
        for start, end in ranges
    ]
    payloads = [
        _compress_ints(data[offsets[start] : offsets[end]]) for start, end in ranges
    ]
    return pa.table(
        [
            tasks[starts],
            [_NO_BLOCK] * len(ranges),
            [sender] * len(ranges),
            sizes,
            payloads,
        ],
        schema=_ROUTED_SCHEMA,
    )


def _task_for_block(block_id: int | np.ndarray, n_tasks: int) -> int | np.ndarray:
    partition_id, block_index = divmod(block_id, 2**32)
    return (
        partition_id + block_index * _BLOCK_STRIDE % 2**16 * n_tasks // 2**16
    ) % n_tasks


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index at each position, and each text's offset into those indices."""
    split = regex.compile(SPLIT_PATTERN).findall
    chunks, chunk_codes, offsets = dictionary_encode_chunks(texts)
    word_arrays = [pa.array([], pa.string())]
    n_words = []
    for start in range(0, len(chunks), _SPLIT_BATCH_SIZE):
        matches = list(map(split, chunks.slice(start, _SPLIT_BATCH_SIZE).to_pylist()))
        word_arrays.append(pa.array(chain.from_iterable(matches), pa.string()))
        n_words += map(len, matches)
    words = pa.concat_arrays(word_arrays).dictionary_encode()
    chunk_words = to_list_array(
        words.indices.to_numpy(), lengths_to_offsets(np.array(n_words, np.int64))
    )
    return words.dictionary, *expand_codes(chunk_words, chunk_codes, offsets)


@dataclass(frozen=True)
class _Requests:
    """Requests received by ``task``. ``senders[i]`` requested the ``words`` at ``codes[offsets[i] : offsets[i + 1]]``."""

    task: int
    senders: np.ndarray
    words: pa.Array
    codes: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, request_rows: pa.Table) -> _Requests:
        """Parse request rows. Word order is independent of row order, so responses can omit the words themselves."""
        request_rows = request_rows.sort_by("sender")
        sizes, data = (
            _decompress_int_arrays(request_rows[name]) for name in ("sizes", "data")
        )
        words = to_binary_array(
            np.concatenate(data), lengths_to_offsets(np.concatenate(sizes))
        ).dictionary_encode()
        offsets = lengths_to_offsets(
            np.array([len(word_sizes) for word_sizes in sizes])
        )
        return cls(
            request_rows["task"][0].as_py(),
            request_rows["sender"].to_numpy(),
            words.dictionary,
            words.indices,
            offsets,
        )

    def answer(self, route: ButterflyRouter, hop: int, word_ids: pa.Array) -> pa.Table:
        """Build a response row with the token ids for each sender. Senders are blocks at hop 1 and tasks after that."""
        ids = word_ids.take(self.codes)
        responses = [ids[start:end] for start, end in pairwise(self.offsets)]
        n_ids = [
            _compress_ints(response.value_lengths().to_numpy())
            for response in responses
        ]
        flat_ids = [
            _compress_ints(response.flatten().to_numpy()) for response in responses
        ]
        if hop == 1:
            tasks = _task_for_block(self.senders, route.n_tasks)
            blocks = self.senders
        else:
            tasks = self.senders
            blocks = np.full(len(responses), _NO_BLOCK)
        return pa.table(
            [tasks, blocks, np.full(len(responses), self.task), n_ids, flat_ids],
            schema=_ROUTED_SCHEMA,
        )


def _is_positions_group(rows: pa.Table) -> bool:
    return rows["block"][0].as_py() != _NO_BLOCK


def _forward_requests(
    route: ButterflyRouter, hop: int, request_rows: pa.Table
) -> pa.Table:
    if _is_positions_group(request_rows):
        return _ROUTED_SCHEMA.empty_table()
    requests = _Requests.of(request_rows)
    return _build_requests(
        requests.task,
        requests.words,
        _next_hop_tasks(route, hop, requests.task, requests.words),
    )


def _encode_bucket(
    vocabulary: Broadcast, route: ButterflyRouter, request_rows: pa.Table
) -> pa.Table:
    if _is_positions_group(request_rows):
        return _ROUTED_SCHEMA.empty_table()
    requests = _Requests.of(request_rows)
    encoded = [
        encode_word(word, vocabulary.value) for word in requests.words.to_pylist()
    ]
    return requests.answer(
        route, len(route.bases), pa.array(encoded, pa.list_(pa.int32()))
    )


def _relay_responses(
    route: ButterflyRouter, hop: int, request_rows: pa.Table, answers: pa.Table
) -> pa.Table:
    if _is_positions_group(request_rows):
        return _ROUTED_SCHEMA.empty_table()
    requests = _Requests.of(request_rows)
    return requests.answer(
        route,
        hop,
        _restore_word_order(
            answers, _next_hop_tasks(route, hop, requests.task, requests.words)
        ),
    )


def _restore_word_order(answers: pa.Table, tasks: np.ndarray) -> pa.Array:
    """Return the token ids of the words that ``_build_requests`` sent to ``tasks``, in the original word order."""
    answers = answers.sort_by("sender")
    n_ids, ids = (
        np.concatenate([np.zeros(0, np.int32), *_decompress_int_arrays(answers[name])])
        for name in ("sizes", "data")
    )
    return to_list_array(ids, lengths_to_offsets(n_ids)).take(
        np.argsort(np.argsort(tasks, kind="stable"))
    )


def _reassemble_documents(positions: pa.Table, answers: pa.Table) -> pa.Table:
    if not _is_positions_group(positions):
        return _ENCODED_SCHEMA.empty_table()
    (header,), (codes,) = _decompress_int_arrays(
        positions["sizes"]
    ), _decompress_int_arrays(positions["data"])
    doc_ids, null_mask, n_words, tasks = np.split(
        header[1:], header[0] * np.arange(1, 4)
    )
    ids, offsets = expand_codes(
        _restore_word_order(answers, tasks), codes, lengths_to_offsets(n_words)
    )
    columns = [
        pa.array(doc_ids, mask=null_mask > 0),
        np.diff(offsets),
        to_binary_array(ids.astype("<u4"), offsets),
    ]
    return pa.table(columns, schema=_ENCODED_SCHEMA)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that the high-order bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    blocks = [values.dtype.str.encode()]
    for plane in planes:
        blocks += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*blocks, compressor.flush()])


def _decompress_int_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    arrays = []
    for compressed in column.to_pylist():
        dtype = np.dtype(compressed[:3].decode())
        planes = np.frombuffer(decompress(compressed[3:]), np.uint8).reshape(
            dtype.itemsize, -1
        )
        arrays.append(planes.T.flatten().view(dtype))
    return arrays


def _join_tokens(column: pa.Array, token_bytes: pa.Table) -> pa.Array:
    """Hash join each row's ids with the token lookup table and concatenate the matching bytes."""
    data, offsets = flatten_binary_column(column)
    if (offsets % 4).any():
        raise ValueError("ids must take four bytes each")
    ids = data.view("<u4")
    offsets = offsets // 4
    decoded_chunks = [pa.array([], pa.binary())]
    for start, end in chunk_ranges(offsets, _DECODE_BATCH_SIZE):
        matches = pc.index_in(ids[offsets[start] : offsets[end]], token_bytes["id"])
        token_data, token_offsets = flatten_binary_column(
            token_bytes["token"]
            .take(matches)
            .fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        decoded_chunks.append(
            to_binary_array(
                token_data, token_offsets[offsets[start : end + 1] - offsets[start]]
            )
        )
    return pa.concat_arrays(decoded_chunks)
