"""Write and read a tokenized corpus as range-coded files.

Documents are sorted by ascending ``doc_id`` across shards, with one file per shard. A shard is a sequence of blocks of
whole documents, each in the ``range_coder`` format. Parquet is only the container, with one row per block: its shard,
its token offset within the shard, its document ids and lengths, and its encoded bytes. This lets Spark write to any
file system and commit each file exactly once, and lets readers split files at any block or list them without decoding.

Edge cases: null text is treated as empty and encodes to just the end id. Every row is written; rows that share an id
are ordered by text hash, and null ids sort last. A very long text is never split, so its block grows to fit. Other
columns are ignored, and empty input produces files that read back as an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemine.llm.arrays import batch_by_size, to_binary_array, lengths_to_offsets
from tastemine.llm.frames import doc_id, compute_num_partitions, total_text_bytes
from tastemine.llm.parcels import Batches
from tastemine.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tastemine.llm.tokenizing import TextEncoder, sanitized_text

BLOCK_TOKENS = 2**21
# Approximate maximum text size per file. Bounds each task's sort and the work to redo after an executor failure.
SHARD_BYTES = 2**30

_BLOCKS_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)
# Rows can be several megabytes, so the Parquet writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    n_shards: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to ``path``, which must not already exist.

    ``n_shards`` defaults to one per ``shard_bytes`` of text, with the session's shuffle partition count as the
    minimum. Each task holds one block in memory at a time.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_file, end_id).broadcast(spark)
    n_shards = n_shards or compute_num_partitions(
        spark, total_text_bytes(docs), shard_bytes
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    shards = docs.select(doc_id(), sanitized_text()).repartitionByRange(
        n_shards, *sort_keys
    )
    encode_partition = partial(_write_blocks, encoder, block_tokens)
    blocks = shards.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, from_arrow_schema(_BLOCKS_SCHEMA)
    )
    blocks.write.mode("errorifexists").options(**_WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``(doc_id, start, n_tokens, ids)`` row per document. A corrupt block fails the read.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(from_arrow_schema(_BLOCKS_SCHEMA)).parquet(path)
    # This has only one row per file, so the unpartitioned window and the broadcast both stay small.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias(
        "before"
    )
    joined = blocks.join(
        F.broadcast(shard_sizes.select("shard", shard_offset)), "shard"
    )
    with_global_offsets = joined.selectExpr(
        "start + before AS start", "doc_ids", "lengths", "data"
    )
    return with_global_offsets.mapInArrow(
        _read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_blocks(encoder: Broadcast, block_tokens: int, batches: Batches) -> Batches:
    shard, start = TaskContext.get().partitionId(), 0
    for parts in batch_by_size(
        encoder.value.encode(batches), block_tokens, lambda part: len(part[1])
    ):
        token_ids = np.concatenate([ids for _, ids, _ in parts])
        doc_ids = [
            document_id
            for rows, _, _ in parts
            for document_id in rows["doc_id"].to_pylist()
        ]
        lengths = np.concatenate([np.diff(offsets) for _, _, offsets in parts])
        block = [
            shard,
            start,
            len(token_ids),
            doc_ids,
            lengths,
            encode_block(token_ids, encoder.value.n_ids),
        ]
        yield pa.record_batch([[value] for value in block], _BLOCKS_SCHEMA)
        start += len(token_ids)


def _read_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start, doc_ids, lengths, data in zip(*batch.columns):
            token_ids = decode_block(data.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(token_ids):
                raise CorruptBlockError(
                    "the documents' lengths do not add up to their block"
                )
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                to_binary_array(token_ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
