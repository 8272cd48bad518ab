"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard's
binary codes and searches them for one block of queries. A query expands its Hamming radius until any vector better than
its current k-th result would very likely fall within it, so the radius is small for clustered data and large otherwise.
Every code within the radius is retrieved and reranked on the original floats, and the per-shard results are merged.

Two optimizations keep the radius small. Each shard is indexed in bands of vectors with similar norms, each with its own
radius, so a few high-norm vectors only widen the search within their band. With multiple shards, a first pass
(``is_glance``) also scores only the codes that match the query exactly on some substring. Its k-th best score across
all shards becomes every shard's initial score threshold (the ``bar`` column), so a shard does not need a wide search to
find k results of its own.

Edge cases: a row is skipped if its id or vector is null, or if the vector is empty, all zeros, or contains a null or
non-finite component. Vectors of different dimensions are searched separately. Ties are broken by the smaller id. Rows
with the same id count as one item, which is scored by its best vector and is never its own neighbour. Other columns are
ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.llm.frames import materialize_with_stats
from tastemine.llm.hamming import BinaryCoder, MultiIndex, Probe, norms
from tastemine.llm.parcels import Batches
from tastemine.operators.ranking import top_k
from tastemine.session import run_concurrently

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
# A band holds the vectors whose norm is at least this fraction of its largest norm, subject to a minimum row count.
_BAND_NORM_RATIO = 0.9
_BAND_ROWS = 32


@dataclass(frozen=True)
class HashingOptions:
    """Options for building and searching the index."""

    substrings: int = 12
    substring_bits: int = 12
    # Extra radius beyond the k-th neighbour's expected distance, in standard deviations. Higher values improve recall.
    margin: float = 1.0
    # Maximum number of vectors sampled to fit the rotations. All vectors are indexed.
    sample_rows: int = 4096
    # Approximate maximum number of vectors and queries per task.
    shard_rows: int = 32_768
    block_queries: int = 8192


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    options: HashingOptions = HashingOptions(),
    touched: Accumulator | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` vectors, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. ``score`` is the inner product in double precision. The
    ``touched`` accumulator counts the codes compared with the queries, which measures how well the index prunes.
    """
    spark, vectors, queries = (
        vectors.sparkSession,
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
    )
    row_hash = F.xxhash64("vec_id", "embedding")
    sample_df = vectors.orderBy(row_hash).limit(options.sample_rows)
    n_vectors, n_queries, sample = run_concurrently(
        spark, vectors.count, queries.count, sample_df.toArrow
    )
    if not (n_vectors and n_queries):
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    coder = _fit_coder(
        _to_embedding_matrix(max(_group_by_dimension(sample), key=len)), options
    )
    n_shards = math.ceil(n_vectors / options.shard_rows)
    n_blocks = max(
        math.ceil(n_queries / options.block_queries),
        spark.sparkContext.defaultParallelism // n_shards,
    )

    def assign_tiles(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        return df.select("*", shard.alias("shard"), block.alias("block"))

    def search(query_df: DataFrame, is_glance: bool) -> DataFrame:
        shards = assign_tiles(
            vectors.distinct(),
            F.pmod(row_hash, F.lit(n_shards)),
            _explode_range(n_blocks),
        )
        blocks = assign_tiles(
            query_df, _explode_range(n_shards), F.pmod(row_hash, F.lit(n_blocks))
        )
        tile_id = (F.col("shard") * n_blocks + F.col("block")).cast("int")
        tiles = shards.unionByName(blocks, allowMissingColumns=True).repartitionById(
            n_shards * n_blocks, tile_id
        )
        return tiles.mapInArrow(
            partial(_search_tile, coder, options, k, is_glance, touched),
            _MATCHES_SCHEMA,
        )

    def rank_matches(matches: DataFrame) -> DataFrame:
        best_scores = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        return top_k(best_scores, ["query_id"], [F.desc("score"), "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    query_df = queries.distinct().withColumn("bar", F.lit(-math.inf))
    if n_shards == 1:
        return rank_matches(search(query_df, is_glance=False))
    first_pass, _ = materialize_with_stats(
        rank_matches(search(query_df, is_glance=True))
    )
    min_scores = first_pass.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score"
    )
    query_df = (
        query_df.join(min_scores, "vec_id", "left")
        .withColumn("bar", F.coalesce("score", "bar"))
        .drop("score")
    )
    return rank_matches(
        search(query_df, is_glance=False).union(first_pass.drop("rank"))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _search_tile(
    coder: BinaryCoder,
    options: HashingOptions,
    k: int,
    is_glance: bool,
    touched: Accumulator | None,
    batches: Batches,
) -> Batches:
    """Search one shard for one block of queries, which are the rows with a non-null ``bar``.

    A separate coder is fitted for vectors whose dimension does not match ``coder``.
    """
    input_batches = list(batches)
    for table in (
        _group_by_dimension(pa.Table.from_batches(input_batches))
        if input_batches
        else ()
    ):
        vectors = table.filter(table["bar"].is_null())
        queries = table.filter(table["bar"].is_valid())
        if len(vectors) and len(queries):
            shard = _Shard(vectors, coder, options)
            yield shard.search(queries, k, is_glance)
            if touched is not None:
                touched.add(shard.n_touched)


def _group_by_dimension(table: pa.Table) -> Iterator[pa.Table]:
    dimensions = pc.list_value_length(table["embedding"]).to_numpy()
    return (
        table.filter(dimensions == dimension) for dimension in np.unique(dimensions)
    )


def _fit_coder(sample: np.ndarray, options: HashingOptions) -> BinaryCoder:
    return BinaryCoder.fit(
        sample[: options.sample_rows], options.substrings * options.substring_bits
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


class _Shard:
    """A partition of the vectors, split into bands by descending norm. Each band is indexed lazily on first use."""

    def __init__(self, table: pa.Table, coder: BinaryCoder, options: HashingOptions):
        ids = table["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(table)
        order = np.lexsort((ids, -norms(vectors)))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._options = options
        self._coder = (
            coder
            if len(coder.projection) == vectors.shape[1]
            else _fit_coder(self._vectors, options)
        )
        self._norms = norms(self._vectors)
        self._starts = [0]
        while (start := self._starts[-1]) < len(ids):
            n_similar_norms = np.count_nonzero(
                self._norms[start:] >= _BAND_NORM_RATIO * self._norms[start]
            )
            self._starts.append(start + max(n_similar_norms, _BAND_ROWS))
        self._indexes: list[MultiIndex] = []
        self.n_touched = 0

    def search(self, queries: pa.Table, k: int, is_glance: bool) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(queries)
        min_scores = queries["bar"].to_numpy()
        query_args = zip(
            query_ids,
            vectors,
            norms(vectors),
            self._index(0).codes(self._coder.bits(vectors)),
            min_scores,
        )
        ids, scores = zip(*(self._nearest(*args, k, is_glance) for args in query_args))
        query_ids = np.repeat(query_ids, [len(neighbor_ids) for neighbor_ids in ids])
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def _nearest(
        self,
        query_id: int,
        query: np.ndarray,
        norm: float,
        code: tuple,
        min_score: float,
        k: int,
        is_glance: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        step = self._options.substrings
        for band, start in enumerate(self._starts[:-1]):
            # Add a tolerance so that rounding cannot prune a vector that ties with min_score.
            upper_bound = norm * self._norms[start] * (1 + 1e-9)
            if upper_bound < min_score:
                break
            probe = Probe(self._index(band), *code)
            while probe.radius < (
                target_radius := (
                    step - 1 if is_glance else self._radius_for(min_score, upper_bound)
                )
            ):
                new_candidates = probe.widen(min(probe.radius + step, target_radius))
                rows = start + (probe.touched if is_glance else new_candidates)
                if len(rows):
                    # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
                    exact_scores = (self._vectors[rows] * query).sum(axis=1)
                    is_eligible = (exact_scores >= min_score) & (
                        self._ids[rows] != query_id
                    )
                    ids, scores = _top_k(
                        np.append(ids, self._ids[rows[is_eligible]]),
                        np.append(scores, exact_scores[is_eligible]),
                        k,
                    )
                    min_score = scores[-1] if len(ids) == k else min_score
            self.n_touched += len(probe.touched)
        return ids, scores

    def _index(self, band: int) -> MultiIndex:
        if band == len(self._indexes):
            bits = self._coder.bits(
                self._vectors[self._starts[band] : self._starts[band + 1]]
            )
            self._indexes.append(MultiIndex(bits, self._options.substring_bits))
        return self._indexes[band]

    def _radius_for(self, min_score: float, upper_bound: float) -> int:
        """Return the Hamming radius to search, given that two vectors differ in each bit with probability angle / pi."""
        n_bits = self._options.substrings * self._options.substring_bits
        p_flip = (
            math.acos(min(1.0, min_score / upper_bound)) / math.pi
            if min_score > 0
            else 1.0
        )
        return min(
            n_bits,
            math.ceil(
                n_bits * p_flip
                + self._options.margin * math.sqrt(n_bits * p_flip * (1 - p_flip))
            ),
        )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and the highest score of each, in descending score order."""
    order = np.lexsort((ids, -scores))
    if len(set(ids[order[:k]].tolist())) < min(k, len(ids)):
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return ids[order[:k]], scores[order[:k]]
