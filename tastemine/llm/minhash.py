"""Near-duplicate clustering with bottom-k MinHash sketches.

A single hash function maps each shingle to a 64-bit value, and a document's sketch is its k smallest values. An
inverted index over the sketches yields candidate pairs, the sketch of each pair's union filters them by estimated
similarity, and the full shingle sets verify each edge. Posting lists are never expanded into all of their pairs:

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that one is indexed.
2. Similar sketches share most of their values, so only a document's rarest values are indexed (prefix filtering). This
   keeps common boilerplate from producing long posting lists.
3. The members of each posting list are compared with its most typical member, which resolves a group of near
   duplicates in linear time.
4. If a list's other members still span several clusters, an exact similarity join runs on their full sets. It only
   generates cross-cluster pairs that pass the positional and bitmap filters.

There are no false positives. A true edge is missed only through sketch sampling error, with a probability of at most
``MISS_PROBABILITY``.

Edge cases: a null text or one without words has an empty set and matches nothing. A row with a null id also matches
nothing, and is kept. Rows with the same id are deduplicated to the one with the greatest text. Texts are never
truncated, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tastemine.llm import frames
from tastemine.llm.arrays import (
    GOLDEN_GAMMA,
    split_batches_by_bytes,
    changes,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    release_memory,
    mix64,
)
from tastemine.llm.parcels import Batches
from tastemine.llm.words import Words
from tastemine.operators.graph.components import connected_components
from tastemine.operators.ranking import top_k
from tastemine.operators.skew import skew_safe_semi_join, aggregate_for_skew_join
from tastemine.scratch import materialize_step
from tastemine.session import with_settings

THRESHOLD = 0.8
SHINGLE_WORDS = 5
SKETCH_SIZE = 128
MISS_PROBABILITY = 1e-9
# Bitmap size in longs. Each shingle toggles one bit, which distinguishes sets of up to about a thousand shingles.
_BITMAP_LONGS = 8

_SETS_SCHEMA = "doc_id long, n_shingles long, values array<long>, bitmap array<long>"
_SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest binary, values array<long>"
_SCAN_BATCH_BYTES = 2**19
# Texts are scanned in small chunks anyway, so larger Arrow batches would only waste off-heap memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms one shingle. Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Each connected component is identified by its smallest id, and that document is marked ``kept``.
    """
    return _compute_classes(
        _deduplicate_by_id(docs.select(frames.doc_id(), frames.text())),
        threshold,
        shingle_words,
        sketch_size,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with its columns unchanged."""
    unique_docs = _deduplicate_by_id(docs)
    duplicate_ids = (
        _compute_classes(unique_docs, threshold, shingle_words, SKETCH_SIZE)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return unique_docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)


def _compute_classes(
    unique_docs: DataFrame, threshold: float, shingle_words: int, sketch_size: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    search = _NearDuplicateSearch(
        Fraction(threshold).limit_denominator(10**6), shingle_words, sketch_size
    )
    if not search.least_overlap:
        raise ValueError(
            f"sketches of {sketch_size} values would miss links at a threshold of {threshold}"
        )
    with with_settings(unique_docs.sparkSession, _SMALL_BATCH_CONF):
        return materialize_step(
            search.classes, unique_docs.select(frames.doc_id(), frames.text())
        )


def least_overlap(threshold: Fraction, sketch_size: int) -> int:
    """Return a lower bound on how many values of their union's sketch two sets at the threshold share.

    The bound fails with a probability of at most ``MISS_PROBABILITY``. Sketch values are sampled without replacement,
    so the binomial tail is an upper bound on the true tail.
    """
    tail_probability = Fraction(0)
    for overlap in range(sketch_size):
        tail_probability += (
            math.comb(sketch_size, overlap)
            * threshold**overlap
            * (1 - threshold) ** (sketch_size - overlap)
        )
        if tail_probability > MISS_PROBABILITY:
            return overlap
    return sketch_size


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words.of(texts, lower_ascii=True)
    n_words = np.diff(words.offsets)
    n_padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n_padding), 0)
    n_shingles = np.maximum(n_words + n_padding - shingle_words + 1, 0)
    starts = concat_ranges(lengths_to_offsets(n_words + n_padding)[:-1], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        hashes = hashes * GOLDEN_GAMMA + padded[starts + i]
    hashes = mix64(hashes).view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = np.flatnonzero(changes(hashes, segment_ids(n_shingles)))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Clusters documents that have unique ids. Candidate pairs and verified edges are ``(src, dst)`` rows."""

    threshold: Fraction
    shingle_words: int
    sketch_size: int

    @property
    def least_overlap(self) -> int:
        return least_overlap(self.threshold, self.sketch_size)

    def classes(self, docs: DataFrame) -> DataFrame:
        sketch_fn = partial(_compute_sketches, self.shingle_words, self.sketch_size)
        all_sketches, _ = frames.materialize_with_stats(
            frames.repartition_if_small(docs).mapInArrow(sketch_fn, _SKETCHES_SCHEMA)
        )
        sketches = all_sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        min_ids = aggregate_for_skew_join(
            sketches, ["digest"], F.min("doc_id").alias("src")
        )
        exact_duplicates = (
            sketches.join(min_ids, "digest")
            .filter("src < doc_id")
            .selectExpr("src", "doc_id AS dst")
        )
        labels = self._label(
            docs, sketches, frames.materialize_with_stats(exact_duplicates)[0]
        )
        labelled = _with_labels(all_sketches.select("doc_id", "n_shingles"), labels)
        return labelled.selectExpr(
            "doc_id", "n_shingles", "label AS component_id", "doc_id <=> label AS kept"
        )

    def _label(
        self, docs: DataFrame, sketches: DataFrame, exact_duplicates: DataFrame
    ) -> DataFrame:
        min_overlap = F.least(self._share_of("n_shingles"), F.lit(self.least_overlap))
        postings, _ = frames.materialize_with_stats(
            _build_prefix_index(sketches, min_overlap).join(
                exact_duplicates.selectExpr("dst AS doc_id"), "doc_id", "anti"
            )
        )
        centres = aggregate_for_skew_join(
            postings,
            ["value"],
            F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("centre"),
        )
        members, stats = frames.materialize_with_stats(
            postings.select("value", "doc_id")
            .join(centres, "value")
            .filter("doc_id != centre")
        )
        if not stats.n_rows:
            return connected_components(exact_duplicates)

        candidate_docs = skew_safe_semi_join(
            docs,
            members.select(F.explode(F.array("doc_id", "centre")).alias("doc_id")),
            "doc_id",
        )
        sets, _ = frames.materialize_with_stats(
            candidate_docs.mapInArrow(
                partial(_compute_sets_with_bitmaps, self.shingle_words), _SETS_SCHEMA
            )
        )
        edges, _ = frames.materialize_with_stats(
            exact_duplicates.union(
                self._confirm(_canonical_pairs(members, "doc_id", "centre"), sets)
            )
        )
        labels = connected_components(edges)

        split_flags = aggregate_for_skew_join(
            _with_labels(members, labels),
            ["value"],
            (F.min("label") < F.max("label")).alias("split"),
        )
        unresolved = skew_safe_semi_join(
            sets, members.join(split_flags.filter("split"), "value"), "doc_id"
        )
        unresolved, stats = frames.materialize_with_stats(
            _with_labels(unresolved, labels)
        )
        if not stats.n_rows:
            return labels
        new_edges, stats = frames.materialize_with_stats(
            self._confirm(self._pairs_across_classes(unresolved), unresolved)
        )
        return connected_components(edges.union(new_edges)) if stats.n_rows else labels

    def _pairs_across_classes(self, sets: DataFrame) -> DataFrame:
        """Return all cross-cluster pairs that could reach the threshold, using PPJoin filters (Xiao et al., 2008).

        The overlap of two sets is bounded by the smaller ``remaining`` count at their rarest shared shingle. Postings
        with equal counts are grouped into one profile, and only postings outside a list's largest cluster are joined
        against the profiles.

        Texts generated from one template have no rare shingles, so nearly all of their pairs pass that filter. The
        bitmap filter (Sandes, Teodoro and Melo, 2020) prunes them in the join: each differing bit implies a shingle
        that only one of the two sets contains.
        """
        postings = _build_prefix_index(sets, self._share_of("n_shingles")).drop(
            "typicality"
        )
        postings, _ = frames.materialize_with_stats(
            postings.join(sets.select("doc_id", "label", "bitmap"), "doc_id")
        )
        cluster_sizes = postings.groupBy("value", "label").count()
        largest_clusters = aggregate_for_skew_join(
            cluster_sizes,
            ["value"],
            F.max_by("label", F.struct("count", "label")).alias("largest"),
        )
        minority_postings, _ = frames.materialize_with_stats(
            postings.join(largest_clusters, "value").filter("label != largest")
        )
        other_postings = postings.select(
            "value",
            *(
                F.col(name).alias(f"other_{name}")
                for name in postings.drop("value").columns
            ),
        )
        profile_keys = ["value", "other_n_shingles", "other_remaining"]
        total_size = F.expr("n_shingles + other_n_shingles")
        positional_filter = self._reaches(
            F.least("remaining", "other_remaining"), total_size
        )
        candidates = (
            minority_postings.join(
                other_postings.select(*profile_keys).distinct(), "value"
            )
            .filter(positional_filter)
            .join(other_postings, profile_keys)
        )
        hamming_sql = " + ".join(
            f"bit_count(bitmap[{i}] ^ other_bitmap[{i}])" for i in range(_BITMAP_LONGS)
        )
        bitmap_filter = self._reaches(
            F.expr(f"(n_shingles + other_n_shingles - ({hamming_sql})) div 2"),
            total_size,
        )
        return _canonical_pairs(
            candidates.filter("label != other_label").filter(bitmap_filter),
            "doc_id",
            "other_doc_id",
        )

    def _confirm(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that reach the threshold. Full sets are joined only to pairs that pass the sketch filter."""
        left = F.col("src_values")
        right = F.col("dst_values")

        def has_min_overlap(union_sketch: Column) -> Column:
            overlap = F.size(
                F.filter(
                    F.array_intersect(left, right),
                    lambda v: v <= F.element_at(union_sketch, -1),
                )
            )
            return overlap >= F.least(
                self._share_of(F.size(union_sketch)), F.lit(self.least_overlap)
            )

        sketch_filter = frames.let(
            F.slice(F.sort_array(F.array_union(left, right)), 1, self.sketch_size),
            has_min_overlap,
        )
        sketches = sets.select("doc_id", F.slice("values", 1, self.sketch_size))
        candidates = (
            _join_pair_values(pairs, sketches)
            .filter(sketch_filter)
            .select("src", "dst")
        )
        exact_filter = self._reaches(
            F.size(F.array_intersect(left, right)), F.size(left) + F.size(right)
        )
        return (
            _join_pair_values(candidates, sets.select("doc_id", "values"))
            .filter(exact_filter)
            .select("src", "dst")
        )

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check ``overlap / (total_size - overlap) >= threshold`` using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= total_size.cast("long") * numerator
        )

    def _share_of(self, count: Column | str) -> Column:
        """Return ``ceil(count * threshold)``."""
        count = F.col(count) if isinstance(count, str) else count
        return F.ceil(
            count.cast("long") * self.threshold.numerator / self.threshold.denominator
        )


def _compute_shingle_sets(shingle_words: int, batches: Batches) -> Batches:
    # The surrounding joins fill the executor heap, so release the memory left over from earlier stages' tasks.
    release_memory()
    for batch in split_batches_by_bytes(batches, _SCAN_BATCH_BYTES):
        hashes, offsets = shingle_sets(batch["text"], shingle_words)
        sets = to_list_array(hashes, offsets)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": np.diff(offsets), "values": sets}
        )


def _compute_sets_with_bitmaps(shingle_words: int, batches: Batches) -> Batches:
    for batch in _compute_shingle_sets(shingle_words, batches):
        hashes = batch["values"].values.to_numpy()
        row_indices = batch["values"].value_parent_indices().to_numpy()
        bitmaps = np.zeros(len(batch) * _BITMAP_LONGS, np.int64)
        np.bitwise_xor.at(
            bitmaps,
            row_indices * _BITMAP_LONGS + (hashes >> 6) % _BITMAP_LONGS,
            1 << (hashes & 63),
        )
        yield batch.append_column(
            "bitmap", to_list_array(bitmaps, np.arange(len(batch) + 1) * _BITMAP_LONGS)
        )


def _compute_sketches(
    shingle_words: int, sketch_size: int, batches: Batches
) -> Batches:
    for batch in _compute_shingle_sets(shingle_words, batches):
        hashes, offsets = (
            batch["values"].values.to_numpy(),
            batch["values"].offsets.to_pylist(),
        )
        digests = pa.array(
            [xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )
        sketches = pc.list_slice(batch["values"], 0, sketch_size)
        yield batch.set_column(2, "digest", digests).append_column("values", sketches)


def _build_prefix_index(df: DataFrame, min_overlap: Column) -> DataFrame:
    """Build an inverted index in which any two rows with ``min_overlap`` common ``values`` share a posting list.

    Each row's values are ordered from rare to common. The last ``min_overlap - 1`` are omitted, as are values unique to
    the row. ``remaining`` counts the row's values from the indexed one onward, and ``typicality`` is the sum of the
    document frequencies of its shared values.
    """
    postings = df.select("doc_id", "n_shingles", F.explode("values").alias("value"))
    shared_values = aggregate_for_skew_join(
        postings, ["value"], F.count("*").alias("n_holders")
    ).filter("n_holders > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("n_holders"), "value"
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "remaining": F.row_number().over(frequency_window),
        "typicality": F.sum("n_holders").over(doc_window),
    }
    return (
        postings.join(shared_values, "value")
        .withColumns(window_columns)
        .filter(F.col("remaining") >= min_overlap)
        .drop("n_holders")
    )


def _canonical_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        F.least(left_col, right_col).alias("src"),
        F.greatest(left_col, right_col).alias("dst"),
    ).distinct()


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    return pairs.join(values.toDF("dst", "dst_values"), "dst").join(
        values.toDF("src", "src_values"), "src"
    )


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF("doc_id", "label"), "doc_id", "left")
    return joined.withColumn("label", F.coalesce("label", "doc_id"))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    if not frames.has_duplicate_ids(docs):
        return docs
    docs_with_id = docs.filter(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("row")
    )
    deduplicated = top_k(
        docs_with_id,
        ["row.doc_id"],
        [F.desc("row.text"), F.col("row").cast("string")],
        1,
    ).select("row.*")
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))
