import math

import numpy as np
import pyarrow as pa
import pytest

from tastemine.llm import queries
from tastemine.llm.hamming import BinaryCoder, MultiIndex, normalize_rows
from tastemine.llm.neighbors import HashingOptions, nearest_neighbors
from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_parquet_df, read_stored_rows


def make_vectors_df(spark, rows):
    padded_rows = [(*row, None) for row in rows]
    return make_parquet_df(
        spark,
        padded_rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        score=pa.string(),
    )


def compute_recall(neighbors, rows, k):
    """Return mean recall@k against brute-force search, asserting that scores and ranks are correct."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    recalls = []
    for query_id, query in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        scores = {
            vec_id: score
            for vec_id, score in zip(ids, vectors @ query)
            if vec_id != query_id
        }
        top_k = sorted(
            (row for row in neighbors if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k], rel=1e-12
        )
        recalls.append(
            len(
                {row.vec_id for row in top_k} & set(sorted(scores, key=scores.get)[-k:])
            )
            / k
        )
    return np.mean(recalls)


def test_probe_returns_exactly_the_codes_within_hamming_radius():
    bits = np.random.default_rng(0).random((2000, 70)) < 0.3
    for query, probe in zip(
        bits[:5], MultiIndex(bits, substring_bits=7).probes(bits[:5])
    ):
        distances = (bits != query).sum(axis=1)
        matches = []
        for radius in (0, 3, 17, 18, 25, 31, 70):
            matches += probe.widen(radius).tolist()
            assert sorted(matches) == np.flatnonzero(distances <= radius).tolist()


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = normalize_rows(
        rng.normal(size=(12, 16)).repeat(40, axis=0) + rng.normal(0, 0.2, (480, 16))
    )
    learned = BinaryCoder.fit(sample, 16).projection
    baseline = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.allclose(learned.T @ learned, np.eye(16))
    assert np.abs(sample @ learned).sum() > 1.1 * np.abs(sample @ baseline).sum()


def test_recall_on_clustered_vectors_with_varying_norms_across_shards(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24)).repeat(100, axis=0) + rng.normal(
        size=(3000, 24)
    )
    vectors *= rng.random((3000, 1))
    rows = list(enumerate(vectors.tolist()))
    df = make_vectors_df(spark, rows)
    options = HashingOptions(shard_rows=1100, block_queries=80, sample_rows=500)
    assert (
        compute_recall(
            nearest_neighbors(df, df.filter("vec_id % 20 = 0"), 10, options).collect(),
            rows,
            10,
        )
        >= 0.95
    )


def test_search_scans_few_codes_across_32_shards_with_high_norm_outliers(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(
        rng.normal(size=(100, 64)).repeat(64, axis=0) + rng.normal(0, 0.3, (6400, 64))
    )
    vectors[rng.choice(6400, 8)] *= 10
    rows = list(enumerate(vectors.tolist()))
    codes_scanned = spark.sparkContext.accumulator(0)
    df = make_vectors_df(spark, rows)
    neighbors_df = nearest_neighbors(
        df,
        df.filter("vec_id % 20 = 0"),
        20,
        HashingOptions(shard_rows=200),
        codes_scanned,
    )
    assert compute_recall(neighbors_df.collect(), rows, 20) >= 0.9
    assert codes_scanned.value / 320 < 0.2 * 6400


@pytest.mark.parametrize("shard_rows", [100, 3])
def test_handles_invalid_vectors_duplicate_ids_and_mixed_dimensions(spark, shard_rows):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (4, [1.0, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (20, [1.0]),
        (21, [3.0]),
        (40, [1.0] * 3),
        *zip(range(60, 999, 20), invalid_vectors),
    ]
    df = make_vectors_df(spark, rows)
    neighbors_df = nearest_neighbors(
        df, df.filter("vec_id % 20 = 0"), 20, HashingOptions(shard_rows=shard_rows)
    )
    assert_rows_equal(
        neighbors_df,
        [(0, 1, 4, 2.0), (0, 2, 9, 2.0), (0, 3, 5, -1.0), (20, 1, 21, 3.0)],
    )


def test_ties_between_identical_vectors_are_broken_by_id(spark):
    df = make_vectors_df(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)])
    neighbors_df = nearest_neighbors(
        df, df.filter("vec_id = 1"), 3, HashingOptions(shard_rows=200)
    )
    assert_rows_equal(neighbors_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_empty_table(spark):
    assert (
        nearest_neighbors(
            make_vectors_df(spark, []), make_vectors_df(spark, []), 5
        ).collect()
        == []
    )


def test_query_recall_against_brute_force(spark, larger_dir):
    rows = read_stored_rows(larger_dir, "embeddings", ["vec_id", "embedding"])
    assert (
        compute_recall(
            queries.embedding_neighbors(spark, larger_dir).collect(), rows, 20
        )
        >= 0.95
    )
