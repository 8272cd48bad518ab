"""Test incremental updates of user weights from stored pair sums. All ratings are synthetic."""

import random

import pytest

from tastemine.jobs.deliveries import refresh_weights
from tastemine.operators.overlap import overlap_sums
from tastemine.operators.pair_sums import USER_PAIR_KEYS, pair_sums
from tastemine.operators.ratings import current_ratings
from tastemine.operators.similarity import MOMENTS
from tastemine.plans import upkeep_sql
from tastemine.scratch import materialize
from tastemine.sinks.keyed_table import KeyedTable
from tastemine.sources.tables import SCHEMAS, read_table
from tests import datasets
from tests.helpers import assert_matches_sql, assert_rows_equal, table, work_done


def test_small_batch_processes_only_updated_users_and_their_neighbors(spark, tmp_path):
    """Each of 20,000 users has rated the hot movie (-1) and the four movies of their five-user cluster."""
    movies_expr = (
        "explode(array(-1L) || sequence(id div 5 * 4, id div 5 * 4 + 3)) AS movie_id"
    )
    user_movies = spark.range(20_000).selectExpr("id AS user_id", movies_expr)
    ratings = materialize(
        user_movies.selectExpr(
            "*", "pmod(xxhash64(*), 9) / 2 + 1 AS rating", "0L AS rated_at"
        )
    )
    updates = table(
        spark,
        [(7, -1, 0.5, 1, 1), (501, 400, 0.5, 1, 1), (902, 0, 0.5, 1, 1)],
        SCHEMAS["rating_updates"],
    )
    refresh_weights(ratings, updates.limit(0), tmp_path / "out", bucket_rows=1000)
    with work_done(spark, tmp_path) as metrics:
        changes = refresh_weights(
            ratings, updates, tmp_path / "out", bucket_rows=1000
        ).collect()
    assert {row.user_a // 5 for row in changes} == {0, 1, 100}
    assert sum(metrics.shuffled) + sum(metrics.stored) < 2000
    assert sum(metrics.read) < ratings.count() / 2


def test_stored_sums_match_full_recompute_after_incremental_and_late_batches(
    spark, tmp_path
):
    rng = random.Random(2)

    def make_event(timestamp):
        return (
            rng.randrange(60),
            rng.choice([-1, -2, rng.randrange(40)]),
            rng.choice([1.0, 2.5, 3.3, 5.0]),
            timestamp,
        )

    tables = {
        "ratings": [make_event(50) for _ in range(150)],
        "rating_updates": [(*make_event(n), n % 3) for n in range(200)],
    }
    input_dir = datasets.write_tables(tmp_path / "data", tables)
    ratings, updates = (read_table(spark, input_dir, name) for name in tables)
    refresh_weights(
        ratings, updates.filter("delivery != 1"), tmp_path / "out", bucket_rows=30
    )
    changes = refresh_weights(ratings, updates, tmp_path / "out", bucket_rows=30)
    assert_matches_sql(changes, input_dir, upkeep_sql.REFRESH_USER_WEIGHTS)
    stored_sums = KeyedTable(
        spark, tmp_path / "out" / "user_pair_sums", USER_PAIR_KEYS
    ).read()
    expected = pair_sums(
        materialize(current_ratings(ratings.union(updates.drop("delivery"))))
    )
    assert_rows_equal(
        stored_sums.select(*USER_PAIR_KEYS, "sums.*"),
        expected.select(*USER_PAIR_KEYS, "sums.*"),
    )


def test_initial_load_does_not_shuffle_pairs(spark, tmp_path):
    """Each cluster of 200 users rates its own three movies, which produces far more pairs than ratings."""
    user_movies = spark.range(2000).selectExpr(
        "id user_id", "explode(sequence(id div 200 * 3, id div 200 * 3 + 2)) movie_id"
    )
    ratings = materialize(
        user_movies.selectExpr(
            "*", "pmod(xxhash64(*), 9) / 2 + 1 AS rating", "0L AS rated_at"
        )
    )
    updates = table(spark, [(7, 0, 0.5, 1, 1)], SCHEMAS["rating_updates"])
    with work_done(spark, tmp_path) as metrics:
        refresh_weights(ratings, updates, tmp_path / "out")
    n_pairs = 10 * 200 * 199 // 2
    assert (
        KeyedTable(spark, tmp_path / "out" / "user_pair_sums", USER_PAIR_KEYS)
        .read()
        .count()
        == n_pairs
    )
    assert sum(metrics.shuffled) < n_pairs / 5


def test_pair_sums_match_overlap_sums_with_hot_movies_and_heavy_users(
    spark, monkeypatch, settings
):
    monkeypatch.setattr("tastemine.operators.co_raters.TASK_MOVIES", 20)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    rng = random.Random(6)
    pairs = {
        (user, rng.choice([-1, -2, -3, rng.randrange(80)]))
        for user in range(150)
        for _ in range(4)
    }
    pairs |= {
        (user, movie)
        for user in (-4, 70, 2**60 + 1)
        for movie in rng.sample(range(-3, 80), 60)
    }
    rows = [(*pair, rng.choice([1.0, 2.5, 3.3])) for pair in sorted(pairs)]
    ratings = table(spark, rows, "user_id bigint, movie_id bigint, rating double")
    expected = overlap_sums(ratings.toDF("owner", "feature", "value"), 2, MOMENTS)
    assert_rows_equal(
        pair_sums(ratings, crowd=12).select(*USER_PAIR_KEYS, "sums.*"), expected
    )


@pytest.mark.parametrize("reach", [0, 10**9], ids=["looked up", "read whole"])
def test_key_lookup_and_full_scan_produce_same_changes(
    spark, monkeypatch, tmp_path, reach
):
    monkeypatch.setattr("tastemine.operators.pair_sums._REACH", reach)
    monkeypatch.setattr("tastemine.operators.co_raters.TASK_MOVIES", 8)
    rng = random.Random(7)

    def make_event(timestamp):
        return (
            rng.randrange(700),
            rng.choice([-1, rng.randrange(300)]),
            rng.randrange(1, 11) / 2,
            timestamp,
        )

    tables = {
        "ratings": [make_event(20) for _ in range(5000)],
        "rating_updates": [(*make_event(n), n % 3) for n in range(150)],
    }
    input_dir = datasets.write_tables(tmp_path / "data", tables)
    changes = refresh_weights(
        *(read_table(spark, input_dir, name) for name in tables), tmp_path / "out"
    )
    assert_matches_sql(changes, input_dir, upkeep_sql.REFRESH_USER_WEIGHTS)
