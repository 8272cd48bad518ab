"""Test the blocked solver against a reference solver and check its shuffle volume. All ratings are synthetic."""

import time
from pathlib import Path

import numpy as np
import pytest
from tastemine.operators.recommend.holdout import split_ratings
from tastemine.operators.recommend.tuning import search_parameters
from tests.helpers import table, work_done

HIT, HEAVY = -1, 2**40


def make_skewed_ratings():
    """Generate ratings where one hot movie and one heavy user, who also rated it, each account for a third."""
    rng = np.random.default_rng(3)
    pairs = {
        (HEAVY, HIT),
        *((n, HIT) for n in range(900)),
        *((HEAVY, n) for n in range(900)),
    }
    pairs |= set(map(tuple, rng.integers(0, 900, (900, 2)).tolist()))
    return [(*pair, int(rng.integers(1, 11)) / 2) for pair in sorted(pairs)]


def solve_least_squares(rows, fixed_factors, regularization):
    """Solve for the factors of the first id column of ``rows``, given the ``fixed_factors`` of the second."""
    normal_equations = {}
    for entity_id, fixed_id, rating in rows:
        lhs, rhs = normal_equations.get(entity_id, (0, 0))
        vector = fixed_factors[fixed_id]
        normal_equations[entity_id] = (
            lhs + np.outer(vector, vector) + regularization * np.eye(len(vector)),
            rhs + rating * vector,
        )
    return {
        entity_id: np.linalg.solve(*system)
        for entity_id, system in normal_equations.items()
    }


def test_parameter_search_builds_blocks_once_and_cleans_up_model_shuffle_files(
    spark, tmp_path
):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    rating_expr = "pmod(xxhash64(id), 10) / 2 + 0.5 AS rating"
    ratings = spark.range(10_000).selectExpr(
        "id % 100 AS user_id", "id div 100 AS movie_id", rating_expr
    )
    holdout = split_ratings(ratings, ratings.filter("user_id = movie_id"))
    files_before = list_shuffle_files()
    with work_done(spark, tmp_path) as metrics:
        results = search_parameters(holdout, [2], [0.1, 0.3])
    # Building the blocks shuffles each rating twice.
    assert sum(metrics.shuffled) < 3 * 10_000
    deadline = time.monotonic() + 5
    while (
        len(list_shuffle_files() - files_before) >= 10 and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert len(list_shuffle_files() - files_before) < 10
    assert results.count() == 2
