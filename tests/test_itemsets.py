"""Test itemset mining against a brute-force count of all subsets."""

import random

import pytest

from tastemine.operators.itemsets.baskets import genres_by_user, item_supports
from tastemine.operators.itemsets.candidates import (
    count_candidates,
    generate_candidates,
    levelwise_candidates,
)
from tastemine.operators.itemsets.rules import recommend_by_rules
from tastemine.scratch import materialize
from tests import brute_force
from tests.helpers import assert_rows_equal, table, work_done

RNG = random.Random(5)
BASKETS = [
    {item for item in (-3, 1, 2, 7, 10, 11, 2**40) if RNG.random() < 0.55} | {100 + n}
    for n in range(100)
]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return table(spark, rows, "basket_id bigint, item bigint")


def expected_rows(baskets, min_support):
    return [
        (list(items), len(items), support)
        for items, support in brute_force.itemset_supports(baskets, min_support).items()
    ]


def test_levelwise_candidate_generation_and_counting(spark):
    basket_items = make_basket_items_df(spark, BASKETS)
    frequent_itemsets = item_supports(basket_items, 12).selectExpr(
        "array(item) AS items", "support"
    )
    actual = []
    while rows := frequent_itemsets.collect():
        actual += [(row.items, len(row.items), row.support) for row in rows]
        frequent_itemsets = materialize(
            count_candidates(
                basket_items, generate_candidates(frequent_itemsets)
            ).filter("support >= 12")
        )
    assert_rows_equal(actual, expected_rows(BASKETS, 12))


def test_chunked_search_finds_all_frequent_itemsets(spark):
    actual = levelwise_candidates(
        make_basket_items_df(spark, BASKETS), 9, chunks=3
    ).collect()
    assert_rows_equal(
        [(row.items, row.set_size, row.support) for row in actual if row.frequent],
        expected_rows(BASKETS, 9),
    )
    chunk_supports = [
        brute_force.itemset_supports(BASKETS[chunk::3], 3) for chunk in range(3)
    ]
    assert all(
        row.n_chunks
        == sum(tuple(row.items) in supports for supports in chunk_supports)
        > 0
        for row in actual
    )
    assert not all(row.frequent for row in actual)


def test_count_candidates_handles_mixed_sizes_and_unknown_items(spark):
    basket_items = make_basket_items_df(spark, [{1, 2, 3}, {1, 2}, {4}])
    expected = [
        ([1], 2),
        ([1, 2], 2),
        ([1, 2, 3], 1),
        ([1, 4], 0),
        ([2, 9], 0),
        ([9], 0),
    ]
    candidates = table(spark, [row[:1] for row in expected], "items array<bigint>")
    assert_rows_equal(count_candidates(basket_items, candidates), expected)


def test_rules_recommend_lower_ranked_items_when_basket_contains_top_items(spark):
    baskets = [{0, item} for item in range(1, 120)] * 2 + [set(range(100))]
    recommendations = recommend_by_rules(
        make_basket_items_df(spark, baskets), min_support=2, k=2
    ).filter(f"basket_id = {len(baskets) - 1}")
    assert_rows_equal(
        recommendations.drop("basket_id"), [(1, 100, 0, 2 / 239), (2, 101, 0, 2 / 239)]
    )


def test_genres_by_user_bounds_shuffle_read_per_task_with_hot_movie(
    spark, settings, monkeypatch, tmp_path
):
    """Every synthetic user rates movie 0 and one other movie."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tastemine.session.TASK_ROWS", 500)
    ratings = materialize(
        spark.range(6000).selectExpr(
            "id AS user_id", "stack(2, 0L, 1 + id % 1000) AS movie_id"
        )
    )
    genres = ["Spy|Spy|", None, "Chase|Spy", ""]
    movies = table(
        spark,
        [(n, genres[n % 4]) for n in range(1001)],
        "movie_id bigint, genres string",
    )
    with work_done(spark, tmp_path) as metrics:
        user_genres = genres_by_user(ratings, movies, popular=100).collect()
    assert_rows_equal(
        user_genres,
        [(n, "Spy") for n in range(6000)] + [(n, "Chase") for n in range(1, 6000, 4)],
    )
    assert max(metrics.fetched) < 4500 and sorted(metrics.fetched)[-2] < 500
