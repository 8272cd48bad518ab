"""Test that overlaps and subsets do not depend on how hot features are deferred or tiled."""

import random
import statistics
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tastemine.operators.overlap import (
    find_common_members,
    overlap_lists,
    overlap_sums,
    shared_entries,
)
from tastemine.operators.similarity import (
    basket_overlaps,
    jaccard_pairs,
    pearson_weights,
)
from tastemine.operators.subsets import k_subsets
from tests import brute_force
from tests.helpers import assert_rows_equal, get_executed_plan, table, work_done

RNG = random.Random(3)
VALUES = {
    (owner, feature): RNG.randrange(1, 6)
    for owner in range(-5, 35)
    for feature in range(25)
    if RNG.random() < 2.5 / (feature + 3)
}
ENTRIES = [(*key, value) for key, value in VALUES.items()]
CASES = [(1, 4), (2, 1), (2, 20), (3, 5), (3, 1000), (5, 2)]


@pytest.fixture(scope="module")
def entries(spark):
    return table(spark, ENTRIES, "owner bigint, feature bigint, value bigint")


@pytest.mark.parametrize(("min_common", "crowd"), CASES)
def test_overlap_sums_match_brute_force(entries, min_common, crowd):
    expected = [
        (
            a,
            b,
            len(shared),
            sum(10 * VALUES[a, feature] + VALUES[b, feature] for feature in shared),
        )
        for (a, b), shared in brute_force.shared_features(ENTRIES, min_common).items()
    ]
    assert_rows_equal(
        overlap_sums(entries, min_common, {"digits": lambda a, b: 10 * a + b}, crowd),
        expected,
    )


@pytest.mark.parametrize(("min_common", "crowd"), CASES)
def test_overlap_lists_match_brute_force(entries, min_common, crowd):
    expected = [
        (*pair, shared)
        for pair, shared in brute_force.shared_features(ENTRIES, min_common).items()
    ]
    assert_rows_equal(overlap_lists(entries, min_common, crowd), expected)


@pytest.mark.parametrize(("min_common", "crowd"), CASES)
def test_shared_entries_are_complete_for_qualifying_pairs(entries, min_common, crowd):
    def to_row_set(pairs):
        return {
            (a, b, f, VALUES[a, f], VALUES[b, f])
            for (a, b), shared in pairs.items()
            for f in shared
        }

    actual = [
        tuple(row) for row in shared_entries(entries, min_common, crowd).collect()
    ]
    assert len(actual) == len(set(actual))
    assert to_row_set(brute_force.shared_features(ENTRIES, min_common)) <= set(actual)
    assert set(actual) <= to_row_set(brute_force.shared_features(ENTRIES, 1))


def test_hot_feature_is_counted_without_pair_explosion(spark):
    """Feature 0 has a third of all rows, so self-joining its 200,000 owners would produce 20 billion rows."""
    entries = spark.range(200_000).selectExpr(
        "id AS owner", "stack(3, 0L, 1 + id div 2, -1 - id div 2) AS feature"
    )
    assert_rows_equal(
        overlap_sums(entries, 3).groupBy("n_common").count(), [(3, 100_000)]
    )


@pytest.mark.parametrize(("min_common", "crowd"), CASES)
def test_returns_only_pairs_with_a_flagged_owner(entries, min_common, crowd):
    expected = [
        (
            a,
            b,
            len(shared),
            sum(10 * VALUES[a, feature] + VALUES[b, feature] for feature in shared),
        )
        for (a, b), shared in brute_force.shared_features(ENTRIES, min_common).items()
        if a % 4 == 0 or b % 4 == 0
    ]
    flagged_entries = entries.withColumn("wanted", F.col("owner") % 4 == 0)
    assert_rows_equal(
        overlap_sums(
            flagged_entries, min_common, {"digits": lambda a, b: 10 * a + b}, crowd
        ),
        expected,
    )


def test_pair_generation_scales_with_flagged_owners(spark):
    """All 200,000 owners share all three features, so a full self-join would produce 20 billion pairs."""
    entries = spark.range(200_000).selectExpr(
        "id AS owner", "id < 2 AS wanted", "stack(3, 0, 1, 2) AS feature"
    )
    assert overlap_sums(entries, 2).count() == 2 * 199_998 + 1


def test_rejects_min_common_below_one(entries):
    with pytest.raises(ValueError, match="min_common"):
        overlap_sums(entries, 0)


def test_find_common_members_probes_from_either_side(spark, entries):
    features_by_pair = brute_force.shared_features(ENTRIES, 0)
    pairs = table(spark, [*features_by_pair, (1, 99)], "a bigint, b bigint")
    actual = find_common_members(
        pairs, entries.toDF("a", "f", "x"), "a", entries.toDF("b", "f", "y"), "b", "f"
    )
    expected = [
        (a, b, f, VALUES[a, f], VALUES[b, f])
        for (a, b), features in features_by_pair.items()
        for f in features
    ]
    assert_rows_equal(actual.select("a", "b", "f", "x", "y"), expected)


@pytest.mark.parametrize(("k", "tile_work"), [(1, 4), (2, 9), (3, 27), (4, 10**6)])
def test_k_subsets(entries, k, tile_work):
    expected = [
        (owner, *subset)
        for owner in range(-5, 35)
        for subset in combinations(
            sorted(feature for entry_owner, feature in VALUES if entry_owner == owner),
            k,
        )
    ]
    assert_rows_equal(
        k_subsets(entries, "owner", "feature", list("abcd"[:k]), tile_work), expected
    )


def test_pearson_weights_with_non_half_star_ratings(entries):
    expected = []
    for (a, b), shared in brute_force.shared_features(ENTRIES, 2).items():
        xs, ys = ([VALUES[owner, feature] for feature in shared] for owner in (a, b))
        if len(set(xs)) > 1 and len(set(ys)) > 1:
            expected.append((a, b, len(shared), statistics.correlation(xs, ys)))
    ratings = entries.toDF("user_id", "movie_id", "rating").withColumn(
        "rating", F.col("rating") * 0.1 + 3.2
    )
    assert_rows_equal(pearson_weights(ratings, crowd=6), expected)


@pytest.mark.parametrize(
    ("threshold", "min_common"), [(Fraction(1, 2), 3), (Fraction(2, 5), 1)]
)
def test_jaccard_pairs_match_brute_force(entries, threshold, min_common):
    expected = []
    for (a, b), shared in brute_force.shared_features(ENTRIES, min_common).items():
        similarity = Fraction(
            len(shared), len({feature for owner, feature in VALUES if owner in (a, b)})
        )
        if similarity >= threshold:
            expected.append((a, b, len(shared), float(similarity)))
    pairs = entries.selectExpr("owner AS user_id", "feature AS movie_id")
    assert_rows_equal(jaccard_pairs(pairs, threshold, min_common, crowd=6), expected)


def test_dissimilar_baskets_are_pruned_in_join_condition(entries):
    plan = get_executed_plan(
        jaccard_pairs(entries.selectExpr("owner AS user_id", "feature AS movie_id"))
    )
    assert any(
        "SortMergeJoin" in line and "bit_count" in line for line in plan.splitlines()
    )


def test_aggregated_overlaps_are_not_reshuffled(spark, settings, tmp_path):
    """All 300 users share two movies, and each has up to two more that no other user has."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    user_movies = [
        (user, movie)
        for user in range(300)
        for movie in (-1, -2, *range(3 * user, 3 * user + user % 3))
    ]
    pairs = table(spark, user_movies, "user_id bigint, movie_id bigint")
    with work_done(spark, tmp_path) as metrics:
        actual = basket_overlaps(pairs).collect()
    assert_rows_equal(
        actual,
        [(a, b, 2, [-2, -1], a % 3, b % 3) for a, b in combinations(range(300), 2)],
    )
    assert sum(metrics.shuffled) < 2.5 * len(actual)
