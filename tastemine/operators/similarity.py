"""Pairwise similarity of users or movies: basket overlap, Pearson correlation and Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.operators.overlap import (
    HOT_KEY_THRESHOLD,
    HotFeatures,
    overlap_lists,
    overlap_sums,
)
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize

# Sums of half-star ratings are exact. For other values, a variance below this relative tolerance is rounding error.
_VARIANCE_TOLERANCE = 1e-13

MOMENTS = {
    "sum_a": lambda a, b: a,
    "sum_b": lambda a, b: b,
    "sum_aa": lambda a, b: a * a,
    "sum_bb": lambda a, b: b * b,
    "sum_ab": lambda a, b: a * b,
}
SUMS = {"n_common": lambda a, b: F.lit(1), **MOMENTS}


def pearson_weights(
    ratings: DataFrame,
    of: str = "user",
    min_common: int = 2,
    crowd: int | HotFeatures = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``(<of>_a, <of>_b, n_common, weight)`` for pairs of users or pairs of movies.

    The weight is the Pearson correlation over the pair's co-ratings, centred on the means of those ratings only. A pair
    is dropped if either side has zero variance. Zero and negative weights are kept. If ``ratings`` has a ``wanted``
    column, only pairs with at least one flagged side are computed.
    """
    feature_col = {"user": "movie_id", "movie": "user_id"}[of]
    flag_cols = ["wanted"] if "wanted" in ratings.columns else []
    entries = ratings.selectExpr(
        f"{of}_id AS owner", f"{feature_col} AS feature", "rating AS value", *flag_cols
    )
    sums = overlap_sums(entries, max(min_common, 2), MOMENTS, crowd).filter(
        _both_have_variance()
    )
    return sums.select("owner_a", "owner_b", "n_common", correlation_from_sums()).toDF(
        f"{of}_a", f"{of}_b", "n_common", "weight"
    )


def correlation_from_sums(prefix: str = "") -> Column:
    """Compute the Pearson correlation from the ``SUMS`` columns with ``prefix``; null if either side is constant."""
    comoment = _comoment("a", "b", prefix)
    n_common = F.col(f"{prefix}n_common")
    corr = comoment / F.sqrt(_comoment("a", "a", prefix) * _comoment("b", "b", prefix))
    return F.when(
        _both_have_variance(prefix),
        F.when((n_common == 2) | (F.abs(corr) > 1), F.signum(comoment)).otherwise(corr),
    )


def correlation_from_sum_arrays(*sums: np.ndarray) -> np.ndarray:
    """Compute ``correlation_from_sums`` on NumPy arrays of the ``SUMS``, returning NaN instead of null."""
    n, a, b, aa, bb, ab = sums
    comoment = n * ab - a * b
    scaled_var_a = n * aa - a * a
    scaled_var_b = n * bb - b * b
    has_variance = (scaled_var_a > n * aa * _VARIANCE_TOLERANCE) & (
        scaled_var_b > n * bb * _VARIANCE_TOLERANCE
    )
    corr = comoment / np.sqrt(
        np.where(has_variance, scaled_var_a * scaled_var_b, np.nan)
    )
    return np.where(n == 2, np.sign(corr), np.clip(corr, -1, 1))


def sums_by_pair(
    pair_indices: np.ndarray, a: np.ndarray, b: np.ndarray, n_pairs: int
) -> np.ndarray:
    """Aggregate the ``SUMS`` per pair, given both sides' ratings of every co-rated movie."""
    return np.array(
        [
            np.bincount(pair_indices, terms, n_pairs)
            for terms in (None, a, b, a * a, b * b, a * b)
        ],
        np.float64,
    )


def compute_sum_terms(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each rating pair's contribution to the ``SUMS``, or zeros where either rating is NaN."""
    is_shared = ~np.isnan(a + b)
    a = np.where(is_shared, a, 0)
    b = np.where(is_shared, b, 0)
    return np.array([is_shared, a, b, a * a, b * b, a * b], np.float64)


def basket_overlaps(
    pairs: DataFrame, min_common: int = 2, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return ``(user_a, user_b, n_common, common_movies, n_only_a, n_only_b)`` from distinct ``(user_id, movie_id)``."""
    # Join basket sizes onto the entries, which are far fewer than the resulting user pairs.
    with_sizes = pairs.join(
        aggregate_for_skew_join(pairs, ["user_id"], F.count("*").alias("value")),
        "user_id",
    )
    entries = materialize(
        with_sizes.selectExpr("user_id AS owner", "movie_id AS feature", "value")
    )
    return overlap_lists(entries, min_common, crowd, with_values=True).selectExpr(
        "owner_a AS user_a",
        "owner_b AS user_b",
        "bigint(size(common)) AS n_common",
        "common AS common_movies",
        "value_a - size(common) AS n_only_a",
        "value_b - size(common) AS n_only_b",
    )


def jaccard_pairs(
    pairs: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_common: int = 3,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``(user_a, user_b, n_common, jaccard)`` for user pairs with Jaccard similarity of at least ``threshold``.

    Prefix filter: a user with ``n`` movies shares at least ``threshold * n`` with any match, so up to
    ``ceil(threshold * n) - 1`` of their popular movies can be left out of the join. Bitmap filter (Sandes, Teodoro and
    Melo, 2020): each movie toggles one bit of the user's bitmap, so differing bits imply movies that only one of the two
    users has. This prunes nearly all candidate pairs inside the join, before they are shuffled or counted. Neither
    filter produces false negatives.
    """
    bitmap = F.expr(
        "bit_xor(shiftleft(1L, int(pmod(xxhash64(movie_id), 64)))) AS bitmap"
    )
    entries = pairs.join(
        aggregate_for_skew_join(pairs, ["user_id"], F.count("*").alias("size"), bitmap),
        "user_id",
    )
    entries = materialize(entries).selectExpr(
        "struct(user_id, size, bitmap) AS owner",
        "movie_id AS feature",
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator} AS needs",
    )
    total_size = "(owner_a.size + owner_b.size)"
    min_hamming_distance = "greatest(abs(owner_a.size - owner_b.size), bit_count(owner_a.bitmap ^ owner_b.bitmap))"
    # The first two predicates reference only the grouping keys, so Spark pushes them down into the join.
    return (
        overlap_sums(entries, min_common, crowd=crowd)
        .filter(
            _reaches(
                f"(({total_size} - {min_hamming_distance}) div 2)",
                total_size,
                threshold,
            )
        )
        .filter(f"{total_size} - {min_hamming_distance} >= {2 * min_common}")
        .filter(_reaches("n_common", total_size, threshold))
        .selectExpr(
            "owner_a.user_id",
            "owner_b.user_id",
            "n_common",
            f"n_common / ({total_size} - n_common)",
        )
        .toDF("user_a", "user_b", "n_common", "jaccard")
    )


def _both_have_variance(prefix: str = "") -> Column:
    a, b = (
        _comoment(x, x, prefix)
        > F.expr(f"{prefix}n_common * {prefix}sum_{x}{x}") * _VARIANCE_TOLERANCE
        for x in "ab"
    )
    return a & b


def _comoment(x: str, y: str, prefix: str) -> Column:
    """Return ``n ** 2`` times the covariance of sides ``x`` and ``y``, which is the variance when ``x == y``."""
    return F.expr(
        f"{prefix}n_common * {prefix}sum_{x}{y} - {prefix}sum_{x} * {prefix}sum_{y}"
    )


def _reaches(n_shared: str, total_size: str, threshold: Fraction) -> Column:
    """Check whether two baskets with combined ``total_size`` and ``n_shared`` common movies meet the Jaccard threshold."""
    return F.expr(
        f"{n_shared} * {threshold.denominator} >= ({total_size} - {n_shared}) * {threshold.numerator}"
    )
