"""A sparse subgraph of the co-rating graph with the same components, linear in the number of raters of popular movies.

Users who rated the same three movies form a clique, so a star centred on one of them gives the same connectivity as all
of their pairs. Each user's most popular movies (hot keys) are therefore deferred from the self-join, and the user is
added to one star per combination of three of them. Two users who share any other movie are still matched by the join,
with their full overlap count.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.components import connected_components
from tastemine.operators.graph.edges import EDGE_KEYS, MIN_COMMON_MOVIES
from tastemine.operators.overlap import (
    HOT_KEY_THRESHOLD,
    MAX_DEFERRED_FEATURES,
    HotFeatures,
    flag_selected,
    overlap_sums,
    shared_entries,
)
from tastemine.operators.ranking import top_k
from tastemine.operators.ratings import distinct_rated_pairs
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize


def user_groups(ratings: DataFrame, min_common: int = MIN_COMMON_MOVIES) -> DataFrame:
    """Return the co-rating graph's components as materialized ``(user_id, community_id)``, labelled by lowest user id."""
    return connected_components(spanning_edges(ratings, min_common)).toDF(
        "user_id", "community_id"
    )


def spanning_edges(
    ratings: DataFrame,
    min_common: int = MIN_COMMON_MOVIES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return a subset of the co-rating graph's ``(src, dst)`` edges with the same connectivity. May contain duplicates.

    The star edges alone usually connect most users. Pairs within their largest component are skipped (Sutton, Ben-Nun
    and Barak, 2018), which also avoids joining on the hot movies that its heavy users cannot defer.
    """
    entries = materialize(distinct_rated_pairs(ratings).toDF("owner", "feature"))
    hot_features = HotFeatures.of(entries, crowd)
    if not _can_build_star_edges(hot_features, min_common):
        return (
            overlap_sums(entries, min_common, crowd=hot_features)
            .drop("n_common")
            .toDF(*EDGE_KEYS)
        )
    star_edges = materialize(
        _build_star_edges(
            entries.withColumn("value", F.lit(0)), hot_features, min_common
        ).select(*EDGE_KEYS)
    )
    components = connected_components(star_edges)
    largest_component = (
        components.groupBy("component")
        .count()
        .orderBy(F.desc("count"), "component")
        .limit(1)
    )
    connected_users = components.join(largest_component, "component").selectExpr(
        "vertex AS owner"
    )
    flagged_entries = flag_selected(entries, connected_users, "owner").withColumn(
        "wanted", ~F.col("wanted")
    )
    overlap_edges = overlap_sums(
        _defer_all_hot_features(materialize(flagged_entries)),
        min_common,
        crowd=hot_features,
    )
    return star_edges.union(overlap_edges.drop("n_common"))


def timestamped_spanning_edges(
    entries: DataFrame,
    min_common: int = MIN_COMMON_MOVIES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Build ``(src, dst, since)`` edges from materialized ``(owner, feature, value)`` entries, with ``value`` as arrival time.

    At any point in time, the edges up to that time have the same components as the full graph of the entries up to that
    time. If ``entries`` has a ``wanted`` flag, this holds once the edges among the unflagged owners are included.
    """
    hot_features = HotFeatures.of(entries, crowd)
    has_stars = _can_build_star_edges(hot_features, min_common)
    shared = shared_entries(
        _defer_all_hot_features(entries) if has_stars else entries,
        min_common,
        hot_features,
    )
    overlap_times = shared.selectExpr(
        "owner_a AS src", "owner_b AS dst", "greatest(value_a, value_b) AS since"
    )
    overlap_edges = (
        top_k(overlap_times, EDGE_KEYS, ["since"], min_common)
        .filter(F.col("rank") == min_common)
        .drop("rank")
    )
    return (
        overlap_edges.union(_build_star_edges(entries, hot_features, min_common))
        if has_stars
        else overlap_edges
    )


def _can_build_star_edges(hot_features: HotFeatures, min_common: int) -> bool:
    return min(hot_features.n_features, MAX_DEFERRED_FEATURES) >= min_common


def _defer_all_hot_features(entries: DataFrame) -> DataFrame:
    return entries.withColumn("needs", F.lit(MAX_DEFERRED_FEATURES + 1))


def _build_star_edges(
    entries: DataFrame, hot_features: HotFeatures, min_common: int
) -> DataFrame:
    """Link each owner to the earliest owner of each size-``min_common`` subset of its deferred features."""
    deferred_features = F.sort_array(
        F.collect_list(F.struct("feature", "value"))
    ).alias("held")
    combinations_sql = ", ".join(
        f"array({str(list(indices))[1:-1]})"
        for indices in combinations(range(MAX_DEFERRED_FEATURES), min_common)
    )
    subset_expr = "transform(places, place -> held[place])"
    subsets = materialize(
        hot_features.leading(entries, MAX_DEFERRED_FEATURES)
        .groupBy("owner")
        .agg(deferred_features)
        .selectExpr(
            "*",
            f"explode(filter(array({combinations_sql}), places -> array_max(places) < size(held))) AS places",
        )
        .selectExpr(
            "owner",
            f"{subset_expr}.feature AS subset",
            f"array_max({subset_expr}.value) AS since",
        )
    )
    centres = aggregate_for_skew_join(
        subsets, ["subset"], F.min(F.struct("since", "owner"))["owner"].alias("centre")
    )
    star_edges = subsets.join(centres, "subset").filter("owner != centre")
    endpoints = F.least("owner", "centre"), F.greatest("owner", "centre")
    return star_edges.groupBy(*endpoints).agg(F.min("since")).toDF(*EDGE_KEYS, "since")
