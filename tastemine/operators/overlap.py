"""Exact set overlap joins: users who share movies, movies that share users, items that share baskets.

The input is always ``entries``: distinct ``(owner, feature)`` rows with an optional non-null ``value``. It is read
several times, so pass a materialized DataFrame. Two more optional columns must be constant per owner:

* ``wanted``: only pairs with at least one wanted owner are generated, so the cost scales with those owners.
* ``needs``: a per-owner overlap threshold above ``min_common``. The owner's pairs below it may be omitted.

A naive self-join on the feature would pair all raters of a popular movie. However, two owners who share ``min_common``
features still match if each *defers* up to ``min_common - 1`` of them, so every owner defers its hottest features
and stores them in a small map column (``held``). Owners who both defer a feature are not joined on it; it is added
from their maps once they match on another feature. The remaining pairs of a hot feature come from a tiled join.
This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) without a verification join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.operators.ranking import top_k
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.operators.subsets import prepare_tiled_join_side, tile_keys
from tastemine.scratch import materialize, materialize_with_metrics
from tastemine.session import repartition_for_workload

# A feature with more owners than this is a hot key. Also used as the side length of a join tile.
HOT_KEY_THRESHOLD = 512
# Limits the size of the map on each row. Deferring fewer features is slower but does not change the results.
MAX_DEFERRED_FEATURES = 8

Measure = Callable[[Column, Column], Column]
_SIDE_COLUMNS = ("owner", "value", "held")


@dataclass(frozen=True)
class HotFeatures:
    """The features with more than ``crowd`` owners, as a materialized ``table`` of ``(feature, n_owners)``.

    Callers that already have an instance can pass it as the ``crowd`` argument to avoid recounting.
    """

    table: DataFrame
    crowd: int
    n_features: int
    n_entries: int

    @classmethod
    def of(
        cls, entries: DataFrame, crowd: int | HotFeatures = HOT_KEY_THRESHOLD
    ) -> HotFeatures:
        """Find the hot features by counting owners, or return ``crowd`` if it is already an instance."""
        if isinstance(crowd, HotFeatures):
            return crowd
        owner_counts = entries.groupBy("feature").agg(F.count("*").alias("n_owners"))
        table, metrics = materialize_with_metrics(
            owner_counts.filter(F.col("n_owners") > crowd), n_entries=F.sum("n_owners")
        )
        return cls(table, crowd, metrics.n_rows, metrics.n_entries or 0)

    def leading(self, entries: DataFrame, n: int) -> DataFrame:
        """Return the entries for each owner's ``n`` hottest features, with their ``rank``."""
        return top_k(
            entries.join(self.table, "feature"),
            ["owner"],
            [F.desc("n_owners"), "feature"],
            n,
        )


def overlap_sums(
    entries: DataFrame,
    min_common: int,
    measures: Mapping[str, Measure] | None = None,
    crowd: int | HotFeatures = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``(owner_a, owner_b, n_common, *measures)`` for pairs sharing at least ``min_common`` features.

    Pairs satisfy ``owner_a < owner_b``. A measure maps the two owners' values for one feature to a number, which is
    summed over all shared features.
    """
    co_occurrences, n_deferred = _find_co_occurrences(entries, min_common, crowd)
    all_measures = {"n_common": lambda a, b: F.lit(1), **(measures or {})}
    deferred_values = [(a, b) for _, a, b in _slots(n_deferred)]

    def sum_measure(measure: Measure) -> Column:
        joined_sum = F.sum(measure(F.col("value_a"), F.col("value_b")))
        # Deferred values are constant per pair, so shuffle either the values or their sums, whichever are fewer.
        if 2 * n_deferred < len(all_measures):
            return joined_sum + _sum_over_shared(
                measure, [(F.max(a), F.max(b)) for a, b in deferred_values]
            )
        return joined_sum + F.max(_sum_over_shared(measure, deferred_values))

    sums = co_occurrences.groupBy("owner_a", "owner_b").agg(
        *(sum_measure(measure).alias(name) for name, measure in all_measures.items())
    )
    return sums.filter(F.col("n_common") >= min_common)


def overlap_lists(
    entries: DataFrame,
    min_common: int,
    crowd: int = HOT_KEY_THRESHOLD,
    with_values: bool = False,
) -> DataFrame:
    """Return ``(owner_a, owner_b, common)`` for the pairs of ``overlap_sums``, with their sorted shared features.

    ``with_values`` adds ``value_a`` and ``value_b``, and requires ``value`` to be constant per owner.
    """
    co_occurrences, n_deferred = _find_co_occurrences(entries, min_common, crowd)
    value_cols = ["value_a", "value_b"] if with_values else []
    shared_deferred = {
        f"held_{slot}": F.when(b.isNotNull(), feature)
        for slot, (feature, _, b) in enumerate(_slots(n_deferred))
    }
    # A pair's rows are spread across tasks, so map-side aggregation would be expensive without reducing the shuffle.
    partitioned = repartition_for_workload(
        co_occurrences.withColumns(shared_deferred),
        "owner_a",
        "owner_b",
        n_rows=_count_cold_co_occurrences(entries, crowd),
    )
    features = F.array_compact(
        F.concat(F.collect_list("feature"), F.array(*shared_deferred))
    )
    feature_lists = partitioned.groupBy(
        "owner_a", "owner_b", *value_cols, *shared_deferred
    ).agg(F.sort_array(features).alias("common"))
    return feature_lists.filter(F.size("common") >= min_common).select(
        "owner_a", "owner_b", "common", *value_cols
    )


def shared_entries(
    entries: DataFrame, min_common: int, crowd: int | HotFeatures = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return ``(owner_a, owner_b, feature, value_a, value_b)`` with one row per pair and shared feature.

    Pairs that share at least ``min_common`` features are complete. Other pairs may be partially included, so callers
    must filter by row count.
    """
    co_occurrences, n_deferred = _find_co_occurrences(entries, min_common, crowd)
    joined_rows = co_occurrences.select(
        "owner_a", "owner_b", "feature", "value_a", "value_b"
    )
    if not n_deferred:
        return joined_rows
    deferred_rows = (
        co_occurrences.filter(F.col("held_a").isNotNull() & F.col("held_b").isNotNull())
        .select(
            "owner_a",
            "owner_b",
            "held_b",
            F.explode("held_a").alias("feature", "value_a"),
        )
        .withColumn("value_b", F.try_element_at("held_b", "feature"))
        .filter(F.col("value_b").isNotNull())
    )
    return joined_rows.union(deferred_rows.select(*joined_rows.columns).distinct())


def flag_selected(df: DataFrame, selected: DataFrame, key: str) -> DataFrame:
    """Add a boolean ``wanted`` column indicating whether the row's ``key`` occurs in ``selected``."""
    flags = aggregate_for_skew_join(selected, [key], (F.count("*") > 0).alias("wanted"))
    return df.join(flags, key, "left").withColumn("wanted", F.col("wanted").isNotNull())


def find_common_members(
    pairs: DataFrame,
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    member_col: str,
) -> DataFrame:
    """For each ``(left_key, right_key)`` pair, return the rows of ``left`` and ``right`` that match on ``member_col``.

    Each pair joins the side where it has fewer rows first and then probes the other, so a hot key on either side is
    never expanded once per pair.
    """
    routed_pairs = materialize(
        pairs.join(
            aggregate_for_skew_join(left, [left_key], F.count("*").alias("_left")),
            left_key,
        )
        .join(
            aggregate_for_skew_join(right, [right_key], F.count("*").alias("_right")),
            right_key,
        )
        .select(*pairs.columns, (F.col("_left") <= F.col("_right")).alias("_walk_left"))
    )
    via_left = (
        routed_pairs.filter("_walk_left")
        .join(left, left_key)
        .join(right, [right_key, member_col])
    )
    via_right = (
        routed_pairs.filter("NOT _walk_left")
        .join(right, right_key)
        .join(left, [left_key, member_col])
    )
    return via_left.unionByName(via_right).drop("_walk_left")


def symmetrize_pairs(
    pairs: DataFrame, col_a: str, col_b: str, source_col: str, target_col: str
) -> DataFrame:
    """Emit each ``(col_a, col_b)`` pair in both directions as ``(source_col, target_col)``, in a single pass."""
    directions = (
        F.struct(F.col(x).alias(source_col), F.col(y).alias(target_col))
        for x, y in ((col_a, col_b), (col_b, col_a))
    )
    return pairs.select(
        F.inline(F.array(*directions)),
        *(column for column in pairs.columns if column not in (col_a, col_b)),
    )


def _find_co_occurrences(
    entries: DataFrame, min_common: int, crowd: int | HotFeatures
) -> tuple[DataFrame, int]:
    """Return one row per pair and shared feature not deferred by both, and the maximum deferred count per owner."""
    if min_common < 1:
        raise ValueError(f"min_common must be at least 1, got {min_common}")
    if "value" not in entries.columns:
        entries = entries.withColumn("value", F.lit(True))
    hot_features = HotFeatures.of(entries, crowd)
    if not hot_features.n_features:
        return (
            _self_join_cold_features(
                entries.withColumn(
                    "held", F.when(F.lit(False), F.create_map("feature", "value"))
                )
            ),
            0,
        )

    n_deferred = min(
        MAX_DEFERRED_FEATURES if "needs" in entries.columns else min_common - 1,
        hot_features.n_features,
        MAX_DEFERRED_FEATURES,
    )
    deferred_entries = entries.join(hot_features.table, "feature", "left_semi")
    n_deferred_entries = hot_features.n_entries
    if min(n_deferred, min_common - 1) < hot_features.n_features:
        required_overlap = (
            F.greatest("needs", F.lit(min_common))
            if "needs" in entries.columns
            else min_common
        )
        deferred_entries, (n_deferred_entries,) = materialize_with_metrics(
            hot_features.leading(entries, n_deferred).filter(
                F.col("rank") < required_overlap
            )
        )
    entries_with_maps = entries.join(
        _build_deferred_maps(deferred_entries, n_deferred), "owner", "left"
    )
    co_occurrences = _self_join_cold_features(
        entries_with_maps.join(hot_features.table, "feature", "left_anti")
    )
    if n_deferred_entries < hot_features.n_entries:
        co_occurrences = co_occurrences.unionByName(
            _self_join_hot_features(
                entries_with_maps.join(hot_features.table, "feature", "left_semi"),
                hot_features.crowd,
            )
        )
    return co_occurrences, n_deferred


def _count_cold_co_occurrences(entries: DataFrame, crowd: int) -> int:
    owner_counts = entries.groupBy("feature").count().filter(F.col("count") <= crowd)
    return owner_counts.agg(F.expr("sum(count * (count - 1) div 2)")).first()[0] or 0


def _build_deferred_maps(deferred_entries: DataFrame, n_deferred: int) -> DataFrame:
    """Return ``(owner, held)``, where ``held`` maps the owner's deferred features to their values."""
    if n_deferred <= 1:
        return deferred_entries.select(
            "owner", F.create_map("feature", "value").alias("held")
        )
    deferred_map = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("feature", "value")))
    )
    return aggregate_for_skew_join(
        deferred_entries, ["owner"], deferred_map.alias("held")
    )


def _slots(n_deferred: int) -> list[tuple[Column, Column, Column]]:
    """Return ``(feature, value_a, value_b)`` columns for each feature deferred by ``owner_a``.

    ``value_b`` is null unless ``owner_b`` also defers the feature.
    """
    features = [F.get(F.map_keys("held_a"), slot) for slot in range(n_deferred)]
    return [
        (key, F.try_element_at("held_a", key), F.try_element_at("held_b", key))
        for key in features
    ]


def _sum_over_shared(
    measure: Measure, deferred_values: list[tuple[Column, Column]]
) -> Column:
    return sum(
        (F.when(b.isNotNull(), measure(a, b)).otherwise(0) for a, b in deferred_values),
        F.lit(0),
    )


def _select_with_suffix(df: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    columns = [column for column in (*_SIDE_COLUMNS, "wanted") if column in df.columns]
    return df.select(
        *keys, *(F.col(column).alias(f"{column}_{suffix}") for column in columns)
    )


def _self_join_cold_features(df: DataFrame) -> DataFrame:
    """Pair the owners of each cold feature. Both join sides reuse one shuffle unless filtering on ``wanted``."""
    partitioned = repartition_for_workload(df, "feature").hint("merge")
    pairs = _select_with_suffix(partitioned, ["feature"], "a").join(
        _select_with_suffix(partitioned, ["feature"], "b"), "feature"
    )
    if "wanted" not in df.columns:
        return pairs.filter("owner_a < owner_b")
    return _canonicalize_pairs(
        pairs.filter("wanted_a AND (owner_a < owner_b OR NOT wanted_b)")
    )


def _self_join_hot_features(df: DataFrame, crowd: int) -> DataFrame:
    """Pair owners that did not defer a hot feature with all of its owners, or with only the wanted ones."""
    df, join_keys, not_deferred = (
        materialize(df),
        tile_keys("feature", 2),
        F.try_element_at("held", "feature").isNull(),
    )

    def tiled_join(*side_filters: Column) -> DataFrame:
        block_counts = (
            F.ceil(F.count_if(predicate) / crowd).alias(f"blocks_{axis}")
            for axis, predicate in enumerate(side_filters)
        )
        with_block_counts = df.join(
            materialize(
                df.groupBy("feature")
                .agg(*block_counts)
                .filter("blocks_0 * blocks_1 > 0")
            ),
            "feature",
        )
        block_cols = [F.col("blocks_0"), F.col("blocks_1")]
        left, right = (
            prepare_tiled_join_side(
                with_block_counts.filter(predicate),
                "feature",
                "owner",
                axis,
                block_cols,
            )
            for axis, predicate in enumerate(side_filters)
        )
        return _select_with_suffix(left, join_keys, "a").join(
            _select_with_suffix(right, join_keys, "b"), join_keys
        )

    if "wanted" in df.columns:
        pairs = tiled_join(not_deferred & F.col("wanted"), F.lit(True)).union(
            tiled_join(not_deferred & ~F.col("wanted"), F.col("wanted"))
        )
    else:
        pairs = tiled_join(not_deferred, F.lit(True))
    return _canonicalize_pairs(
        pairs.filter("owner_a < owner_b OR try_element_at(held_b, feature) IS NOT NULL")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    canonical_exprs = [
        f"if(owner_a < owner_b, {column}_{side}, {column}_{other_side}) AS {column}_{side}"
        for side, other_side in ("ab", "ba")
        for column in _SIDE_COLUMNS
    ]
    return pairs.selectExpr("feature", *canonical_exprs)
