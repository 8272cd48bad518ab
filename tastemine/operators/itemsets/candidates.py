"""Level-wise itemset mining: pair counts, per-chunk candidates, candidate generation and exact support counting.

These operators read their inputs more than once, so pass materialized DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.functions.vectors import sum_columns
from tastemine.operators.itemsets.baskets import item_supports, filter_frequent_items
from tastemine.operators.overlap import Measure, overlap_sums, shared_entries
from tastemine.operators.ranking import top_k
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize, materialize_with_metrics


def pair_supports(
    entries: DataFrame,
    min_support: int = 1,
    partition_col: Column | None = None,
    partitions: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return ``(item_a, item_b, support)`` for pairs ``item_a < item_b`` in at least ``min_support`` baskets.

    ``partition_col`` optionally assigns each basket a non-null partition value. ``partitions`` then maps extra output
    column names to those values, and each such column holds the support within that partition.
    """
    if min_support > 2:
        entries = materialize(filter_frequent_items(entries, min_support))
    keyed = entries.withColumns({"owner": F.col("item"), "feature": F.col("basket_id")})
    keyed = (
        keyed.select("owner", "feature")
        if partition_col is None
        else keyed.select("owner", "feature", partition_col.alias("value"))
    )
    measures = {
        name: _partition_indicator(value) for name, value in (partitions or {}).items()
    }
    return overlap_sums(keyed, min_support, measures).toDF(
        "item_a", "item_b", "support", *measures
    )


def chunk_candidates(
    entries: DataFrame, min_support: int, chunks: int = 10
) -> DataFrame:
    """Return ``(item_a, item_b, n_chunks, support, frequent)`` for pairs frequent in at least one chunk of baskets.

    A pair that meets ``min_support`` globally meets the proportional threshold in at least one chunk (Savasere,
    Omiecinski and Navathe, 1995), so the candidates include every frequent pair. Local and global counts are computed
    in the same aggregation, which avoids a second pass over the baskets.
    """
    local_support = _local_support(min_support, chunks)
    partitions = {f"chunk_{chunk}": chunk for chunk in range(chunks)}
    pairs = pair_supports(
        entries, local_support, F.pmod("basket_id", F.lit(chunks)), partitions
    )
    n_chunks = sum_columns(
        (F.col(name) >= local_support).cast("int") for name in partitions
    )
    return pairs.select(
        "item_a",
        "item_b",
        n_chunks.alias("n_chunks"),
        "support",
        (F.col("support") >= min_support).alias("frequent"),
    ).filter("n_chunks > 0")


def levelwise_candidates(
    entries: DataFrame, min_support: int, chunks: int = 10
) -> DataFrame:
    """Return ``(items, set_size, n_chunks, support, frequent)``, extending ``chunk_candidates`` to all itemset sizes.

    An itemset is included if all its proper subsets are frequent and it is frequent in at least one chunk. Rows that
    are not ``frequent`` are false positives, and show how effective the per-chunk pruning is.
    """
    local_support = _local_support(min_support, chunks)

    def count_supports(occurrences: DataFrame) -> DataFrame:
        chunk_counts = occurrences.groupBy(
            "items", F.pmod("basket_id", F.lit(chunks))
        ).count()
        n_chunks = F.count_if(F.col("count") >= local_support).cast("int")
        return chunk_counts.groupBy("items").agg(
            n_chunks.alias("n_chunks"), F.sum("count").alias("support")
        )

    is_frequent = F.col("support") >= min_support
    levels = [count_supports(entries.withColumn("items", F.array("item")))]
    entries = materialize(filter_frequent_items(entries, min_support).drop("support"))
    level = chunk_candidates(entries, min_support, chunks).withColumn(
        "items", F.array("item_a", "item_b")
    )
    while True:
        level, metrics = materialize_with_metrics(
            level.select(*levels[0].columns), n_frequent=F.count_if(is_frequent)
        )
        levels.append(level)
        # An itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics.n_frequent <= len(levels):
            break
        level = count_supports(
            find_containing_baskets(
                entries, generate_candidates(level.filter(is_frequent))
            )
        )
    candidates = reduce(DataFrame.union, levels).filter("n_chunks > 0")
    return candidates.select(
        "items",
        F.size("items").alias("set_size"),
        "n_chunks",
        "support",
        is_frequent.alias("frequent"),
    )


def cohort_pair_supports(
    entries: DataFrame, cohort_col: str, cohorts: Mapping[str, str], min_support: int
) -> DataFrame:
    """Return pairs frequent in any cohort, with each cohort's ``support_<name>`` and ``share_<name>`` of baskets.

    ``cohorts`` maps each name to its value in ``cohort_col``. A cohort without baskets has null shares.
    """
    entries = entries.filter(F.col(cohort_col).isin(*cohorts.values()))
    basket_counts = dict(
        entries.groupBy(cohort_col).agg(F.count_distinct("basket_id")).collect()
    )
    support_cols = {f"support_{name}": value for name, value in cohorts.items()}
    share_cols = {
        f"share_{name}": F.try_divide(
            f"support_{name}", F.lit(basket_counts.get(value, 0))
        )
        for name, value in cohorts.items()
    }
    pairs = pair_supports(entries, min_support, F.col(cohort_col), support_cols)
    return (
        pairs.filter(F.array_max(F.array(*support_cols)) >= min_support)
        .withColumns(share_cols)
        .drop("support")
    )


def frequent_since(entries: DataFrame, min_support: int) -> DataFrame:
    """Return ``(item_a, item_b, support, frequent_since)`` from entries with an ``added_at`` timestamp.

    A pair occurs in a basket once the later of its two items is added, and becomes frequent at its
    ``min_support``-th occurrence. If the entries have a ``wanted`` column, only pairs with a wanted item are counted.
    """
    column_mapping = {"item": "owner", "basket_id": "feature", "added_at": "value"}
    frequent_entries = (
        filter_frequent_items(entries, min_support)
        .drop("support")
        .withColumnsRenamed(column_mapping)
    )
    occurrences = shared_entries(materialize(frequent_entries), min_support).selectExpr(
        "owner_a AS item_a",
        "owner_b AS item_b",
        "greatest(value_a, value_b) AS frequent_since",
    )
    pair_keys = ["item_a", "item_b"]
    supports = occurrences.groupBy(*pair_keys).agg(
        F.count("frequent_since").alias("support")
    )
    threshold_rows = top_k(
        occurrences, pair_keys, ["frequent_since"], min_support
    ).filter(F.col("rank") == min_support)
    return supports.filter(F.col("support") >= min_support).join(
        threshold_rows.drop("rank"), pair_keys
    )


def generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Given itemsets of size k, return the ``items`` of size k + 1 whose size-k subsets are all in the input.

    Itemsets are self-joined on all but their last item. Sorting items by the number of itemsets they occur in puts a
    hot item last, which keeps it out of the join key and avoids pairing all the items it occurs with.
    """
    members = itemsets.select("items", F.explode("items").alias("item"))
    prefixes = materialize(
        members.join(
            aggregate_for_skew_join(members, ["item"], F.count("*").alias("n_sets")),
            "item",
        )
        .groupBy("items")
        .agg(F.sort_array(F.collect_list(F.struct("n_sets", "item"))).alias("ranked"))
        .selectExpr(
            "element_at(ranked, -1).item AS owner",
            "slice(ranked.item, 1, size(ranked) - 1) AS feature",
        )
    )
    candidates = shared_entries(prefixes, 1).selectExpr(
        "sort_array(concat(feature, array(owner_a, owner_b))) AS items"
    )
    matched_subsets = explode_leave_one_out(candidates).join(
        itemsets.selectExpr("items AS subset"), "subset", "left_semi"
    )
    return (
        matched_subsets.groupBy("items")
        .count()
        .filter("count = size(items)")
        .select("items")
    )


def count_candidates(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(items, support)`` for distinct candidate itemsets of any size, with 0 for those in no basket."""
    supports = (
        find_containing_baskets(entries, candidates)
        .groupBy("items")
        .agg(F.count("*").alias("support"))
    )
    return (
        candidates.select("items")
        .join(supports, "items", "left")
        .fillna({"support": 0})
    )


def find_containing_baskets(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(items, basket_id)`` for each basket that contains a candidate itemset.

    Each candidate is joined to the baskets of its rarest item, then filtered by one semi join per remaining item.
    A hot item's baskets are therefore only probed, never enumerated.
    """
    sorted_candidates, metrics = materialize_with_metrics(
        candidates.select("items", F.explode("items").alias("item"))
        .join(item_supports(entries, 1), "item", "left")
        .groupBy("items")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "item")))["item"].alias(
                "rarest_first"
            )
        ),
        size=F.max(F.size("items")),
    )
    matches = sorted_candidates.withColumn("item", F.col("rarest_first")[0]).join(
        entries, "item"
    )
    for position in range(1, metrics.size or 0):
        next_item = F.coalesce(F.get("rarest_first", position), "item")
        matches = matches.withColumn("item", next_item).join(
            entries, ["basket_id", "item"], "left_semi"
        )
    return matches.select("items", "basket_id")


def explode_leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Return one row per itemset and item, with that item as ``removed`` and the remaining items as ``subset``."""
    members = itemsets.withColumn("removed", F.explode("items"))
    return members.withColumn("subset", F.array_remove("items", F.col("removed")))


def _local_support(min_support: int, chunks: int) -> int:
    if chunks < 1:
        raise ValueError(f"chunks must be at least 1, got {chunks}")
    return max(1, min_support // chunks)


def _partition_indicator(partition: object) -> Measure:
    return lambda basket_partition, _: (basket_partition == partition).cast("int")
