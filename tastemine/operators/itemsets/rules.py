"""Derive closed and maximal itemsets, association rules and recommendations from frequent itemsets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.itemsets.baskets import filter_frequent_items, with_basket_size
from tastemine.operators.itemsets.candidates import explode_leave_one_out
from tastemine.operators.overlap import symmetrize_pairs, overlap_sums
from tastemine.operators.ranking import join_top_n, top_k, with_position
from tastemine.scratch import materialize

# An item's top rules get one salted replica per roughly this many baskets, to spread a hot item's join across tasks.
BASKETS_PER_REPLICA = 5000
_MAX_REPLICATED_RULES = 200


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return ``(items, set_size, support, maximal)`` for frequent itemsets that have no superset with equal support.

    Support never increases as an itemset grows, so only supersets with one more item need to be checked.
    """
    extensions = (
        explode_leave_one_out(itemsets.filter("set_size > 1"))
        .groupBy(F.col("subset").alias("items"))
        .agg(F.max("support").alias("best_extension"))
    )
    return (
        itemsets.join(extensions, "items", "left")
        .filter("best_extension IS DISTINCT FROM support")
        .select(
            "items",
            "set_size",
            "support",
            F.col("best_extension").isNull().alias("maximal"),
        )
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: Fraction
) -> DataFrame:
    """Return ``(antecedent, consequent, support, confidence, lift)`` for rules with a single-item consequent."""
    antecedents = itemsets.selectExpr(
        "items AS subset", "support AS antecedent_support"
    )
    consequents = itemsets.filter("set_size = 1").selectExpr(
        "items[0] AS removed", "support AS consequent_support"
    )
    meets_min_confidence = (
        F.col("support") * min_confidence.denominator
        >= F.col("antecedent_support") * min_confidence.numerator
    )
    confidence = F.col("support") / F.col("antecedent_support")
    return (
        explode_leave_one_out(itemsets.filter("set_size > 1"))
        .join(antecedents, "subset")
        .filter(meets_min_confidence)
        .join(consequents, "removed")
        .select(
            F.col("subset").alias("antecedent"),
            F.col("removed").alias("consequent"),
            "support",
            confidence.alias("confidence"),
            (confidence * n_baskets / F.col("consequent_support")).alias("lift"),
        )
    )


def recommend_by_rules(entries: DataFrame, min_support: int, k: int) -> DataFrame:
    """Return ``(basket_id, rank, item, because_of, confidence)`` for each basket's top ``k`` new items by pair rules.

    An item is scored by the highest-confidence rule whose antecedent is in the basket. A hot item has rules for almost
    every other item, but at least ``k`` of any item's top ``k + basket size`` rules have a consequent outside the
    basket, so lower-ranked rules cannot affect the result and are not joined.
    """
    frequent_entries = materialize(filter_frequent_items(entries, min_support))
    pairs = overlap_sums(
        frequent_entries.selectExpr(
            "struct(item, support) AS owner", "basket_id AS feature"
        ),
        min_support,
    )
    rules = symmetrize_pairs(
        pairs, "owner_a", "owner_b", "source", "target"
    ).selectExpr(
        "source.item AS because_of",
        "source.support",
        "target.item AS item",
        "n_common / source.support AS confidence",
    )
    confidence_order = [F.desc("confidence"), "item"]
    ranked_rules = with_position(materialize(rules), confidence_order, ["because_of"])
    n_replicas = F.ceil(F.col("support") / BASKETS_PER_REPLICA)
    rule_limit = F.col("n_items") + k
    salts = F.sequence(
        F.lit(0),
        F.when(F.col("position") <= _MAX_REPLICATED_RULES, n_replicas - 1).otherwise(0),
    )
    salted_rules = ranked_rules.withColumn("copy", F.explode(salts)).withColumn(
        "list", F.struct("because_of", "copy")
    )
    salt = F.when(
        rule_limit <= _MAX_REPLICATED_RULES, F.pmod(F.xxhash64("basket_id"), n_replicas)
    ).otherwise(0)
    join_key = F.struct(F.col("item").alias("because_of"), salt.alias("copy")).alias(
        "list"
    )
    requests = with_basket_size(frequent_entries, "n_items").select(
        "basket_id", join_key, rule_limit.alias("n_wanted")
    )
    candidates = (
        join_top_n(requests, salted_rules, "list", "n_wanted")
        .groupBy("basket_id", "item")
        .agg(
            F.min_by("because_of", F.struct(-F.col("confidence"), "because_of")).alias(
                "because_of"
            ),
            F.max("confidence").alias("confidence"),
        )
    )
    unseen_items = candidates.join(frequent_entries, ["basket_id", "item"], "left_anti")
    return top_k(unseen_items, ["basket_id"], confidence_order, k).select(
        "basket_id", "rank", "item", "because_of", "confidence"
    )
