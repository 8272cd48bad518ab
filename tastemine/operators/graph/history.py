"""Track the creation, growth and merging of connected groups as deliveries add edges.

All functions operate on the *nodes* of a contracted graph. A node is either a group of the base graph, identified by
its id, or a user with no edges in the base graph. The cost therefore scales with the number of delivered edges between
distinct nodes, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemine.operators.graph.components import connected_components
from tastemine.operators.graph.edges import (
    EDGE_KEYS,
    join_vertex_attribute,
    compute_degrees,
)
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize, materialize_step

# Number of deliveries whose graph snapshots are labelled in one run, as disjoint copies within a single graph.
DELIVERIES_PER_BATCH = 16

_CHANGES_SCHEMA = "delivery int, community_id long, change string, previous_ids array<long>, n_members long, n_joined long"


def build_node_links(edges: DataFrame, base_groups: DataFrame) -> DataFrame:
    """Contract ``(src, dst, delivery)`` edges to links between nodes, keeping the earliest delivery for each pair."""
    for endpoint in EDGE_KEYS:
        labelled_edges = edges.join(
            base_groups.selectExpr(f"user_id AS {endpoint}", "community_id"),
            endpoint,
            "left",
        )
        edges = labelled_edges.withColumn(
            endpoint, F.coalesce("community_id", endpoint)
        ).drop("community_id")
    endpoints = F.least(*EDGE_KEYS), F.greatest(*EDGE_KEYS)
    return (
        edges.filter("src != dst")
        .groupBy(*endpoints)
        .agg(F.min("delivery"))
        .toDF(*EDGE_KEYS, "delivery")
    )


def compute_group_changes(
    links: DataFrame,
    base_sizes: DataFrame,
    deliveries: DataFrame,
    batch_size: int = DELIVERIES_PER_BATCH,
) -> DataFrame:
    """Compute each delivery's group changes from all ``links`` to date and ``(community_id, n_members)`` base sizes.

    Rows are ``(delivery, community_id, change, previous_ids, n_members, n_joined)``. ``change`` is ``born``, ``grown`` or
    ``merged`` if the group contains zero, one or several previous groups, respectively. ``n_joined`` counts members that
    had no previous group. ``deliveries`` must include every delivery in ``links`` from its own earliest one onward.
    """
    nodes = compute_degrees(links).join(
        base_sizes.selectExpr("community_id AS vertex", "n_members"), "vertex", "left"
    )
    nodes = materialize(
        nodes.select(
            "vertex", "n_members", F.monotonically_increasing_id().alias("number")
        )
    )
    pending, parts = deliveries.select("delivery").distinct(), []
    while batch := [
        row.delivery for row in pending.orderBy("delivery").limit(batch_size).collect()
    ]:
        parts.append(
            materialize_step(
                _compute_batch_changes,
                links.filter(F.col("delivery") <= batch[-1]),
                nodes,
                batch,
            )
        )
        pending = pending.filter(F.col("delivery") > batch[-1])
    return (
        reduce(DataFrame.union, parts)
        if parts
        else links.sparkSession.createDataFrame([], _CHANGES_SCHEMA)
    )


def find_reassigned_users(
    links: DataFrame,
    retracted_links: DataFrame,
    base_groups: DataFrame,
    lookup_groups: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``(user_id, community_id)`` for users whose group under ``links`` differs from the stored one (null if none).

    ``retracted_links`` are reflected in the stored groups but may no longer be valid. ``lookup_groups`` returns the
    stored groups of the given users. A node's id is the id of one of its users, so only those users are looked up.
    """
    nodes = materialize(
        compute_degrees(links.union(retracted_links)).selectExpr("vertex AS user_id")
    )
    labels = connected_components(links).toDF("user_id", "linked")
    relabelled_nodes = materialize(
        nodes.join(labels, "user_id", "left")
        .join(
            base_groups.filter("user_id = community_id").toDF("user_id", "alone"),
            "user_id",
            "left",
        )
        .join(lookup_groups(nodes), "user_id", "left")
        .filter("coalesce(linked, alone) IS DISTINCT FROM community_id")
        .selectExpr(
            "user_id", "alone AS community_id", "coalesce(linked, alone) AS new_id"
        )
    )
    members = base_groups.join(relabelled_nodes.drop("user_id"), "community_id")
    reassigned_users = members.unionByName(
        relabelled_nodes.filter("community_id IS NULL")
    )
    return reassigned_users.selectExpr("user_id", "new_id AS community_id")


def _compute_batch_changes(
    links: DataFrame, nodes: DataFrame, batch: Sequence[int]
) -> DataFrame:
    """Compute group changes for ``batch``. Step 0 is the graph before it; step ``n`` follows its first ``n`` deliveries."""
    n_steps = len(batch) + 1
    deliveries = F.lit(list(batch))
    first_step = F.size(
        F.filter(deliveries, lambda delivery: delivery <= F.col("delivery"))
    )
    exploded_steps = F.explode(F.sequence(first_step, F.lit(len(batch))))
    snapshot_links = join_vertex_attribute(links, nodes, "number").withColumn(
        "step", exploded_steps
    )
    labels = connected_components(
        snapshot_links.selectExpr(
            *(
                f"{endpoint}_number * {n_steps} + step AS {endpoint}"
                for endpoint in EDGE_KEYS
            )
        )
    )
    node_steps = labels.selectExpr(
        f"vertex div {n_steps} AS number",
        f"int(vertex % {n_steps}) AS step",
        "component",
    )
    node_steps = materialize(node_steps.join(nodes, "number"))
    memberships = node_steps.join(
        aggregate_for_skew_join(
            node_steps, ["component"], F.min("vertex").alias("community_id")
        ),
        "component",
    )
    previous_id = F.lag("community_id").over(
        Window.partitionBy("vertex").orderBy("step")
    )
    n_previous = F.size("previous_ids")
    return (
        memberships.withColumn(
            "previous",
            F.coalesce(
                previous_id, F.when(F.col("n_members").isNotNull(), F.col("vertex"))
            ),
        )
        .filter("step > 0")
        .groupBy(
            F.element_at(deliveries, F.col("step")).cast("int").alias("delivery"),
            "community_id",
        )
        .agg(
            F.sort_array(F.collect_set("previous")).alias("previous_ids"),
            F.sum(F.coalesce("n_members", F.lit(1))).alias("n_members"),
            F.count_if(F.col("previous").isNull()).alias("n_joined"),
        )
        .filter((n_previous != 1) | (F.col("n_joined") > 0))
        .withColumn(
            "change",
            F.when(n_previous == 0, "born")
            .when(n_previous == 1, "grown")
            .otherwise("merged"),
        )
        .select(
            "delivery",
            "community_id",
            "change",
            "previous_ids",
            "n_members",
            "n_joined",
        )
    )
