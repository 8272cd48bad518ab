"""Name clusters from their members' labels and count the misassigned members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.functions.vectors import sum_columns
from tastemine.operators.cluster.linkage import agglomerate_to_each
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize

# Each rule's sort key over a cluster's labels and their counts. The label with the lowest key names the cluster.
NAMING_RULES = {
    "first": "label",
    "majority": "if(label IS NULL, NULL, struct(-count, label))",
}


def label_clusters(members: DataFrame, cluster_keys: Sequence[str]) -> DataFrame:
    """Return ``(*cluster_keys, n_points, first_label, wrong_first, majority_label, wrong_majority)`` per cluster.

    ``first_label`` is the first in code point order and ``majority_label`` the most frequent. Unlabelled members
    neither name a cluster nor count as misassigned.
    """
    aggregates = [F.sum("count").alias("n_points")]
    for rule, sort_key in NAMING_RULES.items():
        n_wrong = (
            f"sum(if(label IS NULL, 0, count)) - coalesce(min_by(count, {sort_key}), 0)"
        )
        aggregates += [
            F.expr(f"min_by(label, {sort_key}) AS {rule}_label"),
            F.expr(f"{n_wrong} AS wrong_{rule}"),
        ]
    return aggregate_for_skew_join(
        members.groupBy(*cluster_keys, "label").count(), cluster_keys, *aggregates
    )


def with_cluster_names(members: DataFrame, rule: str = "first") -> DataFrame:
    """Add ``cluster_name``, chosen by the ``first`` or ``majority`` rule, and a ``misassigned`` flag."""
    if rule not in NAMING_RULES:
        raise ValueError(f"rule must be one of {list(NAMING_RULES)}, got {rule!r}")
    names = label_clusters(members, ["cluster_id"]).selectExpr(
        "cluster_id", f"{rule}_label AS cluster_name"
    )
    return members.join(names, "cluster_id").withColumn(
        "misassigned", F.col("label") != F.col("cluster_name")
    )


def sweep_cluster_counts(
    points: DataFrame, features: Sequence[str], max_k: int
) -> DataFrame:
    """Return ``(k, n_clusters, n_wrong, sse)`` for ``k`` from 1 to ``max_k``, summed over all groups.

    ``n_wrong`` uses the ``first`` naming rule, and ``sse`` is the sum of squared distances to the cluster centroids.
    """
    cluster_keys = ["k", "cluster_id"]
    assignments = agglomerate_to_each(points, features, range(1, max_k + 1))
    members = materialize(assignments.select(*cluster_keys, "label", *features))
    errors = (
        label_clusters(members, cluster_keys)
        .groupBy("k")
        .agg(F.sum("wrong_first").alias("n_wrong"))
    )
    sse_by_k = (
        members.groupBy(*cluster_keys)
        .agg((F.count("*") * sum_columns(map(F.var_pop, features))).alias("sse"))
        .groupBy("k")
        .agg(F.count("*").alias("n_clusters"), F.sum("sse").alias("sse"))
    )
    k_values = points.sparkSession.range(1, max_k + 1, numPartitions=1).selectExpr(
        "int(id) AS k"
    )
    metrics = k_values.join(sse_by_k, "k", "left").join(errors, "k", "left")
    return metrics.fillna(0).select("k", "n_clusters", "n_wrong", "sse")
