"""Modularity: the edge density within a partition's groups compared to a random graph (Newman and Girvan, 2004)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.edges import (
    EDGE_KEYS,
    join_vertex_attribute,
    compute_degrees,
)
from tastemine.scratch import materialize


def modularity(
    edges: DataFrame, membership: DataFrame, grouping_cols: Sequence[str]
) -> DataFrame:
    """Return ``(grouped_by, n_groups, modularity, pair_modularity)`` for each of the ``grouping_cols`` in ``membership``.

    Vertices with a null value or no row in ``membership`` form one additional group. ``pair_modularity`` excludes
    self-pairs. Both scores are null for a graph without edges. They are computed from degree sums, so no vertex pairs
    are generated, and a single scan of the edges covers all groupings.
    """
    groups = F.array(*(F.col(name).cast("string") for name in grouping_cols)).alias(
        "groups"
    )
    vertices = materialize(
        compute_degrees(edges)
        .join(membership, "vertex", "left")
        .select("vertex", "degree", groups)
    )
    indexes = range(len(grouping_cols))
    intra_group_counts = join_vertex_attribute(
        edges.select(*EDGE_KEYS), vertices, "groups"
    ).agg(
        F.array(
            *(
                F.count_if(F.expr(f"src_groups[{i}] <=> dst_groups[{i}]"))
                for i in indexes
            )
        ).alias("counts")
    )
    degree_sums = (
        vertices.select(
            F.posexplode("groups").alias("index", "group"),
            F.col("degree").cast("double"),
        )
        .groupBy("index", "group")
        .agg(
            F.sum("degree").alias("ends"),
            F.sum(F.col("degree") ** 2).alias("own_squares"),
        )
        .groupBy("index")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum("ends").alias("all_ends"),
            F.sum(F.col("ends") ** 2).alias("group_squares"),
            F.sum("own_squares").alias("own_squares"),
        )
    )
    score = F.expr("2 * n_inner / all_ends - group_squares / pow(all_ends, 2)")
    return (
        intra_group_counts.select(F.posexplode("counts").alias("index", "n_inner"))
        .join(degree_sums, "index", "left")
        .select(
            F.lit(list(grouping_cols))[F.col("index")].alias("grouped_by"),
            F.coalesce("n_groups", F.lit(0)).alias("n_groups"),
            score.alias("modularity"),
            (score + F.expr("own_squares / pow(all_ends, 2)")).alias("pair_modularity"),
        )
    )
