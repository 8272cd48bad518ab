"""Triangle counts and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.edges import (
    EDGE_KEYS,
    join_vertex_attribute,
    compute_degrees,
)
from tastemine.scratch import materialize


def count_vertex_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, degree, n_triangles, coefficient)``: each vertex's triangle count and local clustering coefficient.

    Each edge is oriented toward its higher-degree endpoint, so each triangle is found once, by intersecting the
    adjacency lists of its two lower-degree vertices (Suri and Vassilvitskii, 2011). No list is longer than
    ``sqrt(2 * n_edges)`` and hubs have the shortest lists, so a hub's neighbour pairs are never enumerated.
    """
    edges = materialize(edges.select(*EDGE_KEYS))
    vertices = materialize(compute_degrees(edges))
    oriented_edges = join_vertex_attribute(edges, vertices, "degree").selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS vertex",
        "if(src_degree <= dst_degree, dst, src) AS higher",
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("vertex").agg(F.collect_list("higher").alias("higher"))
    )
    common_neighbors = (
        adjacency_lists.withColumn("middle", F.explode("higher"))
        .join(adjacency_lists.toDF("middle", "beyond"), "middle")
        .select("vertex", "middle", F.array_intersect("higher", "beyond").alias("tops"))
    )
    triangle_vertices = common_neighbors.select(
        F.size("tops").alias("n_tops"),
        F.posexplode(F.concat(F.array("vertex", "middle"), "tops")),
    )
    counts = triangle_vertices.groupBy(F.col("col").alias("vertex")).agg(
        F.expr("sum(if(pos < 2, n_tops, 1)) AS n_triangles")
    )
    coefficient = F.expr(
        "if(degree > 1, n_triangles / (degree * (degree - 1D) / 2), 0D)"
    )
    return (
        vertices.join(counts, "vertex", "left")
        .fillna({"n_triangles": 0})
        .withColumn("coefficient", coefficient)
    )
