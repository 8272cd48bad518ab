"""Edge construction and vertex degrees for the co-rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.overlap import symmetrize_pairs, overlap_sums
from tastemine.operators.ratings import distinct_rated_pairs
from tastemine.operators.skew import aggregate_for_skew_join, collect_sorted_lists
from tastemine.scratch import materialize

EDGE_KEYS = ["src", "dst"]
MIN_COMMON_MOVIES = 3


def co_rating_edges(
    ratings: DataFrame, min_common: int = MIN_COMMON_MOVIES
) -> DataFrame:
    """Return ``(src, dst, n_common)`` for each pair of users who rated at least ``min_common`` of the same movies."""
    user_movie_pairs = materialize(
        distinct_rated_pairs(ratings).toDF("owner", "feature")
    )
    return overlap_sums(user_movie_pairs, min_common).toDF(*EDGE_KEYS, "n_common")


def to_arcs(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed ``(vertex, neighbor)`` rows, keeping its other columns."""
    return symmetrize_pairs(edges, "src", "dst", "vertex", "neighbor")


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, degree)`` for each vertex."""
    return aggregate_for_skew_join(
        to_arcs(edges), ["vertex"], F.count("*").alias("degree")
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, degree, neighbors)`` with full neighbor lists in ascending order, for display and export."""
    neighbor_lists = collect_sorted_lists(
        to_arcs(edges), "vertex", "neighbor", "neighbors"
    )
    return neighbor_lists.select(
        "vertex", F.size("neighbors").cast("bigint").alias("degree"), "neighbors"
    )


def join_vertex_attribute(
    edges: DataFrame, vertices: DataFrame, column: str
) -> DataFrame:
    """Add ``src_<column>`` and ``dst_<column>`` by joining a ``(vertex, column)`` table on both endpoints."""
    joined = edges
    for endpoint in EDGE_KEYS:
        joined = joined.join(
            vertices.selectExpr(
                f"vertex AS {endpoint}", f"{column} AS {endpoint}_{column}"
            ),
            endpoint,
        )
    return joined.select(*edges.columns, f"src_{column}", f"dst_{column}")
