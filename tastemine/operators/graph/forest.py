"""Spanning forests and subtree aggregates, computed in a logarithmic number of rounds regardless of tree depth."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.components import (
    MAX_EDGES_PER_TASK,
    connected_components,
)
from tastemine.operators.graph.edges import EDGE_KEYS, to_arcs, join_vertex_attribute
from tastemine.operators.ranking import with_position
from tastemine.operators.skew import aggregate_for_skew_join, split_by_group_size
from tastemine.scratch import fold_materialized, materialize, materialize_with_metrics
from tastemine.session import repartition_for_workload

# Each materialized round of pointer jumping multiplies the distance covered by an arc's back pointer by this factor.
_HOPS_PER_ROUND = 4


def build_spanning_forest(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the materialized ``(src, dst)`` edges of one spanning tree per component.

    If ``edges`` has a ``component`` column, components with at most ``task_edges`` edges are processed within a task.
    For the rest, each vertex selects its lowest-hash edge and the selected edges are contracted (Boruvka, 1926). Each
    round at least halves the vertex count, and rounds repeat until at most ``task_edges`` edges remain.
    """
    forest_parts, large_edges = [], edges
    if "component" in edges.columns:
        edges, (n_edges,) = materialize_with_metrics(
            edges.select(*EDGE_KEYS, "component")
        )
        small_edges, large_edges = split_by_group_size(
            edges, ["component"], task_edges, n_edges
        )
        small_edges = repartition_for_workload(
            small_edges, "component", n_rows=n_edges
        ).select(*EDGE_KEYS)
        forest_parts.append(
            small_edges.mapInArrow(_drop_cycle_edges, small_edges.schema)
        )
        if large_edges is None:
            return materialize(*forest_parts)
    remaining, (n_remaining,) = materialize_with_metrics(
        large_edges.select(*EDGE_KEYS, F.struct(*EDGE_KEYS).alias("edge"))
    )
    while n_remaining > task_edges:
        candidates = to_arcs(
            remaining.select(
                *EDGE_KEYS,
                F.struct(F.xxhash64("edge").alias("hash"), "edge", *EDGE_KEYS).alias(
                    "pick"
                ),
            )
        )
        min_edges = materialize(
            candidates.groupBy("vertex")
            .agg(F.min("pick").alias("pick"))
            .select("pick.*")
            .distinct()
        )
        forest_parts.append(min_edges.select("edge.*"))
        cross_edges = join_vertex_attribute(
            remaining, connected_components(min_edges), "component"
        ).filter("src_component != dst_component")
        endpoints = (
            bound_fn("src_component", "dst_component")
            for bound_fn in (F.least, F.greatest)
        )
        remaining, (n_remaining,) = materialize_with_metrics(
            cross_edges.groupBy(*endpoints).agg(F.min("edge")).toDF(*remaining.columns)
        )
    final_part = (
        remaining.coalesce(1)
        .mapInArrow(_drop_cycle_edges, remaining.schema)
        .select("edge.*")
    )
    return materialize(reduce(DataFrame.union, forest_parts, final_part))


def aggregate_subtrees(
    forest: DataFrame, vertices: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``(vertex, parent, component, enter, leave, *value_cols)`` for each non-root vertex.

    Each tree is rooted at the vertex whose id equals its ``component``. Its Euler tour traverses each edge twice, with
    steps numbered from 1. A vertex's subtree consists of the vertices entered between its ``enter`` and ``leave`` steps,
    and ``value_cols`` are summed over that subtree. The tour is ranked by pointer jumping (Wyllie, 1979), and each tree
    is processed only for as many rounds as its size requires. ``vertices`` must provide that size as ``n_members``.
    """
    sum_cols = ["step", *value_cols]
    # An arc that has reached the start of the tour points to a sentinel self-loop, which matches no real arc.
    # Using a distinct sentinel per arc avoids a hot join key.
    sentinel_expr = "struct(xxhash64(arc) AS vertex, xxhash64(arc) AS neighbor)"
    back_pointer_expr = f"if(earlier.back.vertex != earlier.back.neighbor, earlier.back, {sentinel_expr}) AS back"

    def jump_pointers(tour: DataFrame, round_index: int) -> DataFrame:
        is_active = 2 * (F.col("n_members") - 1) > _HOPS_PER_ROUND**round_index
        active_arcs = tour.filter(is_active)
        predecessors = active_arcs.selectExpr(
            "arc AS back", f"struct(back, {', '.join(sum_cols)}) AS earlier"
        )
        sum_exprs = [
            f"{name} + coalesce(earlier.{name}, 0) AS {name}" for name in sum_cols
        ]
        for _ in range(_HOPS_PER_ROUND - 1):
            active_arcs = active_arcs.join(predecessors, "back", "left").selectExpr(
                "arc", "component", "n_members", back_pointer_expr, *sum_exprs
            )
        return active_arcs.union(tour.filter(~is_active))

    tour, metrics = materialize_with_metrics(
        _build_euler_tour(forest, vertices, value_cols), largest=F.max("n_members")
    )
    tour = fold_materialized(
        jump_pointers,
        range(math.ceil(math.log(2 * (metrics.largest or 1) - 1, _HOPS_PER_ROUND))),
        tour,
    )
    traversal = F.struct(*sum_cols, "arc")
    arcs_by_edge = tour.groupBy(
        F.sort_array(F.array("arc.vertex", "arc.neighbor")), "component"
    )
    return materialize(
        arcs_by_edge.agg(
            F.min(traversal).alias("down"), F.max(traversal).alias("up")
        ).selectExpr(
            "up.arc.vertex",
            "up.arc.neighbor AS parent",
            "component",
            "down.step AS enter",
            "up.step AS leave",
            *(f"up.{name} - down.{name} AS {name}" for name in value_cols),
        )
    )


def _build_euler_tour(
    forest: DataFrame, vertices: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return each ``arc`` with its tour predecessor, ``back``. A vertex's values are assigned to its first outgoing arc."""
    out_arcs = materialize(with_position(to_arcs(forest), ["neighbor"], ["vertex"]))
    last_neighbors = aggregate_for_skew_join(
        out_arcs, ["vertex"], F.max("neighbor").alias("came_from")
    ).withColumn("position", F.lit(1))
    in_arcs = out_arcs.selectExpr(
        "vertex", "neighbor AS came_from", "position + 1 AS position"
    ).unionByName(last_neighbors)
    return (
        out_arcs.join(in_arcs, ["vertex", "position"])
        .join(vertices, "vertex")
        .selectExpr(
            "struct(vertex, neighbor) AS arc",
            "component",
            "n_members",
            "struct(if(vertex = component AND position = 1, vertex, came_from) AS vertex, vertex AS neighbor) AS back",
            "1L AS step",
            *(f"if(position = 1, {name}, 0) AS {name}" for name in value_cols),
        )
    )


def _drop_cycle_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(vertex: int) -> int:
        while vertex in parent:
            parent[vertex] = parent.get(parent[vertex], parent[vertex])
            vertex = parent[vertex]
        return vertex

    def try_union(src: int, dst: int) -> bool:
        low_root, high_root = sorted((find_root(src), find_root(dst)))
        if low_root != high_root:
            parent[high_root] = low_root
        return low_root != high_root

    for batch in batches:
        yield batch.filter(
            pa.array(
                map(try_union, batch["src"].to_pylist(), batch["dst"].to_pylist()),
                pa.bool_(),
            )
        )
