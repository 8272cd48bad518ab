"""Shortest paths and distances."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.components import Graph
from tastemine.operators.graph.search import (
    MAX_EDGES_PER_TASK,
    DistributedSearchFn,
    Component,
    join_parent_arcs,
    search,
    search_by_joins,
)
from tastemine.operators.ranking import top_k
from tastemine.scratch import materialize


def find_hubs(graph: Graph) -> DataFrame:
    """Return ``(vertex, component)`` for the highest-degree vertex of each component, breaking ties by lowest id."""
    hubs = top_k(graph.vertices, ["component"], [F.desc("degree"), "vertex"], 1)
    return materialize(hubs.select("vertex", "component"))


def shortest_path_arcs(
    graph: Graph, roots: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(root, parent, child, depth, n_parents)`` for every edge on a shortest path from one of the ``roots``."""
    schema = "root bigint, parent bigint, child bigint, depth int, n_parents bigint"
    return search(
        graph,
        roots,
        _compute_arcs_local,
        partial(_search_large_components, _compute_arcs_distributed, schema),
        schema,
        task_edges,
    )


def distance_profile(graph: Graph, task_edges: int = MAX_EDGES_PER_TASK) -> DataFrame:
    """Return ``(root, depth, n_vertices)``: the number of other vertices at each distance from every vertex."""
    schema = "root bigint, depth int, n_vertices bigint"
    large_component_fn = partial(
        _search_large_components, _compute_profile_distributed, schema
    )
    return search(
        graph,
        graph.vertices,
        _compute_profile_local,
        large_component_fn,
        schema,
        task_edges,
    )


def distances(
    graph: Graph, roots: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(root, vertex, depth)`` for every vertex in each root's component, including the root itself."""
    schema = "root bigint, vertex bigint, depth int"
    return search(
        graph,
        roots,
        _compute_depths_local,
        partial(_search_large_components, _compute_depths_distributed, schema),
        schema,
        task_edges,
    )


def _search_large_components(
    by_joins: DistributedSearchFn,
    schema: str,
    graph: Graph,
    roots: DataFrame,
    n_passes: int,
) -> DataFrame:
    return search_by_joins(
        graph.edges,
        roots,
        n_passes,
        by_joins,
        roots.sparkSession.createDataFrame([], schema),
    )


def _compute_arcs_local(
    component: Component, root_ids: np.ndarray
) -> dict[str, np.ndarray]:
    ids, parts = component.ids, []
    for roots in component.chunks(root_ids):
        n_roots = len(roots)
        for depth, (parent, child, _) in enumerate(component.levels(roots), 1):
            _, inverse, n_parents = np.unique(
                child, return_inverse=True, return_counts=True
            )
            depths = np.full(len(child), depth, dtype=np.int32)
            parts.append(
                (
                    ids[roots[child % n_roots]],
                    ids[parent // n_roots],
                    ids[child // n_roots],
                    depths,
                    n_parents[inverse],
                )
            )
    return _concat_columns(parts, "root", "parent", "child", "depth", "n_parents")


def _compute_arcs_distributed(
    arc_table: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    parts = (
        join_parent_arcs(arc_table, levels[depth], levels[depth - 1]).selectExpr(
            "root", "parent", "vertex AS child", f"{depth} AS depth", "n_parents"
        )
        for depth in range(1, len(levels))
    )
    return reduce(DataFrame.union, parts)


def _compute_depths_local(
    component: Component, root_ids: np.ndarray
) -> dict[str, np.ndarray]:
    ids, parts = component.ids, []
    for roots in component.chunks(root_ids):
        depths = component.depths(roots).ravel().astype(np.int32)
        parts.append(
            (np.tile(ids[roots], len(ids)), np.repeat(ids, len(roots)), depths)
        )
    return _concat_columns(parts, "root", "vertex", "depth")


def _compute_depths_distributed(_: DataFrame, levels: list[DataFrame]) -> DataFrame:
    parts = (
        level.select("root", "vertex", F.lit(depth).alias("depth"))
        for depth, level in enumerate(levels)
    )
    return reduce(DataFrame.union, parts)


def _compute_profile_local(
    component: Component, root_ids: np.ndarray
) -> dict[str, np.ndarray]:
    parts = []
    for roots in component.chunks(root_ids):
        for root_id, depths in zip(component.ids[roots], component.depths(roots).T):
            counts = np.bincount(depths)[1:]
            parts.append(
                (
                    np.full(len(counts), root_id),
                    np.arange(1, len(counts) + 1, dtype=np.int32),
                    counts,
                )
            )
    return _concat_columns(parts, "root", "depth", "n_vertices")


def _compute_profile_distributed(_: DataFrame, levels: list[DataFrame]) -> DataFrame:
    parts = (
        level.select("root", F.lit(depth).alias("depth"))
        for depth, level in enumerate(levels)
        if depth
    )
    return (
        reduce(DataFrame.union, parts)
        .groupBy("root", "depth")
        .agg(F.count("*").alias("n_vertices"))
    )


def _concat_columns(
    parts: list[tuple[np.ndarray, ...]], *names: str
) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate(arrays)
        for name, arrays in zip(names, zip(*parts), strict=True)
    }
