"""Decremental edge betweenness: after a cut, rerun BFS only from the roots whose shortest paths used a cut edge.

A root is affected if its distances to the two endpoints of a cut edge differ, so two searches find all such roots.
Their old credit is subtracted and their new credit added. This costs two searches per root, so a component is fully
recomputed if at least half of its roots are affected. Components without a cut edge keep their credit.

Like the search itself, the update has a distributed DataFrame implementation and a task-local NumPy one. The local one
also exploits the symmetry of path credit: every path through an edge has one endpoint on each side of it, so searching
from the smaller side is sufficient. When a single edge is cut, all removed paths passed through its two endpoints.
Their credit is subtracted by searching from those endpoints, so each root is searched only once.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.betweenness import (
    compute_arc_credit,
    compute_edge_credit,
)
from tastemine.operators.graph.components import Graph
from tastemine.operators.graph.edges import EDGE_KEYS, to_arcs
from tastemine.operators.graph.paths import distances
from tastemine.operators.graph.search import Component
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize, materialize_with_metrics
from tastemine.session import run_concurrently

log = logging.getLogger(__name__)

# Components with more cut edges than this are fully recomputed, since nearly every root would be affected.
_SMALL_GRAPH_EDGES = 32


def update_arc_credit(
    by_paths: bool, old_graph: Component, credits: np.ndarray, is_cut: np.ndarray
) -> np.ndarray:
    """Return the arc credit of the edges remaining after a cut, given the ``credits`` of all edges in ``old_graph``."""
    if is_cut.all():
        return credits[:, :0]
    new_graph, is_root = Component(
        old_graph.src[~is_cut], old_graph.dst[~is_cut]
    ), np.zeros(old_graph.n_vertices, bool)
    for endpoints in np.searchsorted(
        old_graph.ids, np.column_stack([old_graph.src[is_cut], old_graph.dst[is_cut]])
    ):
        src_depths, dst_depths = old_graph.depths(endpoints).T
        is_root |= (
            min(src_depths < dst_depths, src_depths > dst_depths, key=np.count_nonzero)
            if by_paths
            else src_depths != dst_depths
        )
        if 2 * is_root.sum() >= old_graph.n_vertices:
            return compute_arc_credit(by_paths, new_graph, new_graph.ids)

    def compute_root_credit(graph: Component) -> np.ndarray:
        roots = np.intersect1d(old_graph.ids[is_root], graph.ids)
        if not by_paths:
            return compute_arc_credit(by_paths, graph, roots)
        # A path between two roots is counted from both endpoints, so roots get half weight.
        weights = {
            f"{endpoint}_n_vertices": 1 - np.isin(getattr(graph, endpoint), roots) / 2
            for endpoint in EDGE_KEYS
        }
        return compute_arc_credit(
            by_paths, Component(graph.src, graph.dst, **weights), roots
        ).sum(axis=0)

    return (credits - compute_root_credit(old_graph))[:, ~is_cut] + compute_root_credit(
        new_graph
    )


def compute_betweenness_delta(
    new_graph: Component, endpoints: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return the change in each edge's path betweenness from cutting the edge between ``endpoints``.

    Also returns whether the two endpoints are still connected.
    """
    endpoint_paths = _ShortestPaths(new_graph, endpoints)
    is_nearer = endpoint_paths.distances < endpoint_paths.distances[:, ::-1]
    near, far = np.argsort(is_nearer.sum(axis=0))
    n_paths_from_edge = endpoint_paths.counts[:, far] * is_nearer[:, far]
    delta = np.zeros(new_graph.n_edges)
    removed_weights = np.zeros((new_graph.n_vertices, 2))
    for roots in new_graph.chunks(new_graph.ids[is_nearer[:, near]]):
        paths = _ShortestPaths(new_graph, roots)
        n_paths_to_edge = endpoint_paths.counts[roots, near]
        distance_via_edge = (
            endpoint_paths.distances[:, [far]]
            + 1
            + endpoint_paths.distances[roots, near]
        )
        used_cut_edge = is_nearer[:, [far]] & (paths.distances >= distance_via_edge)
        is_same_distance = paths.distances == distance_via_edge
        # Weight of each shortest path between a pair of vertices, before and after the cut.
        old_weights = 1 / np.where(
            used_cut_edge,
            np.outer(n_paths_from_edge, n_paths_to_edge)
            + paths.counts * is_same_distance,
            np.inf,
        )
        new_weights = 1 / np.where(
            used_cut_edge & (paths.counts > 0), paths.counts, np.inf
        )
        delta += paths.flow(new_weights - old_weights * is_same_distance)
        removed_weights[roots, near] = np.einsum(
            "t,ts->s", n_paths_from_edge, old_weights
        )
        removed_weights[:, far] += np.einsum("ts,s->t", old_weights, n_paths_to_edge)
    return delta - endpoint_paths.flow(removed_weights), bool(
        endpoint_paths.counts[endpoints[0], 1]
    )


class _ShortestPaths:
    """Shortest paths from a set of roots, with ``distances`` and path ``counts`` indexed by vertex and root."""

    def __init__(self, graph: Component, roots: np.ndarray):
        self._levels = graph.levels(roots)
        self._n_edges = graph.n_edges
        shape = (graph.n_vertices, len(roots))
        self.distances = np.full(shape, np.inf)
        self.counts = np.zeros(shape)
        root_indices = (roots, np.arange(len(roots)))
        self.distances[root_indices], self.counts[root_indices] = 0, 1
        distances = self.distances.ravel()
        counts = self.counts.ravel()
        with np.errstate(over="raise"):
            for depth, (parent, child, _) in enumerate(self._levels, 1):
                np.add.at(counts, child, counts[parent])
                distances[child] = depth

    def flow(self, path_weights: np.ndarray) -> np.ndarray:
        """Return the total flow through each edge, where each shortest path carries ``path_weights[vertex, root]``."""
        accumulated = path_weights.flatten()
        arc_flows = np.zeros(2 * self._n_edges)
        for parent, child, arc in reversed(self._levels):
            child_weights = accumulated[child]
            np.add.at(accumulated, parent, child_weights)
            np.add.at(arc_flows, arc, child_weights * self.counts.take(parent))
        return arc_flows.reshape(2, -1).sum(axis=0)


def update_edge_credit(
    flagged_edges: DataFrame, new_graph: Graph, credit: str
) -> DataFrame:
    """Return the edge credit of ``new_graph``, the graph remaining after a cut.

    ``flagged_edges`` is the materialized ``compute_edge_credit`` output from before the cut, with an ``is_cut`` column.
    """
    arcs_by_vertex = to_arcs(flagged_edges).groupBy("vertex", "component")
    vertices = materialize(
        arcs_by_vertex.agg(
            F.count("*").alias("degree"), F.count_if("is_cut").alias("n_cut")
        )
    )
    old_graph = Graph(flagged_edges.select(*EDGE_KEYS, "component"), vertices)
    cut_components = vertices.groupBy("component").agg(
        F.count("*").alias("n_members"), F.expr("sum(n_cut) div 2 AS n_edges")
    )
    cut_components = materialize(cut_components.filter("n_edges > 0"))

    incremental_candidates = cut_components.filter(
        F.col("n_edges") <= _SMALL_GRAPH_EDGES
    )
    depths = distances(
        old_graph,
        materialize(
            vertices.filter("n_cut > 0").join(
                incremental_candidates, "component", "left_semi"
            )
        ),
    )
    signed_endpoints = flagged_edges.filter("is_cut").selectExpr(
        *EDGE_KEYS, "component", "stack(2, src, 1, dst, -1) AS (root, sign)"
    )
    depth_diffs = (
        signed_endpoints.join(depths, "root")
        .groupBy(*EDGE_KEYS, "vertex", "component")
        .agg(F.expr("sum(sign * depth) AS gap"))
    )
    affected_roots = materialize(
        depth_diffs.filter("gap != 0").select("vertex", "component").distinct()
    )
    affected_counts = aggregate_for_skew_join(
        affected_roots, ["component"], F.count("*").alias("n_affected")
    )
    components_to_recompute = materialize(
        cut_components.join(affected_counts, "component", "left").filter(
            "(2 * n_affected < n_members) IS NOT TRUE"
        )
    )

    incremental_roots = affected_roots.join(
        components_to_recompute, "component", "left_anti"
    )
    root_ids = incremental_roots.select("vertex").union(
        vertices.join(components_to_recompute, "component", "left_semi").select(
            "vertex"
        )
    )
    roots, (n_roots,) = materialize_with_metrics(
        new_graph.vertices.join(root_ids, "vertex", "left_semi")
    )
    log.info("searching again from %d roots", n_roots)
    old_credit, new_credit = run_concurrently(
        flagged_edges.sparkSession,
        lambda: compute_edge_credit(old_graph, credit, incremental_roots),
        lambda: compute_edge_credit(new_graph, credit, roots),
    )
    contributions = (
        flagged_edges.join(components_to_recompute, "component", "left_anti")
        .select(*EDGE_KEYS, "to_src", "to_dst")
        .union(old_credit.selectExpr(*EDGE_KEYS, "-to_src", "-to_dst"))
        .union(new_credit.drop("component"))
    )
    total_credit = contributions.groupBy(*EDGE_KEYS).agg(
        F.sum("to_src").alias("to_src"), F.sum("to_dst").alias("to_dst")
    )
    return new_graph.edges.join(total_credit, EDGE_KEYS)
