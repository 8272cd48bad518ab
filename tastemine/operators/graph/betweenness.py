"""Edge betweenness centrality: how much each edge acts as a bridge.

For every root, each other vertex passes a credit of 1, plus all it receives, to its parents in the breadth-first search.
With ``credit="equal"`` the credit is split equally. With ``credit="paths"`` it is split in proportion to shortest-path
counts, which is the standard definition (Brandes, 2001). Path counts are doubles, and more than 1e308 paths between two
vertices raise an error.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.functions.numbers import floor_to_scaled_units, round_for_comparison
from tastemine.operators.graph.biconnected import find_biconnected_blocks
from tastemine.operators.graph.components import Graph
from tastemine.operators.graph.edges import EDGE_KEYS, to_arcs
from tastemine.operators.graph.search import (
    MAX_EDGES_PER_TASK,
    Component,
    join_parent_arcs,
    search,
    search_by_joins,
)
from tastemine.operators.ranking import top_k, with_position
from tastemine.scratch import materialize

CREDIT_RULES = ("equal", "paths")
# Edges are cut by their betweenness floored to five decimals, after adding slack for floating-point summation error.
SCORE_DECIMALS = 5
SCORE_SLACK = 1e-7

_CREDITS = "src bigint, dst bigint, component bigint, to_src double, to_dst double"
_AMOUNTS = ["n_vertices", "n_roots"]


def compute_edge_credit(
    graph: Graph,
    credit: str = "equal",
    roots: DataFrame | None = None,
    task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return ``(src, dst, component, to_src, to_dst)``: the credit passed along each edge in each direction.

    Credit is summed over ``roots``, by default all vertices. Edges with zero credit may be omitted.
    """
    if credit not in CREDIT_RULES:
        raise ValueError(f"credit must be one of {CREDIT_RULES}, got {credit!r}")
    by_paths = credit == "paths"
    local_fn = partial(_compute_credit_local, by_paths)
    distributed_fn = partial(_compute_credit_by_blocks, by_paths, task_edges)
    roots = graph.vertices if roots is None else roots
    return _sum_credits(
        search(graph, roots, local_fn, distributed_fn, _CREDITS, task_edges)
    )


def directed_betweenness(credits: DataFrame) -> DataFrame:
    """Return ``(src, dst, betweenness)`` for both directions of each edge, counting the credit from ``dst`` to ``src``."""
    return credits.selectExpr(
        "stack(2, src, dst, to_src, dst, src, to_dst) AS (src, dst, betweenness)"
    )


def undirected_betweenness(credit: str) -> Column:
    """Return a single betweenness score for an undirected edge.

    Path credit counts every vertex pair from both ends, so it is halved. Equal credit differs by direction, so the
    credit towards the lower id is used.
    """
    return F.expr("(to_src + to_dst) / 2") if credit == "paths" else F.col("to_src")


def vertex_betweenness(graph: Graph) -> DataFrame:
    """Return ``(vertex, component, degree, betweenness)``: each vertex's share of the shortest paths between two others.

    This is derived from edge betweenness: a path through a vertex uses two of its edges, and a path ending there uses one.
    """
    scores = compute_edge_credit(graph, "paths").select(
        *EDGE_KEYS, "component", undirected_betweenness("paths").alias("score")
    )
    totals = (
        to_arcs(scores)
        .groupBy("vertex", "component")
        .agg(F.count("*").alias("degree"), F.sum("score").alias("score"))
    )
    betweenness = F.greatest(
        round_for_comparison(F.expr("(score - (n_members - 1)) / 2")), F.lit(0.0)
    )
    return totals.join(graph.sizes(), "component").select(
        "vertex", "component", "degree", betweenness.alias("betweenness")
    )


def quantize_score(credit: str) -> Column:
    """Quantize an edge's score to an integer for exact comparison."""
    return floor_to_scaled_units(
        undirected_betweenness(credit), SCORE_DECIMALS, SCORE_SLACK
    )


def to_score_levels(credits: DataFrame, credit: str) -> DataFrame:
    """Return ``(src, dst, component, level)``, where ``level`` is the result of ``quantize_score``."""
    return credits.select(
        *EDGE_KEYS, "component", quantize_score(credit).alias("level")
    )


def score_edges(graph: Graph, credit: str = "equal") -> DataFrame:
    """Compute and materialize the score levels of all edges (see ``to_score_levels``)."""
    return materialize(to_score_levels(compute_edge_credit(graph, credit), credit))


def estimate_betweenness(graph: Graph, max_roots: int, seed: int = 42) -> DataFrame:
    """Return ``(src, dst, n_members, estimate)``: unbiased path betweenness from ``max_roots`` sampled roots per component.

    The result is exact for components of up to ``max_roots`` vertices (Brandes and Pich, 2007).
    """
    sampled_roots = top_k(
        graph.vertices,
        ["component"],
        [F.xxhash64("vertex", F.lit(seed)), "vertex"],
        max_roots,
    )
    credits = compute_edge_credit(
        graph, "paths", materialize(sampled_roots.select("vertex", "component"))
    ).drop("component")
    scale = F.col("n_members") / F.least("n_members", F.lit(max_roots))
    estimate = F.coalesce(undirected_betweenness("paths"), F.lit(0.0)) * scale
    edges = graph.edges.join(graph.sizes(), "component").join(
        credits, EDGE_KEYS, "left"
    )
    return edges.select(*EDGE_KEYS, "n_members", estimate.alias("estimate"))


def compute_arc_credit(
    by_paths: bool, component: Component, root_ids: np.ndarray
) -> np.ndarray:
    """Compute credit from the given roots within one task: row 0 is towards each edge's ``src``, row 1 towards ``dst``."""
    n_vertices, n_roots = map(component.amounts, _AMOUNTS)
    totals = np.zeros(2 * component.n_edges)
    for roots in component.chunks(root_ids):
        # For each (vertex, root), the sum of its parents' weights: their shortest-path counts, or 1 each.
        weight_sums = np.zeros(component.n_vertices * len(roots))
        levels = []
        for parent, child, arc in component.levels(roots):
            weight = (
                weight_sums[parent] if by_paths and levels else np.ones(len(parent))
            )
            with np.errstate(over="raise"):
                np.add.at(weight_sums, child, weight)
            levels.append((parent, child, arc, weight / weight_sums[child]))
        vertex_credit = np.outer(n_vertices, n_roots[roots]).ravel()
        for parent, child, arc, fraction in reversed(levels):
            share = vertex_credit[child] * fraction
            np.add.at(vertex_credit, parent, share)
            np.add.at(totals, arc, share)
    return totals.reshape(2, -1)


def _compute_credit_local(
    by_paths: bool, component: Component, root_ids: np.ndarray
) -> dict[str, np.ndarray]:
    to_src, to_dst = compute_arc_credit(by_paths, component, root_ids)
    component_ids = np.full(component.n_edges, component.ids[0])
    return {
        "src": component.src,
        "dst": component.dst,
        "component": component_ids,
        "to_src": to_src,
        "to_dst": to_dst,
    }


def _compute_credit_by_blocks(
    by_paths: bool, task_edges: int, graph: Graph, roots: DataFrame, _: int
) -> DataFrame:
    """Search each biconnected block separately, weighting each vertex by the subgraph attached to the block through it.

    Blocks that fit in one task are searched locally, so only the others determine the number of join-based passes. A
    bridge is the only path between its two sides, so its credit follows from the vertex and root counts on each side.
    """
    weighted_vertices = graph.vertices.join(
        roots.selectExpr("vertex", "1D AS n_roots"), "vertex", "left"
    ).fillna({"n_roots": 0})
    blocks = find_biconnected_blocks(
        Graph(graph.edges, weighted_vertices.withColumn("n_vertices", F.lit(1.0))),
        _AMOUNTS,
    )
    # A vertex is replicated into each of its blocks. Numbering the copies in vertex order preserves edge direction.
    copies = materialize(
        with_position(materialize(blocks.members), ["vertex", "block"], name="copy")
    )
    edges = blocks.edges
    for endpoint in EDGE_KEYS:
        endpoint_cols = (
            f"{name} AS {endpoint}_{name}" for name in ("copy", "degree", *_AMOUNTS)
        )
        edges = edges.join(
            copies.selectExpr("block", f"vertex AS {endpoint}", *endpoint_cols),
            ["block", endpoint],
        )
    weight_cols = [f"{endpoint}_{name}" for endpoint in EDGE_KEYS for name in _AMOUNTS]
    block_edge_cols = (
        "src_copy AS src",
        "dst_copy AS dst",
        "block AS component",
        "src_degree = 1 AS is_bridge",
    )
    edges = materialize(
        edges.selectExpr(
            "struct(src, dst, component) AS edge", *block_edge_cols, *weight_cols
        )
    )
    vertices = copies.filter("degree > 1").selectExpr(
        "copy AS vertex", "block AS component", "degree", *_AMOUNTS
    )

    def search_large_blocks(
        large_blocks: Graph, block_roots: DataFrame, n_passes: int
    ) -> DataFrame:
        empty_credits = edges.selectExpr(
            *EDGE_KEYS, "component", "0D AS to_src", "0D AS to_dst"
        ).limit(0)
        pass_fn = partial(
            _compute_credit_distributed, by_paths, materialize(large_blocks.vertices)
        )
        return search_by_joins(
            large_blocks.edges,
            block_roots,
            n_passes,
            pass_fn,
            empty_credits,
            _sum_credits,
        )

    block_graph = Graph(edges.filter("NOT is_bridge"), vertices)
    local_fn = partial(_compute_credit_local, by_paths)
    block_credits = search(
        block_graph,
        vertices.filter("n_roots > 0"),
        local_fn,
        search_large_blocks,
        _CREDITS,
        task_edges,
    )
    bridge_credits = edges.filter("is_bridge").selectExpr(
        "edge.*",
        "src_n_roots * dst_n_vertices AS to_src",
        "dst_n_roots * src_n_vertices AS to_dst",
    )
    return bridge_credits.union(
        block_credits.join(edges.select(*EDGE_KEYS, "edge"), EDGE_KEYS).select(
            "edge.*", "to_src", "to_dst"
        )
    )


def _compute_credit_distributed(
    by_paths: bool, vertices: DataFrame, arc_table: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    checked_n_paths = "if(n_paths < double('inf'), n_paths, raise_error('too many shortest paths to count'))"
    fraction = f"parent_paths / {checked_n_paths}" if by_paths else "1 / n_parents"
    children = levels[-1].withColumn("received", F.lit(0.0))
    flows = []
    for parents in reversed(levels[:-1]):
        parent_arcs = join_parent_arcs(
            arc_table,
            children.join(vertices.select("vertex", "n_vertices"), "vertex"),
            parents,
        )
        flow = materialize(
            parent_arcs.selectExpr(
                "root",
                "parent",
                "vertex",
                f"(n_vertices + received) * {fraction} share",
            )
        )
        received = flow.groupBy("root", F.col("parent").alias("vertex")).agg(
            F.sum("share").alias("received")
        )
        children = parents.join(received, ["root", "vertex"], "left").fillna(
            {"received": 0.0}
        )
        flows.append(flow)
    weighted_flows = reduce(DataFrame.union, flows).join(
        vertices.selectExpr("vertex AS root", "component", "n_roots"), "root"
    )
    return _aggregate_flows_by_edge(
        weighted_flows.withColumn("credit", F.col("share") * F.col("n_roots"))
    )


def _aggregate_flows_by_edge(flows: DataFrame) -> DataFrame:
    """Map each ``credit`` flow from a ``vertex`` to its ``parent`` onto the output schema of ``compute_edge_credit``."""
    return flows.selectExpr(
        "least(parent, vertex) AS src",
        "greatest(parent, vertex) AS dst",
        "component",
        "if(parent < vertex, credit, 0) AS to_src",
        "if(parent > vertex, credit, 0) AS to_dst",
    )


def _sum_credits(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*EDGE_KEYS, "component").agg(
        F.sum("to_src").alias("to_src"), F.sum("to_dst").alias("to_dst")
    )
