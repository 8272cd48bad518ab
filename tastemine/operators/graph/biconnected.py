"""Split a graph at its articulation points into biconnected blocks (Tarjan and Vishkin, 1985).

Two edges are in the same block if a cycle passes through both. Blocks are the connected components of an auxiliary graph
over the edges of a spanning forest, each identified by its child vertex. A cross edge between two subtrees links their
tree edges, and a tree edge is linked to its parent edge if its subtree has a neighbour outside the parent's subtree.
The number of steps does not depend on the graph's diameter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.components import (
    MAX_EDGES_PER_TASK,
    Graph,
    connected_components,
)
from tastemine.operators.graph.edges import EDGE_KEYS, to_arcs, join_vertex_attribute
from tastemine.operators.graph.forest import build_spanning_forest, aggregate_subtrees
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize, materialize_with_metrics

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class BiconnectedBlocks:
    """Block ``edges`` as ``(src, dst, component, block)`` and ``members`` as ``(block, vertex, component, degree, ...)``.

    A vertex in several blocks is an articulation point. In each block, its ``degree`` counts only that block's edges,
    and its weights are summed over itself and all vertices attached to the block through it.
    """

    edges: DataFrame
    members: DataFrame


def find_biconnected_blocks(
    graph: Graph, weight_cols: Sequence[str] = (), task_edges: int = MAX_EDGES_PER_TASK
) -> BiconnectedBlocks:
    """Find the biconnected blocks of ``graph``, whose vertices must have the columns ``weight_cols``."""
    vertices, tree, edges = _label_forest_blocks(graph, weight_cols, task_edges)
    edges = edges.select(*EDGE_KEYS, "component", "late.vertex").join(
        tree.select("vertex", "block"), "vertex"
    )
    edges = materialize(edges.drop("vertex"))

    members = (
        to_arcs(edges)
        .groupBy("block", "vertex", "component")
        .agg(F.count("*").alias("degree"))
    )
    if weight_cols:
        members = members.join(
            _compute_block_vertex_weights(tree, vertices, weight_cols),
            ["block", "vertex", "component"],
        )
    return BiconnectedBlocks(edges, members)


def _label_forest_blocks(
    graph: Graph, weight_cols: Sequence[str], task_edges: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the vertices, the ``aggregate_subtrees`` rows labelled with their ``block``, and the edges.

    Each edge has an ``early`` and a ``late`` endpoint, in Euler tour order.
    """
    with_sizes = graph.vertices.select("vertex", "component", *weight_cols).join(
        graph.sizes(), "component"
    )
    vertices, metrics = materialize_with_metrics(with_sizes, largest=F.max("n_members"))
    n_levels = (2 * (metrics.largest or 0)).bit_length()
    tree = aggregate_subtrees(
        build_spanning_forest(graph.edges, task_edges), vertices, weight_cols
    )
    roots = vertices.filter("vertex = component").selectExpr(
        "vertex", "0L AS enter", f"{_MAX_LONG} AS leave"
    )
    spans = (
        tree.select(*roots.columns)
        .union(roots)
        .selectExpr("vertex", "struct(enter, leave, vertex) AS span")
    )
    endpoint_cols = (
        "least(src_span, dst_span) AS early",
        "greatest(src_span, dst_span) AS late",
    )
    edges = materialize(
        join_vertex_attribute(graph.edges, spans, "span").selectExpr(
            *EDGE_KEYS, "component", *endpoint_cols
        )
    )

    cross_edges = edges.filter("early.leave < late.enter").selectExpr(
        "early.vertex AS src", "late.vertex AS dst"
    )
    low_high = _compute_low_high(tree, edges, n_levels).join(
        spans.toDF("parent", "above"), "parent"
    )
    parent_links = low_high.filter("low < above.enter OR high > above.leave").select(
        "vertex", "parent"
    )
    block_labels = connected_components(cross_edges.union(parent_links)).toDF(
        "vertex", "block"
    )
    tree = materialize(
        tree.join(block_labels, "vertex", "left").withColumn(
            "block", F.coalesce("block", "vertex")
        )
    )
    return vertices, tree, edges


def find_articulation_points(graph: Graph) -> DataFrame:
    """Return ``(vertex, component, n_parts, n_cut_off)`` for the vertices whose removal disconnects their component.

    The component would split into ``n_parts``, with ``n_cut_off`` vertices outside the largest part.
    """
    vertices, tree, _ = _label_forest_blocks(
        Graph(graph.edges, graph.vertices.selectExpr("*", "1L AS n")),
        ["n"],
        MAX_EDGES_PER_TASK,
    )
    members = _compute_block_vertex_weights(tree, vertices, ["n"])
    vertex_stats = members.groupBy("vertex", "component").agg(
        F.count("*").alias("n_parts"), F.expr("min(n) - 1 AS n_cut_off")
    )
    return vertex_stats.filter("n_parts > 1")


def _compute_low_high(tree: DataFrame, edges: DataFrame, n_levels: int) -> DataFrame:
    """Return ``(vertex, parent, low, high)``: the minimum and maximum ``enter`` among the neighbours of each subtree.

    A subtree is a range of Euler tour positions. As in a segment tree, each range is covered by aligned cells of
    power-of-two width, at most two per level.
    """
    both_directions = (
        "stack(2, early.enter, late.enter, late.enter, early.enter) AS (enter, reached)"
    )
    bounds = F.min("low").alias("low"), F.max("high").alias("high")
    arcs_by_vertex = edges.selectExpr("component", both_directions).groupBy(
        "component", "enter"
    )
    cells = (
        arcs_by_vertex.agg(
            F.min("reached").alias("low"), F.max("reached").alias("high")
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(n_levels))))
        .groupBy("component", "level", F.expr("shiftright(enter, level) AS cell"))
        .agg(*bounds)
    )
    cell_range = (
        "shiftright(enter - 1, level) + 1 AS first",
        "shiftright(leave + 1, level) - 1 AS last",
    )
    covering_cells = (
        tree.selectExpr(
            "*", "explode(sequence(0, int(log2(leave - enter)) + 1)) AS level"
        )
        .selectExpr("vertex", "parent", "component", "level", *cell_range)
        .filter("first <= last")
        .withColumn("cell", F.explode(F.array_distinct(F.array("first", "last"))))
    )
    return (
        covering_cells.join(cells.hint("merge"), ["component", "level", "cell"])
        .groupBy("vertex", "parent")
        .agg(*bounds)
    )


def _compute_block_vertex_weights(
    tree: DataFrame, vertices: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Compute each member's weights: its component's total minus the weight across its tree edges within the block."""
    component_totals = aggregate_for_skew_join(
        vertices,
        ["component"],
        *(F.sum(name).alias(f"all_{name}") for name in weight_cols),
    )
    endpoints = tree.join(component_totals, "component").selectExpr(
        "*", "explode(array(vertex, parent)) AS member"
    )
    weights = (
        F.expr(
            f"max(all_{name}) - sum(if(member = parent, {name}, all_{name} - {name})) AS {name}"
        )
        for name in weight_cols
    )
    return (
        endpoints.groupBy("block", "member", "component")
        .agg(*weights)
        .withColumnRenamed("member", "vertex")
    )
