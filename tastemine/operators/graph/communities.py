"""Community detection by removing the edges with the highest betweenness (Girvan and Newman, 2002).

``scored_edges`` is always a materialized ``(src, dst, component, level)`` table, as produced by
``betweenness.score_edges``. Edges tied at a level are cut together, and a community's ID is its minimum vertex ID.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.betweenness import SCORE_DECIMALS, score_edges
from tastemine.operators.graph.components import Graph, connected_components
from tastemine.operators.graph.divisive import (
    MAX_VISITS_PER_TASK,
    CutPolicy,
    run_divisive_clustering,
)
from tastemine.operators.graph.edges import (
    EDGE_KEYS,
    to_arcs,
    join_vertex_attribute,
    compute_degrees,
)
from tastemine.operators.graph.growth import TASK_ROWS, sweep_edge_levels
from tastemine.operators.ranking import with_running_totals, with_position
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize, materialize_with_metrics
from tastemine.session import run_concurrently

# Default score above which edges are pruned up front, before modularity is evaluated.
PRUNE_THRESHOLD = 6.185

# Floating-point modularities within this relative tolerance are compared again with exact integer arithmetic.
_TIE_TOLERANCE = 1e-12
_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_MAX_LEVEL = 2**63 - 1


def get_top_edges(scored_edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, component, score, overall_top)`` for all edges tied at their component's highest score."""
    return (
        _flag_highest_level(scored_edges)
        .where("is_highest")
        .select(
            *EDGE_KEYS,
            "component",
            _level_to_score(),
            (F.col("level") == scored_edges.agg(F.max("level")).scalar()).alias(
                "overall_top"
            ),
        )
    )


def cut_edges_above(
    scored_edges: DataFrame, threshold: float = PRUNE_THRESHOLD
) -> DataFrame:
    """Cut all edges scoring above ``threshold`` and return ``(vertex, community, degree_before, degree_after)``."""
    is_retained = _score_at_most(threshold)
    vertices = (
        to_arcs(scored_edges)
        .groupBy("vertex")
        .agg(
            F.count("*").alias("degree_before"),
            F.count_if(is_retained).alias("degree_after"),
        )
    )
    return _assign_communities(scored_edges.where(is_retained), vertices).select(
        "vertex", "community", "degree_before", "degree_after"
    )


def modularity_curve(scored_edges: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return ``(score, n_edges, modularity)`` for the graph that remains after cutting all edges above each score.

    Communities are the connected components of that graph, and modularity is computed over pairs of distinct vertices.
    """
    return _cumulative_level_stats(scored_edges, task_rows).select(
        _level_to_score(),
        F.col("total_edges").alias("n_edges"),
        F.expr("1 - total_pairs / pow(2 * total_edges, 2)").alias("modularity"),
    )


def cut_until_modularity_falls(
    scored_edges: DataFrame,
    prune_above: float | None = PRUNE_THRESHOLD,
    undo_fall: bool = False,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Cut edges level by level until the ``modularity_curve`` first decreases, and return ``(vertex, community)``.

    Edges above ``prune_above`` are removed first, and the next cut is compared with the original graph treated as one
    community. The cut that lowers modularity is kept unless ``undo_fall`` is set. If modularity never decreases, all
    edges are removed.
    """
    pruned_edges = (
        scored_edges
        if prune_above is None
        else scored_edges.where(_score_at_most(prune_above))
    )
    degree = F.col("degree").cast(_EXACT_DECIMAL_TYPE)
    (vertices, baseline), (first_level,), level_stats = run_concurrently(
        scored_edges.sparkSession,
        lambda: materialize_with_metrics(
            compute_degrees(scored_edges),
            ends=F.sum("degree"),
            squares=F.sum(degree * degree),
        ),
        pruned_edges.agg(F.max("level")).first,
        lambda: _cumulative_level_stats(pruned_edges, task_rows),
    )
    stop_level = None
    if first_level is not None:
        is_first = F.col("level") == first_level
        pairs = F.col("total_pairs") - F.col("pairs")
        edges = F.col("total_edges") - F.col("edges")
        old_pairs = F.when(
            is_first, Decimal(baseline.ends**2 - int(baseline.squares))
        ).otherwise(F.col("total_pairs"))
        old_edges = F.when(is_first, baseline.ends // 2).otherwise(F.col("total_edges"))
        scaled_decrease = (
            pairs.cast("double") * old_edges**2 - old_pairs.cast("double") * edges**2
        )
        tolerance = _TIE_TOLERANCE * old_pairs.cast("double") * edges**2
        is_near_tie = (F.abs(scaled_decrease) <= tolerance) & (tolerance > 0)
        stop_level, tie_level = level_stats.agg(
            *(
                F.max(F.when(condition, F.col("level")))
                for condition in (scaled_decrease > tolerance, is_near_tie)
            )
        ).first()
        if tie_level is not None and (stop_level is None or tie_level > stop_level):
            is_decrease = F.pandas_udf(_exceeds_previous_ratio, "boolean")(
                pairs, edges, old_pairs, old_edges
            )
            (stop_level,) = (
                level_stats.where(is_near_tie)
                .where(is_decrease)
                .agg(F.greatest(F.max("level"), F.lit(stop_level)))
                .first()
            )
    remaining_edges = (
        pruned_edges.limit(0)
        if stop_level is None
        else pruned_edges.where(
            F.col("level") <= (stop_level if undo_fall else stop_level - 1)
        )
    )
    return _assign_communities(remaining_edges, vertices.select("vertex"))


def cut_at_best_modularity(
    scored_edges: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Cut each component at the level that maximizes modularity and return ``(vertex, component, community)``.

    Uses standard modularity over the component's original edges, scaled by ``4m^2`` so that comparisons are exact.
    Ties are broken in favor of the cut that removes the fewest edges.
    """
    vertices = materialize(
        to_arcs(scored_edges)
        .groupBy("vertex", "component")
        .agg(F.count("*").alias("mass"))
    )
    degree_sums = aggregate_for_skew_join(
        vertices, ["component"], F.sum("mass").cast(_EXACT_DECIMAL_TYPE).alias("ends")
    )
    level_deltas = sweep_edge_levels(
        join_vertex_attribute(scored_edges, vertices, "mass"),
        gain=0,
        watch=True,
        task_rows=task_rows,
    )
    gains = level_deltas.join(degree_sums, "component").withColumn(
        "gain", F.expr("2 * ends * n_enclosed - added_squares")
    )
    cumulative_gains = with_running_totals(
        materialize(gains), ["level"], ["gain"], ["component"]
    )
    best_levels = aggregate_for_skew_join(
        cumulative_gains,
        ["component"],
        F.max(F.struct("total_gain", "level"))["level"].alias("best_level"),
    )
    return _assign_communities(
        scored_edges.join(best_levels, "component").where("level <= best_level"),
        vertices.drop("mass"),
    )


def cut_and_rescore(edges: DataFrame, n_cuts: int, credit: str = "paths") -> DataFrame:
    """Apply ``n_cuts`` cuts, recomputing betweenness for each one.

    Every cut removes the top-scoring edges of every component. Returns ``(src, dst, cut, src_community,
    dst_community)``, where ``cut`` is the iteration that removed the edge.
    """
    original_graph = Graph.of(edges)
    removed_edges, remaining_graph = _cut_iteratively(original_graph, n_cuts, credit)
    edge_cuts = removed_edges.unionByName(
        remaining_graph.edges.select(*EDGE_KEYS), allowMissingColumns=True
    )
    return join_vertex_attribute(
        edge_cuts,
        materialize(_with_community(original_graph.vertices, remaining_graph.vertices)),
        "community",
    )


def rescored_levels(graph: Graph, n_cuts: int, credit: str = "paths") -> DataFrame:
    """Return a ``scored_edges`` table whose highest levels are the cuts made by ``cut_and_rescore``.

    The remaining edges are rescored, and either stopping criterion can be applied to the result. With enough cuts to
    remove every edge, this gives the standard Girvan-Newman removal order.
    """
    removed_edges, remaining_graph = _cut_iteratively(graph, n_cuts, credit)
    levels = removed_edges.select(
        *EDGE_KEYS, (_MAX_LEVEL - F.col("cut")).alias("level")
    )
    return materialize(
        graph.edges.join(
            levels.union(score_edges(remaining_graph, credit).select(*levels.columns)),
            EDGE_KEYS,
        )
    )


def run_girvan_newman(
    graph: Graph,
    credit: str = "paths",
    undo_fall: bool = True,
    task_visits: int = MAX_VISITS_PER_TASK,
) -> DataFrame:
    """Run Girvan-Newman independently on each component and return ``(vertex, component, community, n_cuts)``.

    Each iteration cuts the component's top edges and updates betweenness. The loop stops at the first cut that lowers
    standard modularity over the component's original edges. That cut is reverted if ``undo_fall`` is set. ``n_cuts``
    counts the cuts that were kept.
    """
    edge_cuts = run_divisive_clustering(
        graph, CutPolicy(credit, undo_fall=undo_fall), task_visits
    )
    cut_counts = aggregate_for_skew_join(
        edge_cuts, ["component"], F.coalesce(F.max("cut"), F.lit(0)).alias("n_cuts")
    )
    assignments = _assign_communities(
        edge_cuts.where("cut IS NULL"), graph.vertices
    ).join(cut_counts, "component")
    return assignments.select("vertex", "component", "community", "n_cuts")


def _cut_iteratively(graph: Graph, n_cuts: int, credit: str) -> tuple[DataFrame, Graph]:
    """Apply ``n_cuts`` cuts and return the removed edges as ``(src, dst, cut)``, along with the remaining graph."""
    edge_cuts = run_divisive_clustering(
        graph, CutPolicy(credit, n_cuts, in_every_part=True, until_fall=False)
    ).drop("component")
    return edge_cuts.where("cut IS NOT NULL"), Graph.of(edge_cuts.where("cut IS NULL"))


def _cumulative_level_stats(scored_edges: DataFrame, task_rows: int) -> DataFrame:
    """Return the ``edges`` and ``pairs`` added at each ``level``, with their running totals as ``total_*``.

    ``pairs`` sums the degree products over ordered pairs of distinct, connected vertices, which equals the components'
    squared degree sums minus all squared degrees. Every edge lies within a component, so the modularity of the graph
    up to a level is ``1 - total_pairs / (2 * total_edges)^2``.
    """
    zero_mass_edges = scored_edges.selectExpr("*", "0L AS src_mass", "0L AS dst_mass")
    level_deltas, ordered_arcs = run_concurrently(
        scored_edges.sparkSession,
        lambda: sweep_edge_levels(
            zero_mass_edges, gain=2, watch=False, task_rows=task_rows
        ),
        lambda: with_position(
            to_arcs(scored_edges.drop("component")), ["level", "neighbor"], ["vertex"]
        ),
    )
    # A vertex's n-th edge increases its squared degree by 2n - 1.
    self_pair_corrections = ordered_arcs.selectExpr(
        "level", "0L", f"cast(1 - 2 * position AS {_EXACT_DECIMAL_TYPE})"
    )
    deltas = level_deltas.selectExpr(
        "level", "n_links AS edges", "added_squares AS pairs"
    ).union(self_pair_corrections)
    level_stats = deltas.groupBy("level").agg(
        F.sum("edges").alias("edges"), F.sum("pairs").alias("pairs")
    )
    return with_running_totals(materialize(level_stats), ["level"], ["edges", "pairs"])


def _level_to_score() -> Column:
    return (F.col("level") / 10**SCORE_DECIMALS).alias("score")


def _score_at_most(score: float) -> Column:
    return F.col("level") <= math.floor(Decimal(str(score)).scaleb(SCORE_DECIMALS))


def _flag_highest_level(scored_edges: DataFrame) -> DataFrame:
    max_levels = aggregate_for_skew_join(
        scored_edges, ["component"], F.max("level").alias("highest")
    )
    return scored_edges.join(max_levels, "component").withColumn(
        "is_highest", F.col("level") == F.col("highest")
    )


def _assign_communities(remaining_edges: DataFrame, vertices: DataFrame) -> DataFrame:
    return _with_community(vertices, connected_components(remaining_edges))


def _with_community(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Add each vertex's post-cut component as ``community``. Isolated vertices become singleton communities."""
    labeled_vertices = vertices.join(
        components.selectExpr("vertex", "component AS community"), "vertex", "left"
    )
    return labeled_vertices.withColumn("community", F.coalesce("community", "vertex"))


def _exceeds_previous_ratio(
    pairs: pd.Series, edges: pd.Series, old_pairs: pd.Series, old_edges: pd.Series
) -> pd.Series:
    """Return whether ``pairs / edges^2`` exceeds its previous value.

    Uses Python integers because the cross-multiplication overflows Spark's maximum decimal precision.
    """
    rows = zip(pairs, edges.tolist(), old_pairs, old_edges.tolist())
    return pd.Series(
        [int(p) * old_m**2 > int(old_p) * m**2 for p, m, old_p, old_m in rows],
        dtype=bool,
    )
