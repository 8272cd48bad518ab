"""Divisive clustering: repeatedly cut the top-scoring edges, updating betweenness after each cut.

Components are independent of each other, so a component that one task can search in roughly the time of a Spark job
runs its entire loop in that task. Larger components are processed together, one cut per round of Spark jobs, and each
exits the loop as soon as it meets its stopping criterion.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.betweenness import (
    CREDIT_RULES,
    SCORE_DECIMALS,
    SCORE_SLACK,
    compute_arc_credit,
    compute_edge_credit,
    quantize_score,
)
from tastemine.operators.graph.components import Graph, compute_component_labels
from tastemine.operators.graph.decremental import (
    update_arc_credit,
    compute_betweenness_delta,
    update_edge_credit,
)
from tastemine.operators.graph.edges import EDGE_KEYS, join_vertex_attribute
from tastemine.operators.graph.search import Component
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import fold_materialized, materialize, materialize_with_metrics
from tastemine.session import repartition_for_workload

# Maximum cost (vertices times edges) of a component that is processed within a single task.
MAX_VISITS_PER_TASK = 200_000_000

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class CutPolicy:
    """Edge removal rule and stopping criteria for each component.

    A cut removes all edges tied at the highest score of the original component or, with ``in_every_part``, of each of
    its current subcomponents. The loop stops after ``max_cuts``, when no edges remain or, with ``until_fall``, at the
    first cut that lowers standard modularity over the component's original edges. ``undo_fall`` reverts that last cut.
    """

    credit: str = "paths"
    max_cuts: int | None = None
    in_every_part: bool = False
    until_fall: bool = True
    undo_fall: bool = True

    def __post_init__(self) -> None:
        if self.credit not in CREDIT_RULES:
            raise ValueError(
                f"credit must be one of {CREDIT_RULES}, got {self.credit!r}"
            )
        if self.max_cuts is not None and self.max_cuts < 1:
            raise ValueError(
                f"the number of cuts must be at least 1, got {self.max_cuts}"
            )


def run_divisive_clustering(
    graph: Graph, policy: CutPolicy, task_visits: int = MAX_VISITS_PER_TASK
) -> DataFrame:
    """Cut each component according to ``policy`` and return a materialized ``(src, dst, component, cut)`` table.

    ``cut`` is the iteration that removed the edge, or null if the edge was retained.
    """
    component_costs = graph.vertices.groupBy("component").agg(
        F.expr("count(*) * (sum(degree) / 2) AS visits")
    )
    large_components, (n_large,) = materialize_with_metrics(
        component_costs.filter(F.col("visits") > task_visits)
    )
    small_components = repartition_for_workload(
        graph.edges.join(large_components, "component", "left_anti"), "component"
    ).groupBy("component")
    schema = "src bigint, dst bigint, component bigint, cut int"
    edge_cuts = small_components.applyInArrow(
        lambda edges: _divide_local(policy, edges), schema
    )
    if n_large:
        tables = (
            materialize(df.join(large_components, "component", "left_semi"))
            for df in (graph.edges, graph.vertices)
        )
        edge_cuts = edge_cuts.union(_divide_distributed(Graph(*tables), policy))
    return materialize(edge_cuts)


def _divide_local(policy: CutPolicy, edges: pa.Table) -> pa.Table:
    edges = edges.select([*EDGE_KEYS, "component"]).sort_by(
        [(endpoint, "ascending") for endpoint in EDGE_KEYS]
    )
    ids, endpoints = np.unique(
        np.concatenate([edges[endpoint].to_numpy() for endpoint in EDGE_KEYS]),
        return_inverse=True,
    )
    (src, dst), by_paths = endpoints.reshape(2, -1), policy.credit == "paths"
    remaining_graph: Component | None = Component(src, dst)
    # Credits are tracked only for the active (not yet cut) edges.
    active_edges = np.arange(len(src))
    credits = compute_arc_credit(by_paths, remaining_graph, remaining_graph.ids)
    cut_iterations = np.zeros(len(src), np.int32)
    labels = np.zeros(len(ids), np.int64)
    modularity = 0
    for iteration in count(1):
        scores = credits.mean(axis=0) if by_paths else credits[0]
        levels = np.floor((scores + SCORE_SLACK) * 10**SCORE_DECIMALS)
        edge_labels = labels[src[active_edges]]
        max_levels = np.zeros(len(ids))
        group_ids = edge_labels * policy.in_every_part
        np.maximum.at(max_levels, group_ids, levels)
        is_cut = levels == max_levels[group_ids]
        removed_edges = active_edges[is_cut]
        previous_modularity = modularity
        cut_iterations[removed_edges] = iteration

        is_single_edge_cut = by_paths and len(removed_edges) == 1 < len(active_edges)
        is_still_connected = False
        if is_single_edge_cut:
            remaining_graph = (
                remaining_graph or Component(src[active_edges], dst[active_edges])
            ).without(is_cut.argmax())
            delta, is_still_connected = compute_betweenness_delta(
                remaining_graph,
                np.searchsorted(
                    remaining_graph.ids, [*src[removed_edges], *dst[removed_edges]]
                ),
            )
        if not is_still_connected:
            labels = compute_component_labels(
                len(ids), src[cut_iterations == 0], dst[cut_iterations == 0]
            )
            n_internal_edges = int((labels[src] == labels[dst]).sum())
            squared_degree_sums = int((np.bincount(labels[endpoints]) ** 2).sum())
            modularity = 4 * len(src) * n_internal_edges - squared_degree_sums
        modularity_decreased = policy.until_fall and modularity < previous_modularity
        if modularity_decreased and policy.undo_fall:
            cut_iterations[removed_edges] = 0
        if modularity_decreased or cut_iterations.all() or iteration == policy.max_cuts:
            return edges.append_column(
                "cut", pa.array(cut_iterations, mask=cut_iterations == 0)
            )
        if is_single_edge_cut:
            credits = np.delete(credits, is_cut.argmax(), axis=1) + delta
        else:
            is_affected = np.isin(edge_labels, edge_labels[is_cut])
            old_graph = Component(
                src[active_edges[is_affected]], dst[active_edges[is_affected]]
            )
            remaining_graph = None
            credits[:, is_affected & ~is_cut] = update_arc_credit(
                by_paths, old_graph, credits[:, is_affected], is_cut[is_affected]
            )
            credits = credits[:, ~is_cut]
        active_edges = active_edges[~is_cut]


def _divide_distributed(graph: Graph, policy: CutPolicy) -> DataFrame:
    """Run divisive clustering on large components, one cut per round of Spark jobs.

    The state has one row per edge. ``origin`` is the edge's original component, and ``quality`` is that component's
    scaled modularity, or null once it has stopped.
    """
    # Each iteration that leaves a component active appends the next one to this list.
    iterations = [1]
    group_key = "component" if policy.in_every_part else "origin"

    def apply_cut(state: DataFrame, iteration: int) -> DataFrame:
        is_active = F.expr("cut IS NULL AND quality IS NOT NULL")
        active_edges = state.filter(is_active).withColumn(
            "level", quantize_score(policy.credit)
        )
        flagged_edges = active_edges.join(
            aggregate_for_skew_join(
                active_edges, [group_key], F.max("level").alias("highest")
            ),
            group_key,
        )
        flagged_edges = materialize(
            flagged_edges.withColumn("is_cut", F.expr("level = highest"))
        )
        new_graph = Graph.of(flagged_edges.filter("NOT is_cut"))

        previous_stats = flagged_edges.groupBy("origin").agg(
            F.max("quality").alias("previous"), F.bool_and("is_cut").alias("bare")
        )
        modularity_decreased = F.lit(policy.until_fall) & (
            F.col("quality") < F.col("previous")
        )
        should_continue = (
            ~modularity_decreased & ~F.col("bare") & F.lit(iteration != policy.max_cuts)
        )
        component_status = previous_stats.join(
            _compute_scaled_modularity(graph, new_graph), "origin"
        ).select(
            "origin",
            (modularity_decreased & policy.undo_fall).alias("is_undone"),
            F.when(should_continue, F.col("quality")).alias("quality"),
        )
        component_status, metrics = materialize_with_metrics(
            component_status, n_going_on=F.count("quality")
        )
        edges_with_status = flagged_edges.drop("quality").join(
            component_status, "origin"
        )
        finished_edges = edges_with_status.withColumn(
            "cut", F.when(F.expr("is_cut AND NOT is_undone"), iteration)
        )
        finished_edges = state.filter(~is_active).union(
            finished_edges.filter(~is_active).select(*state.columns)
        )
        if not metrics.n_going_on:
            return finished_edges
        iterations.append(iteration + 1)
        pending_edges = materialize(edges_with_status.filter("quality IS NOT NULL"))
        credits = update_edge_credit(pending_edges, new_graph, policy.credit)
        return finished_edges.unionByName(
            credits.join(
                pending_edges.select(*EDGE_KEYS, "origin", "cut", "quality"), EDGE_KEYS
            )
        )

    initial_state = compute_edge_credit(graph, policy.credit).selectExpr(
        "*",
        "component AS origin",
        "cast(NULL AS int) AS cut",
        f"cast(0 AS {_EXACT_DECIMAL_TYPE}) AS quality",
    )
    return fold_materialized(apply_cut, iterations, materialize(initial_state)).select(
        *EDGE_KEYS, "origin", "cut"
    )


def _compute_scaled_modularity(original_graph: Graph, cut_graph: Graph) -> DataFrame:
    """Return each original component's modularity as ``(origin, quality)``, scaled by ``4m^2`` to make it an integer.

    The communities are the connected components of ``cut_graph``.
    """
    labeled_vertices = original_graph.vertices.join(
        cut_graph.vertices.selectExpr("vertex", "component AS part"), "vertex", "left"
    )
    vertices = materialize(
        labeled_vertices.withColumn("part", F.coalesce("part", "vertex"))
    )
    edges_by_component = join_vertex_attribute(
        original_graph.edges, vertices, "part"
    ).groupBy("component")
    internal_edge_terms = edges_by_component.agg(
        F.expr(
            f"4 * cast(count(*) AS {_EXACT_DECIMAL_TYPE}) * count_if(src_part = dst_part) AS term"
        )
    )
    degree_sums = vertices.groupBy("component", "part").agg(
        F.sum("degree").cast(_EXACT_DECIMAL_TYPE).alias("ends")
    )
    terms = internal_edge_terms.union(
        degree_sums.selectExpr("component", "-ends * ends")
    )
    return terms.groupBy(F.col("component").alias("origin")).agg(
        F.sum("term").alias("quality")
    )
