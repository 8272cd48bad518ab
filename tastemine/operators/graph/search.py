"""Multi-source breadth-first search (BFS).

A search stays within its component, so the work is partitioned by component and by batch of roots. A component with at
most ``task_edges`` edges is replicated to each of its batches and searched locally with NumPy arrays. Larger components
remain distributed and are searched with joins, one level at a time. Callers supply one function for each strategy.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from copy import copy
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemine.operators.graph.components import Graph
from tastemine.operators.graph.edges import EDGE_KEYS, to_arcs
from tastemine.scratch import (
    fold_materialized,
    materialize,
    materialize_step,
    materialize_with_metrics,
)
from tastemine.session import get_parallelism

log = logging.getLogger(__name__)

MAX_EDGES_PER_TASK = 2_000_000
# Work is measured in edge visits (roots times edges). These are the minimum that justifies a task, the maximum per
# in-memory chunk, and the maximum per join pass.
_TASK_VISITS = 4_000_000
_MAX_ARRAY_VISITS = 2_000_000
_JOIN_VISITS = 20_000_000_000
# Each root in a chunk uses one bit of a machine word.
_WORD_BITS = 64
# A frontier is dense if its arc count times this factor exceeds the component's edge count.
_DENSE_FRONTIER_FACTOR = 8


class Component:
    """Array representation of one component's edges, for searches within a single task.

    Vertices are indexed by ascending id. Arc ``i`` follows edge ``i`` from ``src`` to ``dst``, and arc ``i + n_edges``
    is its reverse. A *slot* is the flat index of a (vertex, root) pair: ``vertex * len(roots) + root index``.
    """

    def __init__(self, src: np.ndarray, dst: np.ndarray, **endpoint_attrs: np.ndarray):
        self.src = src
        self.dst = dst
        self._at_ends = endpoint_attrs
        self.ids, self._tail = np.unique(
            np.concatenate([src, dst]), return_inverse=True
        )
        self.n_vertices = len(self.ids)
        self.n_edges = len(src)
        self._head = np.roll(self._tail, self.n_edges)
        self._by_tail = np.argsort(self._tail)
        self._neighbors = self._head[self._by_tail]
        self._degree = np.bincount(self._tail)
        self._end = np.cumsum(self._degree)

    def without(self, edge: int) -> Component:
        """Return a copy with ``edge`` removed, preserving all vertices and their indices and avoiding a re-sort."""
        subgraph = copy(self)
        removed_arcs = [edge, edge + self.n_edges]
        subgraph.src, subgraph.dst, subgraph.n_edges = (
            np.delete(self.src, edge),
            np.delete(self.dst, edge),
            self.n_edges - 1,
        )
        subgraph._at_ends = {
            name: np.delete(values, edge) for name, values in self._at_ends.items()
        }
        subgraph._tail, subgraph._head = np.delete(self._tail, removed_arcs), np.delete(
            self._head, removed_arcs
        )
        keep_mask = (self._by_tail != removed_arcs[0]) & (
            self._by_tail != removed_arcs[1]
        )
        by_tail, subgraph._neighbors = (
            self._by_tail[keep_mask],
            self._neighbors[keep_mask],
        )
        subgraph._by_tail = (
            by_tail - (by_tail > removed_arcs[0]) - (by_tail > removed_arcs[1])
        )
        subgraph._degree = self._degree - np.bincount(
            self._tail[removed_arcs], minlength=self.n_vertices
        )
        subgraph._end = np.cumsum(subgraph._degree)
        return subgraph

    def amounts(self, name: str) -> np.ndarray:
        """Return per-vertex values from the ``src_<name>`` and ``dst_<name>`` edge columns, or 1 if those are absent."""
        values = np.ones(self.n_vertices)
        if f"src_{name}" in self._at_ends:
            values[self._tail] = np.concatenate(
                [self._at_ends[f"{endpoint}_{name}"] for endpoint in EDGE_KEYS]
            )
        return values

    def chunks(self, root_ids: np.ndarray) -> list[np.ndarray]:
        """Convert root ids to vertex indices and split them into chunks small enough to search together."""
        roots = np.searchsorted(self.ids, np.sort(root_ids))
        chunk_size = min(max(1, _MAX_ARRAY_VISITS // self.n_edges), _WORD_BITS)
        return [
            roots[start : start + chunk_size]
            for start in range(0, len(roots), chunk_size)
        ]

    def depths(self, roots: np.ndarray) -> np.ndarray:
        """Return the vertex-by-root distance matrix, using bit-parallel BFS with one bit per root (Then et al., 2014)."""
        depths = np.zeros(
            (self.n_vertices, len(roots)), dtype=np.min_scalar_type(self.n_vertices)
        )
        visited = np.zeros(self.n_vertices, dtype="<u8")
        visited[roots] = np.uint64(1) << np.arange(len(roots), dtype=np.uint64)
        frontier = roots
        frontier_bits = visited[roots]
        depth = 0
        non_isolated = np.flatnonzero(self._degree)
        offsets = (self._end - self._degree)[non_isolated]
        while len(frontier):
            degree = self._degree[frontier]
            prev_visited = visited.copy()
            # For a dense frontier, a bottom-up step in which every vertex checks all of its neighbours is cheaper.
            if _DENSE_FRONTIER_FACTOR * degree.sum() > self.n_edges:
                visited[non_isolated] |= np.bitwise_or.reduceat(
                    visited[self._neighbors], offsets
                )
            else:
                neighbor_indices = np.repeat(
                    self._end[frontier] - np.cumsum(degree), degree
                ) + np.arange(degree.sum())
                np.bitwise_or.at(
                    visited,
                    self._neighbors[neighbor_indices],
                    np.repeat(frontier_bits, degree),
                )
            frontier = np.flatnonzero(visited != prev_visited)
            frontier_bits = visited[frontier] ^ prev_visited[frontier]
            depth = depth + 1
            flags = np.unpackbits(
                frontier_bits.view(np.uint8).reshape(-1, 8),
                axis=1,
                count=len(roots),
                bitorder="little",
            )
            depths[frontier] += flags.astype(depths.dtype) * depth
        return depths.astype(np.min_scalar_type(depth))

    def levels(
        self, roots: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the shortest-path arcs at each depth, starting from 1, as (parent slots, child slots, arc indices)."""
        depths, n_roots = self.depths(roots), len(roots)
        head_depth = depths.take(self._head, axis=0)
        forward_indices = np.flatnonzero(
            head_depth > np.roll(head_depth, self.n_edges, axis=0)
        )
        depth = head_depth.take(forward_indices)
        levels = []
        for level in np.split(
            forward_indices[np.argsort(depth, kind="stable")],
            np.cumsum(np.bincount(depth))[1:-1],
        ):
            arc = level // n_roots
            root = level - arc * n_roots
            levels.append(
                (
                    self._tail[arc] * n_roots + root,
                    self._head[arc] * n_roots + root,
                    arc,
                )
            )
        return levels


LocalSearchFn = Callable[[Component, np.ndarray], dict[str, np.ndarray]]
DistributedSearchFn = Callable[[DataFrame, list[DataFrame]], DataFrame]
LargeComponentSearchFn = Callable[[Graph, DataFrame, int], DataFrame]


def search(
    graph: Graph,
    roots: DataFrame,
    local_fn: LocalSearchFn,
    large_component_fn: LargeComponentSearchFn,
    schema: str,
    task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Run BFS from ``roots``, given as ``(vertex, component)``, and return the combined rows of all batches.

    ``local_fn`` receives a component and a batch of its root ids, and returns a dict of columns. ``large_component_fn``
    receives the large components, their roots, and the number of passes to use for ``search_by_joins``.
    """
    component_sizes = (
        graph.vertices.select("component", "degree")
        .unionByName(
            roots.selectExpr("component", "vertex AS root"), allowMissingColumns=True
        )
        .groupBy("component")
        .agg(F.expr("sum(degree) div 2 AS n_edges"), F.count("root").alias("n_roots"))
    )
    is_large = F.col("n_edges") > task_edges
    components, large_metrics = materialize_with_metrics(
        component_sizes.where("n_roots > 0").withColumn(
            "visits", F.col("n_roots") * F.col("n_edges").cast("double")
        ),
        visits=F.sum(F.when(is_large, F.col("visits"))),
    )
    local_results = _search_local(
        graph, roots, components.where(~is_large), local_fn, schema
    )
    if not large_metrics.visits:
        return local_results
    edges, vertices, roots = (
        df.join(components.where(is_large), "component", "left_semi")
        for df in (graph.edges, graph.vertices, roots)
    )
    return local_results.unionByName(
        large_component_fn(
            Graph(edges, vertices),
            roots,
            math.ceil(large_metrics.visits / _JOIN_VISITS),
        )
    )


def _search_local(
    graph: Graph,
    roots: DataFrame,
    components: DataFrame,
    local_fn: LocalSearchFn,
    schema: str,
) -> DataFrame:
    """Search components within tasks. A component's batches go to consecutive partitions to balance the load under skew."""
    n_tasks = get_parallelism(roots.sparkSession)
    n_batches = F.ceil(
        F.least(
            F.col("visits") / _TASK_VISITS,
            F.col("n_roots") / _WORD_BITS,
            F.lit(n_tasks),
        )
    )
    batch_counts = components.select("component", n_batches.alias("n_batches"))

    def group_by_task(df: DataFrame, batch_expr: str, *columns: str) -> GroupedData:
        batched = df.join(batch_counts, "component").selectExpr(
            "component", f"{batch_expr} AS batch", *columns
        )
        assigned = batched.withColumn(
            "task",
            F.pmod(F.hash("component") + F.col("batch"), F.lit(n_tasks)).cast("int"),
        )
        # Both sides of the cogroup share lineage, so re-alias with toDF to avoid ambiguous column references.
        return (
            assigned.toDF(*assigned.columns)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "component")
        )

    edge_cols = [
        name for name in graph.edges.columns if name.partition("_")[0] in EDGE_KEYS
    ]
    replicated_edges = group_by_task(
        graph.edges, "explode(sequence(0, n_batches - 1))", *edge_cols
    )
    root_batches = group_by_task(roots, "pmod(xxhash64(vertex), n_batches)", "vertex")
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_batch(edges: pa.Table, batch: pa.Table) -> pa.Table:
        if not len(batch):
            return empty_result
        component = Component(**{name: edges[name].to_numpy() for name in edge_cols})
        return pa.table(local_fn(component, batch["vertex"].to_numpy()))

    return replicated_edges.cogroup(root_batches).applyInArrow(search_batch, schema)


def search_by_joins(
    edges: DataFrame,
    roots: DataFrame,
    n_passes: int,
    distributed_fn: DistributedSearchFn,
    initial_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run join-based BFS from ``roots``, split across ``n_passes``, and combine all results with ``initial_df``.

    ``distributed_fn`` receives the ``(vertex, neighbor)`` arcs and one pass's levels from ``_compute_bfs_levels``. The
    levels are deleted as soon as its output is materialized. If ``aggregate_fn`` is given, each output is merged into a
    running total, so storage does not grow with the number of passes. Every root must have at least one edge.
    """
    arc_table, roots = materialize(to_arcs(edges.select(*EDGE_KEYS))), materialize(
        roots.select("vertex")
    )

    def iter_root_batches() -> Iterator[DataFrame]:
        for pass_index in range(n_passes):
            batch = roots.where(
                F.pmod(F.xxhash64("vertex"), F.lit(n_passes)) == pass_index
            )
            if not batch.isEmpty():
                log.info(
                    "searching the large components, pass %d of %d",
                    pass_index + 1,
                    n_passes,
                )
                yield batch

    def run_pass(batch: DataFrame) -> DataFrame:
        return distributed_fn(arc_table, _compute_bfs_levels(arc_table, batch))

    if aggregate_fn is None:
        return reduce(
            DataFrame.unionByName,
            (materialize_step(run_pass, batch) for batch in iter_root_batches()),
            initial_df,
        )
    return fold_materialized(
        lambda acc, batch: aggregate_fn(acc.unionByName(run_pass(batch))),
        iter_root_batches(),
        initial_df,
    )


def _compute_bfs_levels(arc_table: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Return one ``(root, vertex, n_parents, n_paths)`` DataFrame per depth, starting from 0.

    A level's neighbours are in the previous, current or next level, so only the last two levels need an anti-join.
    """
    levels = [
        materialize(
            roots.selectExpr(
                "vertex AS root", "vertex", "0L AS n_parents", "1D AS n_paths"
            )
        )
    ]
    while True:
        frontier = (
            levels[-1]
            .join(arc_table, "vertex")
            .groupBy("root", F.col("neighbor").alias("vertex"))
            .agg(F.count("*").alias("n_parents"), F.sum("n_paths").alias("n_paths"))
        )
        for visited_level in levels[-2:]:
            frontier = frontier.join(visited_level, ["root", "vertex"], "left_anti")
        level, metrics = materialize_with_metrics(frontier)
        if not metrics.n_rows:
            return levels
        levels.append(level)


def join_parent_arcs(
    arc_table: DataFrame, children: DataFrame, parents: DataFrame
) -> DataFrame:
    """Join ``children`` to each ``parent`` in the previous level, adding the parent's path count as ``parent_paths``."""
    parent_paths = parents.selectExpr(
        "root", "vertex AS parent", "n_paths AS parent_paths"
    )
    return children.join(
        arc_table.withColumnRenamed("neighbor", "parent"), "vertex"
    ).join(parent_paths, ["root", "parent"])
