"""Connected components.

Each task first labels the edges in its own partition, without a shuffle. This leaves a much smaller graph of the
conflicting labels that different tasks assigned to the same vertex. That graph is reduced by local contraction
(Łącki, Mirrokni and Włodarczyk, 2018) until it fits in a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.edges import EDGE_KEYS, to_arcs, join_vertex_attribute
from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Approximate limit on the number of edges a task buffers in memory.
MAX_EDGES_PER_TASK = 1_000_000
_OUTPUT_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class Graph:
    """A graph with ``edges`` as ``(src, dst, component)`` and ``vertices`` as ``(vertex, component, degree)``.

    Both DataFrames are cheap to read repeatedly.
    """

    edges: DataFrame
    vertices: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> Graph:
        """Materialize ``edges`` and label their connected components."""
        materialized_edges = materialize(edges.select(*EDGE_KEYS))
        vertices = _label_materialized_edges(materialized_edges, MAX_EDGES_PER_TASK)
        return cls(
            materialized_edges.join(
                vertices.selectExpr("vertex AS src", "component"), "src"
            ),
            vertices,
        )

    def sizes(self) -> DataFrame:
        """Return the vertex count of each component as ``(component, n_members)``."""
        return aggregate_for_skew_join(
            self.vertices, ["component"], F.count("*").alias("n_members")
        )


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized ``(vertex, component)`` table covering every edge endpoint.

    A component's ID is its minimum vertex ID.
    """
    return _label_materialized_edges(
        materialize(edges.select(*EDGE_KEYS)), task_edges
    ).drop("degree")


def compute_component_labels(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum vertex index in each vertex's component, given zero-based edge endpoints ``src`` and ``dst``.

    Uses vectorized union-find: link each tree to its smallest adjacent root and compress paths, repeating until no edge
    connects two trees.
    """
    root = np.arange(n_vertices, dtype=np.int32 if src.dtype == np.int32 else np.int64)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_cross_edge = root[src] != root[dst]
        src = root[src[is_cross_edge]]
        dst = root[dst[is_cross_edge]]
    return root


def _label_materialized_edges(edges: DataFrame, task_edges: int) -> DataFrame:
    """Label connected components and return ``(vertex, component, degree)``.

    ``edges`` must be materialized: local labels depend on row order, which must stay the same when a task is retried.
    """
    grouped_labels = _label_partitions(edges, task_edges).groupBy("vertex")
    labels = F.collect_set("component").alias("labels")
    labeled_vertices, metrics = materialize_with_metrics(
        grouped_labels.agg(
            F.min("component").alias("merged"), labels, F.sum("degree").alias("degree")
        ),
        n_conflicts=F.sum(F.size("labels") - 1),
    )
    if not metrics.n_conflicts:
        return labeled_vertices.selectExpr("vertex", "merged AS component", "degree")
    conflicts = (
        labeled_vertices.selectExpr("merged AS src", "explode(labels) AS dst")
        .filter("src < dst")
        .distinct()
    )
    n_conflicts = metrics.n_conflicts
    if n_conflicts > task_edges:
        conflicts, (n_conflicts,) = materialize_with_metrics(conflicts)
    return _relabel(
        labeled_vertices,
        _label_by_contraction(conflicts, n_conflicts, task_edges),
        "degree",
    )


def _label_by_contraction(
    edges: DataFrame, max_edges: int, task_edges: int, depth: int = 0
) -> DataFrame:
    """Contract each vertex into the min-hash vertex of its neighborhood, label recursively, and map the labels back.

    Reseeding the hash at each depth shrinks any graph by a constant factor, so even long paths need few iterations.
    High-degree vertices are only aggregated and joined; their neighbors are never collected.
    """
    if max_edges <= task_edges:
        return _label_partitions(edges.coalesce(1), task_edges)
    log.info("contracting a graph of up to %d edges", max_edges)
    priorities = (
        F.struct(
            F.xxhash64(endpoint, F.lit(depth)).alias("hash"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in EDGE_KEYS
    )
    candidates = to_arcs(edges.withColumn("ticket", F.least(*priorities)))
    leaders = materialize(
        candidates.groupBy("vertex").agg(F.min("ticket")["id"].alias("leader"))
    )
    vertex_mapping = materialize(
        leaders.join(
            aggregate_for_skew_join(
                leaders, ["leader"], F.min("vertex").alias("merged")
            ),
            "leader",
        )
    )
    contracted_edges, metrics = materialize_with_metrics(
        join_vertex_attribute(edges, vertex_mapping, "merged")
        .selectExpr(
            "least(src_merged, dst_merged) AS src",
            "greatest(src_merged, dst_merged) AS dst",
        )
        .filter("src < dst")
        .distinct()
    )
    return _relabel(
        vertex_mapping,
        _label_by_contraction(contracted_edges, metrics.n_rows, task_edges, depth + 1),
    )


def _relabel(vertices: DataFrame, labels: DataFrame, *extra_columns: str) -> DataFrame:
    """Assign each ``(vertex, merged, *extra_columns)`` row the label of the vertex it was merged into."""
    joined = vertices.join(
        labels.selectExpr("vertex AS merged", "component"), "merged", "left"
    )
    return materialize(
        joined.selectExpr(
            "vertex", "coalesce(component, merged) AS component", *extra_columns
        )
    )


def _label_partitions(edges: DataFrame, task_edges: int) -> DataFrame:
    id_type = edges.schema["src"].dataType.simpleString()
    schema = f"vertex {id_type}, component {id_type}, degree bigint"
    return edges.mapInArrow(partial(_label_batches, task_edges), schema)


def _label_batches(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer and label edges in chunks of about ``task_edges``.

    Each batch is copied and released on arrival because Arrow's allocator retains memory once it has been allocated.
    """
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        buffer.append(
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        n_buffered += len(batch)
        if n_buffered > task_edges:
            yield from _label_buffered_edges(buffer)
            n_buffered = 0
    if buffer:
        yield from _label_buffered_edges(buffer)


def _label_buffered_edges(buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield ``(vertex, component, degree)`` batches for the buffered edges.

    Drains ``buffer`` while indexing the endpoints, so only one copy of the edges is in memory during labeling.
    """
    ids = np.concatenate(buffer, axis=None)
    ids.sort()
    ids = ids[np.concatenate([[True], ids[1:] != ids[:-1]])]
    batches = (
        np.unique(buffer.pop().ravel(), return_inverse=True) for _ in range(len(buffer))
    )
    endpoints = np.hstack(
        [
            np.searchsorted(ids, batch_ids).astype(np.int32)[inverse].reshape(2, -1)
            for batch_ids, inverse in batches
        ]
    )
    root = compute_component_labels(len(ids), *endpoints)
    degree = np.zeros(len(ids), np.int64)
    np.add.at(degree, endpoints.ravel(), 1)
    for offset in range(0, len(ids), _OUTPUT_BATCH_SIZE):
        batch_slice = slice(offset, offset + _OUTPUT_BATCH_SIZE)
        yield pa.record_batch(
            {
                "vertex": ids[batch_slice].copy(),
                "component": ids[root[batch_slice]],
                "degree": degree[batch_slice].copy(),
            }
        )
