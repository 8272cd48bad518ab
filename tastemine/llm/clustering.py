"""Exact k-means on integer vectors, using norm-of-sum bounds to skip distance computations (Newling and Fleuret, 2016).

Each vector stores an upper bound on the distance to its assigned centroid and a lower bound for each group of other
centroids, along with the round in which each bound was computed. Centroids from all rounds are retained, so a bound is
relaxed by the centroid's net displacement since that round. This never exceeds the sum of its per-round displacements,
and is much smaller for a centroid that oscillates. When the bounds cannot rule out a reassignment, the affected groups
are rescanned with exact distances, so the result matches standard k-means.

Each round is one pass that reads a materialized state table and writes the next one. Only per-task partial sums for
each centroid are shuffled, so skewed cluster sizes are not a problem. Integer sums make the result independent of
partitioning.

Edge cases: vectors that are null, have the wrong dimension, or contain a null or non-finite component are dropped.
Duplicate rows and rows with a null id are each counted and assigned. Ties go to the lowest centroid index, and the
centroid of an empty cluster does not move. With fewer vectors than centroids, every vector is an initial centroid.
Empty input produces empty output, and other columns are ignored. A vector whose norm is large enough for its squared
distances to overflow 64 bits raises an error.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemine.llm.arrays import (
    to_binary_array,
    flatten_binary_column,
    flatten_list_column,
    to_list_array,
)
from tastemine.llm.frames import broadcast, repartition_if_small
from tastemine.llm.parcels import Batches
from tastemine.scratch import fold_materialized

log = logging.getLogger(__name__)

# Maximum number of lower bounds stored per vector. With at most this many centroids, each gets its own bound.
MAX_GROUPS = 64
# Any two vectors with at most this norm have a squared distance below 2**63.
MAX_VECTOR_NORM = 1.5e9
# Bounds are widened by this relative tolerance, which exceeds any float32 rounding error.
_BOUND_TOLERANCE = 2.0**-20
_MAX_DISTANCE = np.iinfo(np.int64).max

# Each row is either a vector with its bounds or, if ``tally`` is set, one task's partial aggregates for one centroid.
_STATE_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("cluster", pa.int32()),
        ("distance", pa.int64()),
        ("measured_in", pa.int16()),
        ("point", pa.binary()),
        ("lower", pa.binary()),
        ("lower_measured_in", pa.binary()),
        ("tally", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class Clustering:
    """Result of a k-means run.

    ``assignments`` holds ``(vec_id, cluster, distance)``, where ``distance`` is the squared distance to the assigned
    row of ``centroids``. ``sizes`` and ``inertias`` are the count and sum of those distances per cluster.
    ``n_distances`` is the number of distances computed in each pass.
    """

    assignments: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    n_distances: list[int]


@dataclass(frozen=True)
class CentroidHistory:
    """The latest centroids and their displacement from their positions in each round so far."""

    centroids: np.ndarray
    moved: np.ndarray
    group_moved: np.ndarray

    @classmethod
    def of(cls, centroids_by_round: list[np.ndarray], n_groups: int) -> CentroidHistory:
        """Build the history. Centroid ``j`` is in group ``j % n_groups``; each group takes its maximum displacement."""
        displacements = np.linalg.norm(
            np.array(centroids_by_round) - centroids_by_round[-1], axis=2
        ) * (1 + _BOUND_TOLERANCE)
        group_displacements = [
            displacements[:, group::n_groups].max(axis=1) for group in range(n_groups)
        ]
        return cls(
            centroids_by_round[-1], displacements, np.column_stack(group_displacements)
        )

    @property
    def round(self) -> int:
        """Zero-based index of the latest round."""
        return len(self.moved) - 1


@dataclass(frozen=True)
class DistanceBounds:
    """Assignments and bounds for a batch of vectors. ``distance`` is squared and exact as of round ``measured_in``."""

    cluster: np.ndarray
    distance: np.ndarray
    measured_in: np.ndarray
    lower: np.ndarray
    lower_measured_in: np.ndarray

    @classmethod
    def unknown(cls, n_vectors: int, n_groups: int) -> DistanceBounds:
        """Return zero-initialized bounds, which force a scan of every group."""
        assignment_arrays = (
            np.zeros(n_vectors, dtype) for dtype in (np.int32, np.int64, np.int16)
        )
        return cls(
            *assignment_arrays,
            *(
                np.zeros((n_vectors, n_groups), dtype)
                for dtype in (np.float32, np.int16)
            ),
        )

    def assign(
        self,
        points: np.ndarray,
        history: CentroidHistory,
        exact_distances: bool = False,
    ) -> int:
        """Assign each vector to its nearest centroid in place, and return the number of distances computed."""
        n_groups = self.lower.shape[1]
        lower = (
            self.lower
            - history.group_moved[self.lower_measured_in, np.arange(n_groups)]
        )
        upper = (
            np.sqrt(self.distance) * (1 + _BOUND_TOLERANCE)
            + history.moved[self.measured_in, self.cluster]
        )
        rows = np.flatnonzero((lower.min(axis=1) <= upper) | exact_distances)
        self.distance[rows] = _squared_norms(
            points[rows] - history.centroids[self.cluster[rows]]
        )
        self.measured_in[rows] = history.round
        n_distances = len(rows)
        for group in range(n_groups):
            rescan_rows = rows[
                lower[rows, group]
                <= np.sqrt(self.distance[rows]) * (1 + _BOUND_TOLERANCE)
            ]
            n_distances += self._rescan(
                points[rescan_rows], rescan_rows, group, history
            )
        return n_distances

    def _rescan(
        self, points: np.ndarray, rows: np.ndarray, group: int, history: CentroidHistory
    ) -> int:
        n_groups = self.lower.shape[1]
        members = np.arange(group, len(history.centroids), n_groups)
        centroids = history.centroids[members]
        distances = (
            _squared_norms(points)[:, None]
            - 2 * (points @ centroids.T)
            + _squared_norms(centroids)
        )
        nearest = members[distances.argmin(axis=1)]
        min_distance = distances.min(axis=1)
        prev_cluster = self.cluster[rows]
        prev_distance = self.distance[rows]
        reassigned = (min_distance < prev_distance) | (
            (min_distance == prev_distance) & (nearest < prev_cluster)
        )
        self.cluster[rows[reassigned]], self.distance[rows[reassigned]] = (
            nearest[reassigned],
            min_distance[reassigned],
        )
        min_other_distance = np.where(
            members == self.cluster[rows, None], _MAX_DISTANCE, distances
        ).min(axis=1)
        self._bound(rows, group, np.sqrt(min_other_distance), history)
        # After a reassignment, the previous centroid must be covered by its group's lower bound.
        reassigned_rows = rows[reassigned]
        prev_groups = prev_cluster[reassigned] % n_groups
        prev_group_lower = (
            self.lower[reassigned_rows, prev_groups]
            - history.group_moved[
                self.lower_measured_in[reassigned_rows, prev_groups], prev_groups
            ]
        )
        self._bound(
            reassigned_rows,
            prev_groups,
            np.clip(prev_group_lower, 0, np.sqrt(prev_distance[reassigned])),
            history,
        )
        return distances.size

    def _bound(
        self,
        rows: np.ndarray,
        groups: np.ndarray | int,
        distances: np.ndarray,
        history: CentroidHistory,
    ) -> None:
        self.lower[rows, groups], self.lower_measured_in[rows, groups] = (
            distances * (1 - _BOUND_TOLERANCE),
            history.round,
        )


def quantize(vectors: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Return ``(vec_id, point)`` for each valid ``embedding``, mapping each component ``x`` to ``floor(scale * x)``."""
    components = F.col("embedding").cast("array<double>")
    all_finite = F.forall(
        components, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_vectors = vectors.where((F.size(components) == dimensions) & all_finite)
    point = F.transform(components, lambda x: F.floor(scale * x))
    return valid_vectors.select(F.col("vec_id").cast("long"), point.alias("point"))


def sample_initial_centroids(points: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Return the first ``k`` points ordered by the SHA-256 of ``<seed>:<vec_id>``, with null ids last."""
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sampled_points = (
        points.withColumn("ticket", sample_hash)
        .orderBy(F.asc_nulls_last("ticket"), "point")
        .limit(k)
    )
    return np.array(sampled_points.toArrow()["point"].to_pylist(), np.int64)


def cluster_points(
    points: DataFrame,
    initial_centroids: np.ndarray,
    rounds: int,
    max_groups: int = MAX_GROUPS,
) -> Clustering:
    """Run ``rounds`` k-means updates on ``(vec_id, point)`` rows using floored means, then a final assignment pass."""
    if not 0 <= rounds <= np.iinfo(np.int16).max or max_groups < 1:
        raise ValueError(
            f"cannot run {rounds} rounds with {max_groups} groups of centroids"
        )
    if not len(initial_centroids):
        empty_assignments = points.selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance"
        ).limit(0)
        return Clustering(
            empty_assignments,
            initial_centroids,
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            [],
        )
    centroids_by_round = [np.asarray(initial_centroids, np.int64)]
    n_distances = []

    def collect_stats(state: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        totals = _aggregate_cluster_stats(state, *centroids_by_round[0].shape)
        n_distances.append(int(totals[:, -1].sum()))
        log.info(
            "pass %d took %d distances for %d vectors",
            len(centroids_by_round),
            n_distances[-1],
            totals[:, -3].sum(),
        )
        return totals[:, :-3], totals[:, -3], totals[:, -2]

    def run_round(state: DataFrame, round_index: int) -> DataFrame:
        if round_index:
            sums, sizes, _ = collect_stats(state)
            centroids_by_round.append(
                np.where(
                    sizes[:, None] > 0,
                    sums // np.maximum(sizes, 1)[:, None],
                    centroids_by_round[-1],
                )
            )
        history = broadcast(
            points.sparkSession,
            CentroidHistory.of(
                centroids_by_round, min(max_groups, len(initial_centroids))
            ),
        )
        return state.mapInArrow(
            partial(_assign_clusters, history, round_index == rounds),
            from_arrow_schema(_STATE_SCHEMA),
        )

    final_state = fold_materialized(
        run_round,
        range(rounds + 1),
        repartition_if_small(points.select("vec_id", "point")),
    )
    _, sizes, inertias = collect_stats(final_state)
    assignments = final_state.where("distance IS NOT NULL").select(
        "vec_id", "cluster", "distance"
    )
    return Clustering(assignments, centroids_by_round[-1], sizes, inertias, n_distances)


def _aggregate_cluster_stats(state: DataFrame, k: int, dimensions: int) -> np.ndarray:
    """Return one row per centroid: component sums, vector count, inertia, and a partial count of distances computed."""
    aggregated = (
        state.select("cluster", F.posexplode("tally"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    cluster, position, total = (column.to_numpy() for column in aggregated.columns)
    totals = np.zeros((k, dimensions + 3), np.int64)
    totals[cluster, position] = total
    return totals


def _assign_clusters(shared: Broadcast, is_last: bool, batches: Batches) -> Batches:
    history: CentroidHistory = shared.value
    k, dimensions = history.centroids.shape
    partial_stats = np.zeros((k, dimensions + 3), np.int64)
    for batch in filter(len, map(_vectors, batches)):
        points, bounds = _unpack_state(batch, history)
        partial_stats[0, -1] += bounds.assign(points, history, is_last)
        order = np.argsort(bounds.cluster, kind="stable")
        clusters, starts, sizes = np.unique(
            bounds.cluster[order], return_index=True, return_counts=True
        )
        partial_stats[clusters, :-3] += np.add.reduceat(points[order], starts)
        partial_stats[clusters, -3] += sizes
        columns = {
            "vec_id": batch["vec_id"],
            "cluster": bounds.cluster,
            "distance": bounds.distance,
        }
        if is_last:
            # Sum as Python integers so that a 64-bit overflow raises an error instead of silently wrapping around.
            inertias = np.add.reduceat(bounds.distance[order].astype(object), starts)
            partial_stats[clusters, -2] = (
                partial_stats[clusters, -2].astype(object) + inertias
            )
        else:
            columns |= {
                "point": _pack_matrix(points.astype(np.int32)),
                "measured_in": bounds.measured_in,
            }
            columns |= {
                "lower": _pack_matrix(bounds.lower),
                "lower_measured_in": _pack_matrix(bounds.lower_measured_in),
            }
        yield _build_state_batch(columns)
    active_clusters = np.flatnonzero(partial_stats.any(axis=1))
    stats_column = to_list_array(
        partial_stats[active_clusters].ravel(),
        np.arange(len(active_clusters) + 1) * partial_stats.shape[1],
    )
    yield _build_state_batch(
        {"cluster": active_clusters.astype(np.int32), "tally": stats_column}
    )


def _vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    has_stats_rows = "distance" in batch.schema.names and batch["distance"].null_count
    return batch.filter(batch["distance"].is_valid()) if has_stats_rows else batch


def _unpack_state(
    batch: pa.RecordBatch, history: CentroidHistory
) -> tuple[np.ndarray, DistanceBounds]:
    dimensions = history.centroids.shape[1]
    n_groups = history.group_moved.shape[1]
    if not history.round:
        points = (
            flatten_list_column(batch["point"])[0]
            .astype(np.int64)
            .reshape(len(batch), dimensions)
        )
        if np.linalg.norm(points, axis=1).max() > MAX_VECTOR_NORM:
            raise ValueError(
                f"a vector is longer than {MAX_VECTOR_NORM:g}; quantize with a smaller scale"
            )
        return points, DistanceBounds.unknown(len(points), n_groups)

    def unpack_matrix(name: str, dtype: type, width: int) -> np.ndarray:
        return (
            flatten_binary_column(batch[name])[0].copy().view(dtype).reshape(-1, width)
        )

    assignment_arrays = (
        batch[name].to_numpy().copy() for name in ("cluster", "distance", "measured_in")
    )
    bounds = DistanceBounds(
        *assignment_arrays,
        unpack_matrix("lower", np.float32, n_groups),
        unpack_matrix("lower_measured_in", np.int16, n_groups),
    )
    return unpack_matrix("point", np.int32, dimensions).astype(np.int64), bounds


def _pack_matrix(rows: np.ndarray) -> pa.Array:
    return to_binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _build_state_batch(columns: dict) -> pa.RecordBatch:
    n_rows = len(columns["cluster"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _STATE_SCHEMA
        ],
        _STATE_SCHEMA,
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
