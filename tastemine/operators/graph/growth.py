"""Incremental connected components as edges are added in ascending order of ``level``.

Removing edges from the highest level down produces the same states in reverse. A single sweep therefore yields the
modularity of every possible cut, whereas recomputing the components after each cut would take thousands of runs.

The sweep processes two kinds of rows. A *link* is a union operation: it merges the groups of its endpoints, sums their
weights (``*_mass``) and adds ``gain``. A *connectivity query* attributes ``n_watched`` edges to the link that first
connects its endpoints.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.components import connected_components
from tastemine.operators.graph.edges import EDGE_KEYS
from tastemine.operators.ranking import with_position
from tastemine.operators.skew import aggregate_for_skew_join, split_by_group_size
from tastemine.scratch import materialize, materialize_step
from tastemine.session import repartition_for_workload

# Maximum number of rows (links and connectivity queries) swept by one task.
TASK_ROWS = 2_000_000

_SEGMENT_KEYS = ["component", "piece"]


def sweep_edge_levels(
    edges: DataFrame, gain: int, watch: bool, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute ``(component, level, n_links, n_enclosed, added_squares)`` from ``(src, dst, component, level, *_mass)``.

    ``added_squares`` is the increase in the sum of squared group weights caused by the level's edges. If ``watch`` is
    set, ``n_enclosed`` counts the edges of any level whose endpoints become connected at this level.

    A component with more than ``task_rows`` rows is repeatedly bisected into two segments: the earlier links, and the
    later links with the groups formed by the earlier ones contracted. The segments are then swept independently.
    """
    rows = edges.selectExpr(
        "component",
        "0L AS piece",
        *EDGE_KEYS,
        "src_mass",
        "dst_mass",
        "level",
        f"{int(watch)}L AS n_watched",
    )
    segment_parts = []
    while True:
        small_segments, rows = split_by_group_size(
            rows, _SEGMENT_KEYS, max(task_rows, 4)
        )
        segment_parts.append(small_segments.drop("position"))
        if rows is None:
            break
        if "position" not in rows.columns:
            rows = with_position(rows, ["level", *EDGE_KEYS], ["component"])
        rows = materialize_step(_bisect_segments, rows, gain)

    segments = reduce(DataFrame.unionByName, segment_parts)
    merge_steps = (
        repartition_for_workload(segments, *_SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS)
        .applyInArrow(
            lambda segment: _sweep_segment(segment, gain),
            "component bigint, level bigint, n_enclosed bigint, mass_a bigint, mass_b bigint",
        )
    )
    a, b = (F.col(name).cast("decimal(18,0)") for name in ("mass_a", "mass_b"))
    return merge_steps.groupBy("component", "level").agg(
        F.count("*").alias("n_links"),
        F.sum("n_enclosed").alias("n_enclosed"),
        F.sum(a * b * 2 + (a + b) * (2 * gain) + gain * gain).alias("added_squares"),
    )


def _bisect_segments(rows: DataFrame, gain: int) -> DataFrame:
    """Split each segment at its middle link. Query-only rows have a null ``level`` and ``position``."""
    midpoints = aggregate_for_skew_join(
        rows,
        _SEGMENT_KEYS,
        F.expr("(min(position) + max(position) + 1) div 2 AS middle"),
    )
    rows = materialize(rows.join(midpoints, _SEGMENT_KEYS))
    is_first_half = F.coalesce(F.col("position") < F.col("middle"), F.lit(False))
    first_half = rows.filter(is_first_half).drop("middle")
    groups = _compute_segment_groups(first_half, gain)

    second_half = rows.filter(~is_first_half)
    for endpoint in EDGE_KEYS:
        second_half = second_half.join(
            groups.toDF(
                *_SEGMENT_KEYS, endpoint, f"{endpoint}_group", f"{endpoint}_total"
            ),
            [*_SEGMENT_KEYS, endpoint],
            "left",
        )
    second_half = materialize(
        second_half.withColumn(
            "enclosed", F.expr("coalesce(src_group = dst_group, false)")
        )
    )
    first_half_queries = (
        second_half.filter("enclosed AND n_watched > 0")
        .groupBy(*_SEGMENT_KEYS, *EDGE_KEYS)
        .agg(F.sum("n_watched").alias("n_watched"))
    )
    contracted = (
        second_half.filter("NOT enclosed OR position IS NOT NULL")
        .selectExpr(
            "component",
            "middle AS piece",
            *(
                f"coalesce({endpoint}_group, {endpoint}) AS {endpoint}"
                for endpoint in EDGE_KEYS
            ),
            *(
                f"if(position IS NOT NULL, coalesce({endpoint}_total, {endpoint}_mass), NULL) AS {endpoint}_mass"
                for endpoint in EDGE_KEYS
            ),
            "level",
            "position",
            "if(enclosed, 0, n_watched) AS n_watched",
        )
        .groupBy(
            *_SEGMENT_KEYS, *EDGE_KEYS, "src_mass", "dst_mass", "level", "position"
        )
        .agg(F.sum("n_watched").alias("n_watched"))
    )
    return first_half.unionByName(contracted).unionByName(
        first_half_queries, allowMissingColumns=True
    )


def _compute_segment_groups(links: DataFrame, gain: int) -> DataFrame:
    """Return ``(component, piece, id, group, total)``: each vertex's group within its segment and that group's weight."""
    labels = connected_components(
        links.select(
            *(
                F.concat_ws(":", "piece", endpoint).alias(endpoint)
                for endpoint in EDGE_KEYS
            )
        )
    )
    members = materialize(
        links.selectExpr(
            *_SEGMENT_KEYS,
            f"stack(2, src, src_mass, {gain}, dst, dst_mass, 0) AS (id, mass, gain)",
        )
        .groupBy(*_SEGMENT_KEYS, "id")
        .agg((F.max("mass") + F.sum("gain")).alias("mass"))
        .withColumn("vertex", F.concat_ws(":", "piece", "id"))
        .join(labels.withColumnRenamed("component", "label"), "vertex")
        .select(
            *_SEGMENT_KEYS,
            "id",
            F.substring_index("label", ":", -1).cast("bigint").alias("group"),
            "mass",
        )
    )
    totals = aggregate_for_skew_join(
        members, [*_SEGMENT_KEYS, "group"], F.sum("mass").alias("total")
    )
    return materialize(
        members.join(totals, [*_SEGMENT_KEYS, "group"]).select(
            *_SEGMENT_KEYS, "id", "group", "total"
        )
    )


def _sweep_segment(segment: pa.Table, gain: int) -> pa.Table:
    """Return one row per link that changes a group, with both groups' weights. ``mass_b`` is 0 for an intra-group link."""
    segment = segment.sort_by("level")
    n_links = len(segment) - segment["level"].null_count
    links = segment.slice(0, n_links)
    vertex_ids, endpoint_indices = np.unique(
        np.stack([segment[endpoint].to_numpy() for endpoint in EDGE_KEYS]),
        return_inverse=True,
    )
    src, dst = endpoint_indices.reshape(2, -1)
    vertex_weights = np.zeros(len(vertex_ids), dtype=np.int64)
    vertex_weights[src[:n_links]], vertex_weights[dst[:n_links]] = (
        links["src_mass"].to_numpy(),
        links["dst_mass"].to_numpy(),
    )

    # Union by size without path compression keeps the trees shallow and preserves the time at which each subtree was merged.
    parent = list(range(len(vertex_ids)))
    size = [1] * len(vertex_ids)
    group_weights = vertex_weights.tolist()
    merged_at = np.full(len(vertex_ids), n_links)
    merge_steps = []
    for link_index, (a, b) in enumerate(
        zip(src[:n_links].tolist(), dst[:n_links].tolist())
    ):
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        if a != b:
            merge_steps.append((link_index, group_weights[a], group_weights[b]))
            if size[a] < size[b]:
                a, b = b, a
            parent[b], merged_at[b] = a, link_index
            size[a] += size[b]
            group_weights[a] += group_weights[b]
        elif gain:
            merge_steps.append((link_index, group_weights[a], 0))
        group_weights[a] += gain

    pair_counts = _count_connected_pairs(
        np.array(parent), merged_at, src, dst, segment["n_watched"].to_numpy(), n_links
    )
    link_index, mass_a, mass_b = np.array(merge_steps, dtype=np.int64).reshape(-1, 3).T
    columns = {
        "n_enclosed": pair_counts[link_index],
        "mass_a": mass_a,
        "mass_b": mass_b,
    }
    return pa.table(
        {
            "component": links["component"].take(link_index),
            "level": links["level"].take(link_index),
            **columns,
        }
    )


def _count_connected_pairs(
    parent: np.ndarray,
    merged_at: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    weight: np.ndarray,
    n_links: int,
) -> np.ndarray:
    """Sum pair weights by the link that connects each pair: the latest link on the paths to its lowest common ancestor."""
    pair_counts = np.zeros(n_links, dtype=np.int64)
    is_pending = (a != b) & (weight > 0)
    while is_pending.any():
        a = a[is_pending]
        b = b[is_pending]
        weight = weight[is_pending]
        link_index = np.minimum(merged_at[a], merged_at[b])
        a = np.where(merged_at[a] == link_index, parent[a], a)
        b = np.where(merged_at[b] == link_index, parent[b], b)
        is_pending = a != b
        np.add.at(pair_counts, link_index[~is_pending], weight[~is_pending])
    return pair_counts
