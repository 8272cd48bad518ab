"""Centroid-linkage clustering job that reads files of labelled points and writes one report per file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.jobs.inputs import job_inputs
from tastemine.operators.cluster.linkage import agglomerate
from tastemine.operators.cluster.naming import NAMING_RULES, with_cluster_names
from tastemine.scratch import materialize
from tastemine.sinks.output import OutputFolder
from tastemine.sinks.reports import cluster_lines
from tastemine.sources.layouts import get_feature_columns, build_points_layout


class Clustering(NamedTuple):
    """Clustering result. ``members`` has each point's cluster assignment; ``report`` has ``(file_id, line_no, line)``."""

    members: DataFrame
    report: DataFrame


def hierarchical_clustering(
    spark: SparkSession,
    points: str,
    k: int,
    output: str | None = None,
    dimensions: int = 4,
    naming: str = "first",
) -> Clustering:
    """Merge the points of each file into ``k`` clusters and report their names, members and errors.

    ``naming`` is ``first`` to name a cluster by its first label in code point order, or ``majority``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if naming not in NAMING_RULES:
        raise ValueError(f"naming must be one of {list(NAMING_RULES)}, got {naming!r}")
    folder = OutputFolder(spark, output)
    layout = build_points_layout(dimensions)
    with job_inputs(folder) as inputs:
        records = inputs.records("points", points, layout, with_lines=True)
        records = records.selectExpr("*", "line_id AS id", "file_id AS group")
        clustered = materialize(
            agglomerate(records, get_feature_columns(dimensions), k).drop("id", "group")
        )
    members = folder.write_table("clusters", with_cluster_names(clustered, naming))
    report = cluster_lines(members, F.slice(layout.pieces(), 1, dimensions))
    folder.write_text_per_key("clusters.txt", report, "file_id", ["line_no"])
    return Clustering(members, report)
