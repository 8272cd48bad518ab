"""Centroids, nearest neighbours and centroid-linkage clustering. Specimens without four finite features are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.jobs.clustering import hierarchical_clustering
from tastemine.operators.cluster import (
    centroids,
    dual_tree,
    leaves,
    linkage,
    naming,
    proximity,
)
from tastemine.operators.cluster.silhouettes import with_silhouette_scores
from tastemine.scratch import materialize
from tastemine.sinks.output import OutputFolder
from tastemine.sources.layouts import get_feature_columns, build_points_layout
from tastemine.sources.lines import read_lines
from tastemine.sources.tables import read_table, table_path

MEASURES = get_feature_columns(4)


def hierarchical_clustering_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each file of labelled points into three clusters, name each by its first label and validate the result.

    Labels are not used for clustering. A point is ``misassigned`` if its label differs from its cluster's name.
    """
    members = hierarchical_clustering(
        spark, table_path(data_dir, "specimens_csv"), 3, output
    ).members
    return members.select(
        "line_id", "file_id", "label", "cluster_id", "cluster_name", "misassigned"
    )


def cluster_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the text report for each point file's four clusters, one row per line.

    The report lists each cluster's name, its members as written in the input, and its size. The last line gives the
    number of misassigned points.
    """
    return hierarchical_clustering(
        spark, table_path(data_dir, "specimens_csv"), 4, output
    ).report


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's silhouette score, with three clusters per point file.

    A score near 1 indicates a good fit, and a negative score suggests the point belongs in another cluster. Labels are
    not used, so this can evaluate a clustering when they are missing or unreliable.
    """
    records = build_points_layout().records(
        read_lines(spark, table_path(data_dir, "specimens_csv"))
    )
    points = records.selectExpr("line_id AS id", "file_id AS group", *MEASURES)
    scored = with_silhouette_scores(
        materialize(linkage.agglomerate(points, MEASURES, 3)), MEASURES
    )
    return scored.selectExpr(
        "id AS line_id",
        "group AS file_id",
        "cluster_id",
        "own_distance",
        "other_distance",
        "silhouette",
    )


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and radius of each label's specimens.

    The radius is the maximum distance from a specimen to the centroid. Labels are not normalized, so misspellings show
    up as small groups.
    """
    label_stats = centroids.group_spreads(
        _load_specimens(spark, data_dir), MEASURES, "label"
    )
    return label_stats.toDF("label", "n", "c0", "c1", "c2", "c3", "radius")


def closest_centroid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest pairs of ``(site_id, label)`` centroids, which are the next merge candidates.

    Both within-site and cross-site pairs are included. A group is identified by its lowest ``point_id``.
    """
    labelled = _load_specimens(spark, data_dir).filter("label IS NOT NULL")
    centers = materialize(centroids.centroids(labelled, MEASURES, ["site_id", "label"]))
    return dual_tree.find_closest_pairs(centers, MEASURES, 10).toDF(
        "rank", "cluster_a", "cluster_b", "distance"
    )


def nearest_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each specimen's nearest neighbour across all sites.

    Identical points are neighbours at distance 0, so this reveals duplicates as well as outliers.
    """
    nearest = proximity.nearest_neighbors(_load_specimens(spark, data_dir), MEASURES)
    return nearest.toDF("point_id", "neighbor_id", "distance")


def nearest_centroid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each specimen by the nearest species centroid, to impute missing labels and detect incorrect ones.

    Labels are lower-cased and trimmed first. ``agrees`` is null for unlabelled specimens.
    """
    normalized = _load_specimens(spark, data_dir).withColumn(
        "label", F.nullif(F.trim(F.lower("label")), F.lit(""))
    )
    return centroids.nearest_label(normalized, MEASURES).selectExpr(
        "id AS point_id", "nearest_label", "distance", "nearest_label = label AS agrees"
    )


def site_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's full dendrogram, which can be cut at any number of clusters.

    Each step merges the two clusters with the nearest centroids. A cluster is identified by its lowest ``point_id``.
    """
    history = linkage.merge_history(_load_specimens_by_site(spark, data_dir), MEASURES)
    return history.selectExpr(
        "group AS site_id", "step", "cluster_a", "cluster_b", "distance", "n_points"
    )


def site_cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each site's three clusters by first and by most frequent label, and report the mismatches for each name."""
    return naming.label_clusters(
        linkage.agglomerate(_load_specimens_by_site(spark, data_dir), MEASURES, 3),
        ["cluster_id", "site_id"],
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the misassignment count and within-cluster dispersion for one to six clusters per site.

    Both metrics are summed over all sites. The elbow where they stop decreasing suggests a good number of clusters.
    """
    return naming.sweep_cluster_counts(
        _load_specimens_by_site(spark, data_dir), MEASURES, max_k=6
    )


def grid_linkage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all specimens into four clusters by merging the cells of a unit grid.

    Starting from cells rather than points keeps the merge step small regardless of the number of specimens. All
    specimens still have equal weight.
    """
    clustered = leaves.merge_leaves(
        leaves.grid_leaves(_load_specimens(spark, data_dir), MEASURES), MEASURES, 4
    )
    return clustered.selectExpr("id AS point_id", "cluster_id", "n_points")


def specimen_leaf_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write at most 50 compact leaf clusters that summarize the dataset, and return each specimen's leaf assignment.

    Leaves are learned by k-means and identified by their lowest ``point_id``. ``distance`` is from the specimen to its
    leaf's centroid.
    """
    assignments = leaves.learned_leaves(
        _load_specimens(spark, data_dir).select("id", *MEASURES),
        MEASURES,
        max_leaves=50,
    )
    leaf_centroids = OutputFolder(spark, output).write_table(
        "leaves", centroids.centroids(assignments, MEASURES, ["leaf"])
    )
    return centroids.with_centroid(
        assignments, leaf_centroids, MEASURES, ["leaf"]
    ).selectExpr(
        "id AS point_id", "center_id AS leaf_id", "center_n AS n_points", "distance"
    )


def approximate_linkage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the four centroid-linkage clusters of the full dataset using a fine grid.

    Regardless of input size, this takes a few scans and merges about 1,500 cells instead of individual specimens.
    """
    return leaves.approximate_clusters(
        _load_specimens(spark, data_dir), MEASURES, 4
    ).toDF("point_id", "cluster_id")


def _load_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroids.measured(
        read_table(spark, data_dir, "specimens"), MEASURES
    ).withColumnRenamed("point_id", "id")


def _load_specimens_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_specimens(spark, data_dir).withColumn("group", F.col("site_id"))
