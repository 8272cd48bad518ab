"""Test clustering analyses with no SQL equivalent against reference implementations on sample, edge-case and empty data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from tastemine.plans import clusters
from tastemine.plans.common_sql import POINT_LINES_CTE
from tastemine.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_rows_equal, fetch_sql_rows, read_output_lines


class ReferenceDataset:
    """Rows of ``(id, group, four features, label)``, indexed for the reference implementations."""

    def __init__(self, rows):
        self.points = {row[0]: row[2:6] for row in rows}
        self.labels = {row[0]: row[6] for row in rows}
        self.groups = defaultdict(dict)
        for row in rows:
            self.groups[row[1]][row[0]] = row[2:6]

    def clusters(self, k):
        """Yield ``(group, cluster id, member ids, non-null labels)`` in sorted order."""
        for group, points in sorted(self.groups.items()):
            for cluster_id, members in sorted(
                brute_force.linkage(points, k)[1].items()
            ):
                labels = sorted(
                    self.labels[member]
                    for member in members
                    if self.labels[member] is not None
                )
                yield group, cluster_id, sorted(members), labels

    def distances_to_centroid(self, members):
        centroid = brute_force.centroid([self.points[member] for member in members])
        return [math.dist(self.points[member], centroid) for member in members]


@pytest.fixture(scope="module")
def specimens(data_dir):
    return ReferenceDataset(
        fetch_sql_rows(
            data_dir, "SELECT * FROM specimens WHERE isfinite(f0 + f1 + f2 + f3)"
        )
    )


@pytest.fixture(scope="module")
def point_files(data_dir):
    return ReferenceDataset(
        fetch_sql_rows(data_dir, f"WITH {POINT_LINES_CTE} SELECT * FROM point_lines")
    )


def test_hierarchical_clustering_job(spark, data_dir, point_files):
    expected = [
        (
            line_id,
            file_id,
            point_files.labels[line_id],
            cluster_id,
            labels[0],
            point_files.labels[line_id] != labels[0],
        )
        for file_id, cluster_id, members, labels in point_files.clusters(3)
        for line_id in members
    ]
    assert_rows_equal(clusters.hierarchical_clustering_job(spark, data_dir), expected)


def test_cluster_report(spark, data_dir, point_files, tmp_path):
    lines_by_id = dict(
        fetch_sql_rows(data_dir, "SELECT line_id, line FROM specimens_csv")
    )
    reports = defaultdict(list)
    misassigned_counts = Counter()
    for file_id, _, members, labels in point_files.clusters(4):
        member_lines = [
            "[{}, {}, {}, {}, '{}']".format(*lines_by_id[member].split(","))
            for member in members
        ]
        reports[file_id] += [
            f"cluster:{labels[0]}",
            *member_lines,
            f"Number of points in this cluster:{len(members)}",
            "",
        ]
        misassigned_counts[file_id] += len(labels) - labels.count(labels[0])
    for file_id, lines in reports.items():
        lines.append(f"Number of points wrongly assigned:{misassigned_counts[file_id]}")

    actual = clusters.cluster_report(spark, data_dir, tmp_path)
    assert_rows_equal(
        actual,
        [
            (file_id, *line)
            for file_id, lines in reports.items()
            for line in enumerate(lines, 1)
        ],
    )
    for file_id, lines in reports.items():
        assert (
            read_output_lines(tmp_path / "clusters.txt" / f"file_id={file_id}") == lines
        )


def test_cluster_silhouettes(spark, data_dir, point_files):
    def mean_distance(line_id, members):
        distances = [
            math.dist(point_files.points[line_id], point_files.points[m])
            for m in members
            if m != line_id
        ]
        return sum(distances) / len(distances) if distances else None

    reference_clusters = list(point_files.clusters(3))
    expected = []
    for file_id, cluster_id, members, _ in reference_clusters:
        other_clusters = [
            other_members
            for other_file_id, other_id, other_members, _ in reference_clusters
            if other_file_id == file_id and other_id != cluster_id
        ]
        for line_id in members:
            intra_dist = mean_distance(line_id, members)
            inter_dist = min(
                (mean_distance(line_id, c) for c in other_clusters), default=None
            )
            is_nonzero = (
                None not in (intra_dist, inter_dist)
                and abs(inter_dist - intra_dist) >= 1e-9
            )
            expected.append(
                (
                    line_id,
                    file_id,
                    cluster_id,
                    intra_dist,
                    inter_dist,
                    (
                        (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                        if is_nonzero
                        else 0.0
                    ),
                )
            )
    assert_rows_equal(clusters.cluster_silhouettes(spark, data_dir), expected)


def test_site_merge_history(spark, data_dir, specimens):
    expected = [
        (site, step, *merge)
        for site, points in specimens.groups.items()
        for step, merge in enumerate(brute_force.linkage(points)[0], 1)
    ]
    assert_rows_equal(clusters.site_merge_history(spark, data_dir), expected)


def test_site_cluster_names(spark, data_dir, specimens):
    expected = []
    for site, cluster_id, members, labels in specimens.clusters(3):
        first_label, majority_label = min(labels, default=None), max(
            labels, key=labels.count, default=None
        )
        n_wrong_first, n_wrong_majority = (
            len(labels) - labels.count(label) for label in (first_label, majority_label)
        )
        expected.append(
            (
                cluster_id,
                site,
                len(members),
                first_label,
                n_wrong_first,
                majority_label,
                n_wrong_majority,
            )
        )
    assert_rows_equal(clusters.site_cluster_names(spark, data_dir), expected)


def test_cluster_count_sweep(spark, data_dir, specimens):
    expected = []
    for k in range(1, 7):
        reference_clusters = list(specimens.clusters(k))
        n_wrong = sum(
            label != labels[0] for *_, labels in reference_clusters for label in labels
        )
        sse = math.fsum(
            d * d
            for _, _, members, _ in reference_clusters
            for d in specimens.distances_to_centroid(members)
        )
        expected.append((k, len(reference_clusters), n_wrong, sse))
    assert_rows_equal(clusters.cluster_count_sweep(spark, data_dir), expected)


def test_grid_linkage_clusters(spark, data_dir, specimens):
    cells = defaultdict(list)
    for point_id, point in specimens.points.items():
        cells[tuple(map(math.floor, point))].append(point_id)
    _, merged_clusters = brute_force.linkage(specimens.points, 4, cells.values())
    expected = [
        (member, cluster_id, len(members))
        for cluster_id, members in merged_clusters.items()
        for member in members
    ]
    assert_rows_equal(clusters.grid_linkage_clusters(spark, data_dir), expected)


def best_of_many_kmeans_runs(points, k):
    rng, best_sse = np.random.default_rng(0), math.inf
    for _ in range(30):
        centers = points[rng.choice(len(points), 1)]
        while (
            len(centers) < k
            and (min_sq_dists := ((points[:, None] - centers) ** 2).sum(2).min(1)).any()
        ):
            centers = np.vstack(
                [centers, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
            )
        for _ in range(15):
            sq_dists = ((points[:, None] - centers) ** 2).sum(2)
            centers = np.array(
                [
                    points[sq_dists.argmin(1) == cluster].mean(0)
                    for cluster in np.unique(sq_dists.argmin(1))
                ]
            )
        best_sse = min(best_sse, sq_dists.min(1).sum())
    return best_sse


def test_specimen_leaf_summaries(spark, data_dir, specimens, tmp_path):
    actual = clusters.specimen_leaf_summaries(spark, data_dir, tmp_path).collect()
    leaves = defaultdict(list)
    for row in actual:
        leaves[row.leaf_id].append(row.point_id)
    expected = [
        (member, min(members), len(members), distance)
        for members in leaves.values()
        for member, distance in zip(members, specimens.distances_to_centroid(members))
    ]
    assert_rows_equal(actual, expected)
    assert sorted(row.point_id for row in actual) == sorted(specimens.points)
    assert len(
        {(specimens.points[row.point_id], row.leaf_id) for row in actual}
    ) == len(set(specimens.points.values()))
    assert spark.read.parquet(str(tmp_path / "leaves")).count() == len(leaves) <= 50
    if actual:
        best_sse = best_of_many_kmeans_runs(
            np.array(list(specimens.points.values())), 50
        )
        assert sum(row.distance**2 for row in actual) <= 1.5 * best_sse


def test_approximate_linkage_is_exact_for_small_datasets(spark, data_dir, specimens):
    _, exact_clusters = brute_force.linkage(specimens.points, 4)
    expected = [
        (member, cluster_id)
        for cluster_id, members in exact_clusters.items()
        for member in members
    ]
    assert_rows_equal(clusters.approximate_linkage_clusters(spark, data_dir), expected)
