"""Test graph analyses with no SQL equivalent against reference implementations on sample, edge-case and empty data."""

import math
from collections import Counter

import pytest

from tastemine.plans import graphs
from tastemine.plans.common_sql import CSV_RATING_LINES_CTE
from tastemine.plans.graphs_sql import CO_RATING_GRAPH
from tests import brute_force
from tests.helpers import assert_rows_equal, fetch_sql_rows, read_output_lines


@pytest.fixture(scope="module")
def edges(data_dir):
    return [row[:2] for row in fetch_sql_rows(data_dir, CO_RATING_GRAPH)]


@pytest.fixture(scope="module")
def raw_edges(data_dir):
    pairs = fetch_sql_rows(
        data_dir,
        f"WITH {CSV_RATING_LINES_CTE} SELECT user_id, movie_id FROM csv_rating_lines",
    )
    return list(brute_force.shared_features(pairs, 3))


def test_edge_betweenness_job(spark, data_dir, raw_edges, tmp_path):
    expected = [
        (src, dst, credit, f"({src},{dst},{math.floor((credit + 1e-7) * 10) / 10:.1f})")
        for (src, dst), credit in sorted(
            brute_force.directed_credit(raw_edges, by_paths=False).items()
        )
    ]
    assert_rows_equal(graphs.edge_betweenness_job(spark, data_dir, tmp_path), expected)
    assert read_output_lines(tmp_path / "betweenness.txt") == [
        row[3] for row in expected
    ]


def test_community_detection_job(spark, data_dir, raw_edges, tmp_path):
    community = brute_force.cut_until_modularity_falls(
        brute_force.levels(raw_edges, by_paths=False)
    )
    assert_rows_equal(
        graphs.community_detection_job(spark, data_dir, tmp_path), community.items()
    )
    members = sorted(
        sorted(user for user in community if community[user] == community_id)
        for community_id in set(community.values())
    )
    assert read_output_lines(tmp_path / "communities.txt") == [
        str(users).replace(" ", "") for users in members
    ]
    assert len(read_output_lines(tmp_path / "betweenness.txt")) == 2 * len(raw_edges)


def test_divisive_communities_job(spark, data_dir, raw_edges, tmp_path):
    cut_by_edge = brute_force.divisive_clustering(raw_edges)
    component = brute_force.components(raw_edges)
    community = brute_force.components(
        [edge for edge in cut_by_edge if not cut_by_edge[edge]], component
    )
    n_cuts = Counter()
    for (src, _), cut in cut_by_edge.items():
        n_cuts[component[src]] = max(n_cuts[component[src]], cut or 0)
    expected = [
        (user, component[user], community[user], n_cuts[component[user]])
        for user in component
    ]
    assert_rows_equal(
        graphs.divisive_communities_job(spark, data_dir, tmp_path), expected
    )
    assert len(read_output_lines(tmp_path / "communities.txt")) == len(
        set(community.values())
    )


def test_shortest_path_dag(spark, data_dir, edges):
    assert_rows_equal(
        graphs.shortest_path_dag(spark, data_dir), brute_force.bfs_from_hubs(edges)
    )


def test_vertex_distance_profile(spark, data_dir, edges):
    assert_rows_equal(
        graphs.vertex_distance_profile(spark, data_dir),
        brute_force.distance_profile(edges),
    )


def test_path_count_betweenness(spark, data_dir, edges):
    actual = graphs.path_count_betweenness(spark, data_dir).collect()
    exact_scores = brute_force.directed_credit(edges, by_paths=True)
    assert_rows_equal(actual, [(*edge, exact_scores[edge]) for edge in edges])
    total_distance = sum(
        depth * n for _, depth, n in brute_force.distance_profile(edges)
    )
    assert sum(row.betweenness for row in actual) == pytest.approx(total_distance / 2)


def test_user_betweenness(spark, data_dir, edges):
    neighbors = brute_force.adjacency(edges)
    component = brute_force.components(edges)
    exact_scores = brute_force.vertex_betweenness(edges)
    expected = [
        (user, component[user], len(neighbors[user]), exact_scores[user])
        for user in exact_scores
    ]
    assert_rows_equal(graphs.user_betweenness(spark, data_dir), expected)


def test_sampled_betweenness(spark, data_dir, edges):
    exact_scores = brute_force.directed_credit(edges, by_paths=True)
    component = brute_force.components(edges)
    component_sizes = Counter(component.values())
    actual = graphs.sampled_betweenness(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*edge, component_sizes[component[edge[0]]]) for edge in edges],
    )
    for src, dst, n_members, estimate in actual:
        assert estimate == pytest.approx(
            exact_scores[src, dst],
            abs=1e-9 if n_members <= 64 else math.comb(n_members, 2) / 10,
        )
    assert sum(row.estimate for row in actual) == pytest.approx(
        sum(map(exact_scores.get, edges)), rel=0.1
    )


def test_sampled_betweenness_is_within_50_percent_for_most_major_bridges(
    spark, larger_dir
):
    exact_df = graphs.path_count_betweenness(spark, larger_dir)
    rows = (
        graphs.sampled_betweenness(spark, larger_dir)
        .join(exact_df, ["src", "dst"])
        .filter("n_members > 64")
        .collect()
    )
    bridges = [
        row for row in rows if row.betweenness >= math.comb(row.n_members, 2) / 10
    ]
    assert (
        sum(abs(row.estimate / row.betweenness - 1) <= 0.5 for row in bridges)
        >= 0.9 * len(bridges)
        > 0
    )


def test_top_bridge_edges(spark, data_dir, edges):
    edge_levels = brute_force.levels(edges, by_paths=False)
    component = brute_force.components(edges)
    max_level = max(edge_levels.values(), default=0)
    bridges = brute_force.highest_edges(edge_levels)
    expected = [
        (
            *edge,
            component[edge[0]],
            edge_levels[edge] / 1e5,
            edge_levels[edge] == max_level,
        )
        for edge in bridges
    ]
    assert_rows_equal(graphs.top_bridge_edges(spark, data_dir), expected)


def test_components_after_cut(spark, data_dir, edges):
    remaining_edges = [
        edge
        for edge, level in brute_force.levels(edges, by_paths=False).items()
        if level <= 618_500
    ]
    neighbors_before = brute_force.adjacency(edges)
    neighbors_after = brute_force.adjacency(remaining_edges)
    community = brute_force.components(remaining_edges, neighbors_before)
    expected = [
        (user, community[user], len(neighbors_before[user]), len(neighbors_after[user]))
        for user in community
    ]
    assert_rows_equal(graphs.components_after_cut(spark, data_dir), expected)


def test_cut_modularity_curve(spark, odd_dir):
    edge_levels = brute_force.levels(
        [row[:2] for row in fetch_sql_rows(odd_dir, CO_RATING_GRAPH)], by_paths=False
    )
    expected = []
    for threshold in set(edge_levels.values()):
        remaining_edges = [
            edge for edge in edge_levels if edge_levels[edge] <= threshold
        ]
        modularity = brute_force.pair_modularity(
            remaining_edges, brute_force.components(remaining_edges)
        )
        expected.append((threshold / 1e5, len(remaining_edges), float(modularity)))
    assert_rows_equal(graphs.cut_modularity_curve(spark, odd_dir), expected)


def test_best_modularity_communities(spark, data_dir, edges):
    component = brute_force.components(edges)
    community = brute_force.cut_at_best_modularity(
        brute_force.levels(edges, by_paths=True)
    )
    expected = [(user, component[user], community[user]) for user in component]
    assert_rows_equal(graphs.best_modularity_communities(spark, data_dir), expected)


def test_recomputed_cut_communities(spark, data_dir, edges):
    cut_by_edge, remaining_edges = {}, edges
    for cut in (1, 2, 3):
        cut_by_edge.update(
            dict.fromkeys(
                brute_force.highest_edges(
                    brute_force.levels(remaining_edges, by_paths=True)
                ),
                cut,
            )
        )
        remaining_edges = [edge for edge in remaining_edges if edge not in cut_by_edge]
    community = brute_force.components(remaining_edges, brute_force.adjacency(edges))
    expected = [
        (a, b, cut_by_edge.get((a, b)), community[a], community[b]) for a, b in edges
    ]
    assert_rows_equal(graphs.recomputed_cut_communities(spark, data_dir), expected)
