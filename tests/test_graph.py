"""Test graph operators against reference implementations, both task-local and distributed (for oversized components)."""

import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemine.operators.graph import betweenness, communities, paths
from tastemine.operators.graph.components import Graph, connected_components
from tastemine.operators.graph.growth import sweep_edge_levels
from tastemine.operators.graph.modularity import modularity
from tastemine.operators.graph.triangles import count_vertex_triangles
from tastemine.session import get_checkpoint_dir
from tests import brute_force
from tests.helpers import assert_rows_equal, table

TWO_TRIANGLES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
LADDER = [(0, 1), (1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (4, 6), (5, 6)]


def make_clustered_edges(seed):
    """Generate dense blocks of eight vertices with a few bridges, plus a separate triangle and an isolated edge."""
    rng = random.Random(seed)
    block_edges = [
        (a, b)
        for a in range(32)
        for b in range(a + 1, 32)
        if rng.random() < (0.6 if a // 8 == b // 8 else 0.02)
    ]
    return [*block_edges, (-3, -2), (-3, -1), (-2, -1), (99, 2**40)]


EDGES = make_clustered_edges(1)
PARAMETRIZE_LOCAL_AND_DISTRIBUTED = pytest.mark.parametrize(
    "task_edges", [10**6, 3], ids=["in_tasks", "by_joins"]
)


def make_edges_df(spark, edges):
    return table(spark, edges, "src bigint, dst bigint")


def make_scored_edges_df(spark, edge_levels):
    component = brute_force.components(edge_levels)
    rows = [(*edge, component[edge[0]], level) for edge, level in edge_levels.items()]
    return table(spark, rows, "src bigint, dst bigint, component bigint, level bigint")


@pytest.fixture(scope="module")
def graph(spark):
    return Graph.of(make_edges_df(spark, EDGES))


@pytest.mark.parametrize("task_edges", [10**6, 40, 0])
def test_connected_components_on_block_path_and_star_graphs(
    spark, settings, task_edges
):
    edges = (
        EDGES
        + [(n, n + 1) for n in range(1000, 1300)]
        + [(n, 9000) for n in range(5000, 5200)]
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    repartitioned_df = make_edges_df(spark, edges).repartition(6, "src", "dst")
    assert_rows_equal(
        connected_components(repartitioned_df, task_edges),
        brute_force.components(edges).items(),
    )


def test_equal_credit_is_asymmetric_and_path_credit_is_symmetric(spark):
    ladder = Graph.of(make_edges_df(spark, LADDER))
    for credit, expected in (("equal", (3.25, 3.0)), ("paths", (3.0, 3.0))):
        assert_rows_equal(
            betweenness.compute_edge_credit(ladder, credit)
            .filter("src = 5")
            .select("to_src", "to_dst"),
            [expected],
        )


@PARAMETRIZE_LOCAL_AND_DISTRIBUTED
@pytest.mark.parametrize("credit", betweenness.CREDIT_RULES)
def test_edge_credit(graph, credit, task_edges):
    arc_credits = brute_force.directed_credit(EDGES, credit == "paths")
    component = brute_force.components(EDGES)
    expected = [
        (a, b, component[a], arc_credits[a, b], arc_credits[b, a]) for a, b in EDGES
    ]
    assert_rows_equal(
        betweenness.compute_edge_credit(graph, credit, task_edges=task_edges), expected
    )


def test_unknown_credit_rule_raises(graph):
    with pytest.raises(ValueError, match="credit"):
        betweenness.compute_edge_credit(graph, "halves")


@PARAMETRIZE_LOCAL_AND_DISTRIBUTED
def test_distance_profile(graph, task_edges):
    assert_rows_equal(
        paths.distance_profile(graph, task_edges), brute_force.distance_profile(EDGES)
    )


@PARAMETRIZE_LOCAL_AND_DISTRIBUTED
def test_shortest_paths_from_hubs(graph, task_edges):
    assert_rows_equal(
        paths.shortest_path_arcs(graph, paths.find_hubs(graph), task_edges),
        brute_force.bfs_from_hubs(EDGES),
    )


def test_large_component_roots_are_searched_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr("tastemine.operators.graph.search._JOIN_VISITS", 20)
    credits = betweenness.compute_edge_credit(
        Graph.of(make_edges_df(spark, TWO_TRIANGLES)), task_edges=0
    )
    expected = [
        (*arc, credit)
        for arc, credit in brute_force.directed_credit(
            TWO_TRIANGLES, by_paths=False
        ).items()
    ]
    assert_rows_equal(betweenness.directed_betweenness(credits), expected)


@pytest.mark.parametrize("credit", betweenness.CREDIT_RULES)
def test_pruning_pendant_trees_preserves_edge_credit(spark, credit):
    edges = [
        *LADDER,
        (0, 10),
        (0, 11),
        (11, 12),
        (6, 13),
        (20, 21),
        (21, 22),
        (22, 23),
        (30, 31),
    ]
    graph = Graph.of(make_edges_df(spark, edges))
    arc_credits = brute_force.directed_credit(edges, credit == "paths")
    actual = betweenness.compute_edge_credit(graph, credit, task_edges=0).drop(
        "component"
    )
    assert_rows_equal(
        actual, [(a, b, arc_credits[a, b], arc_credits[b, a]) for a, b in edges]
    )
    roots = graph.vertices.filter("vertex IN (4, 10, 12, 23, 30)")
    assert_rows_equal(
        betweenness.compute_edge_credit(graph, credit, roots, 0),
        betweenness.compute_edge_credit(graph, credit, roots),
    )


def test_checkpoint_count_does_not_grow_with_number_of_passes(spark, monkeypatch):
    graph = Graph.of(make_edges_df(spark, TWO_TRIANGLES[:3]))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    retained_counts = []
    for max_visits in (100, 1):
        monkeypatch.setattr("tastemine.operators.graph.search._JOIN_VISITS", max_visits)
        count_before = len(list(checkpoint_dir.iterdir()))
        betweenness.compute_edge_credit(graph, task_edges=0)
        retained_counts.append(len(list(checkpoint_dir.iterdir())) - count_before)
    assert retained_counts[0] == retained_counts[1]


def test_checkpoint_count_does_not_grow_with_number_of_cuts(spark):
    graph = Graph.of(make_edges_df(spark, TWO_TRIANGLES))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    retained_counts = []
    for n_cuts in (1, 2):
        count_before = len(list(checkpoint_dir.iterdir()))
        communities.rescored_levels(graph, n_cuts)
        retained_counts.append(len(list(checkpoint_dir.iterdir())) - count_before)
    assert retained_counts[0] >= retained_counts[1]


def test_triangle_count_avoids_enumerating_hub_neighbor_pairs(spark):
    """Pairing the 200,000 neighbors of vertex -1 would produce twenty billion rows."""
    edges = spark.range(0, 200_000, 2).selectExpr(
        "stack(3, -1L, id, -1L, id + 1, id, id + 1) AS (src, dst)"
    )
    vertex_counts = (
        count_vertex_triangles(edges).groupBy("degree", "n_triangles").count()
    )
    assert_rows_equal(vertex_counts, [(2, 1, 200_000), (200_000, 100_000, 1)])


def test_high_diameter_component_is_distributed_across_tasks(spark, monkeypatch):
    """In a path graph, each edge is on the shortest path from every vertex on its left to every vertex on its right."""
    monkeypatch.setattr("tastemine.operators.graph.search._TASK_VISITS", 1)
    path_graph = Graph.of(make_edges_df(spark, [(n, n + 1) for n in range(1, 300)]))
    expected = [
        (n, n + 1, 1, float(n * (300 - n)), float(n * (300 - n))) for n in range(1, 300)
    ]
    assert_rows_equal(betweenness.compute_edge_credit(path_graph), expected)
    assert_rows_equal(
        paths.distance_profile(path_graph).filter("root = 1"),
        [(1, depth, 1) for depth in range(1, 300)],
    )


def test_modularity_of_two_triangles(spark):
    rows = [
        (vertex, "all", vertex > 3, 1 if vertex < 3 else None) for vertex in range(1, 7)
    ]
    membership = table(
        spark, rows, "vertex bigint, one string, side boolean, partial int"
    )
    assert_rows_equal(
        modularity(
            make_edges_df(spark, TWO_TRIANGLES), membership, ["one", "side", "partial"]
        ),
        [
            ("one", 1, 0.0, 17 / 98),
            ("side", 2, 5 / 14, 5 / 14 + 17 / 98),
            ("partial", 2, 6 / 49, 6 / 49 + 17 / 98),
        ],
    )


def test_best_modularity_separates_two_triangles(spark):
    scored_edges = betweenness.score_edges(
        Graph.of(make_edges_df(spark, TWO_TRIANGLES)), "paths"
    )
    assert_rows_equal(
        communities.cut_at_best_modularity(scored_edges),
        [(v, 1, 1 if v <= 3 else 4) for v in range(1, 7)],
    )


def test_removes_all_edges_if_modularity_never_decreases(spark):
    scored_edges = betweenness.score_edges(
        Graph.of(make_edges_df(spark, TWO_TRIANGLES))
    )
    assert_rows_equal(
        communities.cut_until_modularity_falls(scored_edges),
        [(v, v) for v in range(1, 7)],
    )


@pytest.mark.parametrize(("seed", "task_rows"), [(1, 10**6), (2, 10**6), (3, 25)])
def test_cut_at_best_modularity(spark, seed, task_rows):
    edge_levels = brute_force.levels(make_clustered_edges(seed), by_paths=True)
    actual = communities.cut_at_best_modularity(
        make_scored_edges_df(spark, edge_levels), task_rows
    )
    assert_rows_equal(
        actual.drop("component"),
        brute_force.cut_at_best_modularity(edge_levels).items(),
    )


@pytest.mark.parametrize(
    ("seed", "prune_above", "undo_fall", "task_rows"),
    [(1, 6.185, False, 10**6), (2, 20.0, True, 10**6), (3, None, False, 25)],
)
def test_cut_until_modularity_falls(spark, seed, prune_above, undo_fall, task_rows):
    edge_levels = brute_force.levels(make_clustered_edges(seed), by_paths=False)
    actual = communities.cut_until_modularity_falls(
        make_scored_edges_df(spark, edge_levels), prune_above, undo_fall, task_rows
    )
    max_level = round(prune_above * 1e5) if prune_above else math.inf
    assert_rows_equal(
        actual,
        brute_force.cut_until_modularity_falls(
            edge_levels, max_level, undo_fall
        ).items(),
    )


def test_rescored_levels_rank_cut_edges_first_and_rescore_remaining_edges(graph):
    cut_levels, remaining_edges = {}, EDGES
    for cut in (1, 2):
        removed_edges = brute_force.highest_edges(
            brute_force.levels(remaining_edges, by_paths=True)
        )
        cut_levels |= dict.fromkeys(removed_edges, 10**18 - cut)
        remaining_edges = [
            edge for edge in remaining_edges if edge not in removed_edges
        ]
    expected = brute_force.cut_at_best_modularity(
        cut_levels | brute_force.levels(remaining_edges, by_paths=True)
    )
    actual = communities.cut_at_best_modularity(
        communities.rescored_levels(graph, n_cuts=2)
    )
    assert_rows_equal(actual.drop("component"), expected.items())


@pytest.mark.parametrize("task_rows", [10**6, 8])
def test_sweep_reports_every_level(spark, task_rows):
    rng = random.Random(8)
    edge_levels = {edge: rng.randrange(15) for edge in EDGES}
    expected = []
    prev_totals = (
        0,
        sum(vertex % 5 * (vertex % 5) for vertex in brute_force.adjacency(EDGES)),
    )
    for threshold in range(15):
        added_edges = [edge for edge in EDGES if edge_levels[edge] <= threshold]
        component = brute_force.components(added_edges, brute_force.adjacency(EDGES))
        component_weights = Counter()
        for vertex, weight in [
            *((vertex, vertex % 5) for vertex in component),
            *((src, 3) for src, _ in added_edges),
        ]:
            component_weights[component[vertex]] += weight
        totals = (
            sum(component[a] == component[b] for a, b in EDGES),
            sum(value**2 for value in component_weights.values()),
        )
        expected.append(
            (threshold, totals[0] - prev_totals[0], totals[1] - prev_totals[1])
        )
        prev_totals = totals
    edges = make_scored_edges_df(spark, edge_levels).selectExpr(
        "*", "pmod(src, 5) AS src_mass", "pmod(dst, 5) AS dst_mass"
    )
    by_level = sweep_edge_levels(
        edges, gain=3, watch=True, task_rows=task_rows
    ).groupBy("level")
    assert_rows_equal(
        by_level.agg(F.sum("n_enclosed"), F.sum("added_squares").cast("bigint")),
        expected,
    )
