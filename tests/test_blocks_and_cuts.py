"""Test biconnected components and edge removal with incremental betweenness updates against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemine.operators.graph import betweenness, paths
from tastemine.operators.graph.biconnected import (
    find_articulation_points,
    find_biconnected_blocks,
)
from tastemine.operators.graph.components import Graph
from tastemine.operators.graph.decremental import (
    update_arc_credit,
    compute_betweenness_delta,
    update_edge_credit,
)
from tastemine.operators.graph.divisive import (
    CutPolicy,
    _divide_local,
    run_divisive_clustering,
)
from tastemine.operators.graph.forest import build_spanning_forest
from tastemine.operators.graph.search import Component
from tastemine.scratch import materialize
from tests import brute_force
from tests.helpers import assert_rows_equal, work_done
from tests.test_graph import (
    EDGES,
    LADDER,
    TWO_TRIANGLES,
    make_clustered_edges,
    make_edges_df,
)


def make_block_graph(n_blocks, seed):
    """Return edges of ladders, cycles and bridges, each attached to a recently added vertex, with shuffled IDs."""
    rng, edges, n_vertices = random.Random(seed), [], 1
    for _ in range(n_blocks):
        block_edges = rng.choice(
            [
                LADDER,
                [(0, 1)],
                *(
                    [(n, (n + 1) % length) for n in range(length)]
                    for length in (3, 4, 6)
                ),
            ]
        )
        shared_vertex = rng.randrange(max(0, n_vertices - 8), n_vertices)
        edges += [
            tuple(
                n_vertices + vertex - 1 if vertex else shared_vertex for vertex in edge
            )
            for edge in block_edges
        ]
        n_vertices += max(map(max, block_edges))
    vertex_ids = rng.sample(range(-n_vertices, n_vertices), n_vertices)
    return [tuple(sorted((vertex_ids[a], vertex_ids[b]))) for a, b in edges]


def test_builds_spanning_forest_by_contraction(spark):
    edges = make_block_graph(25, 1) + [(1000, n) for n in range(1001, 1050)]
    forest = [
        tuple(row)
        for row in build_spanning_forest(
            make_edges_df(spark, edges), task_edges=8
        ).collect()
    ]
    labels = brute_force.components(edges)
    assert (
        set(forest) <= set(edges)
        and brute_force.components(forest) == labels
        and len(forest) == len(labels) - 2
    )


def test_traversal_rounds_scale_with_largest_component_not_graph_size(spark, tmp_path):
    short_paths = [
        (3 * n + step, 3 * n + step + 1) for n in range(3000) for step in (0, 1)
    ]
    long_path = [(n, n + 1) for n in range(10_000, 10_099)]
    graph = Graph.of(make_edges_df(spark, short_paths + long_path))
    with work_done(spark, tmp_path) as metrics:
        articulation_points = find_articulation_points(graph).collect()
    expected = [(3 * n + 1, 3 * n, 2, 1) for n in range(3000)]
    assert_rows_equal(
        articulation_points,
        expected + [(10_000 + n, 10_000, 2, min(n, 99 - n)) for n in range(1, 99)],
    )
    assert sum(metrics.stored) < 21 * len(short_paths + long_path)


def test_edges_share_a_block_unless_a_cut_vertex_separates_them(spark):
    rng = random.Random(5)
    sparse_edges = {tuple(sorted(rng.sample(range(1000, 1090), 2))) for _ in range(105)}
    edges = [*make_block_graph(15, 2), *sparse_edges]
    edge_labels = defaultdict(list)
    for removed_vertex in [None, *brute_force.adjacency(edges)]:
        labels = brute_force.components(
            [edge for edge in edges if removed_vertex not in edge],
            brute_force.adjacency(edges),
        )
        for a, b in edges:
            edge_labels[a, b].append(labels[b if a == removed_vertex else a])

    graph = Graph.of(make_edges_df(spark, edges))
    blocks = find_biconnected_blocks(
        Graph(graph.edges, graph.vertices.selectExpr("*", "vertex AS mass")), ["mass"]
    )
    block_by_edge = {(row.src, row.dst): row.block for row in blocks.edges.collect()}
    assert all(
        (block_by_edge[a] == block_by_edge[b]) == (edge_labels[a] == edge_labels[b])
        for a in edges
        for b in edges
    )
    expected = []
    for block in set(block_by_edge.values()):
        external_adjacency = brute_force.adjacency(
            edge for edge in edges if block_by_edge[edge] != block
        )
        block_adjacency = brute_force.adjacency(
            edge for edge in edges if block_by_edge[edge] == block
        )
        expected += [
            (
                block,
                v,
                len(block_adjacency[v]),
                sum(brute_force.depths(external_adjacency, v)),
            )
            for v in block_adjacency
        ]
    assert_rows_equal(blocks.members.drop("component"), expected)


@pytest.mark.parametrize("credit", betweenness.CREDIT_RULES)
def test_large_deep_graph_of_small_blocks_uses_task_local_search(
    spark, monkeypatch, credit
):
    monkeypatch.setattr(betweenness, "search_by_joins", None)
    edges = make_block_graph(120, 3)
    expected_credit = brute_force.directed_credit(edges, credit == "paths")
    result_df = betweenness.compute_edge_credit(
        Graph.of(make_edges_df(spark, edges)), credit, task_edges=len(LADDER)
    )
    assert_rows_equal(
        result_df.drop("component"),
        [(a, b, expected_credit[a, b], expected_credit[b, a]) for a, b in edges],
    )


def test_join_based_distances_match_brute_force(spark):
    graph = Graph.of(make_edges_df(spark, LADDER))
    neighbors = brute_force.adjacency(LADDER)
    expected = [
        (root, *vertex_depth)
        for root in (0, 4)
        for vertex_depth in brute_force.depths(neighbors, root).items()
    ]
    assert_rows_equal(
        paths.distances(graph, graph.vertices.filter("vertex IN (0, 4)"), task_edges=0),
        expected,
    )


@given(st.integers(0, 10**6), st.sampled_from([0.15, 0.5, 0.9]), st.booleans())
@settings(deadline=None, max_examples=150)
def test_local_credit_update_matches_brute_force_after_edge_removal(
    seed, density, by_paths
):
    rng = random.Random(seed)
    edges = [
        (a, b)
        for a in range(14)
        for b in range(a + 1, 14)
        if rng.random() < density or b == 1
    ]
    is_cut = np.isin(
        np.arange(len(edges)), rng.choices(range(len(edges)), k=rng.choice([1, 1, 3]))
    )
    graph = Component(*np.array(edges).T)
    remaining_edges = [
        edge for edge, is_removed in zip(edges, is_cut) if not is_removed
    ]
    actual = update_arc_credit(
        by_paths,
        graph,
        betweenness.compute_arc_credit(by_paths, graph, graph.ids),
        is_cut,
    )
    expected_credit = brute_force.directed_credit(remaining_edges, by_paths)
    assert actual.T.ravel().tolist() == pytest.approx(
        [expected_credit[arc] for a, b in remaining_edges for arc in ((a, b), (b, a))]
    )


def test_recomputes_only_roots_affected_by_cut_edges(spark, caplog):
    clique = [(a, b) for a in range(200, 220) for b in range(a + 1, 220)] + [(205, 230)]
    edges = [*EDGES, *clique, (300, 301), (301, 302), (302, 303)]
    cut_edges = [(204, 205), (301, 302)]
    credits_df = betweenness.compute_edge_credit(
        Graph.of(make_edges_df(spark, edges)), "equal"
    )
    flagged_df = materialize(
        credits_df.selectExpr("*", "src IN (204, 301) AND dst = src + 1 AS is_cut")
    )
    with caplog.at_level("INFO", "tastemine"):
        result_df = update_edge_credit(
            flagged_df, Graph.of(flagged_df.filter("NOT is_cut")), "equal"
        )
    expected_credit = brute_force.directed_credit(
        set(edges) - set(cut_edges), by_paths=False
    )
    assert_rows_equal(
        result_df.drop("component"),
        [
            (a, b, expected_credit[a, b], expected_credit[b, a])
            for a, b in set(edges) - set(cut_edges)
        ],
    )
    # The affected roots are 204, 205, 230 and the four vertices of the path.
    assert re.findall(r"again from (\d+) roots", caplog.text) == ["7"]


@pytest.mark.parametrize(
    ("seed", "credit", "undo_fall"),
    [(1, "paths", True), (2, "equal", True), (3, "paths", False)],
)
def test_local_clustering_stops_when_modularity_decreases(
    spark, seed, credit, undo_fall
):
    expected_cuts = brute_force.divisive_clustering(
        make_clustered_edges(seed), credit == "paths", undo_fall
    )
    result_df = run_divisive_clustering(
        Graph.of(make_edges_df(spark, expected_cuts)),
        CutPolicy(credit, undo_fall=undo_fall),
    )
    assert max(filter(None, expected_cuts.values())) > 3
    assert_rows_equal(
        result_df.drop("component"),
        [(*edge, cut) for edge, cut in expected_cuts.items()],
    )


def test_distributed_clustering_stops_independently_per_component(spark):
    cycle = [(10, 11), (11, 12), (12, 13), (10, 13)]
    expected_cuts = brute_force.divisive_clustering(
        [*TWO_TRIANGLES, *cycle, (20, 21), (21, 22), (22, 23)]
    )
    result_df = run_divisive_clustering(
        Graph.of(make_edges_df(spark, expected_cuts)), CutPolicy(), task_visits=12
    )
    assert_rows_equal(
        result_df.drop("component"),
        [(*edge, cut) for edge, cut in expected_cuts.items()],
    )


def test_distributed_and_local_clustering_match_when_cutting_every_part(spark):
    graph = Graph.of(make_edges_df(spark, [*TWO_TRIANGLES, (6, 7), (7, 8), (20, 21)]))
    policy = CutPolicy("equal", max_cuts=2, in_every_part=True, until_fall=False)
    assert_rows_equal(
        run_divisive_clustering(graph, policy, task_visits=0),
        run_divisive_clustering(graph, policy),
    )


@given(st.integers(0, 10**6), st.sampled_from([0.1, 0.2, 0.5, 0.9]))
@settings(deadline=None, max_examples=60)
def test_incremental_betweenness_matches_brute_force_after_each_edge_removal(
    seed, density
):
    rng = random.Random(seed)
    edges = [
        (a, b)
        for a in range(11)
        for b in range(a + 1, 11)
        if rng.random() < density or b == 1
    ]
    graph = Component(*np.array(edges).T)
    scores = betweenness.compute_arc_credit(True, graph, graph.ids).mean(axis=0)
    while len(edges) > 1:
        a, b = edges.pop(edge_index := rng.randrange(len(edges)))
        graph = graph.without(edge_index)
        delta, is_connected = compute_betweenness_delta(
            graph, np.searchsorted(graph.ids, [a, b])
        )
        scores, expected_credit = np.delete(
            scores, edge_index
        ) + delta, brute_force.directed_credit(edges, True)
        assert scores.tolist() == pytest.approx(
            [(expected_credit[arc] + expected_credit[arc[::-1]]) / 2 for arc in edges]
        )
        labels = brute_force.components(edges)
        assert is_connected == (labels.get(a, a) == labels.get(b, b))


def test_single_cut_runs_one_bfs_per_root_on_the_smaller_side(monkeypatch):
    """The bridge between cliques of 20 and 40 vertices is cut first; the next cut decreases modularity."""
    edges = sorted(
        [(a, b) for a in range(60) for b in range(a + 1, 60) if (a < 20) == (b < 20)]
        + [(19, 20)]
    )
    searched_roots = []
    original_levels = Component.levels
    monkeypatch.setattr(
        Component,
        "levels",
        lambda graph, roots: searched_roots.extend(roots)
        or original_levels(graph, roots),
    )
    result = _divide_local(
        CutPolicy(),
        pa.table([*zip(*edges), [0] * len(edges)], ["src", "dst", "component"]),
    )
    assert result.drop_null().to_pylist() == [
        {"src": 19, "dst": 20, "component": 0, "cut": 1}
    ]
    assert len(searched_roots) == 60 + 20 + 2
