"""Test spanning edges, group history and the dense core against brute force. All ratings are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from tastemine.operators.graph.cores import compute_dense_core
from tastemine.operators.graph.history import compute_group_changes
from tastemine.operators.graph.spanning import (
    timestamped_spanning_edges,
    spanning_edges,
)
from tastemine.plans import graphs, graphs_sql, upkeep, upkeep_sql
from tastemine.scratch import materialize
from tastemine.sinks.keyed_table import KeyedTable
from tests import brute_force, datasets
from tests.helpers import assert_matches_sql, assert_rows_equal, table, work_done

PAIR_SCHEMA = "user_id bigint, movie_id bigint"


def make_pairs_with_hot_movies(seed):
    """Generate two user clusters with separate hot movies. Some users rate more hot movies than can be deferred, and all rate two other movies."""
    rng, pairs = random.Random(seed), []
    for user in range(160):
        hot_movies = rng.sample(
            range(-12, 0) if user % 3 else range(-104, -100),
            rng.choice([1, 2, 2, 3, 3]),
        )
        hot_movies = range(-12, -1) if user % 60 == 1 else hot_movies
        pairs += [(user, movie) for movie in {*hot_movies, *rng.sample(range(70), 2)}]
    return pairs


@pytest.mark.parametrize("min_common", [2, 3])
def test_spanning_edges_form_subgraph_with_same_components(spark, min_common):
    pairs = make_pairs_with_hot_movies(min_common)
    edges = brute_force.shared_features(pairs, min_common)
    actual = set(
        map(
            tuple,
            spanning_edges(
                table(spark, pairs * 2, PAIR_SCHEMA), min_common, crowd=12
            ).collect(),
        )
    )
    assert actual < set(edges) and brute_force.components(
        actual
    ) == brute_force.components(edges)


@pytest.mark.parametrize("n_hits", [3, 10])
def test_hot_movie_raters_are_connected_without_pair_explosion(spark, tmp_path, n_hits):
    """The 4,000 users form a complete graph with about eight million edges."""
    movies_expr = f"explode(sequence(-{n_hits}L, -1) || array(id div 4)) AS movie_id"
    ratings = spark.range(4000).selectExpr("id AS user_id", movies_expr)
    with work_done(spark, tmp_path) as metrics:
        actual = spanning_edges(ratings).collect()
    assert len(actual) < 2 * 4000 and brute_force.components(actual) == dict.fromkeys(
        range(4000), 0
    )
    assert sum(metrics.shuffled) + sum(metrics.stored) < 4000 * 20 * n_hits


def test_timestamped_edges_span_graph_at_every_timestamp(spark):
    rng = random.Random(2)
    entries = [(*pair, rng.randrange(4)) for pair in make_pairs_with_hot_movies(5)]
    actual = timestamped_spanning_edges(
        table(spark, entries, "owner bigint, feature bigint, value int"), crowd=12
    ).collect()
    for timestamp in range(4):
        edges = brute_force.shared_features(
            [entry for entry in entries if entry[2] <= timestamp], 3
        )
        assert brute_force.components(
            [row[:2] for row in actual if row.since <= timestamp]
        ) == brute_force.components(edges)


@pytest.mark.parametrize("at_once", [2, 16])
def test_group_changes_match_sequential_replay(spark, at_once):
    rng = random.Random(4)
    sizes = {node: 2 + node % 5 for node in range(0, 120, 4)}
    batch_by_edge = {
        tuple(sorted(rng.sample(range(120), 2))): rng.choice([-3, 0, 1, 7, 8, 20])
        for _ in range(80)
    }
    expected = []
    for batch_id in (1, 7, 8, 20):
        previous_labels = brute_force.components(
            [edge for edge in batch_by_edge if batch_by_edge[edge] < batch_id], sizes
        )
        members = defaultdict(list)
        for node, component_id in brute_force.components(
            [edge for edge in batch_by_edge if batch_by_edge[edge] <= batch_id]
        ).items():
            members[component_id].append(node)
        for component_id, nodes in members.items():
            previous_ids = sorted(
                {previous_labels[n] for n in nodes if n in previous_labels}
            )
            n_joined = len(set(nodes) - set(previous_labels))
            if n_joined or len(previous_ids) > 1:
                change_type = ["born", "grown", "merged"][min(len(previous_ids), 2)]
                expected.append(
                    (
                        batch_id,
                        component_id,
                        change_type,
                        previous_ids,
                        sum(sizes.get(n, 1) for n in nodes),
                        n_joined,
                    )
                )
    assert len(Counter(row[2] for row in expected)) == 3
    edges_df = table(
        spark,
        [(*edge, edge_batch_id) for edge, edge_batch_id in batch_by_edge.items()],
        "src bigint, dst bigint, delivery int",
    )
    base_sizes = table(spark, sizes.items(), "community_id bigint, n_members bigint")
    assert_rows_equal(
        compute_group_changes(
            edges_df, base_sizes, edges_df.filter("delivery > 0"), at_once
        ),
        expected,
    )


def test_components_and_community_history_match_sql_with_hot_movies(spark, tmp_path):
    rng = random.Random(7)
    events = [
        (user, movie, 3.0, 0)
        for user in range(800)
        for movie in (-1, -2, -3, *rng.sample(range(900), 2))
    ]
    late_events = {event for event in events if rng.random() < 0.25}
    tables = {
        "ratings": list(set(events) - late_events),
        "rating_updates": [(*event, sum(event[:2]) % 3) for event in late_events],
    }
    input_dir = datasets.write_tables(tmp_path / "data", tables)
    assert_matches_sql(
        graphs.connected_components(spark, input_dir),
        input_dir,
        graphs_sql.CONNECTED_COMPONENTS,
    )
    history = upkeep.community_history_job(spark, input_dir, tmp_path / "out")
    assert_matches_sql(history, input_dir, upkeep_sql.COMMUNITY_HISTORY_JOB)
    assert_rows_equal(
        KeyedTable(spark, tmp_path / "out" / "user_groups", ["user_id"]).read(),
        [(n, 0) for n in range(800)],
    )


@pytest.mark.parametrize(
    ("min_movies", "min_raters", "task_ratings"),
    [(3, 4, 10**6), (9, 9, 10**6), (3, 3, 150)],
)
def test_dense_core_matches_brute_force_peeling(
    spark, min_movies, min_raters, task_ratings
):
    rng = random.Random(3)
    pairs = list(
        {
            *((rng.randrange(300), rng.randrange(150)) for _ in range(800)),
            *((n, 0) for n in range(300)),
        }
    )
    core = compute_dense_core(
        table(spark, pairs, PAIR_SCHEMA), min_movies, min_raters, task_ratings
    )
    assert_rows_equal(core, brute_force.dense_core(pairs, min_movies, min_raters))


def test_long_chain_is_peeled_in_one_iteration(spark, caplog):
    biclique = [(user, movie) for user in (-1, -2) for movie in (-1, -2)]
    chain = [(user, user - offset) for user in range(20_000) for offset in (0, 1)]
    with caplog.at_level("INFO", "tastemine"):
        assert_rows_equal(
            compute_dense_core(table(spark, biclique + chain, PAIR_SCHEMA), 2, 2),
            [(*pair, 2, 2) for pair in biclique],
        )
    assert caplog.text.count("ratings are left") == 2


def test_peeling_few_edges_does_not_repeatedly_shuffle_or_rewrite_core(spark, tmp_path):
    """Each cluster of ten users rates its own ten movies. A short chain is attached to the first cluster."""
    clusters = spark.range(3000).selectExpr(
        "id", "explode(sequence(id div 10 * 10, id div 10 * 10 + 9))"
    )
    chain = table(
        spark, [(-i, offset - i) for i in (1, 2) for offset in (0, 1)], PAIR_SCHEMA
    )
    ratings = materialize(chain.union(clusters))
    with work_done(spark, tmp_path) as metrics:
        core = compute_dense_core(ratings, 2, 2)
    assert_rows_equal(core.groupBy("n_movies", "n_raters").count(), [(10, 10, 30_000)])
    assert sum(metrics.shuffled) + sum(metrics.stored) < 5 * 30_000


@pytest.mark.parametrize("task_ratings", [10**6, 40])
def test_dense_core_matches_brute_force_when_removals_exceed_broadcast_threshold(
    spark, monkeypatch, task_ratings
):
    monkeypatch.setattr("tastemine.operators.graph.cores.BROADCAST_ENDS", 0)
    rng = random.Random(4)
    pairs = list({(rng.randrange(200), rng.randrange(200)) for _ in range(720)})
    assert_rows_equal(
        compute_dense_core(table(spark, pairs, PAIR_SCHEMA), 3, 3, task_ratings),
        brute_force.dense_core(pairs, 3, 3),
    )
