"""Incremental jobs that keep tables up to date as numbered deliveries (batches) of rating events arrive.

Each job initializes its table from the base ratings on its first run. It then applies all pending deliveries in one
pass over the stored data and commits them as a single version, so it is safe to interrupt and rerun at any point. Where
delivery order matters, ``updates`` contains all deliveries to date and a ``DeliveryTracker`` identifies the pending ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.graph.edges import (
    EDGE_KEYS,
    MIN_COMMON_MOVIES,
    co_rating_edges,
)
from tastemine.operators.graph.history import (
    compute_group_changes,
    build_node_links,
    find_reassigned_users,
)
from tastemine.operators.graph.spanning import timestamped_spanning_edges, user_groups
from tastemine.operators.pair_sums import (
    USER_PAIR_KEYS,
    StoredState,
    compute_pair_sum_changes,
    pair_sums,
    weight_from_sums,
)
from tastemine.operators.ratings import (
    RATING_KEYS,
    current_ratings,
    has_valid_rating,
    distinct_rated_pairs,
    filter_valid_ratings,
)
from tastemine.operators.skew import skew_safe_semi_join, aggregate_for_skew_join
from tastemine.operators.updates import (
    BASE_DELIVERY,
    changed_ratings,
    compute_user_edges,
    get_related_entries,
    compute_incremental_means,
    rating_steps,
)
from tastemine.scratch import materialize
from tastemine.session import run_concurrently
from tastemine.sinks.keyed_table import KeyedTable
from tastemine.sinks.ledger import DeliveryTracker
from tastemine.sinks.output import OutputFolder

# Approximate number of rows per bucket in tables that are looked up by user or by movie.
BUCKET_ROWS = 1_000_000


def merge_deliveries(
    ratings: DataFrame, updates: DataFrame, output: str | None = None
) -> DataFrame:
    """Upsert ``updates`` into ``current_ratings`` and return it: ``(user_id, movie_id, rating, rated_at, outcome)``.

    The latest event per key is kept, so deliveries may arrive out of order or more than once. ``outcome`` describes how
    a row compares with the base ratings. Events without a valid rating are written to ``quarantine``.
    """
    spark = ratings.sparkSession
    folder = OutputFolder(spark, output)
    table = folder.keyed_table("current_ratings", RATING_KEYS)
    events = ratings.unionByName(updates, allowMissingColumns=True)
    latest_updates, *_ = run_concurrently(
        spark,
        lambda: materialize(current_ratings(updates)),
        lambda: table.start_with(
            lambda: current_ratings(ratings).withColumn("outcome", F.lit("kept"))
        ),
        lambda: folder.write_table("quarantine", events.filter(~has_valid_rating())),
    )
    table.commit(changed_ratings(table.read(wanted=latest_updates), latest_updates))
    return table.read()


def refresh_means(
    ratings: DataFrame, updates: DataFrame, output: str | None = None
) -> DataFrame:
    """Incrementally update ``movie_means`` and return its ``(delivery, movie_id, n_ratings, avg_rating)`` rows.

    The table stores a snapshot of each movie's mean after every delivery that affected it.
    """
    folder = OutputFolder(ratings.sparkSession, output)
    base_ratings = folder.keyed_table("base_ratings", RATING_KEYS)
    means = folder.keyed_table("movie_means", ["delivery", "movie_id"])
    base_ratings.start_with(lambda: current_ratings(ratings))
    means.start_with(lambda: _base_means(base_ratings.read()))

    tracker = DeliveryTracker(folder, "movie_means_ledger", updates)
    pending_updates = updates.filter(tracker.to_redo())
    stored_means = means.read(tracker.version)
    applied_updates = updates.filter(~tracker.to_redo()).drop("delivery")
    prior_ratings = current_ratings(
        base_ratings.read(wanted=pending_updates).unionByName(applied_updates)
    )
    new_means = compute_incremental_means(
        stored_means.filter(~tracker.to_redo()),
        materialize(rating_steps(prior_ratings, pending_updates)),
    )
    means.upsert(
        materialize(new_means),
        tracker.version + 1,
        replaced=stored_means.filter(tracker.to_redo()),
    )
    tracker.commit()
    delivery_means = means.read().filter(F.col("delivery") > BASE_DELIVERY)
    return delivery_means.selectExpr(
        "int(delivery) AS delivery", "movie_id", "n_ratings", "avg_rating"
    )


def extend_graph(
    ratings: DataFrame,
    updates: DataFrame,
    output: str | None = None,
    min_common: int = MIN_COMMON_MOVIES,
) -> DataFrame:
    """Incrementally update ``co_rating_graph`` and return the edges created by the deliveries.

    Rows are ``(src, dst, delivery, n_common)``; edges from the base ratings are stored with a null ``delivery``. The
    first delivery of each (user, movie) pair is also stored, so edges are recomputed only for users whose pairs change.
    """
    spark = ratings.sparkSession
    folder = OutputFolder(spark, output)
    entries = folder.keyed_table("rated_movies", RATING_KEYS)
    graph = folder.keyed_table("co_rating_graph", EDGE_KEYS)
    tracker, *_ = run_concurrently(
        spark,
        lambda: DeliveryTracker(folder, "co_rating_graph_ledger", updates),
        lambda: entries.start_with(
            lambda: distinct_rated_pairs(ratings).withColumn(
                "since", F.lit(BASE_DELIVERY)
            )
        ),
        lambda: graph.start_with(lambda: _base_edges(ratings, min_common)),
    )
    added_entries, retracted_entries = _update_rating_ledger(entries, tracker, updates)
    edges = materialize(
        compute_user_edges(
            entries.read(), added_entries.unionByName(retracted_entries), min_common
        )
    )
    stored_edges = graph.read(tracker.version)
    affected_edges = skew_safe_semi_join(
        stored_edges, retracted_entries.selectExpr("user_id AS src"), "src"
    ).unionByName(
        skew_safe_semi_join(
            stored_edges, retracted_entries.selectExpr("user_id AS dst"), "dst"
        )
    )
    graph.upsert(
        edges.subtract(stored_edges),
        tracker.version + 1,
        replaced=affected_edges.join(edges, EDGE_KEYS, "left_anti"),
    )
    tracker.commit()
    return (
        graph.read()
        .filter("delivery IS NOT NULL")
        .select(*EDGE_KEYS, "delivery", "n_common")
    )


def trace_groups(
    ratings: DataFrame,
    updates: DataFrame,
    output: str | None = None,
    min_common: int = MIN_COMMON_MOVIES,
) -> DataFrame:
    """Incrementally update ``user_groups`` and return ``community_history``, the group changes from each delivery.

    Rows are ``(delivery, community_id, change, previous_ids, n_members, n_joined)``. The full graph is never stored,
    only the connected components of the base ratings and the links that deliveries have added between them.
    """
    spark = ratings.sparkSession
    folder = OutputFolder(spark, output)
    entries = folder.keyed_table("group_entries", RATING_KEYS)
    groups = folder.keyed_table("user_groups", ["user_id"])
    base_groups = folder.keyed_table("base_groups", ["user_id"])
    links = folder.keyed_table("group_links", EDGE_KEYS)
    history = folder.keyed_table("community_history", ["delivery", "community_id"])
    tracker, *_ = run_concurrently(
        spark,
        lambda: DeliveryTracker(folder, "user_groups_ledger", updates),
        lambda: entries.start_with(
            lambda: distinct_rated_pairs(ratings).withColumn(
                "since", F.lit(BASE_DELIVERY)
            )
        ),
        lambda: base_groups.start_with(lambda: user_groups(ratings, min_common)),
    )
    added_entries, _ = _update_rating_ledger(entries, tracker, updates)
    edges = timestamped_spanning_edges(
        get_related_entries(entries.read(), added_entries), min_common
    ).filter(tracker.to_redo("since"))
    candidate_links = materialize(
        build_node_links(
            edges.selectExpr(*EDGE_KEYS, "int(since) AS delivery"), base_groups.read()
        )
    )
    run_concurrently(
        spark,
        lambda: links.start_with(lambda: candidate_links.limit(0)),
        lambda: groups.start_with(base_groups.read),
    )

    stored_links = links.read(tracker.version)
    new_links = candidate_links.join(
        stored_links.filter(~tracker.to_redo()), EDGE_KEYS, "left_anti"
    )
    retracted_links = stored_links.filter(tracker.to_redo())
    links.upsert(new_links, tracker.version + 1, replaced=retracted_links)
    current_links = materialize(links.read())
    group_sizes = aggregate_for_skew_join(
        base_groups.read(), ["community_id"], F.count("*").alias("n_members")
    )
    changes, reassigned_users = run_concurrently(
        spark,
        lambda: compute_group_changes(current_links, group_sizes, candidate_links),
        lambda: materialize(
            find_reassigned_users(
                current_links,
                retracted_links,
                base_groups.read(),
                partial(groups.read, tracker.version),
            )
        ),
    )
    history.start_with(lambda: changes.limit(0))
    stale_history = history.read(tracker.version).filter(tracker.to_redo())
    run_concurrently(
        spark,
        lambda: history.upsert(changes, tracker.version + 1, replaced=stale_history),
        lambda: groups.upsert(
            reassigned_users.filter("community_id IS NOT NULL"),
            tracker.version + 1,
            replaced=reassigned_users,
        ),
    )
    tracker.commit()
    return history.read()


def refresh_weights(
    ratings: DataFrame,
    updates: DataFrame,
    output: str | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Incrementally update ``user_weights`` and return ``(delivery, user_a, user_b, old_weight, new_weight)``.

    The first run stores the base ratings bucketed by user and by movie, along with the sums each weight is derived
    from. Small deliveries look up only the affected users and movies. ``user_pair_steps`` is a changelog of the sums,
    used to roll them back when deliveries are reprocessed.
    """
    spark = ratings.sparkSession
    folder = OutputFolder(spark, output)
    by_user, by_movie, rater_counts = (
        folder.keyed_table(name, keys, bucket_rows)
        for name, keys in [
            ("base_ratings", RATING_KEYS),
            ("base_raters", RATING_KEYS[::-1]),
            ("base_movie_sizes", ["movie_id"]),
        ]
    )
    sums = folder.keyed_table("user_pair_sums", USER_PAIR_KEYS)
    weights = folder.keyed_table("user_weights", USER_PAIR_KEYS)
    changelog = folder.keyed_table("user_pair_steps", ["delivery", *USER_PAIR_KEYS])
    by_user.start_with(lambda: current_ratings(ratings), ratings.count)
    tracker, *_ = run_concurrently(
        spark,
        lambda: DeliveryTracker(folder, "user_weights_ledger", updates),
        lambda: by_movie.start_with(
            lambda: by_user.read().select(*RATING_KEYS), lambda: by_user.read().count()
        ),
        lambda: rater_counts.start_with(
            lambda: by_user.read()
            .groupBy("movie_id")
            .agg(F.count("*").alias("n_raters"))
        ),
        lambda: sums.start_with(lambda: pair_sums(by_user.read())),
    )
    changelog.start_with(
        lambda: sums.read(0)
        .selectExpr("0 delivery", *USER_PAIR_KEYS, "sums old_sums", "sums new_sums")
        .limit(0)
    )
    applied_updates = filter_valid_ratings(updates).filter(~tracker.to_redo())

    def read_with_updates(
        table: KeyedTable, update_rows: DataFrame, wanted: DataFrame | None = None
    ) -> DataFrame:
        base_rows = table.read(wanted=wanted)
        update_rows = (
            update_rows
            if wanted is None
            else update_rows.join(wanted, table.keys[0], "left_semi")
        )
        return base_rows.union(update_rows.select(*base_rows.columns))

    state = StoredState(
        all_events=partial(read_with_updates, by_user, applied_updates),
        n_events=by_user.n_buckets() * bucket_rows,
        events=partial(read_with_updates, by_user, applied_updates),
        raters=partial(read_with_updates, by_movie, applied_updates),
        sizes=partial(
            read_with_updates,
            rater_counts,
            applied_updates.withColumn("n_raters", F.lit(1)),
        ),
    )
    new_changes, _ = run_concurrently(
        spark,
        lambda: materialize(
            compute_pair_sum_changes(state, updates.filter(tracker.to_redo()))
        ),
        lambda: weights.start_with(lambda: _compute_weights(sums.read(0))),
    )
    latest_sums = new_changes.filter("is_last").selectExpr(
        *USER_PAIR_KEYS, "new_sums AS sums"
    )
    retracted_changes, deleted_pairs = (
        changelog.read(tracker.version).filter(tracker.to_redo()),
        None,
    )
    if retracted_changes.isEmpty():
        retracted_changes = None
    else:
        restored_sums = retracted_changes.groupBy(*USER_PAIR_KEYS).agg(
            F.min_by("old_sums", "delivery").alias("sums")
        )
        latest_sums = materialize(
            restored_sums.join(latest_sums, USER_PAIR_KEYS, "left_anti").union(
                latest_sums
            )
        )
        deleted_pairs = latest_sums.filter("sums IS NULL")
    run_concurrently(
        spark,
        lambda: changelog.upsert(
            new_changes.drop("is_last"), tracker.version + 1, replaced=retracted_changes
        ),
        lambda: sums.upsert(
            latest_sums.filter("sums IS NOT NULL"),
            tracker.version + 1,
            replaced=deleted_pairs,
        ),
        lambda: weights.upsert(
            _compute_weights(latest_sums),
            tracker.version + 1,
            replaced=latest_sums.filter(weight_from_sums("sums").isNull()),
        ),
    )
    tracker.commit()
    old_weight = weight_from_sums("old_sums").alias("old_weight")
    new_weight = weight_from_sums("new_sums").alias("new_weight")
    return (
        changelog.read()
        .select("delivery", *USER_PAIR_KEYS, old_weight, new_weight)
        .filter("old_weight IS DISTINCT FROM new_weight")
    )


def _update_rating_ledger(
    entries: KeyedTable, tracker: DeliveryTracker, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the first delivery of each (user, movie) pair. Returns the added entries and the retracted entries."""
    incoming_entries = (
        updates.filter(tracker.to_redo())
        .groupBy(*RATING_KEYS)
        .agg(F.min("delivery").cast("bigint").alias("since"))
    )
    existing_entries = entries.read(tracker.version, wanted=incoming_entries).filter(
        ~tracker.to_redo("since")
    )
    added_entries = materialize(
        incoming_entries.join(existing_entries, RATING_KEYS, "left_anti")
    )
    retracted_entries = entries.read(tracker.version).filter(tracker.to_redo("since"))
    entries.upsert(added_entries, tracker.version + 1, replaced=retracted_entries)
    return added_entries, retracted_entries


def _compute_weights(sums: DataFrame) -> DataFrame:
    return sums.select(
        *USER_PAIR_KEYS, weight_from_sums("sums").alias("weight")
    ).filter("weight IS NOT NULL")


def _base_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(F.lit(BASE_DELIVERY).alias("delivery"), "movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("stars"),
        F.avg("rating").alias("avg_rating"),
    )


def _base_edges(ratings: DataFrame, min_common: int) -> DataFrame:
    return co_rating_edges(ratings, min_common).withColumn(
        "delivery", F.lit(None).cast("int")
    )
