"""Test that incremental and streaming jobs produce the same tables regardless of batching, failures and restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tastemine.operators.similarity import pearson_weights
from tastemine.plans import upkeep, upkeep_sql
from tastemine.sinks.keyed_table import KeyedTable
from tastemine.sources.tables import read_table, stream_table
from tastemine.streaming.ratings import maintain_daily_errors
from tests import datasets
from tests.helpers import assert_matches_sql, assert_rows_equal, fetch_sql_rows

STREAMING_ANALYSES = {
    "stream_movie_gender_means": "ratings",
    "stream_current_ratings": "ratings_dat",
    "stream_daily_prediction_error": "rating_updates",
    "stream_frequent_movie_pairs": "ratings",
}
INCREMENTAL_ANALYSES = {
    "refresh_movie_means": ("movie_means", ["delivery", "movie_id"]),
    "incremental_graph_edges": ("co_rating_graph", ["src", "dst"]),
    "refresh_user_weights": ("user_weights", ["user_a", "user_b"]),
    "community_history_job": ("user_groups", ["user_id"]),
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class IncrementalDataFolder:
    """A data folder of edge-case tables in which one table starts empty and is appended to file by file."""

    def __init__(self, root, incremental_table):
        self.path = root / "data"
        self.growing = incremental_table
        self.n_files = 0
        tables = datasets.make_edge_case_tables()
        self.rows = tables.pop(incremental_table)
        for name, rows in tables.items():
            datasets.write_table(self.path / f"{name}.parquet", name, rows)

    def add(self, rows):
        self.n_files += 1
        datasets.write_table(
            self.path / f"{self.growing}.parquet" / f"{self.n_files}.parquet",
            self.growing,
            rows,
        )


def run_until_first_write(analysis, *args):
    """Run an analysis and simulate a crash right after its first upsert, before it can checkpoint any progress."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*upsert_args, **upsert_kwargs):
        original_upsert(*upsert_args, **upsert_kwargs)
        raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="for the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        analysis(*args)


@pytest.mark.parametrize("name", STREAMING_ANALYSES)
def test_stream_resumes_without_losing_or_duplicating_rows(spark, tmp_path, name):
    folder = IncrementalDataFolder(tmp_path, STREAMING_ANALYSES[name])
    analysis = getattr(upkeep, name)
    args = (spark, folder.path, tmp_path / "out")
    random.Random(1).shuffle(folder.rows)
    folder.add(folder.rows[:60])
    analysis(*args)
    folder.add(folder.rows[60:-8])
    run_until_first_write(analysis, *args)
    folder.add(folder.rows[-8:])
    for _ in range(2):
        assert_matches_sql(
            analysis(*args), folder.path, getattr(upkeep_sql, name.upper())
        )


def test_backlog_is_processed_in_micro_batches_across_snapshot_boundary(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tastemine.sinks.keyed_table.SNAPSHOT_EVERY", 3)
    folder = IncrementalDataFolder(tmp_path, "rating_updates")
    for file_index in range(5):
        folder.add(folder.rows[file_index::5] + folder.rows[:10])
    updates_df = stream_table(spark, folder.path, "rating_updates", batch_bytes=1)
    errors_df = maintain_daily_errors(
        updates_df, read_table(spark, folder.path, "ratings"), tmp_path / "out"
    )
    assert_matches_sql(errors_df, folder.path, upkeep_sql.STREAM_DAILY_PREDICTION_ERROR)
    assert (
        KeyedTable(spark, tmp_path / "out" / "daily_errors", ["day"]).last_version()
        == 4
    )


@pytest.mark.parametrize("name", ["merge_rating_updates", *INCREMENTAL_ANALYSES])
def test_incremental_job_resumes_without_applying_deliveries_twice(
    spark, tmp_path, name
):
    folder = IncrementalDataFolder(tmp_path, "rating_updates")
    analysis = getattr(upkeep, name)
    args = (spark, folder.path, tmp_path / "out")
    folder.add([row for row in folder.rows if row[-1] <= 0])
    analysis(*args)
    folder.add([row for row in folder.rows if row[-1] == 1])
    run_until_first_write(analysis, *args)
    folder.add([row for row in folder.rows if row[-1] > 1])
    for _ in range(2):
        assert_matches_sql(
            analysis(*args), folder.path, getattr(upkeep_sql, name.upper())
        )


@pytest.mark.parametrize(
    "mishap", ["a middle one is late", "half of the last is late", "one is withdrawn"]
)
@pytest.mark.parametrize("name", INCREMENTAL_ANALYSES)
def test_resumed_run_matches_fresh_run_after_late_or_retracted_delivery(
    spark, sample_dir, tmp_path, name, mishap
):
    rows = fetch_sql_rows(sample_dir, "FROM rating_updates")
    analysis = getattr(upkeep, name)
    initial_updates = {
        "a middle one is late": [row for row in rows if row[-1] != 4],
        "half of the last is late": [
            row for i, row in enumerate(rows) if row[-1] < 10 or i % 2
        ],
        "one is withdrawn": rows
        + [(rows[i % 40][0], row[1], 2.5, 2**31, 0) for i, row in enumerate(rows)],
    }[mishap]
    initial_tables = {
        "ratings": fetch_sql_rows(sample_dir, "FROM ratings"),
        "rating_updates": initial_updates,
    }
    analysis(
        spark,
        datasets.write_tables(tmp_path / "data", initial_tables),
        tmp_path / "resumed",
    )
    assert_matches_sql(
        analysis(spark, sample_dir, tmp_path / "resumed"),
        sample_dir,
        getattr(upkeep_sql, name.upper()),
    )
    analysis(spark, sample_dir, tmp_path / "fresh")
    table_name, key_cols = INCREMENTAL_ANALYSES[name]
    assert_rows_equal(
        *(
            KeyedTable(spark, tmp_path / run / table_name, key_cols).read()
            for run in ("resumed", "fresh")
        )
    )


def test_stored_weights_match_weights_computed_from_latest_ratings(
    spark, sample_dir, tmp_path
):
    upkeep.refresh_user_weights(spark, sample_dir, tmp_path)
    expected_df = pearson_weights(upkeep.merge_rating_updates(spark, sample_dir)).drop(
        "n_common"
    )
    assert_rows_equal(
        KeyedTable(spark, tmp_path / "user_weights", ["user_a", "user_b"]).read(),
        expected_df,
    )


def test_out_of_range_timestamps_are_counted_under_null_date(spark, tmp_path):
    data_dir = datasets.write_tables(
        tmp_path, {"rating_updates": [(1, 1, 3.0, 2**62, 1), (1, 1, 3.0, -(2**62), 1)]}
    )
    assert_rows_equal(
        upkeep.stream_daily_prediction_error(spark, data_dir), [(None, 0, 2, None)]
    )


def test_date_is_null_outside_years_1_to_9999(spark, tmp_path):
    min_ts = -62_135_596_800
    max_ts = 253_402_300_799
    millis_ts = 1_700_000_000_000
    updates = [
        (1, 1, 3.0, ts, 1)
        for ts in (min_ts - 1, min_ts, -1, max_ts, max_ts + 1, millis_ts, 2**63 - 1)
    ]
    data_dir = datasets.write_tables(
        tmp_path, {"ratings": [(1, 2, 4.0, 0)], "rating_updates": updates}
    )
    errors_df = upkeep.stream_daily_prediction_error(spark, data_dir)
    assert_rows_equal(
        errors_df,
        [
            (None, 4, 0, 1.0),
            *((day, 1, 0, 1.0) for day in (date.min, date(1969, 12, 31), date.max)),
        ],
    )
    assert_matches_sql(errors_df, data_dir, upkeep_sql.STREAM_DAILY_PREDICTION_ERROR)


def test_merge_handles_out_of_order_deliveries(spark, tmp_path):
    folder = IncrementalDataFolder(tmp_path, "rating_updates")
    for is_later_delivery in (True, False):
        folder.add([row for row in folder.rows if (row[-1] > 0) == is_later_delivery])
        merged_df = upkeep.merge_rating_updates(spark, folder.path, tmp_path / "out")
    assert_matches_sql(merged_df, folder.path, upkeep_sql.MERGE_RATING_UPDATES)
    invalid_sql = """SELECT user_id, movie_id, delivery FROM (FROM ratings UNION ALL BY NAME FROM rating_updates)
                 WHERE (rating BETWEEN 0.5 AND 5) IS NOT TRUE"""
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows_equal(
        quarantine_df.select("user_id", "movie_id", "delivery"),
        fetch_sql_rows(folder.path, invalid_sql),
    )


def test_streamed_lines_are_either_stored_or_quarantined(spark, odd_dir, tmp_path):
    n_stored = (
        upkeep.stream_current_ratings(spark, odd_dir, tmp_path)
        .groupBy()
        .sum("n_lines")
        .first()[0]
    )
    quarantined_lines = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .select("line_id", "line")
        .collect()
    )
    source_lines = fetch_sql_rows(odd_dir, "FROM ratings_dat")
    assert set(quarantined_lines) < set(source_lines)
    assert n_stored + len(quarantined_lines) == len(source_lines)
