"""Test the output files written by the analyses, and the approximate genre audience summary."""

import pytest
from tastemine.plans import (
    graphs,
    ingestion,
    itemsets,
    recommenders,
    summaries,
    summaries_sql,
)
from tastemine.plans.common_sql import LATEST_RATINGS_CTE
from tests.helpers import (
    assert_rows_equal,
    fetch_sql_rows,
    read_output_lines,
    work_done,
)


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_written_in_row_order(
    spark, settings, odd_dir, tmp_path, single_file
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted(
        ingestion.sorted_ratings_export(spark, odd_dir, tmp_path, single_file).collect()
    )
    assert read_output_lines(tmp_path / "ratings.csv") == [
        ",".join(map(str, row[1:])) for row in rows
    ]
    assert (len(list((tmp_path / "ratings.csv").glob("part-*"))) == 1) == single_file


def test_export_and_row_positions_share_one_sort(spark, larger_dir, tmp_path):
    with work_done(spark, tmp_path) as metrics:
        exported = ingestion.sorted_ratings_export(spark, larger_dir, tmp_path / "out")
        n_rows = len(exported.collect())
    assert not exported.inputFiles() and sum(metrics.stored) == n_rows
    # Expect two shuffles: one to deduplicate to the latest ratings and one to sort them.
    assert sum(metrics.shuffled) < 2.2 * n_rows


@pytest.mark.parametrize("report", [itemsets.itemset_report, graphs.community_report])
def test_reports_are_written_in_key_order(spark, odd_dir, tmp_path, report):
    rows = sorted(report(spark, odd_dir, tmp_path).collect())
    assert rows and read_output_lines(tmp_path / f"{report.__name__}.txt") == [
        row.line for row in rows
    ]


def test_union_of_training_and_held_out_ratings_equals_latest_ratings(
    spark, odd_dir, tmp_path
):
    recommenders.holdout_training_set(spark, odd_dir, tmp_path)
    combined_df = spark.read.parquet(
        str(tmp_path / "training_ratings"), str(tmp_path / "held_out_ratings")
    )
    assert_rows_equal(
        combined_df, fetch_sql_rows(odd_dir, f"WITH {LATEST_RATINGS_CTE} FROM latest")
    )


def test_approximate_genre_audience_is_exact_at_low_cardinality(spark, data_dir):
    expected = fetch_sql_rows(data_dir, summaries_sql.EXACT_GENRE_AUDIENCE)
    assert_rows_equal(summaries.approximate_genre_audience(spark, data_dir), expected)
