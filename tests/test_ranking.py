"""Test ranks and running totals across partition boundaries, and joins on a hot key."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tastemine.operators.ranking import (
    join_top_n,
    with_running_totals,
    top_k,
    with_position,
)
from tastemine.operators.skew import collect_sorted_lists, split_by_group_size
from tests.helpers import assert_rows_equal, get_executed_plan

GROUP_SIZES = {"hot": 300, "small": 7, "single": 1}
PARAMETRIZE_WINDOW_ROWS = pytest.mark.parametrize("window_rows", [0, 7, 1000])


@pytest.fixture
def values(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    return {
        group: sorted(random.Random(size).sample(range(-500, 500), size))
        for group, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, values):
    return spark.createDataFrame(
        [(group, x) for group in values for x in values[group][::-1]],
        "g string, x bigint",
    )


@PARAMETRIZE_WINDOW_ROWS
def test_positions_continue_across_partitions(rows, values, window_rows):
    expected = [
        (group, x, position)
        for group in values
        for position, x in enumerate(values[group][::-1], 1)
    ]
    assert_rows_equal(
        with_position(rows, [F.desc("x")], ["g"], window_rows=window_rows), expected
    )


def test_split_by_group_size_separates_groups_above_threshold(rows):
    small_df, large_df = split_by_group_size(rows.select("x", "g"), ["g"], 7)
    assert small_df.columns == large_df.columns == ["x", "g"]
    assert (small_df.count(), large_df.count()) == (8, 300)
    assert split_by_group_size(rows, ["g"], 300)[1] is None


def test_sorted_lists_are_complete_and_deduplicated(rows, values):
    assert_rows_equal(
        collect_sorted_lists(rows.union(rows), "g", "x", "xs"), values.items()
    )


def test_positions_without_groups(rows):
    expected = [
        (*row, position) for position, row in enumerate(sorted(rows.collect()), 1)
    ]
    assert_rows_equal(with_position(rows, ["g", "x"]), expected)


@PARAMETRIZE_WINDOW_ROWS
def test_running_totals_continue_across_partitions(rows, values, window_rows):
    expected = [
        (group, *pair)
        for group, xs in values.items()
        for pair in zip(xs, accumulate(xs))
    ]
    assert_rows_equal(
        with_running_totals(rows, ["x"], ["x"], ["g"], window_rows), expected
    )


def test_join_top_n_returns_exactly_the_requested_rows(spark, rows, values):
    requests = [("hot", n) for n in (1, 31, 32, 33, 95, 96, 1000)] + [
        ("small", 9),
        ("missing", 3),
    ]
    joined = join_top_n(
        spark.createDataFrame(requests, ["g", "n"]),
        with_position(rows, ["x"], ["g"]),
        "g",
        "n",
    )
    assert_rows_equal(
        joined,
        [(group, n, x) for group, n in requests for x in values.get(group, [])[:n]],
    )


def test_top_k_limits_groups_before_the_shuffle(rows):
    assert "row_number(), 3, Partial" in get_executed_plan(top_k(rows, ["g"], ["x"], 3))
