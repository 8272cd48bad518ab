"""Skew-tolerant ranks and running totals that stay parallel when one group holds most of the rows.

A window function sorts each group in a single task, so it is only used for groups within a size limit. Larger groups
and whole tables are range-partitioned into slices. Each slice is processed independently, and only the per-slice
totals are accumulated sequentially.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tastemine.operators.skew import split_by_group_size
from tastemine.scratch import materialize, materialize_in_order

Order = Sequence[Column | str]
# Maximum group size that is sorted in a single task.
MAX_WINDOW_ROWS = 1_000_000
_FIRST_PAGE_SIZE = 32


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies limits of up to 1,000 before the shuffle, so each task emits at most ``k`` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def with_position(
    df: DataFrame,
    order_by: Order,
    group_cols: Sequence[str] = (),
    name: str = "position",
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group, or over the whole table. ``order_by`` must not produce ties."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )
    return _apply_window_or_slices(
        df,
        group_cols,
        window_rows,
        {name: row_number},
        lambda large_groups: _position_by_slices(
            large_groups, order_by, group_cols, name
        ),
    )


def sort_with_position(
    df: DataFrame, order_by: Order, name: str = "position"
) -> DataFrame:
    """Add a global row number like ``with_position`` and return partitions and rows in that order, using one sort."""
    return _position_by_slices(df, order_by, (), name, materialize_in_order)


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``total_<column>``, the cumulative sum over the group or the whole table, including the current row."""
    totals = {
        f"total_{column}": F.sum(column).over(_cumulative_window(group_cols, order_by))
        for column in columns
    }
    return _apply_window_or_slices(
        df,
        group_cols,
        window_rows,
        totals,
        lambda large_groups: _totals_by_slices(
            large_groups, order_by, columns, group_cols
        ),
    )


def join_top_n(
    requests: DataFrame, ranked_lists: DataFrame, join_key: str, limit_col: str
) -> DataFrame:
    """Join each request to the first ``limit_col`` rows, by ``position``, of the list matching its ``join_key``.

    Lists are split into pages of doubling size and each request joins only the pages it needs, so the cost scales
    with the limit rather than the length of the list.
    """
    paged_requests = requests.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), _page_index(limit_col)))
    )
    joined = paged_requests.join(
        ranked_lists.withColumn("_page", _page_index("position")), [join_key, "_page"]
    )
    return joined.filter(F.col("position") <= F.col(limit_col)).drop(
        "_page", "position"
    )


def _apply_window_or_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    window_rows: int,
    window_exprs: dict[str, Column],
    apply_by_slices: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if not group_cols:
        return apply_by_slices(df)
    small_groups, large_groups = split_by_group_size(df, group_cols, window_rows)
    return (
        small_groups.withColumns(window_exprs)
        if large_groups is None
        else small_groups.withColumns(window_exprs).unionByName(
            apply_by_slices(large_groups)
        )
    )


def _position_by_slices(
    df: DataFrame,
    order_by: Order,
    group_cols: Sequence[str],
    name: str,
    materialize_fn: Callable[..., DataFrame] = materialize,
) -> DataFrame:
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    partitioned = materialize_fn(
        df.orderBy(*group_cols, *order_by).withColumns(id_cols)
    )
    slice_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offset = F.sum("_rows").over(_cumulative_window(group_cols, ["_slice"])) - F.col(
        "_last"
    )
    with_offsets = _join_slices(
        partitioned,
        slice_stats.select(*group_cols, "_slice", offset.alias("_shift")),
        group_cols,
    )
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def _totals_by_slices(
    df: DataFrame, order_by: Order, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_sums = partitioned.groupBy(*group_cols, "_slice").agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    across_slices = _cumulative_window(group_cols, ["_slice"])
    within_slice = _cumulative_window([*group_cols, "_slice"], order_by)
    offsets = [
        (F.sum(column).over(across_slices) - F.col(column)).alias(f"_before_{column}")
        for column in columns
    ]
    totals = [
        (F.sum(column).over(within_slice) + F.col(f"_before_{column}")).alias(
            f"total_{column}"
        )
        for column in columns
    ]
    return _join_slices(
        partitioned, slice_sums.select(*group_cols, "_slice", *offsets), group_cols
    ).select(*df.columns, *totals)


def _join_slices(
    partitioned: DataFrame, slice_offsets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to the offsets of its slice.

    Without groups there is one offset row per partition, so the offsets are broadcast. With groups they are
    materialized, so that Spark knows their size when choosing a join strategy.
    """
    return partitioned.join(
        materialize(slice_offsets) if group_cols else F.broadcast(slice_offsets),
        [*group_cols, "_slice"],
    )


def _page_index(position_col: str) -> Column:
    return F.floor(F.log2(F.expr(f"{position_col} div {_FIRST_PAGE_SIZE} + 1")))


def _cumulative_window(group_cols: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
