"""Grouping helpers that stay parallel under data skew.

Sums and counts need no special handling, because Spark partially aggregates them before the shuffle. These helpers
cover the three cases that do: joining an aggregate back, collecting lists, and processing a whole group at once.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.scratch import materialize_with_metrics
from tastemine.session import get_parallelism

log = logging.getLogger(__name__)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys`` for a join back onto rows that may have a hot key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle. With
    a plain ``groupBy`` the join would reuse the aggregate's partitioning, which disables that optimization; the extra
    grouping column prevents the reuse.
    """
    return (
        df.groupBy(*keys, F.xxhash64(*keys).alias("_hash"))
        .agg(*agg_exprs)
        .drop("_hash")
    )


def skew_safe_semi_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left_df`` whose ``key`` occurs in ``right_df``. The key may be skewed on both sides."""
    return left_df.join(
        aggregate_for_skew_join(right_df, [key], F.count("*")), key, "left_semi"
    )


def collect_sorted_lists(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return ``(key, output_col)`` with each key's distinct values as an ascending array.

    Rows are salted by value, so a hot key is read and deduplicated across many tasks. Only the partial arrays are
    merged in a single task, which is unavoidable with one output row per key.
    """
    salt = F.pmod(F.xxhash64(value_col), F.lit(get_parallelism(df.sparkSession)))
    partial_sets = df.groupBy(key, salt).agg(F.collect_set(value_col).alias("part"))
    return partial_sets.groupBy(key).agg(
        F.sort_array(F.flatten(F.collect_list("part"))).alias(output_col)
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_size: int, n_rows: float = math.inf
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of groups with at most ``max_size`` rows and those of larger groups (None if none).

    Small groups can be processed one per task; large groups need a distributed algorithm. ``df`` is scanned here and
    again for each output, so it should be cheap to read. Keys must not be null. Pass ``n_rows`` if the total row count
    is known; groups are not counted when it is at most ``max_size``.
    """
    oversized = df.groupBy(*keys).count().filter(F.col("count") > max_size)
    if n_rows <= max_size or oversized.isEmpty():
        return df, None
    oversized, metrics = materialize_with_metrics(oversized, largest=F.max("count"))
    log.info(
        "%d groups by %s have more than %d rows, up to %d",
        metrics.n_rows,
        ", ".join(keys),
        max_size,
        metrics.largest,
    )
    small_df, large_df = (
        df.join(oversized, list(keys), how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return small_df, large_df
