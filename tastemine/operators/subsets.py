"""Combinations of each group's members, generated with a tiled join that spreads large groups across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.operators.skew import aggregate_for_skew_join
from tastemine.scratch import materialize
from tastemine.session import repartition_for_workload

# Approximate number of combinations evaluated per tile.
MAX_WORK_PER_TILE = 2**18


def tile_keys(group_col: str, dimensions: int) -> list[str]:
    """Return the join keys for the output of ``prepare_tiled_join_side``."""
    return [group_col, *(f"tile_{axis}" for axis in range(dimensions))]


def prepare_tiled_join_side(
    df: DataFrame,
    group_col: str,
    member_col: str,
    axis: int,
    block_counts: Sequence[Column],
) -> DataFrame:
    """Prepare one side of a multi-way join within groups. The merge hint avoids broadcasting the replicated rows."""
    return replicate_to_tiles(df, group_col, member_col, axis, block_counts).hint(
        "merge"
    )


def replicate_to_tiles(
    df: DataFrame,
    group_col: str,
    member_col: str,
    axis: int,
    block_counts: Sequence[Column],
) -> DataFrame:
    """Add the ``tile_keys`` columns to one join side and repartition by them.

    Side ``i`` of a group is hashed into ``block_counts[i]`` blocks, and a tile combines one block from each side.
    The rows of side ``axis`` are replicated to every tile that includes their block, so each combination of rows is
    joined in exactly one tile.
    """
    keys = tile_keys(group_col, len(block_counts))
    for side, (tile_col, n_blocks) in enumerate(zip(keys[1:], block_counts)):
        block_id = (
            F.pmod(F.xxhash64(member_col), n_blocks)
            if side == axis
            else F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )
        df = df.withColumn(tile_col, block_id)
    return repartition_for_workload(df, *keys)


def k_subsets(
    df: DataFrame,
    group_col: str,
    member_col: str,
    output_cols: Sequence[str],
    work_per_tile: int = MAX_WORK_PER_TILE,
) -> DataFrame:
    """Return every combination of ``len(output_cols)`` members per group, in ascending order across ``output_cols``.

    ``df`` must be unique on ``(group_col, member_col)``.
    """
    k = len(output_cols)
    sizes = aggregate_for_skew_join(
        df, [group_col], F.count("*").alias("n_members")
    ).filter(F.col("n_members") >= k)
    with_sizes = materialize(df.select(group_col, member_col).join(sizes, group_col))
    block_counts = [F.ceil(F.col("n_members") / work_per_tile ** (1 / k))] * k
    keys = tile_keys(group_col, k)
    sides = [
        prepare_tiled_join_side(
            with_sizes, group_col, member_col, axis, block_counts
        ).select(*keys, F.col(member_col).alias(output_col))
        for axis, output_col in enumerate(output_cols)
    ]
    subsets = sides[0]
    for side, previous_col, output_col in zip(sides[1:], output_cols, output_cols[1:]):
        subsets = subsets.join(side, keys).filter(
            F.col(previous_col) < F.col(output_col)
        )
    return subsets.select(group_col, *output_cols)
