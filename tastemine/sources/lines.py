"""Read numbered lines from plain text files or from Parquet tables with one line per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.operators.ranking import with_running_totals
from tastemine.scratch import materialize, materialize_with_metrics
from tastemine.sources.tables import BATCH_BYTES, stream_parquet

_LINE_SCHEMA = "line_id bigint, line string"
# Broadcast the offsets for up to this many file splits. Above that, fall back to a shuffle join.
_MAX_BROADCAST_SPLITS = 1_000_000

Parser = Callable[[DataFrame], DataFrame]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, file_id, line)`` from ``path``.

    A path ending in ``.parquet`` is a line table with existing line IDs, treated as one file if it has no ``file_id``
    column. Any other file, folder or glob is read as text, with lines numbered from 1 in file name order.
    """
    if not is_line_table(path):
        return read_text_with_line_ids(spark, path, lambda lines: lines)
    df = spark.read.schema(f"{_LINE_SCHEMA}, file_id bigint").parquet(str(path))
    return df.select(
        "line_id", F.coalesce("file_id", F.lit(1)).alias("file_id"), "line"
    )


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a line table as a stream of ``(line_id, line)``."""
    return stream_parquet(spark, path, _LINE_SCHEMA, batch_bytes)


def get_first_line(lines: DataFrame) -> str | None:
    """Return the text of the line with the lowest ``line_id``, which is the header if the file has one."""
    row = lines.select("line_id", "line").orderBy("line_id").first()
    return row.line if row else None


def is_line_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table of numbered lines rather than plain text."""
    return str(path).rstrip("/").endswith(".parquet")


def read_text_with_line_ids(spark: SparkSession, path: str, parse: Parser) -> DataFrame:
    """Read text and assign line IDs without a global sort, using offsets derived from per-split line counts.

    The scan is materialized because a rescan could produce different file splits. ``parse`` is applied before
    materializing and must preserve every row and column.
    """
    position_cols = {
        "file": F.col("_metadata.file_path"),
        "start": F.col("_metadata.file_block_start"),
        "serial": F.monotonically_increasing_id(),
    }
    scanned_df = materialize(
        parse(
            spark.read.text(str(path))
            .withColumns(position_cols)
            .withColumnRenamed("value", "line")
        )
    )
    splits, metrics = materialize_with_metrics(
        scanned_df.groupBy("file", "start")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .selectExpr("*", "bigint(start = 0) AS files", "0 AS input")
    )
    offsets = with_running_totals(
        splits, ["file", "start"], ["lines", "files"], ["input"]
    ).selectExpr(
        "file", "start", "total_lines - last_serial AS shift", "total_files AS file_id"
    )
    joined_df = scanned_df.join(
        F.broadcast(offsets) if metrics.n_rows <= _MAX_BROADCAST_SPLITS else offsets,
        ["file", "start"],
    )
    return joined_df.selectExpr(
        "serial + shift AS line_id", "file_id", *scanned_df.drop(*position_cols).columns
    )
