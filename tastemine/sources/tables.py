"""Batch and streaming readers for Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "rating_updates": "user_id bigint, movie_id bigint, rating double, rated_at bigint, delivery int",
    "viewers": "user_id bigint, gender string, age int, occupation int, zip string",
    "movies": "movie_id bigint, title string, genres string",
    "test_pairs": "user_id bigint, movie_id bigint",
    "specimens": "point_id bigint, site_id bigint, f0 double, f1 double, f2 double, f3 double, label string",
}

# Process a backlog in micro-batches of about this size, so that a failure replays only one of them.
BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a stream that picks up new files."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], batch_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet file or folder as a stream."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file source accepts only folders and globs; wrapping the name in braces makes a glob that also matches a file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
