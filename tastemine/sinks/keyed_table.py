"""Versioned upserts on plain Parquet."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tastemine.operators.ranking import top_k
from tastemine.scratch import (
    MARK_SUCCESS_KEY,
    resolve_hadoop_path,
    materialize_with_metrics,
    scratch_scope,
)

SNAPSHOT_EVERY = 16
# Flags a row in a delta as a deletion of its key.
_TOMBSTONE_COLUMN = "_removed"
# Caps the number of directories per snapshot and the number of bucket IDs a lookup collects to the driver.
MAX_BUCKETS = 4096
# Prefix of a snapshot's partition column, and so of its bucket directories. The bucket count is appended.
_BUCKET_PREFIX = "bucket_of_"


class KeyedTable:
    """A merge-on-read table with one current row per key, stored in directories ``version=0``, ``version=1``, etc.

    Each version is a delta of the changed rows, so the cost of an upsert is proportional to its input. Every
    ``SNAPSHOT_EVERY``-th version is a full snapshot, which bounds read cost; versions before the latest snapshot
    are no longer read and may be deleted. A version is committed once Spark has written its ``_SUCCESS`` marker,
    so an interrupted run leaves the table unchanged. Concurrent writers are not supported.

    If ``bucket_rows`` is set, snapshots are hash-partitioned on the first key into buckets of about that many rows.
    A lookup then scans only the buckets of the requested keys. Readers infer the layout from the directory names.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_rows: int | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.keys = list(keys)
        self.bucket_rows = bucket_rows
        self._schema: StructType | None = None

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        fs, pattern = resolve_hadoop_path(self.spark, f"{self._folder('*')}/_SUCCESS")
        version_dirs = (
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(pattern) or ()
        )
        return max((int(name.partition("=")[2]) for name in version_dirs), default=-1)

    def read(
        self, version: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        If given, ``wanted`` limits the result to matching keys. It must contain the first key column and may contain
        others. The filter is applied to each version before merging, so the rest of the table is never merged.
        """
        version = self.last_version() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"no complete version of the table at {self.path}")
        snapshot_version = version - version % SNAPSHOT_EVERY
        snapshot = self._narrow(self._snapshot(snapshot_version, wanted), wanted)
        if version == snapshot_version:
            return snapshot
        delta_paths = [
            self._folder(delta_version)
            for delta_version in range(snapshot_version + 1, version + 1)
        ]
        delta_schema = StructType(
            [*self._schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        reader = self.spark.read.schema(delta_schema).option("basePath", self.path)
        changes = self._narrow(reader.parquet(*delta_paths), wanted)
        if len(delta_paths) > 1:
            changes = top_k(changes, self.keys, [F.desc("version")], 1, rank="_age")
        return self._overlay(snapshot, changes)

    def n_buckets(self) -> int:
        """Return the number of buckets in the latest snapshot."""
        version = self.last_version()
        bucket_dir = self._first_match(
            f"{self._folder(version - version % SNAPSHOT_EVERY)}/{_BUCKET_PREFIX}*"
        )
        return (
            int(bucket_dir.partition("=")[0].removeprefix(_BUCKET_PREFIX))
            if bucket_dir
            else 1
        )

    def start_with(
        self,
        build_fn: Callable[[], DataFrame],
        count_fn: Callable[[], int] | None = None,
    ) -> None:
        """Initialize the table from ``build_fn()`` if it does not exist. ``count_fn`` supplies ``n_rows``."""
        if self.last_version() < 0:
            self.upsert(build_fn(), 0, n_rows=count_fn() if count_fn else None)

    def commit(self, df: DataFrame) -> None:
        """Upsert ``df`` as the next version."""
        self.upsert(df, self.last_version() + 1)

    def upsert(
        self,
        df: DataFrame,
        version: int,
        replaced: DataFrame | None = None,
        n_rows: int | None = None,
    ) -> None:
        """Idempotently upsert ``df``, which must have at most one row per key, on top of ``version - 1``.

        Keys in ``replaced`` that are missing from ``df`` are deleted. ``n_rows`` is the estimated row count of the
        whole table; if omitted, a bucketed snapshot is materialized first to count its rows.
        """
        latest_version = self.last_version()
        if version not in (latest_version, latest_version + 1):
            raise ValueError(
                f"cannot write version {version} of {self.path}, which is at version {latest_version}"
            )
        if version == 0:
            self._schema = df.schema
        elif replaced is not None:
            tombstones = (
                replaced.select(*self.keys)
                .join(df, self.keys, "left_anti")
                .withColumn(_TOMBSTONE_COLUMN, F.lit(True))
            )
            df = df.withColumn(
                _TOMBSTONE_COLUMN, F.lit(None).cast("boolean")
            ).unionByName(tombstones, allowMissingColumns=True)
        if version and version % SNAPSHOT_EVERY == 0:
            df = self._overlay(self.read(version - 1), df)
        with scratch_scope():
            partition_cols = []
            if self.bucket_rows and version % SNAPSHOT_EVERY == 0:
                df, partition_cols = self._in_buckets(df, n_rows)
            writer = (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy(*partition_cols)
            )
            writer.option(MARK_SUCCESS_KEY, "true").parquet(self._folder(version))

    def _in_buckets(
        self, df: DataFrame, n_rows: int | None
    ) -> tuple[DataFrame, list[str]]:
        """Return ``df`` bucketed for writing and its partition columns, which are empty if one bucket is enough."""
        if n_rows is None:
            df, (n_rows,) = materialize_with_metrics(df)
        n_buckets = min(math.ceil(n_rows / self.bucket_rows), MAX_BUCKETS)
        if n_buckets <= 1:
            return df, []
        bucket_col = f"{_BUCKET_PREFIX}{n_buckets}"
        # Unlike repartitioning, rebalancing can split a skewed bucket across several write tasks.
        bucketed_df = df.withColumn(bucket_col, self._bucket(n_buckets)).hint(
            "rebalance", bucket_col
        )
        return bucketed_df.sortWithinPartitions(bucket_col, *self.keys), [bucket_col]

    def _snapshot(self, version: int, wanted: DataFrame | None) -> DataFrame:
        """Read a snapshot, pruning buckets that ``wanted`` does not need before their files are listed."""
        path, is_empty = self._folder(version), False
        if wanted is not None and (
            bucket_dir := self._first_match(f"{path}/{_BUCKET_PREFIX}*")
        ):
            bucket_col = bucket_dir.partition("=")[0]
            (bucket_ids,) = wanted.agg(
                F.collect_set(
                    self._bucket(int(bucket_col.removeprefix(_BUCKET_PREFIX)))
                )
            ).first()
            bucket_glob = f"{path}/{bucket_col}={{{','.join(map(str, bucket_ids))}}}"
            is_empty = not self._first_match(bucket_glob)
            path = f"{path}/{bucket_dir}" if is_empty else bucket_glob
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(path, recursiveFileLookup=True)
        self._schema = df.schema
        return df.limit(0) if is_empty else df

    def _first_match(self, pattern: str) -> str | None:
        fs, glob_path = resolve_hadoop_path(self.spark, pattern)
        return next(
            (status.getPath().getName() for status in fs.globStatus(glob_path) or ()),
            None,
        )

    def _bucket(self, n_buckets: int) -> Column:
        """Return the bucket ID, hashing the first key as a string so that lookups work for any integer width."""
        return F.pmod(F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(n_buckets))

    def _narrow(self, df: DataFrame, wanted: DataFrame | None) -> DataFrame:
        if wanted is None:
            return df
        join_keys = [
            self.keys[0],
            *(key for key in self.keys[1:] if key in wanted.columns),
        ]
        return df.join(wanted, join_keys, "left_semi").select(*df.columns)

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes, self.keys, "left_anti").select(
            *base_df.columns
        )
        upserts_df = (
            changes.filter(F.col(_TOMBSTONE_COLUMN).isNull())
            if _TOMBSTONE_COLUMN in changes.columns
            else changes
        )
        return unchanged_df.union(upserts_df.select(*base_df.columns))

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/version={version}"
