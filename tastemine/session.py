"""Spark session configuration and helpers for repartitioning and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Omit the codegen stage ID from class names so that a stage repeated in a loop is compiled only once.
_CODEGEN_CACHE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}

_SESSION_SETTINGS = {
    # Without this, a skewed join key stays in one task whenever splitting it would require an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The jobs run many short queries, so reduce the per-query overhead of plan descriptions and compilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **_CODEGEN_CACHE_SETTINGS,
}

# Disable artifact isolation, since an isolated session would start its own Python workers.
_NON_ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    **_CODEGEN_CACHE_SETTINGS,
}

_MAX_CONCURRENT_ACTIONS = 8
# Approximate maximum rows per task when ``repartition_for_workload`` is given a row count.
TASK_ROWS = 1_000_000

_contexts_with_python_workers: WeakSet[SparkContext] = WeakSet()


def build_session(
    app_name: str = "tastemine",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to ``spark-submit`` and ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session whose executors run inside the application's own process is given a temporary one if it has none. Any
    other session must name its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastemine-"))
    return sc.getCheckpointDir()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_aqe_disabled(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a copy of its session with adaptive query execution (AQE) disabled.

    This avoids replanning after each shuffle in a long chain whose partition counts are all explicit. Other queries,
    including concurrent ones, still use AQE.
    """
    spark = df.sparkSession
    non_adaptive_session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {**spark.conf.getAll, **_NON_ADAPTIVE_SETTINGS},
    )
    return bind_to_session(non_adaptive_session, df)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df``, which belongs to another session in the same application, to ``spark``."""
    view_name = f"tastemine_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    An explicit count prevents AQE from coalescing the stage's small input into a few partitions.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_workload(df: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition by ``keys``, or round-robin, into ``get_parallelism`` partitions or more if ``n_rows`` requires."""
    return df.repartition(
        max(get_parallelism(df.sparkSession), math.ceil(n_rows / TASK_ROWS)), *keys
    )


class BackgroundActions:
    """Context manager that runs Spark actions in background threads, waits for them on exit and propagates failures."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
        self._started: list[Future] = []

    def start(self, action: Callable[[], Any]) -> Future:
        """Submit ``action``, inheriting the caller's job group and scratch scope."""
        self._started.append(
            self._pool.submit(
                copy_context().run, inheritable_thread_target(self._spark)(action)
            )
        )
        return self._started[-1]

    def start_python_workers(self) -> None:
        """Warm up Python workers, whose imports take seconds, while the ``with`` block is still busy in the JVM.

        Workers start in two batches so that half of the cores stay free for the block. Since workers are reused, this
        runs only once per application.
        """
        sc = self._spark.sparkContext

        def warm_up_workers() -> None:
            for n_workers in (
                max(1, sc.defaultParallelism // 2),
                sc.defaultParallelism,
            ):
                warmup_df = self._spark.range(
                    n_workers, numPartitions=n_workers
                ).mapInPandas(lambda batches: batches, "id long")
                warmup_df.write.format("noop").mode("append").save()

        if sc not in _contexts_with_python_workers:
            _contexts_with_python_workers.add(sc)
            self.start(warm_up_workers)

    def __enter__(self) -> BackgroundActions:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            for future in self._started:
                future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with BackgroundActions(spark) as background:
        futures = [background.start(action) for action in actions]
    return [future.result() for future in futures]
