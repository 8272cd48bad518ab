"""Intermediate tables in the cluster's shared checkpoint directory.

Iteration state and reused results are written to Parquet and read back. This truncates lineage,
tolerates executor loss, and gives the optimizer accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tastemine.session import get_checkpoint_dir

# Hadoop option that controls whether a successful write creates a _SUCCESS marker.
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Disabling dictionary encoding speeds up writing IDs and keeps file sizes close to in-memory sizes.
# This matters because Spark chooses broadcast joins based on file size.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false", MARK_SUCCESS_KEY: "false"}

_tables_in_scope: ContextVar[list[tuple[Any, Any]] | None] = ContextVar(
    "tables_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tastemine-{label}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back. The table is deleted on scope or application exit."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.mode("errorifexists").options(**_WRITE_OPTIONS).parquet(path)
    _schedule_cleanup(*resolve_hadoop_path(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_order(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but use a checkpoint to preserve partitioning and row order."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    checkpointed_df = rows.checkpoint()
    _schedule_cleanup(
        *resolve_hadoop_path(
            spark,
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get(),
        )
    )
    return checkpointed_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows``, collecting ``n_rows`` and the given aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {"n_rows": F.count("*"), **metrics}.items()
    ]
    materialized_df = materialize(rows.observe(observation, *aggregates))
    return materialized_df, Row(**observation.get)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    created_tables: list[tuple[Any, Any]] = []
    token = _tables_in_scope.set(created_tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for fs, hadoop_path in created_tables:
            fs.delete(hadoop_path, True)


def materialize_step(step: Callable[..., DataFrame], *arguments: Any) -> DataFrame:
    """Materialize the result of ``step`` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, step(*arguments))


def fold_materialized(
    step: Callable[[DataFrame, Any], DataFrame], items: Iterable[Any], state: DataFrame
) -> DataFrame:
    """Fold ``step(state, item)`` over ``items``, materializing each state and retaining only the latest table."""
    state_tables: list[tuple[Any, Any]] = []
    try:
        for item in items:
            step_context = copy_context()
            step_context.run(_tables_in_scope.set, state_tables)
            state = step_context.run(materialize_step, step, state, item)
            if len(state_tables) > 1:
                fs, hadoop_path = state_tables.pop(0)
                fs.delete(hadoop_path, True)
    finally:
        for table in state_tables:
            _schedule_cleanup(*table)
    return state


def _schedule_cleanup(fs: Any, hadoop_path: Any) -> None:
    scope = _tables_in_scope.get()
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.append((fs, hadoop_path))
