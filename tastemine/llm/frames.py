"""DataFrame helpers shared by the operators for reading documents and materializing results."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastemine.scratch import materialize_with_metrics
from tastemine.session import get_parallelism, with_settings
from tastemine.sources.tables import table_path

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Without this, AQE leaves a skewed join key in one task whenever splitting it would add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(F.octet_length(text()))).first()[0] or 0


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Check whether any ``doc_id``, including null, occurs more than once. Only that column is scanned."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def variant(docs: DataFrame) -> Column:
    """Return a hash column that distinguishes different texts with the same ``doc_id``.

    If all ids are unique it is a constant zero, which compresses away in a shuffle.
    """
    return (
        F.xxhash64(text()) if has_duplicate_ids(docs) else F.lit(0).cast("long")
    ).alias("variant")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for its scan to use every core. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(n_cores) if estimated_bytes < n_cores * _BYTES_PER_CORE else df
    )


def compute_num_partitions(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return the partition count for ``total_size`` at ``partition_size`` each, at least the session's parallelism."""
    return max(get_parallelism(spark), math.ceil(total_size / partition_size))


def materialize_with_stats(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Write ``df`` to the shared scratch directory and clean up its shuffle files immediately.

    Returns the materialized DataFrame and a row with ``n_rows`` and the requested aggregate ``metrics``.
    """
    with with_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_with_metrics(df, **metrics)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its code. A plain broadcast would need executors to import it."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def passthrough_columns(
    docs: DataFrame, struct_col: str, excluded_cols: list[str]
) -> list[Column]:
    """Unpack the columns of ``docs`` from ``struct_col``, skipping ``excluded_cols``, which the operator overwrites."""
    return [
        F.col(struct_col)[name].alias(name)
        for name in docs.columns
        if name.lower() not in excluded_cols
    ]
