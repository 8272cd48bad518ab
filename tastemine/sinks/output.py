"""Output folder for a job's tables and text files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tastemine.scratch import MARK_SUCCESS_KEY, resolve_hadoop_path, new_scratch_path
from tastemine.session import get_parallelism
from tastemine.sinks.keyed_table import KeyedTable

log = logging.getLogger(__name__)


class OutputFolder:
    """Manage named outputs under a single root path.

    Each output has its own subfolder, which is fully overwritten on a rerun and is complete once it contains
    ``_SUCCESS``. Outputs are registered under ``_results``; unregistered paths are never overwritten, even if they
    match an output's name. If no root is given, a new folder is used in the cluster's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    def keyed_table(
        self, name: str, keys: Sequence[str], bucket_rows: int | None = None
    ) -> KeyedTable:
        """Return the output ``name`` as a keyed table that is upserted into rather than overwritten."""
        self._claim(name)
        return KeyedTable(self.spark, self.path(name), keys, bucket_rows)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written table."""
        self._replace(name, df.write.format("parquet"))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_text(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str],
        line_col: Column | str = "line",
        header: str | None = None,
        single_file: bool = False,
    ) -> None:
        """Write ``line_col`` as one line of text per row, sorted ascending by ``order_by``.

        Part files are written in parallel and are globally sorted when read in file name order; only the first has
        the ``header``. ``single_file`` writes everything from one task, so use it only for small outputs.
        """
        sort_cols = ["is_data", *order_by]
        lines = df.select(
            F.lit(True).alias("is_data"), *order_by, F.concat(line_col).alias("value")
        )
        if header is not None:
            header_df = self.spark.range(1, numPartitions=1).select(
                F.lit(False).alias("is_data"), F.lit(header).alias("value")
            )
            lines = lines.unionByName(header_df, allowMissingColumns=True)
        sorted_df = (
            lines.repartition(1).sortWithinPartitions(*sort_cols)
            if single_file
            else lines.orderBy(*sort_cols)
        )
        self._replace(name, sorted_df.select("value").write.format("text"))

    def write_text_as_sorted(self, name: str, df: DataFrame, line_col: Column) -> None:
        """Write ``line_col`` as text without a shuffle. The partitions of ``df`` must already be in order."""
        self._replace(name, df.select(line_col).write.format("text"))

    def write_text_per_key(
        self, name: str, df: DataFrame, key: str, order_by: Sequence[str]
    ) -> None:
        """Write the ``line`` column partitioned by ``key``, with each partition sorted ascending by ``order_by``."""
        sorted_df = df.repartitionByRange(
            get_parallelism(self.spark), key, *order_by
        ).sortWithinPartitions(key, *order_by)
        self._replace(
            name, sorted_df.select(key, "line").write.format("text").partitionBy(key)
        )

    def _replace(self, name: str, writer: DataFrameWriter) -> None:
        self._claim(name.partition("/")[0])
        # Force static overwrite: a session in dynamic mode would keep stale partitions for keys that no longer exist.
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.option(MARK_SUCCESS_KEY, "true").save(self.path(name))
        log.info("wrote %s", self.path(name))

    def _claim(self, name: str) -> None:
        file_system, output_path = resolve_hadoop_path(self.spark, self.path(name))
        _, marker_path = resolve_hadoop_path(self.spark, self.path(f"_results/{name}"))
        if not file_system.exists(marker_path):
            if file_system.exists(output_path):
                raise FileExistsError(
                    f"{self.path(name)} exists and is not the result of an earlier run"
                )
            file_system.createNewFile(marker_path)
