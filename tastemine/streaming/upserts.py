"""Upsert a stream into a keyed table with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tastemine.scratch import materialize, scratch_scope
from tastemine.sinks.keyed_table import KeyedTable
from tastemine.sinks.output import OutputFolder

log = logging.getLogger(__name__)

BatchTransform = Callable[[DataFrame, int, KeyedTable], DataFrame]


def upsert_stream(
    stream: DataFrame,
    folder: OutputFolder,
    name: str,
    keys: Sequence[str],
    transform_batch: BatchTransform,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert each micro-batch into the table ``name`` and return the table when the query terminates.

    ``transform_batch`` takes a batch, its ID and the table, and returns the rows to upsert. Batch ``n`` builds on
    version ``n - 1`` and writes version ``n``, so replaying a batch after a failure is idempotent.

    The query stops after processing all available data, unless ``trigger_interval`` is set to keep polling for more.
    """
    table = folder.keyed_table(name, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            table.upsert(transform_batch(batch_df, batch_id, table), batch_id)
        log.info("applied batch %d to %s", batch_id, table.path)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", folder.path(f"{name}_checkpoint")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(upsert_batch).start().awaitTermination()
    return table.read()


def union_with_stored_rows(
    incoming_df: DataFrame, table: KeyedTable, batch_id: int
) -> DataFrame:
    """Union ``incoming_df`` with the rows stored for the same keys before batch ``batch_id``."""
    if batch_id == 0:
        return incoming_df
    incoming_df = materialize(incoming_df)
    return incoming_df.unionByName(
        table.read(batch_id - 1, wanted=incoming_df).select(*incoming_df.columns)
    )
