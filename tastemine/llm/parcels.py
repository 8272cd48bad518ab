"""Shuffle many small records efficiently by batching them into binary rows.

Some operators shuffle one record for every few words of the corpus. As individual Spark rows, these would cost more to
serialize than to compute, so each task packs all records for the same bucket into a single row, called a parcel. Each
bucket is processed by one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.llm.arrays import to_binary_array, changes, flatten_binary_column

# ``kind`` tags the record type, so one shuffle or table can carry several types.
PARCEL_SCHEMA = "kind int, bucket int, data binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ButterflyRouter:
    """Routes an all-to-all exchange through a few shuffles, each with a bounded fan-out per task.

    In a direct shuffle to a million tasks, each parcel would hold a single record. Instead, task ids are treated as
    mixed-radix numbers over ``bases``, and each hop replaces one digit with the target's.
    """

    bases: tuple[int, ...]

    @classmethod
    def over(cls, n_tasks: int, fan_out: int) -> ButterflyRouter:
        """Build a router over at least ``n_tasks`` tasks, using the fewest hops that ``fan_out`` allows."""
        if fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, got {fan_out}")
        bases: list[int] = []
        for hops_left in range(
            next(n_hops for n_hops in count(1) if fan_out**n_hops >= n_tasks), 0, -1
        ):
            bases.append(
                next(
                    base
                    for base in count(1)
                    if math.prod(bases) * base**hops_left >= n_tasks
                )
            )
        return cls(tuple(bases))

    @property
    def n_tasks(self) -> int:
        """The number of tasks in every hop."""
        return math.prod(self.bases)

    def step(self, hop: int, task: int | np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the tasks to which ``task`` forwards the records destined for ``targets`` in the given ``hop``."""
        base = self.bases[hop]
        stride = math.prod(self.bases[:hop])
        return task + (targets // stride % base - task // stride % base) * stride


def build_parcel_batch(
    kind: int, buckets: np.ndarray, data: pa.Array
) -> pa.RecordBatch:
    """Build a record batch with one parcel per element of ``data``."""
    kinds = np.full(len(buckets), kind, np.int32)
    return pa.record_batch(
        {"kind": kinds, "bucket": np.asarray(buckets, np.int32), "data": data}
    )


def pack(kind: int, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Group ``records`` by bucket and serialize them into one parcel per non-empty bucket."""
    order = np.argsort(buckets)
    buckets = buckets[order]
    starts = np.flatnonzero(changes(buckets))
    return build_parcel_batch(
        kind,
        buckets[starts],
        to_binary_array(records.take(order), np.append(starts, len(records))),
    )


def filter_by_kind(batch: pa.RecordBatch, kind: int) -> pa.RecordBatch:
    """Return the parcels of the given kind."""
    return batch.filter(pc.equal(batch["kind"], kind))


def unpack(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize all parcels in ``batch`` into one array of records."""
    return flatten_binary_column(batch["data"])[0].view(dtype)


def sort_deterministically(df: DataFrame) -> DataFrame:
    """Sort each partition by all columns, for tasks whose parcels depend on how the input rows are batched.

    If such a task is retried after an executor loss, some buckets have read the original parcels while others read the
    recomputed ones. Both must be identical regardless of input row order.
    """
    return df.sortWithinPartitions(*df.columns)


def apply_per_bucket(
    parcels: DataFrame, n_buckets: int, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Repartition by bucket and call ``func`` once per bucket with an iterator over its parcels, in arbitrary order."""
    return parcels.repartitionById(n_buckets, F.col("bucket")).mapInArrow(func, schema)
