"""Track which deliveries have been applied to stored tables, so that an incremental run matches a full recompute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.scratch import materialize
from tastemine.sinks.output import OutputFolder

# Greater than any real delivery number.
_NO_DELIVERY_SENTINEL = 2**63 - 1


class DeliveryTracker:
    """Detect changed deliveries by comparing row counts and checksums with those of the last committed run.

    Processing restarts from the earliest new, modified or deleted delivery, so late or partial deliveries are never
    skipped. The job reads its tables at ``version`` and writes ``version + 1``. The new version takes effect only
    after ``commit``; uncommitted output from an interrupted run is overwritten.
    """

    def __init__(self, folder: OutputFolder, name: str, updates: DataFrame):
        self._table = folder.keyed_table(name, ["delivery"])
        checksum = F.sum(
            F.xxhash64(*sorted(updates.columns)).cast("decimal(20,0)")
        ).alias("checksum")
        self._arrived = materialize(
            updates.groupBy("delivery").agg(F.count("*").alias("n_rows"), checksum)
        )
        self._table.start_with(lambda: self._arrived.limit(0))
        self.version = self._table.last_version()
        fingerprint_counts = (
            self._arrived.union(self._table.read(self.version))
            .groupBy(*self._arrived.columns)
            .count()
        )
        (self._redo_from,) = (
            fingerprint_counts.filter("count = 1").agg(F.min("delivery")).first()
        )

    def to_redo(self, delivery_col: str = "delivery") -> Column:
        """Return a predicate matching rows whose delivery must be processed or reprocessed."""
        return F.col(delivery_col) >= (
            _NO_DELIVERY_SENTINEL if self._redo_from is None else self._redo_from
        )

    def commit(self) -> None:
        """Record that ``version + 1`` of the job's tables includes all deliveries received so far."""
        self._table.upsert(
            self._arrived, self.version + 1, replaced=self._table.read(self.version)
        )
