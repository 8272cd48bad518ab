"""Frequent movie pairs from a stream of rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.operators.itemsets.candidates import frequent_since
from tastemine.operators.overlap import flag_selected
from tastemine.operators.skew import skew_safe_semi_join
from tastemine.scratch import materialize
from tastemine.sinks.keyed_table import KeyedTable
from tastemine.sinks.output import OutputFolder
from tastemine.streaming.upserts import upsert_stream

_BASKET_ITEM_KEYS = ["basket_id", "item"]


def maintain_frequent_pairs(
    events: DataFrame,
    min_support: int,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain ``(movie_a, movie_b, support, frequent_since)`` for pairs rated by at least ``min_support`` users.

    The state is the table of basket entries, which grows linearly with the events; per-pair counters would grow
    quadratically. A batch only affects pairs that include a changed entry, so only the movies in those entries are
    recounted, against the other movies in their baskets. Support never decreases, so rows never need to be
    retracted.
    """
    folder = OutputFolder(events.sparkSession, output)
    baskets = folder.keyed_table("basket_entries", _BASKET_ITEM_KEYS)

    def transform_batch(batch_df: DataFrame, batch_id: int, _: KeyedTable) -> DataFrame:
        incoming_df = _deduplicate_basket_items(
            batch_df.selectExpr(
                "user_id AS basket_id", "movie_id AS item", "rated_at AS added_at"
            )
        )
        if batch_id > 0:
            incoming_df = materialize(incoming_df)
            stored_df = baskets.read(
                batch_id - 1, wanted=incoming_df
            ).withColumnRenamed("added_at", "known_at")
            changed_df = incoming_df.join(stored_df, _BASKET_ITEM_KEYS, "left").filter(
                "known_at IS NULL OR added_at < known_at"
            )
            incoming_df = materialize(changed_df.drop("known_at"))
        baskets.upsert(incoming_df, batch_id)
        entries = baskets.read(batch_id)
        if batch_id > 0:
            affected_df = skew_safe_semi_join(
                entries, skew_safe_semi_join(entries, incoming_df, "basket_id"), "item"
            )
            entries = materialize(flag_selected(affected_df, incoming_df, "item"))
        return frequent_since(entries, min_support).toDF(
            "movie_a", "movie_b", "support", "frequent_since"
        )

    return upsert_stream(
        events,
        folder,
        "frequent_pairs",
        ["movie_a", "movie_b"],
        transform_batch,
        trigger_interval,
    )


def _deduplicate_basket_items(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_BASKET_ITEM_KEYS).agg(F.min("added_at").alias("added_at"))
