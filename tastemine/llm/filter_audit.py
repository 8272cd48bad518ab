"""Count what each filter would remove at each step of every filter ordering, in a single pass over the documents.

The filters that a document fails are encoded as a bitmask, and documents with the same mask behave identically under
every ordering. Spark therefore counts documents by part and mask, and everything else runs on that small aggregate. The
mask matrix holds 0 where a mask fails a filter and a large value elsewhere; the position matrix holds each filter's
step in each ordering. Their min-plus product gives the step at which each ordering removes each mask, and the counts
are scatter-added to those steps.

Texts are scanned once and never shuffled. Counts are pre-aggregated before the shuffle, and large groups of duplicates
are salted to avoid skew.

Edge cases: a null text or part is treated as the empty string, and a null filter result or weight as false. Duplicate
rows are each counted. Identical texts with the same id are not copies of each other, and rows with a null id are
excluded from copy detection. A document with several labels is counted once, and is good or toxic if any label says so.
Texts are never truncated, extra columns are ignored, and empty input has no parts and produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemine.llm.frames import (
    doc_id,
    repartition_if_small,
    materialize_with_stats,
    text,
)
from tastemine.llm.rules import WORD_PATTERN
from tastemine.operators.skew import aggregate_for_skew_join

# Eight filters give 40,320 orderings and 256 masks, which bounds the work and the row count per part.
MAX_FILTERS = 8
# Rows with the same text are joined to their smallest id across up to this many tasks.
_NUM_SALTS = 4096


def audit_filters(
    df: DataFrame,
    part: Column,
    filters: Mapping[str, Column],
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``. Each of ``filters`` is true for rows that fail it.

    * ``kept``, ``removed``: rows remaining after the step, and rows removed by it.
    * ``redundant``: rows that fail the step's filter but were removed earlier.
    * ``unique_fails``: rows that fail the step's filter and no other.
    * One column per entry in ``weights`` (boolean or integer): its sum over the rows removed by the step.
    * ``shapley``: rows the filter removes, summed over all orderings. Divide by their count to get its Shapley value.
    * ``filter``: the filter name. ``filter_order`` joins the names, separated by ``>`` unless all are one character.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, got {len(filters)}"
        )
    names, weights = list(filters), weights or {}
    weight_names = list(weights)
    mask = sum(
        F.when(fails, 1 << bit).otherwise(0)
        for bit, fails in enumerate(filters.values())
    )
    totals = F.array(
        F.count("*"),
        *(
            F.coalesce(F.sum(weight.cast("long")), F.lit(0))
            for weight in weights.values()
        ),
    )
    totals_df = (
        df.groupBy(F.coalesce(part.cast("string"), F.lit("")), mask)
        .agg(totals)
        .toDF("part", "mask", "totals")
    )

    def audit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        report = _audit_part(
            names,
            weight_names,
            pdf["mask"].to_numpy(),
            np.stack(pdf["totals"].to_list()),
        )
        return report.assign(part=pdf["part"].iloc[0])

    count_ddl = ", ".join(
        f"`{name}` long"
        for name in ("kept", "removed", "redundant", "unique_fails", *weight_names)
    )
    schema = f"part string, filter_order string, step int, {count_ddl}, shapley long, filter string"
    return totals_df.groupBy("part").applyInPandas(audit_group, schema)


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Return the 0-based step at which each ordering removes each row of ``fails``, or the filter count if never."""
    n_filters = orders.shape[1]
    positions = np.argsort(orders, axis=1).astype(np.int8)
    penalties = np.where(fails, 0, n_filters).astype(np.int8)
    steps = np.full((len(fails), len(orders)), n_filters, np.int8)
    for penalty, position in zip(penalties.T, positions.T):
        np.minimum(steps, np.add.outer(penalty, position), out=steps)
    return steps


def profile_documents(docs: DataFrame, part: str, symbols: str) -> DataFrame:
    """Return ``(doc_id, part, n_words, n_distinct, n_chars, n_capitals, has_symbol, is_copy)`` as inputs for filters.

    ``n_capitals`` counts A to Z only, ``symbols`` is the body of a regex character class, and ``is_copy`` marks
    documents whose text duplicates that of a document with a smaller id.
    """
    input_df = repartition_if_small(
        docs.select(doc_id(), F.col(part).alias("part"), text())
    )
    profiles, _ = materialize_with_stats(
        input_df.withColumn(
            "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        ).select(
            "doc_id",
            "part",
            F.size("words").cast("long").alias("n_words"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
            F.length("text").cast("long").alias("n_chars"),
            F.length(F.regexp_replace("text", "[^A-Z]+", ""))
            .cast("long")
            .alias("n_capitals"),
            F.col("text").rlike(f"[{symbols}]").alias("has_symbol"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            (F.spark_partition_id() % _NUM_SALTS).alias("salt"),
        )
    )
    id_ranges = profiles.groupBy("digest", "salt").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    min_ids = id_ranges.withColumn(
        "first_id", F.min("low").over(Window.partitionBy("digest"))
    ).where("high > first_id")
    joined_df = profiles.join(min_ids.drop("low", "high"), ["digest", "salt"], "left")
    return joined_df.withColumn("is_copy", F.expr("(doc_id > first_id) IS TRUE")).drop(
        "digest", "salt", "first_id"
    )


def with_labels(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_good`` and ``is_toxic`` from ``(doc_id, quality, toxic)`` rows. Both are null if there is no label."""
    flags = F.bool_or(F.col("quality") == 1).alias("is_good"), F.bool_or(
        F.col("toxic") == 1
    ).alias("is_toxic")
    return profiles.join(
        aggregate_for_skew_join(
            labels.select(doc_id(), "quality", "toxic"), ["doc_id"], *flags
        ),
        "doc_id",
        "left",
    )


def _audit_part(
    names: Sequence[str],
    weight_names: Sequence[str],
    masks: np.ndarray,
    totals: np.ndarray,
) -> pd.DataFrame:
    n_filters = len(names)
    orders = np.array(list(permutations(range(n_filters))))
    fails = masks[:, None] >> np.arange(n_filters) & 1 == 1
    counts = totals[:, 0]
    order_idx = np.arange(len(orders))
    steps = removal_steps(fails, orders)

    def sum_by_step(values: np.ndarray) -> np.ndarray:
        step_totals = np.zeros((len(orders), n_filters + 1), np.int64)
        np.add.at(step_totals, (order_idx, steps), values[:, None])
        return step_totals[:, :n_filters]

    removed = sum_by_step(counts)
    shapley = np.zeros(n_filters, np.int64)
    np.add.at(shapley, orders, removed)
    redundant = [
        counts @ (fails[:, filter_idx] & (steps < step))
        for step, filter_idx in enumerate(orders.T)
    ]
    separator = ">" * any(len(name) != 1 for name in names)
    ordered_names = np.array(names, object)[orders]
    columns = {
        "filter_order": np.repeat(
            np.array([separator.join(order) for order in ordered_names], object),
            n_filters,
        ),
        "step": np.tile(np.arange(1, n_filters + 1, dtype=np.int32), len(orders)),
        "kept": counts.sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": np.column_stack(redundant),
        "unique_fails": (counts @ (fails & (fails.sum(axis=1, keepdims=True) == 1)))[
            orders
        ],
        **{
            name: sum_by_step(values)
            for name, values in zip(weight_names, totals.T[1:])
        },
        "shapley": shapley[orders],
        "filter": ordered_names,
    }
    return pd.DataFrame({name: values.ravel() for name, values in columns.items()})
