"""Quality classifier: a byte-level convolutional network trained on a bounded sample and applied to every document.

Scores depend only on the text. Scoring is a single pass with no shuffle.

Edge cases: a null text is scored as an empty string, and texts are never truncated. Labels are ignored if they are
null, are not 0 or 1, or have a null or unmatched id; conflicting labels for a document resolve to the minimum. With no
labels, every score is 0.5. Duplicate rows get the same score, empty input produces empty output, and an existing column
with the same name as the score column is overwritten.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.llm.convnet import ByteConvNet, train
from tastemine.llm.frames import doc_id, repartition_if_small, text

log = logging.getLogger(__name__)

SAMPLE_DOCUMENTS = 4096
SAMPLE_BYTES = 32 * 2**20
TRAINING_STEPS = 200


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteConvNet:
    """Train a model to predict the 0/1 column ``label_col`` of ``labels`` from the text of ``docs``, joined on ``doc_id``.

    The training sample holds at most ``sample_documents`` untruncated texts totaling at most ``sample_bytes``. It is
    selected by hashing the ids, so the model does not depend on how the inputs are partitioned.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy(doc_id()).agg(
        F.min(label_col).cast("int").alias("label")
    )
    matched_labels = deduplicated_labels.join(
        docs.select(doc_id()).distinct(), "doc_id"
    )
    hashed_labels = matched_labels.withColumn(
        "ticket", F.xxhash64("doc_id", F.lit(seed))
    )
    sampled_labels = F.broadcast(
        hashed_labels.orderBy("ticket", "doc_id").limit(sample_documents)
    )
    # Shuffle and collect only ids and sizes until both sample limits have been applied.
    grouped_candidates = (
        docs.select(doc_id(), text())
        .join(sampled_labels, "doc_id")
        .groupBy("ticket", "doc_id", "label")
    )
    labels_by_id, remaining_bytes = {}, sample_bytes
    for _, sample_id, label, n_bytes in sorted(
        grouped_candidates.agg(F.max(F.octet_length("text"))).collect()
    ):
        if n_bytes <= remaining_bytes:
            labels_by_id[sample_id], remaining_bytes = label, remaining_bytes - n_bytes
    sample_ids = F.broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({"doc_id": pa.array(labels_by_id, pa.int64())})
        )
    )
    sample_docs = (
        docs.select(doc_id(), text())
        .join(sample_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").cast("binary"))
    )
    texts_by_id = dict(sample_docs.collect())
    return train(
        [texts_by_id[sample_id] for sample_id in labels_by_id],
        list(labels_by_id.values()),
        steps,
        seed=seed,
    )


def quality_score(model: ByteConvNet) -> Column:
    """Return a column with the predicted probability, from 0 to 1, that the row's ``text`` has label 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities([value.as_buffer() for value in texts]))

    # Mark the UDF nondeterministic so Spark does not duplicate it across expressions or push it below a repartition.
    return score.asNondeterministic()(text().cast("binary"))


def score_documents(
    docs: DataFrame, model: ByteConvNet, output_col: str = "score"
) -> DataFrame:
    """Add each row's ``quality_score`` as the column ``output_col``."""
    return repartition_if_small(docs).withColumn(output_col, quality_score(model))


def filter_by_quality_score(
    docs: DataFrame, model: ByteConvNet, threshold: float
) -> DataFrame:
    """Return the rows whose ``quality_score`` is at least ``threshold``, with their columns unchanged.

    A model that was not trained on both classes gives every text the same score. In that case all rows are kept, to
    avoid dropping the entire corpus.
    """
    if model.is_constant:
        log.warning(
            "the classifier has not seen both labels, so it keeps every document"
        )
        return docs
    return repartition_if_small(docs).filter(quality_score(model) >= threshold)
