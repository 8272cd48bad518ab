"""Pipeline from raw documents to packed training sequences, built on the ``tastemine.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Cheap filters run first
to reduce the input to the stages that shuffle. All stages except the last preserve their input columns.

Edge cases: the quality rules drop null and empty texts, although every later stage also accepts them. Rows with the
same id are collapsed during near-deduplication, and rows with a null id are never treated as duplicates. Texts are
never truncated, extra columns pass through regardless of name, and empty input produces empty output. The classifier
rejects nothing unless the labels include both good and bad documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.llm import classifier, minhash, packing, queries, rules, suffix_dedup
from tastemine.scratch import materialize_step, scratch_scope
from tastemine.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or mostly symbols or uppercase letters."""
    return rules.filter_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the classifier rejects.

    The model is trained on the unfiltered documents in ``sf_dir`` because few negative examples pass the quality rules.
    """
    return classifier.filter_by_quality_score(
        docs, queries.fit_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity of five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and drop documents left empty."""
    deduplicated = suffix_dedup.deduplicate_text(docs)
    return (
        deduplicated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of at most 1,024 tokens."""
    packed = packing.pack(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    with scratch_scope():
        packing.assemble_sequences(
            run(build_session("corpus"), args.data_dir)
        ).write.parquet(args.out)


if __name__ == "__main__":
    main()
