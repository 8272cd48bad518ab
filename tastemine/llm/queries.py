"""Queries that run each operator on a full table from a data directory, using production parameters.

Each query returns a report of counts and digests, with one row per document or piece, so that two runs can be compared
without storing their texts or tokens.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.llm import (
    bpe,
    chat,
    classifier,
    clustering,
    filter_audit,
    licenses,
    minhash,
    neighbors,
    packing,
    rules,
    substring_dedup,
    suffix_dedup,
    token_files,
)
from tastemine.llm.convnet import ByteConvNet
from tastemine.llm.frames import read_corpus_table
from tastemine.llm.tokenizing import resolve_vocabulary_path
from tastemine.scratch import resolve_hadoop_path, new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
FILE_END_ID = 0
QUALITY_THRESHOLD = 0.7

_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_corpus_table(spark, data_dir, "documents")


def held_out() -> Column:
    """Return a predicate for the 25% of ids that are held out from classifier training for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return classifier.fit_classifier(documents(spark, data_dir), train_labels)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit in a training sequence."""
    return packing.tokenize_and_split(
        docs, resolve_vocabulary_path(TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbors.nearest_neighbors(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report each piece's position and the CRC-32 of its token ids."""
    pieces = build_training_pieces(documents(spark, data_dir))
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, its predicted label and its holdout flag."""
    scored = classifier.score_documents(
        documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and report removal counts and a digest of the rest."""
    deduplicated = suffix_dedup.remove_repeated_substrings(
        documents(spark, data_dir).select("doc_id", "text"), min_length=50
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format each conversation, then compute digests of its turns and of the text under its loss mask from the result."""
    return chat.digest_examples(chat.format_conversations(turns))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and ``kept`` flag, at a Jaccard threshold of 0.85 on five-word shingles."""
    return minhash.near_duplicate_classes(documents(spark, data_dir), threshold=0.85)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded bytes."""
    ranks = bpe.read_ranks(resolve_vocabulary_path(RANKS))
    encoded = bpe.encode(documents(spark, data_dir), ranks)
    decoded = bpe.decode(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), ranks)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to range-coded scratch files, then read back each document's position, length and CRC-32."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents(spark, data_dir),
        path,
        resolve_vocabulary_path(TOKENIZER),
        FILE_END_ID,
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows repeated anywhere in the corpus, and report removal counts and a digest of the rest."""
    deduplicated = substring_dedup.remove_repeated_windows(
        documents(spark, data_dir), window_words=35
    )
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a length or repetition rule, and whether it passes all."""
    evaluated = rules.evaluate_rules(documents(spark, data_dir), report=_BASE_METRICS)
    base_failed = rules.first_rejection(rules.BASE_RULES, _BASE_METRICS).isNotNull()
    passes_all_rules = F.col("rejected_by").isNull()
    return evaluated.select(
        "doc_id",
        *_BASE_METRICS,
        base_failed.alias("base_failed"),
        passes_all_rules.alias("kept"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five k-means iterations with k=40, and return each embedding's cluster, inertias and centroid digest."""
    points = clustering.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), dimensions=64, scale=256
    )
    result = clustering.cluster_points(
        points, clustering.sample_initial_centroids(points, k=40, seed=2), rounds=5
    )
    inertias = result.inertias.tolist()
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids.tolist()
    ]
    return result.assignments.withColumns(
        {
            "cluster_inertia": F.get(F.lit(inertias).cast("array<long>"), "cluster"),
            "inertia": F.lit(sum(inertias)).cast("long"),
            "centroid_sha256": F.get(F.lit(digests).cast("array<string>"), "cluster"),
        }
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of the three most common phrases."""
    return licenses.license_report(documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what five filters remove in each of their 120 orderings, with good and toxic text counts.

    The filters reject texts that are short (A), repetitive (B), heavily capitalized (C), contain symbols (D) or are
    duplicates (E).
    """
    profiles = filter_audit.profile_documents(
        documents(spark, data_dir), part="lang", symbols="#$%&*|"
    )
    labelled = filter_audit.with_labels(
        profiles, read_corpus_table(spark, data_dir, "labels")
    )
    filters = {
        "A": F.expr("n_words < 200"),
        "B": F.expr("100 * n_distinct < 50 * n_words"),
        "C": F.expr("100 * n_capitals > 3 * n_chars"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }
    weights = {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")}
    return filter_audit.audit_filters(labelled, F.col("part"), filters, weights)
