"""Detect license names and notices by diagonal voting, using only built-in Spark expressions.

Word trigrams are hashed and joined to an index of their positions in the templates. Each hit votes for a diagonal: its
position in the text minus its position in the template. An exact copy puts all of its votes on one diagonal, while each
inserted or deleted word shifts the remaining votes to an adjacent one, so votes near the top-voted diagonal are merged.
Spans with enough votes are then verified: hash collisions are dropped by comparing the actual words, and the remaining
hits are scored by their longest common subsequence (LCS) with the template.

Hits carry everything needed for verification, so texts are scanned once and never shuffled. Votes are grouped by
document, so a notice shared by many documents does not cause skew.

A word is a run of digits, letters and non-ASCII characters. Only A to Z are lowercased, and positions are 0-based.

Edge cases: a null text is treated as empty and has no words or labels. Texts are never truncated. Every input row gets
its own report, including duplicate rows and rows with a null or non-unique id. Ties between diagonals go to the first.
Extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemine.llm.frames import doc_id, repartition_if_small, text
from tastemine.llm.license_texts import BASE_PHRASES, NAMES, NOTICES, Template

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words per n-gram. A shorter template is indexed as a single n-gram of its own length.
GRAM_WORDS = 3
# Diagonals within this distance of the top-voted one are merged into it.
DRIFT = 12
# Broadcast the index if the templates total at most this many words (tens of megabytes); otherwise sort-merge join it.
BROADCAST_WORDS = 500_000

_DOCUMENT = ["doc_id", "variant"]


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = (*BASE_PHRASES, *NAMES, *NOTICES),
    gram_words: int = GRAM_WORDS,
    drift: int = DRIFT,
) -> DataFrame:
    """Return ``(doc_id, template, label, start, end, similarity)`` per verified span. Duplicate rows count once.

    ``template`` is an index into ``templates``, and ``similarity`` is the fraction of its words matched in order.
    """
    spans = _find_matches(docs, templates, gram_words, drift).filter(
        "template IS NOT NULL"
    )
    return spans.select("doc_id", "template", "label", "start", "end", "similarity")


def license_report(
    docs: DataFrame,
    base_templates: Sequence[Template] = BASE_PHRASES,
    extra_templates: Sequence[Template] = (*NAMES, *NOTICES),
    gram_words: int = GRAM_WORDS,
    drift: int = DRIFT,
) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` for every row.

    ``n_base`` counts the spans of the ``base`` templates, which start from ``first_word`` to ``last_word``. ``labels``
    has those of the ``others`` too; both lists are sorted and joined by commas. ``score`` is the best similarity, or 0.
    """

    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    is_base = F.col("template") < len(base_templates)
    is_sentinel = F.col("template").isNull()
    reports = (
        _find_matches(docs, [*base_templates, *extra_templates], gram_words, drift)
        .groupBy(*_DOCUMENT)
        .agg(
            F.max(F.when(is_sentinel, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_sentinel, F.col("diagonal"))).alias("n_words"),
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            concat_labels(F.when(is_base, F.col("label"))).alias("base_labels"),
            concat_labels(F.col("label")).alias("labels"),
            F.coalesce(F.max("similarity"), F.lit(0.0)).alias("score"),
        )
    )
    return reports.withColumn("n_rows", F.explode(F.sequence(F.lit(1), "n_rows"))).drop(
        "variant", "n_rows"
    )


def _find_matches(
    docs: DataFrame, templates: Sequence[Template], gram_words: int, drift: int
) -> DataFrame:
    """Return verified spans, plus a sentinel row per document with a null template and word count in ``diagonal``."""
    lengths = [
        len(re.findall(WORD, template.text.encode().lower().decode()))
        for template in templates
    ]
    if (
        gram_words < 1
        or drift < 0
        or 0 in lengths
        or not all(0 < t.min_similarity <= 1 for t in templates)
    ):
        raise ValueError(
            "runs and templates need a word, similarities must lie in (0, 1], and drift is at least 0"
        )
    index = _index(docs.sparkSession, templates, gram_words)
    ngrams = _explode_ngrams(
        docs, sorted({min(length, gram_words) for length in lengths} or {1})
    )
    hits = ngrams.join(
        F.broadcast(index) if sum(lengths) <= BROADCAST_WORDS else index.hint("merge"),
        "hash",
        "left",
    )

    words_match = F.slice("words", 1, F.size("wording")) == F.col("wording")
    diagonal = (
        (F.col("start") - F.coalesce("place", F.lit(0))).cast("long").alias("diagonal")
    )
    diagonals = (
        hits.filter("template IS NOT NULL OR is_end")
        .groupBy(*_DOCUMENT, "template", diagonal)
        .agg(
            F.count("*").alias("n_rows"),
            F.collect_set(F.struct("place", "start", words_match.alias("genuine"))),
        )
        .toDF(*_DOCUMENT, "template", "diagonal", "n_rows", "votes")
        # Partition by document once, so that both the merge window and the callers' aggregations reuse the shuffle.
        .repartition(*_DOCUMENT)
    )

    def template_value(values: list, data_type: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{data_type}>"), F.col("template"))

    length = template_value(lengths, "int")
    threshold = template_value([float(t.min_similarity) for t in templates], "double")
    size = F.least(length, F.lit(gram_words))
    is_sentinel = F.col("template").isNull()
    candidates = _merge_nearby_diagonals(diagonals, threshold == 1, drift).filter(
        is_sentinel | (F.size("votes") * size / length >= threshold)
    )
    verified = candidates.withColumn(
        "votes", F.filter("votes", lambda vote: vote["genuine"])
    ).withColumns(
        {
            "label": template_value(
                [template.label for template in templates], "string"
            ),
            "start": F.array_min("votes.start").cast("long"),
            "end": (F.array_max("votes.start") + size).cast("long"),
            "similarity": _lcs_length(F.col("votes"), size) / length,
        }
    )
    return verified.filter(is_sentinel | (F.col("similarity") >= threshold))


def _words(text_col: Column) -> Column:
    """Tokenize text, lowercasing only A to Z.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used only for ASCII text.
    """
    is_ascii = F.octet_length(text_col) == F.length(text_col)
    lowered = F.when(is_ascii, F.lower(text_col)).otherwise(
        F.translate(text_col, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def _index(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    """Build an inverted index with a ``(template, place, wording, hash)`` row for every n-gram in the templates."""
    texts = F.lit([template.text for template in templates]).cast("array<string>")
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - gram_words, F.lit(0)))
    ngrams = F.transform(positions, lambda pos: F.slice("words", pos + 1, gram_words))
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(texts).alias("template", "text"))
        .withColumn("words", _words(F.col("text")))
        .select("template", F.posexplode(ngrams).alias("place", "wording"))
        # xxhash64 skips nulls, so a short template hashes the same as an n-gram of its own length.
        .withColumn(
            "hash",
            F.xxhash64(*(F.get("wording", offset) for offset in range(gram_words))),
        )
    )


def _explode_ngrams(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return a row per word position and n-gram size, plus one ``is_end`` sentinel row after the last word."""
    offsets = range(sizes[-1])
    input_df = repartition_if_small(docs.select(doc_id(), text()))
    padded = F.concat(
        _words(F.col("text")), F.array_repeat(F.lit(""), len(offsets))
    ).alias("padded")
    shifted = (
        F.slice("padded", i + 1, F.size("padded") - offsets[-1]).alias(f"word_{i}")
        for i in offsets
    )
    words = [F.col("run")[f"word_{i}"] for i in offsets]
    return (
        input_df.select("doc_id", F.xxhash64("text").alias("variant"), padded)
        .select(
            *_DOCUMENT, F.posexplode_outer(F.arrays_zip(*shifted)).alias("start", "run")
        )
        .select(
            "*",
            F.posexplode(F.array(*(F.xxhash64(*words[:size]) for size in sizes))).alias(
                "kind", "hash"
            ),
        )
        .withColumns(
            {
                "words": F.array(*words),
                "is_end": (words[0] == "") & (F.col("kind") == 0),
            }
        )
    )


def _merge_nearby_diagonals(
    diagonals: DataFrame, requires_exact: Column, drift: int
) -> DataFrame:
    """Keep each diagonal that has the most votes within ``drift`` of it, and merge in all votes from that window."""
    scaled = diagonals.withColumn(
        "spot", F.col("diagonal") * F.when(requires_exact, drift + 1).otherwise(1)
    )
    window = (
        Window.partitionBy(*_DOCUMENT, "template")
        .orderBy("spot")
        .rangeBetween(-drift, drift)
    )
    top_voted = F.max_by("spot", F.struct(F.size("votes"), -F.col("spot"))).over(window)
    merged = scaled.withColumns(
        {
            "strongest": top_voted,
            "votes": F.flatten(F.collect_list("votes").over(window)),
        }
    )
    return merged.filter("spot = strongest")


def _lcs_length(votes: Column, size: Column) -> Column:
    """Return the longest common subsequence length over the word pairs in ``votes`` (Hunt and Szymanski, 1977)."""

    def expand_to_pairs(vote: Column) -> Column:
        def make_pair(offset: Column) -> Column:
            return F.struct(
                (vote["place"] + offset).alias("place"),
                (-vote["start"] - offset).alias("falling"),
            )

        return F.transform(F.sequence(F.lit(0), size - 1), make_pair)

    def update_tails(tails: Column, pair: Column) -> Column:
        """Add ``pair`` to ``tails``, where ``tails[n]`` is the smallest text position ending an ``n + 1``-word match."""
        pos = -pair["falling"]
        updated = F.transform(
            tails,
            lambda end, n: F.when(F.get(tails, n - 1) >= pos, end).otherwise(
                F.least(end, pos)
            ),
        )
        return F.when(F.try_element_at(tails, F.lit(-1)) >= pos, updated).otherwise(
            F.concat(tails, F.array(pos))
        )

    pairs = F.sort_array(
        F.array_distinct(F.flatten(F.transform(votes, expand_to_pairs)))
    )
    return F.size(F.aggregate(pairs, F.array().cast("array<int>"), update_tails))
