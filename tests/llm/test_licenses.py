"""Tests for license detection. The documents, copyright lines and modified license notices are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemine.llm import licenses, queries, queries_sql
from tastemine.llm.license_texts import NOTICES, Template
from tests.helpers import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    prose,
    make_corpus_with_duplicates,
    write_table,
)

MIT = " ".join(next(notice.text for notice in NOTICES if notice.label == "mit").split())


def split_words(text):
    return re.findall(licenses.WORD, (text or "").encode().lower().decode())


def longest_chain(pairs):
    chain_lengths = {}
    for template_pos, doc_pos in sorted(pairs):
        chain_lengths[template_pos, doc_pos] = 1 + max(
            (
                n
                for (t, d), n in chain_lengths.items()
                if t < template_pos and d < doc_pos
            ),
            default=0,
        )
    return max(chain_lengths.values())


def brute_force_spans(text, template, gram_words, drift):
    words = split_words(text)
    template_words = split_words(template.text)
    votes = defaultdict(list)
    ngram_size = min(gram_words, len(template_words))
    max_drift = drift * (template.min_similarity < 1)
    for start in range(len(words)):
        for template_pos in range(len(template_words) - ngram_size + 1):
            if (
                words[start : start + ngram_size]
                == template_words[template_pos : template_pos + ngram_size]
            ):
                votes[start - template_pos].append((template_pos, start))
    for diagonal in votes:
        neighbors = [
            other for other in sorted(votes) if abs(other - diagonal) <= max_drift
        ]
        pairs = {
            (template_pos + n, start + n)
            for other in neighbors
            for template_pos, start in votes[other]
            for n in range(ngram_size)
        }
        if max(neighbors, key=lambda other: len(votes[other])) == diagonal:
            if (
                similarity := longest_chain(pairs) / len(template_words)
            ) >= template.min_similarity:
                yield min(doc_pos for _, doc_pos in pairs), max(
                    doc_pos for _, doc_pos in pairs
                ) + 1, similarity


@pytest.mark.parametrize("gram_words, drift", [(2, 3), (3, 12), (4, 0)])
def test_spans_match_brute_force(spark, gram_words, drift):
    rng = random.Random(gram_words)
    templates = [
        Template(f"t{n}", prose(n, size, 4), threshold)
        for n, (size, threshold) in enumerate([(30, 0.6), (14, 0.8)])
    ]
    templates += [
        Template("one", "rare"),
        Template("twice", "w0 w0"),
        Template("five", prose(5, 5, 2)),
    ]
    variants = [
        apply_random_edits(rng.choice(templates[:2]).text, n, n % 6) for n in range(40)
    ]
    rows = [
        (n, f"{prose(n, n, 3)} {variant} RARE {variant * (n % 2)} {prose(-n, 30, 2)}")
        for n, variant in enumerate(variants)
    ]
    expected = [
        (doc_id, template_id, template.label, *span)
        for doc_id, text in rows
        for template_id, template in enumerate(templates)
        for span in brute_force_spans(text, template, gram_words, drift)
    ]
    assert any(row[-1] < 1 for row in expected)
    assert_rows_equal(
        licenses.license_spans(documents(spark, rows), templates, gram_words, drift),
        expected,
    )


def test_edited_notice_matches_only_when_diagonals_are_merged(spark):
    edited_notice = (
        MIT.replace("this software", "the Acme Widget Kit")
        .replace("merge, ", "")
        .replace("permit", "let any")
    )
    docs = documents(
        spark, [(1, f"{prose(1, 50)} {edited_notice.upper()} {prose(2, 50)}")]
    )
    [span] = licenses.license_spans(docs).collect()
    assert (span.label, span.start, span.end) == (
        "mit",
        50,
        50 + len(split_words(edited_notice)),
    ) and 0.9 < span.similarity < 1
    assert licenses.license_spans(docs, drift=0).isEmpty()


def test_out_of_order_ngrams_do_not_match(spark):
    template = Template("halves", "a b c d e f g h i j", 0.8)
    docs = documents(spark, [(1, "f g h i j a b c d e"), (2, "a b c d e x f g h i j")])
    assert_rows_equal(
        licenses.license_spans(docs, [template]).select("doc_id", "similarity"),
        [(2, 1.0)],
    )


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *words: original_xxhash64(*map(F.length, words))
    )
    docs = documents(spark, [(1, "any lights returned"), (2, "all rights reserved")])
    assert_rows_equal(
        licenses.license_spans(docs).select("doc_id", "label"), [(2, "reserved")]
    )


def test_large_index_uses_shuffle_join_with_same_result(spark, monkeypatch):
    docs = documents(spark, [(1, f"CC BY-SA. {MIT}"), (2, None)])
    monkeypatch.setattr(licenses, "BROADCAST_WORDS", 10)
    report_df = licenses.license_report(docs)
    assert "Broadcast" not in get_executed_plan(report_df)
    n_words = 3 + len(split_words(MIT))
    assert_rows_equal(
        report_df,
        [
            (1, n_words, 1, 0, 0, "cc-by", "cc-by,cc-by-sa,mit", 1.0),
            (2, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_query_matches_sql_on_edge_cases(spark, tmp_path):
    texts = [
        "cc",
        "CC_BY",
        "cc cc by by cc-by",
        "ccby",
        "cc é by",
        "cc by",
        "all rights",
        "All\x00Rights\nRESERVED",
    ]
    texts += [
        "general publİc license",
        "É General Public License",
        f"{prose(1, 200_000)} cc by",
        "cc by " * 20_000,
    ]
    rows = [
        *make_corpus_with_duplicates(),
        *enumerate(texts),
        *[(7000, "cc by")] * 3,
        (None, "cc by"),
        (None, "x cc by"),
    ]
    columns = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "labels", "hash", "start", "variant"], pa.string()),
    }
    data_dir = write_table(
        tmp_path, "documents", [(*row, "a", None, "b", None) for row in rows], **columns
    )
    report_df = queries.license_labels(spark, data_dir)
    assert_matches_sql(
        report_df.drop("labels", "score"), data_dir, queries_sql.LICENSE_PHRASE_PLACES
    )


def test_empty_table_and_no_templates(spark):
    assert licenses.license_report(documents(spark, [])).collect() == []
    assert_rows_equal(
        licenses.license_report(documents(spark, [(1, "cc by")]), [], []),
        [(1, 2, 0, None, None, "", "", 0.0)],
    )


def test_query_matches_sql_in_one_scan_without_python_udfs(spark, larger_dir):
    report_df = queries.license_labels(spark, larger_dir)
    assert_matches_sql(
        report_df.drop("labels", "score"), larger_dir, queries_sql.LICENSE_PHRASE_PLACES
    )
    rows = report_df.collect()
    plan = get_executed_plan(report_df).partition("Initial Plan")[0]
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(row.score == bool(row.labels) for row in rows)
    assert {row.labels for row in rows} >= {
        "",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl",
        "mit",
        "reserved",
    }
    assert plan.count("FileScan") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
