import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemine.llm import filter_audit, queries, queries_sql
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    make_parquet_df,
    prose,
    make_corpus_with_duplicates,
    write_table,
)

DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    **dict.fromkeys(["text", "lang", "part", "mask", "quality", "digest"], pa.string()),
}
LABEL_COLUMNS = {
    "doc_id": pa.int64(),
    "quality": pa.int32(),
    "toxic": pa.int32(),
    "is_copy": pa.string(),
}


def brute_force_audit(rows, filter_names):
    """Build the expected audit by applying the filters in every order to ``(failed filter names, weight)`` rows."""
    report = []
    for order in permutations(filter_names):
        remaining = rows
        for step, name in enumerate(order, 1):
            removed, remaining = [row for row in remaining if name in row[0]], [
                row for row in remaining if name not in row[0]
            ]
            n_failing = sum(name in row[0] for row in rows)
            n_exclusive = sum(row[0] == [name] for row in rows)
            counts = (
                len(remaining),
                len(removed),
                n_failing - len(removed),
                n_exclusive,
                sum(row[1] or 0 for row in removed),
            )
            report.append((">".join(order), step, *counts, name))
    return [
        (*row[:-1], sum(other[3] for other in report if other[-1] == row[-1]), row[-1])
        for row in report
    ]


def test_removal_step_is_first_failing_filter():
    failure_masks = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 1]], bool)
    orders = np.array([[0, 1, 2], [1, 2, 0], [2, 0, 1]])
    assert filter_audit.removal_steps(failure_masks, orders).tolist() == [
        [3, 3, 3],
        [0, 2, 1],
        [1, 0, 0],
    ]


@pytest.mark.parametrize("names", [["only"], ["short", "loud", "spam", "never"]])
def test_audit_matches_brute_force_for_every_filter_order(spark, names):
    rng = random.Random(1)
    failures = ([name for name in names[:3] if rng.random() < 0.4] for _ in range(300))
    rows = [
        (failed, rng.choice([None, 0, 2**40]), rng.choice(["x", "", None]))
        for failed in failures
    ]
    df = make_parquet_df(
        spark, rows, failed=pa.list_(pa.string()), mask=pa.int64(), part=pa.string()
    )
    filters = {name: F.when(F.array_contains("failed", name), True) for name in names}
    rows_by_group = {
        group: [row for row in rows if (row[2] or "") == group] for group in ("x", "")
    }
    expected = [
        (group, *row)
        for group, group_rows in rows_by_group.items()
        for row in brute_force_audit(group_rows, names)
    ]
    assert_rows_equal(
        filter_audit.audit_filters(
            df, F.col("part"), filters, {"bytes lost": F.col("mask")}
        ),
        expected,
    )


@pytest.mark.parametrize("n_filters", [0, 9])
def test_rejects_too_few_or_too_many_filters(spark, n_filters):
    with pytest.raises(ValueError, match="1 to 8"):
        filter_audit.audit_filters(
            spark.range(1), F.lit(""), {str(n): F.lit(True) for n in range(n_filters)}
        )


def test_query_matches_sql_on_edge_cases(spark, tmp_path):
    unique_words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words[:100] * 2,
            unique_words[:100] * 2 + ["w0"],
        )
    ]
    texts += [
        "ABC" + "🙂" * 97,
        "ABC" + "🙂" * 96,
        "ÀÉÎ",
        "a<b>",
        *"#$%&*|",
        prose(1, 200_000),
        *[prose(2, 250)] * 90,
    ]
    rows = [*make_corpus_with_duplicates(), *enumerate(texts, 1000), (1000, texts[0])]
    docs = [
        (*row, ["en", "de", "", None][i % 4], "other", None, "1", "x")
        for i, row in enumerate(rows)
    ]
    labels = [
        (doc_id, [0, 1, None][i % 3], [1, 0, None, 7][i % 4], "x")
        for i, (doc_id, _) in enumerate(rows[::2] * 2)
    ]
    write_table(tmp_path, "labels", [*labels, (-999, 1, 1, None)], **LABEL_COLUMNS)
    data_dir = write_table(tmp_path, "documents", docs, **DOCUMENT_COLUMNS)
    audit_df = queries.filter_interactions(spark, data_dir)
    assert_matches_sql(audit_df, data_dir, queries_sql.FILTER_INTERACTIONS)
    assert audit_df.count() == 3 * 120 * 5


@pytest.mark.parametrize(
    "docs", [[], [(1, *[None] * 6)]], ids=["no documents", "no labels"]
)
def test_empty_tables(spark, tmp_path, docs):
    write_table(tmp_path, "labels", [], **LABEL_COLUMNS)
    data_dir = write_table(tmp_path, "documents", docs, **DOCUMENT_COLUMNS)
    assert_matches_sql(
        queries.filter_interactions(spark, data_dir),
        data_dir,
        queries_sql.FILTER_INTERACTIONS,
    )


def test_query_matches_sql(spark, larger_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, larger_dir),
        larger_dir,
        queries_sql.FILTER_INTERACTIONS,
    )
