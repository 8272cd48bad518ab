import random

import pytest

from tastemine.llm import minhash, queries
from tastemine.llm.minhash import drop_near_duplicates, near_duplicate_classes
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    prose,
    read_stored_rows,
    make_corpus_with_duplicates,
)


def test_clusters_match_brute_force_on_edge_cases(spark):
    long_text = prose(1, 150_000)
    rows = [
        *make_corpus_with_duplicates(),
        (1000, long_text),
        (1001, apply_random_edits(long_text, 1, 500)),
        (1002, f"{long_text[:500_000]} {prose(2, 50_000)}"),
    ]
    assert_rows_equal(
        near_duplicate_classes(documents(spark, rows)),
        brute_force.near_duplicate_clusters(rows, 80),
    )


def test_finds_similar_pairs_that_do_not_involve_group_centre(spark):
    original = prose(1, 300)
    words = prose(2, 104).split()
    texts = [original] * 3 + [
        apply_random_edits(original, n, n % 16) for n in range(120)
    ]
    texts += [
        apply_random_edits(text, 1000 + n, 2) for n, text in enumerate(texts[::3])
    ]
    texts += [" ".join(words[:n]) for n in (104, 89, 76)] + [
        " ".join(words).upper(),
        "Few Words",
        "few  words",
    ]
    rows = list(enumerate(reversed(texts)))
    result = near_duplicate_classes(documents(spark, rows), threshold=0.85)
    assert_rows_equal(result, brute_force.near_duplicate_clusters(rows, 85))


def test_templated_texts_produce_few_candidate_pairs(spark, monkeypatch):
    """Any two of these 1,000 texts are about 63% similar, but fewer than ten of the ~500,000 pairs are near duplicates."""
    rng = random.Random(1)
    words = prose(4, 300).split()
    original_confirm = minhash._NearDuplicateSearch._confirm
    candidate_counts = []
    template = " ".join(word + "x{}" * (i % 15 == 7) for i, word in enumerate(words))
    rows = [(n, template.format(*rng.choices("abc", k=20))) for n in range(1000)]

    def count_and_confirm(search, pairs, sets):
        candidate_counts.append(pairs.count())
        return original_confirm(search, pairs, sets)

    monkeypatch.setattr(minhash._NearDuplicateSearch, "_confirm", count_and_confirm)
    expected = brute_force.near_duplicate_clusters(rows, 85)
    assert_rows_equal(
        near_duplicate_classes(documents(spark, rows), threshold=0.85), expected
    )
    assert not all(is_kept for *_, is_kept in expected) and sum(
        candidate_counts
    ) < 10 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = prose(3, 200)
    docs = documents(
        spark,
        [
            (5, text),
            (2, text),
            (2, text),
            (3, f"{text} more"),
            (7, None),
            (8, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (7,), (8,), (None,)])


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="would miss links"):
        near_duplicate_classes(documents(spark, []), threshold=0.5, sketch_size=8)


def test_query_matches_brute_force(spark, larger_dir):
    expected = brute_force.near_duplicate_clusters(read_stored_rows(larger_dir), 85)
    assert_rows_equal(queries.near_duplicate_classes(spark, larger_dir), expected)
