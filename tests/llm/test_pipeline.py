import pytest

import corpus_pipeline
from tastemine.llm import queries
from tastemine.scratch import materialize
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    prose,
    make_corpus_with_duplicates,
)

EXTRA_COLUMNS = [
    *CONFLICTING_COLUMNS,
    "kept",
    "n_words",
    "n_removed",
    "rejected_by",
    "component_id",
    "sequence_id",
    "odd.name",
]


@pytest.mark.parametrize(
    "rows", [make_corpus_with_duplicates(), []], ids=["odd", "empty"]
)
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_columns(
    spark, sample_dir, name, stage, rows
):
    docs_df = documents(spark, rows, EXTRA_COLUMNS)
    result_df = materialize(stage(spark, docs_df, sample_dir))
    output_ids = {row.doc_id for row in result_df.collect()}
    if name == "best_fit_packing":
        assert output_ids == {doc_id for doc_id, _ in rows}
    else:
        assert result_df.dtypes == docs_df.dtypes and output_ids <= {
            doc_id for doc_id, _ in rows
        }
        assert {value for row in result_df.collect() for value in row[2:]} <= {
            "other",
            None,
        }


def remove_bytes(text, byte_offsets):
    removed_indices = {
        index
        for offset, index in enumerate(
            i for i, c in enumerate(text) for _ in c.encode()
        )
        if offset in byte_offsets
    }
    return "".join(
        character
        for index, character in enumerate(text)
        if index not in removed_indices
    )


def test_each_stage_matches_reference_on_edge_cases_and_long_documents(
    spark, sample_dir
):
    long_text = prose(1, 60_000)
    rows = [
        *make_corpus_with_duplicates(),
        (1000, long_text),
        (1001, apply_random_edits(long_text, 1, 50)),
        (1002, f"{prose(2, 30_000)} " * 2),
    ]
    docs_df = documents(spark, rows, EXTRA_COLUMNS)
    model = queries.fit_quality_model(spark, sample_dir)
    stage_dfs = (
        stage(spark, docs_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    )
    filtered_df, classified_df, deduplicated_df, trimmed_df, packed_df = stage_dfs

    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if brute_force.passes_rules(row[1])],
    )
    scores = model.probabilities([(text or "").encode() for _, text in rows])
    assert_rows_equal(
        classified_df.select("doc_id", "text"),
        [row for row, score in zip(rows, scores) if score >= 0.7],
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force.near_duplicate_clusters(rows, 80) if row[3]],
    )
    rows_with_offsets = zip(rows, brute_force.find_duplicate_byte_offsets(rows, 50))
    trimmed_rows = [
        (doc_id, remove_bytes(text, removed) if removed else text, removed)
        for (doc_id, text), removed in rows_with_offsets
    ]
    assert_rows_equal(
        trimmed_df.select("doc_id", "text"),
        [
            (doc_id, text)
            for doc_id, text, removed in trimmed_rows
            if text or not removed
        ],
    )
    n_tokens = sum(
        map(
            len,
            brute_force.encode_with_reference_tokenizer([text for _, text in rows], 2),
        )
    )
    assert packed_df.groupBy().sum("length").first()[0] == n_tokens


def test_pipeline_applies_every_stage_end_to_end(spark, sample_dir):
    stage_dfs = [queries.documents(spark, sample_dir)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, filtered, classified, deduplicated, trimmed = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    assert 0.7 * len(raw) < len(classified) <= len(filtered) < len(raw)
    clusters = brute_force.near_duplicate_clusters(classified.items(), 80)
    assert (
        set(deduplicated)
        == {doc_id for doc_id, _, _, is_kept in clusters if is_kept}
        != set(classified)
    )
    for (doc_id, text), removed in zip(
        deduplicated.items(),
        brute_force.find_duplicate_byte_offsets(deduplicated.items(), 50),
    ):
        assert trimmed.get(doc_id, "") == remove_bytes(text, removed)
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()

    token_counts = (
        corpus_pipeline.run(spark, sample_dir).groupBy("doc_id").sum("length").collect()
    )
    assert dict(token_counts) == dict(
        zip(
            trimmed,
            map(len, brute_force.encode_with_reference_tokenizer(trimmed.values(), 2)),
        )
    )


@pytest.mark.parametrize(
    "usable", ["false", "quality = 0"], ids=["no labels", "only bad ones"]
)
def test_classifier_keeps_all_documents_when_a_label_class_is_missing(
    spark, sample_dir, tmp_path, usable
):
    docs_df = queries.documents(spark, sample_dir)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sample_dir}/labels.parquet").filter(usable).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        corpus_pipeline.apply_quality_classifier(spark, docs_df, str(tmp_path)).count()
        == docs_df.count()
    )
