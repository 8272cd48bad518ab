from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemine.llm import convnet, queries
from tastemine.llm.classifier import (
    fit_classifier,
    filter_by_quality_score,
    score_documents,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_parquet_df,
    prose,
    read_stored_rows,
    make_corpus_with_duplicates,
)


def shouted(seed, n_words):
    return prose(seed, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model():
    texts = [(prose if n % 2 else shouted)(n, 40).encode() for n in range(40)]
    return convnet.train(texts, [n % 2 for n in range(40)], steps=40)


def make_labels_df(spark, rows):
    return make_parquet_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_gradients_match_finite_differences():
    net = convnet.ByteConvNet.untrained(0.5)
    text = prose(1, 30).encode()
    net.output[:] = np.random.default_rng(0).normal(0, 0.5, net.output.shape)
    for weight, gradient in zip(
        net.weights(), net.gradients([(next(convnet.tile_text(text)), 1)])
    ):
        index, losses = np.abs(gradient).argmax(), []
        for delta in (1e-4, -2e-4):
            weight.flat[index] += delta
            losses.append(-np.log(net.probabilities([text])[0]))
        weight.flat[index] += 1e-4
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
            gradient.flat[index], rel=0.03
        )


def reference_probability(net, text):
    """Run a naive forward pass over the full text, using an exact set of seen 16-byte windows and a direct convolution."""
    seen, symbols = set(), []
    for position, byte in enumerate(text):
        symbols.append(byte + 256 * (text[position : position + 16] in seen))
        seen.add(text[position : position + 16])
    n_positions = 32 * max(1, -(-len(text) // 32))
    embedded = net.embedding[symbols + [512] * (n_positions + 3 - len(text))]
    conv_output = (
        sum(
            embedded[offset : offset + n_positions] @ net.filters[offset]
            for offset in range(4)
        )
        + net.filter_bias
    )
    pooled = np.tanh(
        [
            conv_output[start : start + 64].max(axis=0)
            for start in range(0, max(n_positions - 32, 1), 32)
        ]
    )
    logit = (
        pooled.mean(axis=0) @ net.output[0]
        + pooled.max(axis=0) @ net.output[1]
        + net.output_bias[0]
    )
    return 1 / (1 + np.exp(-logit))


@pytest.mark.parametrize(
    "bound",
    [None, ("SECTION_BYTES", 64), ("SECTION_BYTES", 2**30), ("_SORTED_PLACES", 5000)],
)
def test_scores_match_reference_forward_pass_regardless_of_size_limits(
    monkeypatch, bound
):
    net = convnet.ByteConvNet.untrained(0.5)
    net.output[:] = np.random.default_rng(1).normal(0, 1, net.output.shape)
    texts = [
        prose(3, 12_000).encode() * 8,
        *((text or "").encode() for _, text in make_corpus_with_duplicates()[::3]),
    ]
    if bound:
        monkeypatch.setattr(convnet, *bound)
    assert len(texts[0]) > 500_000
    assert net.probabilities(texts) == pytest.approx(
        [reference_probability(net, text) for text in texts], abs=1e-6
    )


def test_hash_collisions_do_not_affect_repeat_detection(monkeypatch, model):
    text = prose(4, 600, vocabulary=3).encode()
    monkeypatch.setattr(convnet, "_hashes", lambda low, high: low << np.uint64(62))
    assert model.probabilities([text]) == pytest.approx(
        [reference_probability(model, text)], rel=1e-5
    )


def test_long_text_is_not_truncated(model):
    clean_text = prose(1, 40_000)
    clean_score, noisy_score = model.probabilities(
        [clean_text.encode(), (clean_text + shouted(2, 120_000)).encode()]
    )
    assert clean_score > 0.7 > noisy_score


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = make_corpus_with_duplicates()
    docs = documents(spark, rows)
    scores = [
        float(model.probabilities([(text or "").encode()])[0]) for _, text in rows
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert_rows_equal(
        score_documents(docs, model).select("doc_id", "score"),
        zip((doc_id for doc_id, _ in rows), scores),
    )
    assert filter_by_quality_score(docs, model, 0.7).count() == sum(
        score >= 0.7 for score in scores
    )


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        ([(None, 0), (1, None), (2, 7), (99, 0)], 0.5),
        ([(1, 1)], 0.75),
        ([(1, 1), (1, 0)], 0.25),
    ],
)
def test_edge_case_labels(spark, labels, score):
    fitted_model = fit_classifier(
        documents(spark, [(1, None), (1, None), (2, "text")]),
        make_labels_df(spark, labels),
    )
    assert fitted_model.probabilities([b"", b"any text"]) == pytest.approx(
        [score, score]
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        score_documents(
            docs, fit_classifier(docs, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_stored_rows(sample_dir, "labels", ["doc_id", "quality"])
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (crc32(str(doc_id).encode()) % 4 == 2)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_model, flipped_model = (
        queries.fit_quality_model(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert all(map(np.array_equal, original_model.weights(), flipped_model.weights()))


def test_query_is_accurate_on_held_out_labels(spark, larger_dir):
    labels = dict(read_stored_rows(larger_dir, "labels", ["doc_id", "quality"]))
    rows = queries.quality_scores(spark, larger_dir).collect()
    assert len(rows) == len(read_stored_rows(larger_dir))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9
