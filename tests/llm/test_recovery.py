"""Test that results are unchanged when lost shuffle outputs are recomputed and combined with surviving ones."""

import pytest

from tastemine.llm import bpe, queries
from tastemine.llm.tokenizing import resolve_vocabulary_path
from tests.helpers import assert_survives_executor_loss


def encoded_in_three_hops(spark, data_dir):
    docs_df = queries.documents(spark, data_dir)
    n_bytes = docs_df.selectExpr("sum(octet_length(text))").first()[0]
    return bpe.encode(
        docs_df,
        bpe.read_ranks(resolve_vocabulary_path(queries.RANKS)),
        block_bytes=n_bytes // 15,
        fan_out=2,
    )


@pytest.mark.parametrize(
    "query",
    [encoded_in_three_hops, queries.license_labels, queries.filter_interactions],
)
def test_result_is_unchanged_after_partial_shuffle_loss(
    spark, sample_dir, tmp_path, query
):
    assert_survives_executor_loss(query(spark, sample_dir), tmp_path)
