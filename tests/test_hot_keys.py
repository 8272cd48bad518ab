"""Test that joins on a hot key holding a third of all rows are split across tasks. All data is synthetic."""

import pytest
from tastemine.operators.itemsets.rules import recommend_by_rules
from tastemine.operators.ratings import center_ratings
from tastemine.operators.skew import skew_safe_semi_join
from tastemine.session import with_aqe_disabled
from tests.helpers import get_executed_plan, work_done

N_ROWS = 30_000


@pytest.fixture(autouse=True)
def like_a_cluster(settings):
    """Simulate cluster-scale data by disabling automatic broadcast joins and scaling down the AQE size thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def ratings(spark):
    return spark.range(N_ROWS).selectExpr(
        "id user_id", "if(id % 3 = 0, 0, id) movie_id", "id % 5 + 1D rating"
    )


def test_center_ratings_uses_skew_join_for_hot_movie(ratings):
    assert "skew=true" in get_executed_plan(center_ratings(ratings))


def test_semi_join_uses_skew_join_when_key_is_hot_on_both_sides(ratings):
    assert "skew=true" in get_executed_plan(
        skew_safe_semi_join(ratings, ratings, "movie_id")
    )


def test_rule_join_distributes_hot_item_across_tasks(spark, tmp_path):
    """Every basket contains the hot item (-1) and one of 40 other items."""
    basket_items = spark.range(N_ROWS).selectExpr(
        "id AS basket_id", "explode(array(-1, id % 40)) AS item"
    )
    recommendations = recommend_by_rules(basket_items, min_support=2, k=20)
    with work_done(spark, tmp_path) as metrics:
        assert with_aqe_disabled(recommendations).count() == 20 * N_ROWS
    assert max(metrics.shuffled) < 20 * N_ROWS / 2
