"""Test that results are unchanged when some shuffle outputs are lost. All ratings and baskets are synthetic."""

from tastemine.operators.graph.spanning import spanning_edges
from tastemine.operators.recommend.nearest import find_nearest_users
from tests.helpers import assert_survives_executor_loss
from tests.test_nearest import make_ratings_df, make_ratings_with_hot_movies

RATINGS_BY_USER = make_ratings_with_hot_movies(100, 3, [1.0, 3.0, 4.0])


def test_nearest_users_tie_breaking_is_stable_after_executor_loss(spark, tmp_path):
    assert_survives_executor_loss(
        find_nearest_users(make_ratings_df(spark, RATINGS_BY_USER), 3, crowd=20),
        tmp_path,
    )


def test_spanning_edges_are_stable_after_executor_loss(spark, tmp_path):
    assert_survives_executor_loss(
        spanning_edges(make_ratings_df(spark, RATINGS_BY_USER), crowd=20), tmp_path
    )
