"""Build baskets from ratings, with one row per basket item so that baskets of any size can be shuffled and joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemine.functions.catalogue import genre_list
from tastemine.operators.skew import aggregate_for_skew_join, collect_sorted_lists
from tastemine.scratch import materialize
from tastemine.session import repartition_for_workload

# Movies with more ratings than this get their genres by broadcast join, to avoid shuffling their ratings to one task.
POPULAR_MOVIE_THRESHOLD = 100_000


def movies_by_user(ratings: DataFrame) -> DataFrame:
    """Return ``(basket_id, item)`` entries with one basket per user, containing the movies they rated."""
    return ratings.selectExpr("user_id AS basket_id", "movie_id AS item").distinct()


def users_by_movie(ratings: DataFrame) -> DataFrame:
    """Return ``(basket_id, item)`` entries with one basket per movie, containing the users who rated it."""
    return ratings.selectExpr("movie_id AS basket_id", "user_id AS item").distinct()


def genres_by_user(
    ratings: DataFrame, movies: DataFrame, popular: int = POPULAR_MOVIE_THRESHOLD
) -> DataFrame:
    """Return entries with one basket per user, containing their movies' genres. Both inputs are read several times."""
    ratings, n_rows = ratings.select("user_id", "movie_id"), ratings.count()
    genres = movies.select("movie_id", genre_list("genres").alias("genres"))
    hot_movies = F.broadcast(
        materialize(
            ratings.groupBy("movie_id").count().filter(F.col("count") > popular)
        )
    )
    hot_ratings = ratings.join(
        F.broadcast(genres.join(hot_movies, "movie_id", "left_semi")), "movie_id"
    )
    cold_ratings = repartition_for_workload(
        ratings.join(hot_movies, "movie_id", "left_anti"), "movie_id", n_rows=n_rows
    ).join(genres, "movie_id")
    entries = hot_ratings.union(cold_ratings).selectExpr(
        "user_id AS basket_id", "explode(genres) AS item"
    )
    return repartition_for_workload(entries, *entries.columns, n_rows=n_rows).distinct()


def collect_baskets(entries: DataFrame) -> DataFrame:
    """Return ``(basket_id, items, n_items)`` with each basket as an ascending array. The input may have duplicates."""
    return collect_sorted_lists(entries, "basket_id", "item", "items").withColumn(
        "n_items", F.size("items").cast("bigint")
    )


def item_supports(entries: DataFrame, min_support: int) -> DataFrame:
    """Return ``(item, support)`` for items that occur in at least ``min_support`` baskets."""
    return aggregate_for_skew_join(
        entries, ["item"], F.count("*").alias("support")
    ).filter(F.col("support") >= min_support)


def filter_frequent_items(entries: DataFrame, min_support: int) -> DataFrame:
    """Keep the entries of frequent items and add their ``support``. No other item can be in a frequent itemset."""
    return entries.join(item_supports(entries, min_support), "item")


def with_basket_size(entries: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the number of entries in each row's basket."""
    return entries.join(
        aggregate_for_skew_join(entries, ["basket_id"], F.count("*").alias(output_col)),
        "basket_id",
    )
