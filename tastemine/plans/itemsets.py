"""Baskets, frequent itemsets and association rules. Baskets include every rated item, regardless of rating value."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.jobs.itemsets import frequent_sets
from tastemine.operators.itemsets import baskets, candidates, mining, rules
from tastemine.operators.ratings import MAX_RATING, current_ratings, filter_by_gender
from tastemine.operators.subsets import k_subsets
from tastemine.scratch import materialize
from tastemine.sinks.output import OutputFolder
from tastemine.sinks.reports import itemset_lines
from tastemine.sources.tables import read_table, table_path

# Default minimum support: the number of user baskets that must contain a movie itemset for it to be frequent.
MIN_SUPPORT = 12

_MOVIE_PAIR = {"item_a": "movie_a", "item_b": "movie_b"}


def frequent_movie_sets_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine the raw files for movie itemsets rated by at least 8 male users and write a report.

    Each basket contains the movies rated by one male user. Itemsets of every size are returned with their exact
    support.
    """
    itemsets = frequent_sets(
        spark,
        1,
        table_path(data_dir, "ratings_dat"),
        table_path(data_dir, "users_dat"),
        8,
        output,
    )
    return itemsets.withColumnRenamed("items", "movie_ids")


def frequent_viewer_sets_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine the raw files for sets of female users with at least 5 movies in common and write a report.

    Each basket contains the female users who rated one movie, so ``support`` is the number of movies rated by every
    user in the set.
    """
    itemsets = frequent_sets(
        spark,
        2,
        table_path(data_dir, "ratings_dat"),
        table_path(data_dir, "users_dat"),
        5,
        output,
    )
    return itemsets.withColumnRenamed("items", "user_ids")


def itemset_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of the movie itemsets rated by at least 15 male users, with one line per itemset size."""
    itemsets = mining.frequent_itemsets(
        baskets.movies_by_user(_load_ratings_for_genders(spark, data_dir, "M")), 15
    )
    folder = OutputFolder(spark, output)
    report = folder.write_table("itemset_report", itemset_lines(materialize(itemsets)))
    folder.write_text("itemset_report.txt", report, ["set_size"])
    return report


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies rated by each male user.

    Each basket is a deduplicated array in ascending order. These baskets are used to mine frequent movie itemsets.
    """
    basket_items = _load_ratings_for_genders(spark, data_dir, "M").selectExpr(
        "user_id AS basket_id", "movie_id AS item"
    )
    return baskets.collect_baskets(basket_items).toDF(
        "user_id", "movie_ids", "n_movies"
    )


def movie_rater_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the female users who rated each movie.

    Each basket is a deduplicated array in ascending order. These baskets are used to mine frequent user itemsets.
    """
    basket_items = _load_ratings_for_genders(spark, data_dir, "F").selectExpr(
        "movie_id AS basket_id", "user_id AS item"
    )
    return baskets.collect_baskets(basket_items).toDF("movie_id", "user_ids", "n_users")


def trimmed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune infrequent movies from the baskets, and add each movie's support and each pruned basket's size.

    The minimum support is 12 users. An infrequent movie cannot appear in a frequent itemset, so pruning does not affect
    the mining results.
    """
    pruned_df = baskets.with_basket_size(
        baskets.filter_frequent_items(_load_basket_items(spark, data_dir), MIN_SUPPORT),
        "n_kept",
    )
    return pruned_df.selectExpr(
        "basket_id AS user_id", "item AS movie_id", "support", "n_kept"
    )


def movie_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who rated both movies, for every co-occurring movie pair.

    No support threshold is applied, so the output is quadratic in the size of the largest basket.
    """
    return candidates.pair_supports(
        _load_basket_items(spark, data_dir)
    ).withColumnsRenamed(_MOVIE_PAIR)


def favorite_movie_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all combinations of three movies that a user currently rates five stars.

    The output is cubic in the number of favorites per user.
    """
    favorites = current_ratings(read_table(spark, data_dir, "ratings")).filter(
        F.col("rating") == MAX_RATING
    )
    return k_subsets(
        materialize(favorites), "user_id", "movie_id", ["movie_a", "movie_b", "movie_c"]
    )


def chunk_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie pairs that are locally frequent in any of 10 chunks, flagging those with global support >= 25.

    Users are partitioned into chunks by ID modulo 10, and a pair becomes a candidate if it occurs in at least 2 baskets
    of one chunk. Every pair with at least 25 users meets that threshold, so there are no false negatives.
    """
    return candidates.chunk_candidates(
        _load_basket_items(spark, data_dir), min_support=25
    ).withColumnsRenamed(_MOVIE_PAIR)


def chunk_candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``chunk_candidate_pairs`` to itemsets of every size, showing which candidates are false positives."""
    candidates_df = candidates.levelwise_candidates(
        _load_basket_items(spark, data_dir), min_support=25
    )
    return candidates_df.withColumnRenamed("items", "movie_ids")


def candidate_triple_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact support of each movie triple whose three pairs are all frequent.

    The minimum support is 12 users. By the Apriori property, no other triple can be frequent. Candidates that occur in
    no basket are kept with a support of 0.
    """
    basket_items = _load_basket_items(spark, data_dir)
    frequent_pairs = candidates.pair_supports(basket_items, MIN_SUPPORT).selectExpr(
        "array(item_a, item_b) AS items"
    )
    supports_df = candidates.count_candidates(
        basket_items,
        materialize(candidates.generate_candidates(materialize(frequent_pairs))),
    )
    movie_exprs = (
        f"items[{index}] AS movie_{letter}" for index, letter in enumerate("abc")
    )
    return supports_df.selectExpr(
        *movie_exprs, "support", f"support >= {MIN_SUPPORT} AS frequent"
    )


def closed_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent movie itemsets and flag the maximal ones.

    The minimum support is 12 users. An itemset is closed if no proper superset has the same support, and maximal if no
    proper superset is frequent. All frequent itemsets can be derived from the closed ones.
    """
    itemsets = mining.frequent_itemsets(
        baskets.movies_by_user(read_table(spark, data_dir, "ratings")), MIN_SUPPORT
    )
    return rules.closed_itemsets(materialize(itemsets)).withColumnRenamed(
        "items", "movie_ids"
    )


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre itemsets that occur in at least 25% of user baskets.

    A user's basket contains the genres of all movies they rated. Users with no genres are excluded from the
    denominator.
    """
    basket_items = baskets.genres_by_user(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )
    return mining.common_itemsets(basket_items, Fraction(1, 4)).withColumnRenamed(
        "items", "genre_set"
    )


def movie_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules with at least 60% confidence from the frequent movie itemsets.

    At least 12 users must have rated all movies in a rule. A ``lift`` near 1 means that the confidence only reflects
    the popularity of the consequent.
    """
    ratings = read_table(spark, data_dir, "ratings")
    itemsets = materialize(
        mining.frequent_itemsets(baskets.movies_by_user(ratings), MIN_SUPPORT)
    )
    return rules.association_rules(
        itemsets, ratings.select("user_id").distinct().count(), Fraction(3, 5)
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unrated movies per user from pairwise association rules, each with its antecedent.

    Each pair with a support of at least 12 users yields a rule in both directions. Movies are ranked by the
    highest-confidence rule whose antecedent is in the user's basket.
    """
    recommendations = rules.recommend_by_rules(
        _load_basket_items(spark, data_dir), MIN_SUPPORT, k=5
    )
    return recommendations.withColumnsRenamed(
        {"basket_id": "user_id", "item": "movie_id"}
    )


def cohort_pair_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie pairs rated by at least 8 users of one gender, with absolute and relative support per gender."""
    ratings = _load_ratings_for_genders(spark, data_dir, "F", "M")
    basket_items = materialize(
        ratings.selectExpr(
            "user_id AS basket_id", "movie_id AS item", "gender"
        ).distinct()
    )
    return candidates.cohort_pair_supports(
        basket_items, "gender", {"m": "M", "f": "F"}, 8
    ).withColumnsRenamed(_MOVIE_PAIR)


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(baskets.movies_by_user(read_table(spark, data_dir, "ratings")))


def _load_ratings_for_genders(
    spark: SparkSession, data_dir: str, *genders: str
) -> DataFrame:
    return filter_by_gender(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "viewers"),
        genders,
    )
