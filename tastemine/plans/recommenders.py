"""Similarity, rating prediction, recommendation and model evaluation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemine.functions.numbers import round_for_comparison
from tastemine.jobs.inputs import split_records
from tastemine.jobs.recommenders import factor_recommender, neighbor_recommender
from tastemine.operators import similarity
from tastemine.operators.itemsets.rules import recommend_by_rules
from tastemine.operators.ratings import (
    current_ratings,
    distinct_rated_pairs,
    swap_user_and_movie,
    filter_valid_ratings,
)
from tastemine.operators.recommend import evaluation, neighbors
from tastemine.operators.recommend.factors import FactorModel
from tastemine.operators.recommend.holdout import (
    Holdout,
    cold_start_pairs,
    split_ratings,
)
from tastemine.operators.recommend.retrieval import recommend_from_factors
from tastemine.operators.recommend.tastes import taste_clusters
from tastemine.operators.recommend.training import factorize
from tastemine.operators.recommend.tuning import search_parameters
from tastemine.operators.skew import skew_safe_semi_join
from tastemine.plans.itemsets import MIN_SUPPORT
from tastemine.scratch import materialize
from tastemine.session import run_concurrently
from tastemine.sinks.output import OutputFolder
from tastemine.sources.layouts import RATINGS_CSV, TEST_PAIRS_CSV
from tastemine.sources.lines import read_lines
from tastemine.sources.tables import read_table, table_path


def factor_recommender_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run matrix factorization on the raw files and write the test predictions and an error report.

    The test pairs are held out from training. Predictions for cold-start movies fall back to the user's mean, and users
    with no training ratings are omitted.
    """
    return factor_recommender(spark, *_get_raw_csv_paths(data_dir), output)


def neighbor_recommender_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run user-based collaborative filtering on the raw files and write the test predictions and an error report.

    Each prediction is the user's mean, adjusted by the mean-centered ratings of the four most similar users who rated
    the movie. It falls back to the user's mean if there are no such neighbors.
    """
    return neighbor_recommender(spark, *_get_raw_csv_paths(data_dir), output).drop(
        "user_mean"
    )


def neighbor_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-bucket histograms of the neighbor recommender's signed and absolute errors.

    The error is the actual rating minus the prediction, so all overpredictions fall in the first bucket of the signed
    histogram.
    """
    return evaluation.error_histogram(
        neighbors.predict_from_neighbors(_load_raw_holdout(spark, data_dir))
    )


def factor_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factor recommender's error histograms, using the same buckets as ``neighbor_error_histogram``."""
    holdout = _load_raw_holdout(spark, data_dir)
    return evaluation.error_histogram(
        factorize(holdout.train).predict(holdout.targets())
    )


def neighbor_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighbor recommender's test error for 1, 2, 4, 8 and 16 neighbors with both denominators.

    All ten configurations are evaluated on the same pairs. ``n_fallback`` counts the predictions that fall back to the
    user's mean.
    """
    return neighbors.sweep_neighbor_counts(
        _load_raw_holdout(spark, data_dir), [1, 2, 4, 8, 16]
    )


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the factor and neighbor recommenders' errors on the same pairs, segmented by user activity.

    Users with at least 20 training ratings are labelled ``heavy``. The baseline always predicts the user's mean.
    """
    holdout = _load_raw_holdout(spark, data_dir)
    factor_predictions, neighbor_predictions = run_concurrently(
        spark,
        lambda: factorize(holdout.train).predict(holdout.targets()),
        lambda: materialize(neighbors.predict_from_neighbors(holdout)),
    )
    return evaluation.compare_by_activity(
        factor_predictions, neighbor_predictions, heavy_from=20
    )


def holdout_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the current ratings into training and held-out sets, write both, and return the training set.

    All ratings for a test pair are excluded from the training set, so older ratings cannot cause data leakage.
    """
    holdout = _load_holdout(spark, data_dir)
    folder = OutputFolder(spark, output)
    train_df, _ = run_concurrently(
        spark,
        lambda: folder.write_table("training_ratings", holdout.train),
        lambda: folder.write_table("held_out_ratings", holdout.held_out_ratings()),
    )
    return train_df


def cold_start_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows that cannot be scored because the user or movie is absent from the training set.

    ``missing`` is ``user``, ``movie`` or ``both``, and ``fallback`` is the user's training mean, if available.
    Duplicate test rows are preserved.
    """
    return cold_start_pairs(
        _load_holdout(spark, data_dir).train, read_table(spark, data_dir, "test_pairs")
    )


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the mean baselines that a recommender should outperform.

    The baselines predict the user, movie and global training means. ``n`` counts the ratings for which the
    corresponding mean exists.
    """
    return evaluation.baseline_errors(_load_holdout(spark, data_dir))


def user_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs with at least two co-rated movies, along with those movies.

    All ratings are included, even null ones. ``n_only_a`` and ``n_only_b`` count the movies rated by only one of the
    two users.
    """
    return similarity.basket_overlaps(
        materialize(distinct_rated_pairs(read_table(spark, data_dir, "ratings")))
    )


def approximate_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with at least three co-rated movies and a Jaccard similarity of at least 0.5.

    Popular movies are not used as join keys, and a compact bitmap of each user's movies prunes most candidate pairs
    during the join. This avoids computing most of the full overlap table without introducing false negatives.
    """
    return similarity.jaccard_pairs(
        distinct_rated_pairs(read_table(spark, data_dir, "ratings"))
    )


def user_pearson_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write user-user similarity weights from the training ratings.

    Each weight is the Pearson correlation over at least two co-rated movies. A pair has no weight if either user's
    ratings of those movies have zero variance.
    """
    weights = similarity.pearson_weights(_load_holdout(spark, data_dir).train)
    return OutputFolder(spark, output).write_table(
        "user_weights", _with_rounded_weight(weights)
    )


def movie_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-item similarity weights from the current ratings.

    Each weight is the Pearson correlation over at least two users who rated both movies. A pair has no weight if either
    movie's ratings from those users have zero variance.
    """
    return _with_rounded_weight(
        similarity.pearson_weights(_load_current_ratings(spark, data_dir), of="movie")
    )


def ranked_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's neighbors by descending similarity.

    Uses the same weights as ``user_pearson_weights``, with each pair in both directions. Zero and negative weights are
    kept and rank last.
    """
    return neighbors.rank_neighbors(
        neighbors.neighbor_weights(_load_holdout(spark, data_dir).train)
    )


def neighbors_of_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most similar users who rated the movie in each test pair, to explain its prediction.

    ``deviation`` is the difference between the neighbor's rating of the movie and their mean rating.
    """
    holdout = _load_holdout(spark, data_dir, with_times=False)
    return _with_rounded_weight(
        neighbors.find_nearest_raters(holdout.train, holdout.test)
    )


def neighbor_predictions_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based predictions with the standard formula, which normalizes by the sum of absolute weights.

    This prevents positive and negative weights from cancelling in the denominator and producing extreme predictions.
    """
    predictions = neighbors.predict_from_neighbors(
        _load_holdout(spark, data_dir), denominators=["absolute"]
    )
    return predictions.select("user_id", "movie_id", "n_neighbors", "prediction")


def movie_neighbor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based predictions: the movie's mean, adjusted by the user's ratings of the four most similar movies.

    This is ``neighbor_predictions_absolute`` with users and movies swapped, so it covers every test pair whose movie
    has training ratings, even if the user has none.
    """
    predictions = neighbors.predict_from_neighbors(
        _load_holdout(spark, data_dir).transposed(), denominators=["absolute"]
    )
    return swap_user_and_movie(predictions).select(
        "user_id", "movie_id", "n_neighbors", "prediction"
    )


def neighbor_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unrated movies per user, based on their four nearest neighbors.

    Only neighbors with a positive weight are used. ``score`` is the predicted rating and is not clipped to the rating
    scale.
    """
    return neighbors.recommend_from_neighbors(
        _load_current_ratings(spark, data_dir), k=5
    )


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the top five neighbor-based and rule-based recommendations against each user's held-out movies.

    Rating error is a poor measure of ranking quality, so both methods are fit on the training ratings and evaluated by
    precision and recall.
    """
    holdout = _load_holdout(spark, data_dir)

    def evaluate(method: str, recommendations: DataFrame) -> DataFrame:
        return evaluation.hit_rates(recommendations, holdout.held_out_ratings()).select(
            F.lit(method).alias("method"), "*"
        )

    basket_items = holdout.train.selectExpr("user_id AS basket_id", "movie_id AS item")
    neighbor_recs, rule_recs = run_concurrently(
        spark,
        lambda: neighbors.recommend_from_neighbors(holdout.train, k=5),
        lambda: recommend_by_rules(basket_items, MIN_SUPPORT, k=5).selectExpr(
            "basket_id AS user_id", "item AS movie_id"
        ),
    )
    return evaluate("neighbors", neighbor_recs).union(evaluate("rules", rule_recs))


def factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the factor model on the training ratings, save it, and return the saved factors.

    Each user and movie has a vector of five latent factors, and their dot product is the predicted rating. Use
    ``FactorModel.load`` to load the saved table for scoring.
    """
    return _fit_and_persist_model(
        _load_holdout(spark, data_dir).train, OutputFolder(spark, output)
    ).table


def factor_top_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a factor model on all current ratings, then write each user's top ten unrated movies.

    ``score`` is the dot product of the user and movie factors and is not clipped to the rating scale.
    """
    ratings = _load_current_ratings(spark, data_dir)
    folder = OutputFolder(spark, output)
    return folder.write_table(
        "recommendations",
        recommend_from_factors(_fit_and_persist_model(ratings, folder), ratings, k=10),
    )


def folded_in_user_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a factor model, then fold in the new and existing users that appear in the rating updates.

    Movie factors are held fixed, so new users can be scored without retraining. ``n_ratings`` counts a user's current
    ratings of movies in the model.
    """
    folder = OutputFolder(spark, output)
    model = _fit_and_persist_model(_load_current_ratings(spark, data_dir), folder)
    updates = filter_valid_ratings(read_table(spark, data_dir, "rating_updates")).drop(
        "delivery"
    )
    existing_ratings = skew_safe_semi_join(
        read_table(spark, data_dir, "ratings"), updates, "user_id"
    )
    return folder.write_table(
        "folded_in_users",
        model.fold_in(current_ratings(existing_ratings.unionByName(updates))),
    )


def factor_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over two ranks and three regularization values, and flag the model with the lowest test error.

    A training error far below the test error indicates overfitting. ``baseline_rmse`` is the error of always predicting
    the user's mean.
    """
    return search_parameters(
        _load_holdout(spark, data_dir), ranks=[5, 10], regularizations=[0.01, 0.1, 0.3]
    )


def movie_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies into twelve clusters by latent factors and label each with its most distinctive genres.

    Uses stronger regularization than the prediction model, since the factors of movies with few ratings would otherwise
    be dominated by noise.
    """
    model = factorize(_load_current_ratings(spark, data_dir), regularization=0.1)
    return taste_clusters(model, read_table(spark, data_dir, "movies"), k=12)


def _get_raw_csv_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "ratings_csv"), table_path(data_dir, "test_pairs_csv")


def _load_raw_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    ratings, test_pairs = (
        read_lines(spark, path) for path in _get_raw_csv_paths(data_dir)
    )
    return split_records(
        RATINGS_CSV.records(ratings), TEST_PAIRS_CSV.records(test_pairs)
    )


def _load_holdout(
    spark: SparkSession, data_dir: str, with_times: bool = True
) -> Holdout:
    ratings = current_ratings(read_table(spark, data_dir, "ratings"))
    return split_ratings(
        ratings if with_times else ratings.drop("rated_at"),
        read_table(spark, data_dir, "test_pairs"),
    )


def _load_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        current_ratings(read_table(spark, data_dir, "ratings")).drop("rated_at")
    )


def _fit_and_persist_model(ratings: DataFrame, folder: OutputFolder) -> FactorModel:
    factorize(ratings, store=partial(folder.write_table, "factors"))
    return FactorModel.load(folder.spark, folder.path("factors"))


def _with_rounded_weight(df: DataFrame) -> DataFrame:
    return df.withColumn("weight", round_for_comparison(F.col("weight")))
