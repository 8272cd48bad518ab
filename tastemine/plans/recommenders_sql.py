"""DuckDB reference queries for the similarity and neighbour analyses."""

from tastemine.plans.common_sql import (
    CSV_PAIR_LINES_CTE,
    CSV_RATING_LINES_CTE,
    LATEST_RATINGS_CTE,
    RATED_PAIRS_CTE,
)
from tastemine.plans.itemsets_sql import RULE_RECOMMENDATIONS

_TRAIN = """train AS (SELECT * FROM latest ANTI JOIN held_out USING (user_id, movie_id)),
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL),
movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL)"""

_SPLIT = (
    f"{LATEST_RATINGS_CTE}, held_out AS (SELECT DISTINCT * FROM test_pairs), {_TRAIN}"
)

_NO_HOLDOUT_SPLIT = f"{LATEST_RATINGS_CTE}, held_out AS (SELECT * FROM test_pairs WHERE false), {_TRAIN}"

_RAW_SPLIT = f"""{CSV_RATING_LINES_CTE}, {CSV_PAIR_LINES_CTE},
latest AS (SELECT user_id, movie_id, arg_max(rating, line_id) AS rating FROM csv_rating_lines GROUP BY ALL),
held_out AS (SELECT DISTINCT user_id, movie_id FROM csv_pair_lines),
{_TRAIN}"""

_WEIGHTS = """weights AS (
    SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_common, corr(a.rating, b.rating) AS exact_weight,
           round(corr(a.rating, b.rating), 9) AS weight
    FROM train a JOIN train b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id HAVING min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
),
deviations AS (
    SELECT user_id AS neighbor_id, movie_id, rating - user_mean AS deviation FROM train JOIN user_means USING (user_id)
),
raters AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id, movie_id ORDER BY weight DESC, neighbor_id))::INT AS rank
    FROM held_out JOIN weights USING (user_id) JOIN deviations USING (neighbor_id, movie_id)
)"""

# Predicts a rating for every held-out pair, once per row of `settings(k, denominator)`.
_PREDICTIONS = f"""{_WEIGHTS},
sums AS (
    SELECT user_id, movie_id, user_mean, k, denominator, (count(*) FILTER (rank <= k))::INT AS n_neighbors,
           coalesce(sum(exact_weight * deviation) FILTER (rank <= k), 0) AS n,
           coalesce(sum(if(denominator = 'signed', exact_weight, abs(exact_weight))) FILTER (rank <= k), 0) AS d
    FROM held_out JOIN user_means USING (user_id) LEFT JOIN raters USING (user_id, movie_id), settings
    GROUP BY user_id, movie_id, user_mean, k, denominator
),
predictions AS (
    SELECT sums.*, rating AS actual, abs(d) < 1e-9 AND abs(n) < 1e-9 AS fallback,
           CASE WHEN abs(d) >= 1e-9 THEN least(greatest(user_mean + n / d, 0), 5)
                WHEN n >= 1e-9 THEN 5 WHEN n <= -1e-9 THEN 0 ELSE user_mean END AS prediction
    FROM sums LEFT JOIN latest USING (user_id, movie_id)
)"""

_OVERLAPS = f"""{RATED_PAIRS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM rated),
shared AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
           list_sort(list(movie_id)) AS common_movies, a.n - count(*) AS n_only_a, b.n - count(*) AS n_only_b
    FROM sized a JOIN sized b USING (movie_id) WHERE a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.n, b.n
)"""

NEIGHBOR_RECOMMENDER_JOB = f"""
WITH {_RAW_SPLIT}, settings AS (SELECT 4 AS k, 'signed' AS denominator), {_PREDICTIONS}
SELECT user_id, movie_id, prediction, fallback, actual FROM predictions
"""

NEIGHBOR_ERROR_HISTOGRAM = f"""
WITH errors AS (SELECT round(actual - prediction, 9) AS e FROM ({NEIGHBOR_RECOMMENDER_JOB}))
SELECT bucket, (SELECT count(*) FROM errors WHERE e >= low AND e < high) AS n_signed,
       (SELECT count(*) FROM errors WHERE abs(e) >= low AND abs(e) < high) AS n_absolute
FROM (VALUES ('<1', -9, 1), ('[1,2)', 1, 2), ('[2,3)', 2, 3), ('[3,4)', 3, 4), ('>=4', 4, 9)) buckets(bucket, low, high)
"""

NEIGHBOR_COUNT_SWEEP = f"""
WITH {_RAW_SPLIT},
settings AS (SELECT k, unnest(['signed', 'absolute']) AS denominator FROM (SELECT unnest([1, 2, 4, 8, 16]) AS k)),
{_PREDICTIONS}
SELECT k, denominator, count(actual) AS n, count(actual) FILTER (fallback) AS n_fallback,
       sqrt(avg(pow(actual - prediction, 2))) AS rmse
FROM settings LEFT JOIN predictions USING (k, denominator) GROUP BY k, denominator
"""

PREDICTION_TARGETS = f"""
WITH {_RAW_SPLIT}
SELECT user_id, movie_id, movie_mean IS NULL AS fallback, user_mean, rating AS actual
FROM held_out JOIN user_means USING (user_id) LEFT JOIN movie_means USING (movie_id)
LEFT JOIN latest USING (user_id, movie_id)
"""

NEIGHBOR_ERROR_BY_ACTIVITY = f"""
WITH {_RAW_SPLIT}, settings AS (SELECT 4 AS k, 'signed' AS denominator), {_PREDICTIONS},
activities AS (SELECT user_id, if(count(*) >= 20, 'heavy', 'light') AS activity FROM train GROUP BY user_id)
SELECT activity, count(*) AS n, sqrt(avg(pow(actual - prediction, 2))) AS neighbor_rmse,
       sqrt(avg(pow(actual - user_mean, 2))) AS user_mean_rmse
FROM predictions JOIN activities USING (user_id) WHERE actual IS NOT NULL GROUP BY activity
"""

HOLDOUT_TRAINING_SET = (
    f"WITH {_SPLIT} SELECT user_id, movie_id, rating, rated_at FROM train"
)

COLD_START_TEST_PAIRS = f"""
WITH {_SPLIT}
SELECT user_id, movie_id,
       CASE WHEN user_mean IS NOT NULL THEN 'movie' WHEN movie_mean IS NOT NULL THEN 'user' ELSE 'both' END AS missing,
       user_mean AS fallback
FROM test_pairs LEFT JOIN user_means USING (user_id) LEFT JOIN movie_means USING (movie_id)
WHERE user_mean IS NULL OR movie_mean IS NULL
"""

MEAN_BASELINE_RMSE = f"""
WITH {_SPLIT},
truth AS (SELECT * FROM latest SEMI JOIN held_out USING (user_id, movie_id)),
errors AS (
    SELECT 'user_mean' AS method, rating - user_mean AS e FROM truth JOIN user_means USING (user_id)
    UNION ALL SELECT 'movie_mean', rating - movie_mean FROM truth JOIN movie_means USING (movie_id)
    UNION ALL SELECT 'global_mean', rating - (SELECT avg(rating) FROM train) FROM truth
    UNION ALL SELECT unnest(['user_mean', 'movie_mean', 'global_mean']), NULL
)
SELECT method, count(e) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse FROM errors GROUP BY method
"""

USER_OVERLAP_PAIRS = f"WITH {_OVERLAPS} SELECT * FROM shared WHERE n_common >= 2"

APPROXIMATE_SIMILAR_USERS = f"""
WITH {_OVERLAPS}
SELECT user_a, user_b, n_common, n_common / (n_common + n_only_a + n_only_b) AS jaccard
FROM shared WHERE n_common >= 3 AND n_common >= n_only_a + n_only_b
"""

USER_PEARSON_WEIGHTS = f"""
WITH {_SPLIT}, {_WEIGHTS}
SELECT user_id AS user_a, neighbor_id AS user_b, n_common, weight FROM weights WHERE user_id < neighbor_id
"""

MOVIE_PEARSON_WEIGHTS = f"""
WITH {LATEST_RATINGS_CTE}
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common, round(corr(a.rating, b.rating), 9) AS weight
FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id HAVING min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
"""

RANKED_SIMILAR_USERS = f"""
WITH {_SPLIT}, {_WEIGHTS}
SELECT user_id, neighbor_id, weight,
       (row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, neighbor_id))::INT AS rank
FROM weights
"""

NEIGHBORS_OF_TEST_PAIRS = f"""
WITH {_SPLIT}, {_WEIGHTS}
SELECT user_id, movie_id, rank, neighbor_id, weight, deviation FROM raters WHERE rank <= 4
"""

NEIGHBOR_PREDICTIONS_ABSOLUTE = f"""
WITH {_SPLIT}, settings AS (SELECT 4 AS k, 'absolute' AS denominator), {_PREDICTIONS}
SELECT user_id, movie_id, n_neighbors, if(d < 1e-9, user_mean, prediction) AS prediction FROM predictions
"""

MOVIE_NEIGHBOR_PREDICTIONS = f"""
WITH swapped_ratings AS (SELECT movie_id AS user_id, user_id AS movie_id, rating, rated_at FROM ratings),
swapped_pairs AS (SELECT movie_id AS user_id, user_id AS movie_id FROM test_pairs)
SELECT p.movie_id AS user_id, p.user_id AS movie_id, n_neighbors, prediction
FROM (
    WITH ratings AS (FROM swapped_ratings), test_pairs AS (FROM swapped_pairs) FROM ({NEIGHBOR_PREDICTIONS_ABSOLUTE})
) p
"""

NEIGHBOR_TOP_MOVIES = f"""
WITH {_NO_HOLDOUT_SPLIT}, {_WEIGHTS},
nearest AS (
    SELECT * FROM weights WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, neighbor_id) <= 4
),
scores AS (
    SELECT user_id, movie_id, user_mean + sum(weight * deviation) / sum(weight) AS score
    FROM nearest JOIN deviations USING (neighbor_id) JOIN user_means USING (user_id)
    GROUP BY user_id, movie_id, user_mean
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY floor((score + 1e-9) * 1e6) DESC, movie_id))::INT AS rank,
       movie_id, score
FROM scores ANTI JOIN train USING (user_id, movie_id)
QUALIFY rank <= 5
"""

RECOMMENDATION_HIT_RATES = f"""
WITH {_SPLIT},
training_ratings AS (FROM train),
truth AS (SELECT user_id, movie_id, rating FROM latest SEMI JOIN held_out USING (user_id, movie_id)),
offers AS (
    WITH ratings AS (FROM training_ratings)
    SELECT 'neighbors' AS method, user_id, movie_id FROM ({NEIGHBOR_TOP_MOVIES})
    UNION ALL SELECT 'rules', user_id, movie_id FROM ({RULE_RECOMMENDATIONS})
),
judged AS (FROM offers SEMI JOIN truth judges USING (user_id) LEFT JOIN truth USING (user_id, movie_id))
SELECT method, count(DISTINCT user_id) AS n_users, count(movie_id) AS n_recommended, count(rating) AS n_hits,
       count(rating) / nullif(count(movie_id), 0) AS precision,
       count(rating) / (SELECT nullif(count(*), 0) FROM truth) AS recall
FROM (SELECT unnest(['neighbors', 'rules']) AS method) LEFT JOIN judged USING (method) GROUP BY method
"""

UPDATED_USERS_RATINGS = """
WITH updates AS (SELECT * EXCLUDE (delivery) FROM rating_updates WHERE rating BETWEEN 0.5 AND 5)
SELECT user_id, movie_id, rating FROM (FROM ratings WHERE rating BETWEEN 0.5 AND 5 UNION ALL FROM updates)
WHERE user_id IN (SELECT user_id FROM updates)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""
