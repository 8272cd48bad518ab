"""DuckDB reference queries for the rating summaries."""

from tastemine.plans.common_sql import (
    LATEST_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    MOVIE_LINES_CTE,
    RATING_LINES_CTE,
    USER_LINES_CTE,
    VALID_RATINGS_CTE,
)

_RATINGS_WITH_GENDER = f"{VALID_RATINGS_CTE}, gendered AS (SELECT * FROM valid JOIN viewers USING (user_id) WHERE gender IN ('F', 'M'))"

MOVIE_GENDER_MEANS_JOB = f"""
WITH {RATING_LINES_CTE}, {USER_LINES_CTE}
SELECT movie_id, gender, avg(rating)::FLOAT AS avg_rating
FROM rating_lines JOIN user_lines USING (user_id)
GROUP BY ALL
"""

GENRES_GENDER_MEANS_JOB = f"""
WITH {RATING_LINES_CTE}, {USER_LINES_CTE}, {MOVIE_LINES_CTE}
SELECT genres, gender, avg(rating)::FLOAT AS avg_rating
FROM rating_lines JOIN user_lines USING (user_id) JOIN movie_lines USING (movie_id)
GROUP BY ALL
"""

SINGLE_GENRE_GENDER_MEANS = f"""
WITH {_RATINGS_WITH_GENDER}, {MOVIE_GENRES_CTE}
SELECT genre, gender, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM gendered JOIN movie_genres USING (movie_id)
GROUP BY ALL
"""

AGE_AND_OCCUPATION_MEANS = f"""
WITH {VALID_RATINGS_CTE},
joined AS (SELECT * FROM valid JOIN viewers USING (user_id) JOIN movies USING (movie_id) WHERE genres IS NOT NULL),
coded AS (
    SELECT genres, 'age' AS attribute, age AS code, rating FROM joined
    UNION ALL
    SELECT genres, 'occupation', occupation, rating FROM joined
)
SELECT genres, attribute, code, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM coded WHERE code IS NOT NULL
GROUP BY ALL
"""

MOVIE_GENDER_GAP = f"""
WITH {_RATINGS_WITH_GENDER},
means AS (SELECT movie_id, gender, count(*) AS n, avg(rating) AS mean FROM gendered GROUP BY ALL)
SELECT movie_id, f.n AS n_f, m.n AS n_m, f.mean AS avg_f, m.mean AS avg_m, f.mean - m.mean AS gap
FROM means f JOIN means m USING (movie_id)
WHERE f.gender = 'F' AND m.gender = 'M'
"""

TOP_MOVIES_BY_GENDER = f"""
WITH {_RATINGS_WITH_GENDER},
means AS (SELECT gender, movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM gendered GROUP BY ALL)
SELECT gender, (row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC, movie_id))::INT AS rank,
       movie_id, title, n_ratings, avg_rating
FROM means LEFT JOIN movies USING (movie_id)
WHERE n_ratings >= 10
QUALIFY rank <= 5
"""

EXACT_GENRE_AUDIENCE = f"""
WITH {MOVIE_GENRES_CTE}
SELECT genre, gender, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings JOIN viewers USING (user_id) JOIN movie_genres USING (movie_id)
WHERE gender IN ('F', 'M')
GROUP BY ALL
"""

USER_MEAN_RATINGS = f"""
WITH {LATEST_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM latest GROUP BY ALL
"""

CENTERED_RATINGS = f"""
WITH {LATEST_RATINGS_CTE}
SELECT user_id, movie_id, rating,
       rating - avg(rating) OVER (PARTITION BY user_id) AS user_deviation,
       rating - avg(rating) OVER (PARTITION BY movie_id) AS movie_deviation
FROM latest
"""
