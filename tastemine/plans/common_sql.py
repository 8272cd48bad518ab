"""Common table expressions for the ``*_sql`` modules.

Those modules define a DuckDB reference query for each analysis of the same name, over the data directory's tables. The
queries are written for clarity rather than scale, and the tests compare the Spark results against them.
"""

VALID_RATINGS_CTE = "valid AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5)"

LATEST_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
)"""

RATED_PAIRS_CTE = "rated AS (SELECT DISTINCT user_id, movie_id FROM ratings)"

MOVIE_GENRES_CTE = """movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''
)"""

_INTEGER_PATTERN = "'^[0-9]{1,18}$'"
_DECIMAL_PATTERN = r"'^-?[0-9]{1,18}(\.[0-9]{1,18})?$'"

RATING_LINES_CTE = f"""rating_lines AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS INT) AS rating, try_cast(f[4] AS BIGINT) AS rated_at
    FROM (SELECT line_id, string_split(line, '::') AS f FROM ratings_dat)
    WHERE len(f) = 4 AND f[1] ~ {_INTEGER_PATTERN} AND f[2] ~ {_INTEGER_PATTERN} AND f[3] ~ '^[1-5]$' AND f[4] ~ {_INTEGER_PATTERN}
)"""

USER_LINES_CTE = f"""all_user_lines AS (
    FROM (SELECT line_id, string_split(line, '::') AS f FROM users_dat)
    WHERE len(f) = 5 AND f[1] ~ {_INTEGER_PATTERN} AND f[2] IN ('M', 'F')
),
user_lines AS (
    SELECT try_cast(f[1] AS BIGINT) AS user_id, f[2] AS gender, f, count(*) OVER (PARTITION BY user_id) AS n_lines
    FROM all_user_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
)"""

MOVIE_LINES_CTE = f"""all_movie_lines AS (
    FROM (SELECT line_id, string_split(line, '::') AS f FROM movies_dat)
    WHERE len(f) = 3 AND f[1] ~ {_INTEGER_PATTERN} AND f[3] <> ''
),
movie_lines AS (
    SELECT try_cast(f[1] AS BIGINT) AS movie_id, rtrim(f[2], ' ') AS heading, f[3] AS genres
    FROM all_movie_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)"""

CSV_RATING_LINES_CTE = f"""csv_rating_lines AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating
    FROM (SELECT line_id, string_split(line, ',') AS f FROM ratings_csv)
    WHERE f[1] ~ {_INTEGER_PATTERN} AND f[2] ~ {_INTEGER_PATTERN} AND f[3] ~ {_DECIMAL_PATTERN}
      AND try_cast(f[3] AS DECIMAL(38, 18)) BETWEEN 0.5 AND 5
)"""

CSV_PAIR_LINES_CTE = f"""csv_pair_lines AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id
    FROM (SELECT line_id, string_split(line, ',') AS f FROM test_pairs_csv)
    WHERE f[1] ~ {_INTEGER_PATTERN} AND f[2] ~ {_INTEGER_PATTERN}
)"""

POINT_LINES_CTE = f"""point_lines AS (
    SELECT line_id, file_id, try_cast(f[1] AS DOUBLE) AS f0, try_cast(f[2] AS DOUBLE) AS f1,
           try_cast(f[3] AS DOUBLE) AS f2, try_cast(f[4] AS DOUBLE) AS f3, f[5] AS label
    FROM (SELECT line_id, file_id, string_split(line, ',') AS f FROM specimens_csv)
    WHERE f[1] ~ {_DECIMAL_PATTERN} AND f[2] ~ {_DECIMAL_PATTERN} AND f[3] ~ {_DECIMAL_PATTERN} AND f[4] ~ {_DECIMAL_PATTERN} AND f[5] <> ''
)"""
