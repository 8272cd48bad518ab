"""DuckDB reference queries for the ingestion, audit and export plans."""

from tastemine.plans.common_sql import (
    CSV_PAIR_LINES_CTE,
    CSV_RATING_LINES_CTE,
    LATEST_RATINGS_CTE,
    MOVIE_LINES_CTE,
    POINT_LINES_CTE,
    RATING_LINES_CTE,
    USER_LINES_CTE,
    VALID_RATINGS_CTE,
)

LOAD_RATINGS_DAT = f"""
WITH {RATING_LINES_CTE}
SELECT line_id, CASE WHEN line = '' THEN 'blank' WHEN user_id IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       user_id, movie_id, rating, rated_at
FROM ratings_dat LEFT JOIN rating_lines USING (line_id)
"""

LOAD_USERS_DAT = f"""
WITH {USER_LINES_CTE}
SELECT user_id, gender,
       CASE WHEN f[3] ~ '^[0-9]{{1,9}}$' THEN f[3]::INT END AS age,
       CASE WHEN f[4] ~ '^[0-9]{{1,9}}$' THEN f[4]::INT END AS occupation,
       nullif(f[5], '') AS zip, n_lines
FROM user_lines
"""

LOAD_MOVIES_DAT = f"""
WITH {MOVIE_LINES_CTE},
dated AS (SELECT *, right(heading, 7) ~ ' [(][0-9]{{4}}[)]' AS has_year FROM movie_lines)
SELECT movie_id, CASE WHEN has_year THEN left(heading, -7) ELSE heading END AS title,
       CASE WHEN has_year THEN left(right(heading, 5), 4)::INT END AS release_year,
       genres, list_sort(list_distinct([g FOR g IN string_split(genres, '|') IF g <> ''])) AS genre_list
FROM dated
"""

LOAD_HEADERED_CSV = f"""
WITH {CSV_RATING_LINES_CTE}, {CSV_PAIR_LINES_CTE},
all_lines AS (
    SELECT 'ratings_csv' AS source, * FROM ratings_csv LEFT JOIN csv_rating_lines USING (line_id)
    UNION ALL BY NAME
    SELECT 'test_pairs_csv' AS source, * FROM test_pairs_csv LEFT JOIN csv_pair_lines USING (line_id)
),
judged AS (
    SELECT *, CASE WHEN line = arg_min(line, line_id) OVER (PARTITION BY source) THEN 'header'
                   WHEN line = '' THEN 'blank' WHEN user_id IS NULL THEN 'malformed' ELSE 'ok' END AS status
    FROM all_lines
)
SELECT source, line_id, status, if(status = 'ok', user_id, NULL) AS user_id,
       if(status = 'ok', movie_id, NULL) AS movie_id, if(status = 'ok', rating, NULL) AS rating
FROM judged
"""

LOAD_SPECIMENS_CSV = f"WITH {POINT_LINES_CTE} SELECT * FROM point_lines"

_LINE_COUNTS = """
SELECT '{source}' AS source, count(*) AS n_lines, count(usable.line_id) AS n_ok, count(*) FILTER (line = '') AS n_blank,
       n_lines - n_ok - n_blank AS n_malformed,
       min(raw.line_id) FILTER (usable.line_id IS NULL AND line <> '') AS first_malformed
FROM {source} raw LEFT JOIN {usable} usable ON usable.line_id = raw.line_id
"""

RAW_LINE_AUDIT = f"""
WITH {RATING_LINES_CTE}, {USER_LINES_CTE}, {MOVIE_LINES_CTE}, {CSV_RATING_LINES_CTE}, {CSV_PAIR_LINES_CTE}, {POINT_LINES_CTE}
{_LINE_COUNTS.format(source="ratings_dat", usable="rating_lines")}
UNION ALL {_LINE_COUNTS.format(source="users_dat", usable="all_user_lines")}
UNION ALL {_LINE_COUNTS.format(source="movies_dat", usable="all_movie_lines")}
UNION ALL {_LINE_COUNTS.format(source="ratings_csv", usable="csv_rating_lines")}
UNION ALL {_LINE_COUNTS.format(source="test_pairs_csv", usable="csv_pair_lines")}
UNION ALL {_LINE_COUNTS.format(source="specimens_csv", usable="point_lines")}
"""

RATINGS_INTEGRITY_AUDIT = """
SELECT 'rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'bad_rating', count(*) FILTER (isnan(rating) OR rating NOT BETWEEN 0.5 AND 5) FROM ratings
UNION ALL SELECT 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pairs', count(*) FROM (SELECT 1 FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'unknown_user', count(*) FROM ratings ANTI JOIN viewers USING (user_id)
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'thin_users', count(*)
FROM (SELECT 1 FROM ratings GROUP BY user_id HAVING count(DISTINCT movie_id) < 20)
"""

ENRICHED_RATINGS = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, rating, rated_at, gender, age, occupation, title, genres
FROM valid JOIN viewers USING (user_id) JOIN movies USING (movie_id)
"""

SORTED_RATINGS_EXPORT = f"""
WITH {LATEST_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY movie_id, rating DESC, user_id) AS row_no, movie_id, rating, user_id FROM latest
"""
