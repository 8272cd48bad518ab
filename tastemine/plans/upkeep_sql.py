"""DuckDB reference queries that recompute the final state of the incremental tables from all events."""

from tastemine.plans.common_sql import (
    LATEST_RATINGS_CTE,
    RATING_LINES_CTE,
    VALID_RATINGS_CTE,
)

_EVENTS = f"""{LATEST_RATINGS_CTE},
updates AS (SELECT * FROM rating_updates WHERE rating BETWEEN 0.5 AND 5),
all_events AS (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM updates)"""

MERGE_RATING_UPDATES = f"""
WITH {_EVENTS},
merged AS (
    SELECT * FROM all_events
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
)
SELECT user_id, movie_id, merged.rating, merged.rated_at,
       CASE WHEN latest.rating IS NULL THEN 'inserted'
            WHEN latest.rating = merged.rating AND latest.rated_at = merged.rated_at THEN 'kept'
            ELSE 'updated' END AS outcome
FROM merged LEFT JOIN latest USING (user_id, movie_id)
"""

REFRESH_MOVIE_MEANS = f"""
WITH {_EVENTS},
touched AS (SELECT DISTINCT delivery, movie_id FROM updates),
states AS (
    SELECT t.delivery, t.movie_id, rating
    FROM touched t JOIN all_events e ON e.movie_id = t.movie_id AND (e.delivery IS NULL OR e.delivery <= t.delivery)
    QUALIFY row_number() OVER (PARTITION BY t.delivery, t.movie_id, user_id ORDER BY rated_at DESC, rating DESC) = 1
)
SELECT delivery, movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM states GROUP BY ALL
"""

_SHARED_SINCE = """gains AS (
    SELECT user_id, movie_id, min(coalesce(delivery::DOUBLE, '-inf'::DOUBLE)) AS since
    FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_updates) GROUP BY ALL
),
shared AS (
    SELECT a.user_id AS src, b.user_id AS dst, list_sort(list(greatest(a.since, b.since))) AS times
    FROM gains a JOIN gains b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY a.user_id, b.user_id
)"""

INCREMENTAL_GRAPH_EDGES = f"""
WITH {_SHARED_SINCE}
SELECT src, dst, times[3]::INT AS delivery, len(times) AS n_common FROM shared WHERE isfinite(times[3])
"""

COMMUNITY_HISTORY_JOB = f"""
WITH RECURSIVE {_SHARED_SINCE},
moments AS (SELECT DISTINCT unnest([delivery::BIGINT - 1, delivery]) AS moment FROM rating_updates),
arcs AS (
    SELECT moment, unnest([src, dst]) AS user_id, unnest([dst, src]) AS neighbor
    FROM (FROM shared WHERE len(times) >= 3) JOIN moments ON times[3] <= moment
),
reached(moment, user_id, origin) AS (
    SELECT moment, user_id, user_id FROM arcs GROUP BY moment, user_id HAVING user_id < min(neighbor)
    UNION
    SELECT moment, neighbor, origin FROM reached JOIN arcs USING (moment, user_id)
),
members AS (SELECT moment, user_id, min(origin) AS id FROM reached GROUP BY ALL)
SELECT later.moment::INT AS delivery, later.id AS community_id,
       ['born', 'grown', 'merged'][least(count(DISTINCT earlier.id), 2) + 1] AS change,
       list_sort(list_distinct(list(earlier.id))) AS previous_ids,
       count(*) AS n_members, count(*) - count(earlier.id) AS n_joined
FROM members later LEFT JOIN members earlier ON earlier.moment = later.moment - 1 AND earlier.user_id = later.user_id
WHERE later.moment IN (SELECT delivery FROM rating_updates)
GROUP BY later.moment, later.id HAVING n_joined > 0 OR count(DISTINCT earlier.id) > 1
"""

REFRESH_USER_WEIGHTS = f"""
WITH {_EVENTS},
moments AS (SELECT DISTINCT delivery, is_after FROM updates, (VALUES (false), (true)) AS sides(is_after)),
states AS (
    SELECT m.delivery, is_after, user_id, movie_id, rating::DECIMAL(9, 6) AS rating
    FROM moments m JOIN all_events e ON e.delivery IS NULL OR e.delivery < m.delivery::BIGINT + is_after::INT
    QUALIFY row_number() OVER (
        PARTITION BY m.delivery, is_after, user_id, movie_id ORDER BY rated_at DESC, e.rating DESC
    ) = 1
),
weights AS (
    SELECT delivery, is_after, a.user_id AS user_a, b.user_id AS user_b, round(corr(a.rating, b.rating), 9) AS weight
    FROM states a JOIN states b USING (delivery, is_after, movie_id) WHERE a.user_id < b.user_id
    GROUP BY ALL HAVING min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
)
SELECT delivery, user_a, user_b,
       max(weight) FILTER (NOT is_after) AS old_weight, max(weight) FILTER (is_after) AS new_weight
FROM weights GROUP BY ALL HAVING old_weight IS DISTINCT FROM new_weight
"""

STREAM_MOVIE_GENDER_MEANS = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, gender, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid JOIN viewers USING (user_id) WHERE gender IS NOT NULL GROUP BY ALL
"""

STREAM_CURRENT_RATINGS = f"""
WITH {RATING_LINES_CTE}
SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, movie_id) AS n_lines
FROM rating_lines
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

STREAM_DAILY_PREDICTION_ERROR = f"""
WITH {_EVENTS},
means AS (SELECT user_id, avg(rating) AS mean FROM latest GROUP BY user_id)
SELECT CASE WHEN rated_at BETWEEN epoch(DATE '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')
            THEN DATE '1970-01-01' + floor(rated_at / 86400)::INT END AS rated_on,
       count(mean) AS n_scored, count(*) - count(mean) AS n_unscored, sqrt(avg(pow(rating - mean, 2))) AS rmse
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM updates) LEFT JOIN means USING (user_id)
GROUP BY rated_on
"""

STREAM_FREQUENT_MOVIE_PAIRS = """
WITH gains AS (SELECT user_id, movie_id, min(rated_at) AS since FROM ratings GROUP BY ALL)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS support,
       list_sort(list(greatest(a.since, b.since)))[12] AS frequent_since
FROM gains a JOIN gains b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 12
"""
