"""DuckDB reference queries for the graph structure analyses."""

from tastemine.plans.common_sql import (
    LATEST_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    RATED_PAIRS_CTE,
    VALID_RATINGS_CTE,
)

_EDGES_CTE = f"""{RATED_PAIRS_CTE},
edges AS (
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS n_common
    FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id HAVING count(*) >= 3
),
arcs AS (SELECT src AS user_id, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges)"""

_MEMBERS_CTE = f"""{_EDGES_CTE},
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM arcs GROUP BY user_id HAVING user_id < min(neighbor)
    UNION
    SELECT neighbor, origin FROM reached JOIN arcs USING (user_id)
),
members AS (SELECT user_id, min(origin) AS community_id FROM reached GROUP BY user_id)"""

CO_RATING_GRAPH = f"WITH {_EDGES_CTE} SELECT * FROM edges"

VERTEX_DEGREES = f"""
WITH {_EDGES_CTE}
SELECT user_id, count(*) AS degree, list(neighbor ORDER BY neighbor) AS neighbor_ids FROM arcs GROUP BY user_id
"""

VERTEX_TRIANGLES = f"""
WITH {_EDGES_CTE},
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS user_id
    FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = a.src AND c.dst = b.dst
)
SELECT user_id, degree, coalesce(n, 0) AS n_triangles,
       CASE WHEN degree = 1 THEN 0 ELSE n_triangles / (degree * (degree - 1) / 2) END AS coefficient
FROM (SELECT user_id, count(*) AS degree FROM arcs GROUP BY ALL)
LEFT JOIN (SELECT user_id, count(*) AS n FROM corners GROUP BY ALL) USING (user_id)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_MEMBERS_CTE}
SELECT *, count(*) OVER (PARTITION BY community_id) AS n_members FROM members
"""

ARTICULATION_USERS = f"""
WITH RECURSIVE {_MEMBERS_CTE},
lowest(absent, user_id, origin) USING KEY (absent, user_id) AS (
    SELECT user_id, neighbor, neighbor FROM arcs
    UNION ALL
    SELECT offer.absent, neighbor, min(offer.origin)
    FROM lowest offer JOIN arcs USING (user_id)
    LEFT JOIN recurring.lowest known ON known.absent = offer.absent AND known.user_id = neighbor
    WHERE neighbor <> offer.absent AND (offer.origin < known.origin) IS NOT FALSE GROUP BY offer.absent, neighbor
),
parts AS (SELECT absent AS user_id, count(*) AS n FROM lowest GROUP BY absent, origin)
SELECT user_id, community_id, count(*) AS n_parts, (sum(n) - max(n))::BIGINT AS n_cut_off
FROM parts JOIN members USING (user_id) GROUP BY ALL HAVING n_parts > 1
"""

_CORE_COUNTS_SQL = """SELECT *, bool_and(least(n_movies, n_raters) >= 5) OVER () AS settled
    FROM (
        SELECT user_id, movie_id, rating, count(*) OVER (PARTITION BY user_id) AS n_movies,
               count(*) OVER (PARTITION BY movie_id) AS n_raters
        FROM {}
    )"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE {LATEST_RATINGS_CTE},
peeled AS (
    {_CORE_COUNTS_SQL.format("latest")}
    UNION ALL
    {_CORE_COUNTS_SQL.format("(FROM peeled WHERE NOT settled AND least(n_movies, n_raters) >= 5)")}
)
SELECT * EXCLUDE (settled) FROM peeled WHERE settled
"""

COMMUNITY_REPORT = f"""
WITH RECURSIVE {_MEMBERS_CTE}
SELECT community_id, count(*) AS n_members, '[' || string_agg(user_id, ',' ORDER BY user_id) || ']' AS line
FROM members GROUP BY community_id
"""

COMMUNITY_GENRE_PROFILE = f"""
WITH RECURSIVE {_MEMBERS_CTE}, {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
favorites AS (
    SELECT community_id, genre AS top_genre
    FROM members JOIN valid USING (user_id) JOIN movie_genres USING (movie_id) GROUP BY community_id, genre
    QUALIFY row_number() OVER (PARTITION BY community_id ORDER BY count(*) DESC, genre) = 1
)
SELECT community_id, count(DISTINCT user_id) AS n_members, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       top_genre
FROM members LEFT JOIN valid USING (user_id) LEFT JOIN favorites USING (community_id) GROUP BY ALL
"""

PARTITION_MODULARITY = f"""
WITH RECURSIVE {_MEMBERS_CTE},
grouped AS (
    SELECT user_id, unnest(['component', 'gender', 'age', 'occupation']) AS grouped_by,
           unnest([community_id::TEXT, gender, age::TEXT, occupation::TEXT]) AS label
    FROM members LEFT JOIN viewers USING (user_id)
),
vertices AS (
    SELECT a.grouped_by, a.label, count(*) AS degree, count(*) FILTER (a.label IS NOT DISTINCT FROM b.label) AS inside
    FROM arcs JOIN grouped a USING (user_id) JOIN grouped b ON b.user_id = neighbor AND b.grouped_by = a.grouped_by
    GROUP BY a.grouped_by, a.label, a.user_id
),
terms AS (
    SELECT grouped_by, sum(inside) / ends - pow(sum(degree) / ends, 2) AS term,
           sum(degree * degree) / pow(ends, 2) AS own_pairs
    FROM vertices, (SELECT count(*) AS ends FROM arcs) GROUP BY grouped_by, label, ends
)
SELECT grouped_by, count(term) AS n_groups, sum(term) AS modularity, sum(term + own_pairs) AS pair_modularity
FROM (SELECT unnest(['component', 'gender', 'age', 'occupation']) AS grouped_by) LEFT JOIN terms USING (grouped_by)
GROUP BY grouped_by
"""
