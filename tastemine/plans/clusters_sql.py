"""DuckDB reference queries for the centroid and nearest-neighbour analyses."""

_POINTS_CTE = """points AS (
    SELECT * FROM specimens WHERE isfinite(f0) AND isfinite(f1) AND isfinite(f2) AND isfinite(f3)
)"""
_FEATURE_MEANS_SQL = "avg(f0) AS f0, avg(f1) AS f1, avg(f2) AS f2, avg(f3) AS f3"
_DISTANCE_SQL = "round(sqrt(pow(a.f0 - b.f0, 2) + pow(a.f1 - b.f1, 2) + pow(a.f2 - b.f2, 2) + pow(a.f3 - b.f3, 2)), 9)"

LABEL_CENTROIDS = f"""
WITH {_POINTS_CTE}, centers AS (SELECT label, {_FEATURE_MEANS_SQL} FROM points GROUP BY label)
SELECT label, count(*) AS n, b.f0 AS c0, b.f1 AS c1, b.f2 AS c2, b.f3 AS c3, max({_DISTANCE_SQL}) AS radius
FROM points a JOIN centers b USING (label) GROUP BY ALL
"""

CLOSEST_CENTROID_PAIRS = f"""
WITH {_POINTS_CTE},
centers AS (SELECT min(point_id) AS id, {_FEATURE_MEANS_SQL} FROM points WHERE label IS NOT NULL GROUP BY site_id, label),
pairs AS (
    SELECT a.id AS cluster_a, b.id AS cluster_b, {_DISTANCE_SQL} AS distance FROM centers a JOIN centers b ON a.id < b.id
)
SELECT (row_number() OVER (ORDER BY distance, cluster_a, cluster_b))::INT AS rank, * FROM pairs QUALIFY rank <= 10
"""

NEAREST_SPECIMEN = f"""
WITH {_POINTS_CTE},
best AS (
    SELECT a.point_id, min({{'distance': {_DISTANCE_SQL}, 'id': b.point_id}}) AS nearest
    FROM points a JOIN points b ON a.point_id <> b.point_id GROUP BY a.point_id
)
SELECT point_id, nearest.id AS neighbor_id, nearest.distance AS distance FROM points LEFT JOIN best USING (point_id)
"""

NEAREST_CENTROID_LABELS = f"""
WITH {_POINTS_CTE},
tidied AS (SELECT * REPLACE (nullif(trim(lower(label), ' '), '') AS label) FROM points),
centers AS (SELECT label, {_FEATURE_MEANS_SQL} FROM tidied WHERE label IS NOT NULL GROUP BY label)
SELECT point_id, b.label AS nearest_label, {_DISTANCE_SQL} AS distance, a.label = b.label AS agrees
FROM tidied a, centers b
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, b.label) = 1
"""
