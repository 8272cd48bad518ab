"""Reference DuckDB SQL for some of ``queries``, written for readability and used by the tests for expected results."""

_ASSIGN_STEP_SQL = """assigned_{n} AS MATERIALIZED (
    SELECT vec_id, point, cluster, centroid,
           list_sum(list_transform(list_zip(point, centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS distance
    FROM points, centroids_{n} QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)"""
_UPDATE_STEP_SQL = """means_{n} AS (
    SELECT cluster, axis, (sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*) AS mean
    FROM (SELECT cluster, unnest(point) AS x, generate_subscripts(point, 1) AS axis FROM assigned_{n}) GROUP BY ALL
),
centroids_{next} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{n}
    LEFT JOIN (SELECT cluster, list(mean::BIGINT ORDER BY axis) AS moved FROM means_{n} GROUP BY ALL) USING (cluster)
)"""
_KMEANS_ROUNDS_SQL = ",\n".join(
    f"{_ASSIGN_STEP_SQL},\n{_UPDATE_STEP_SQL}".format(n=n, next=n + 1) for n in range(5)
)

EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: try_cast(floor(256 * x::DOUBLE) AS BIGINT)) AS point
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids_0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id), point) - 1 AS cluster, point AS centroid
    FROM points QUALIFY cluster < 40
),
{_KMEANS_ROUNDS_SQL},
{_ASSIGN_STEP_SQL.format(n=5)}
SELECT vec_id, cluster::INT AS cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_5
"""

LICENSE_PHRASE_PLACES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM documents
),
runs AS (
    SELECT row_no, place, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward, '') AS run
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
),
places AS (
    FROM runs JOIN (
        VALUES ('cc by ', 'cc-by'), ('general public license ', 'gpl'), ('all rights reserved ', 'reserved')
    ) AS phrases(phrase, label) ON starts_with(run, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, len(words)
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
marks AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
verdicts AS (
    SELECT part, good, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN marks USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS chain, step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct(chain)) = 5
),
fates AS (
    SELECT *, chain[step] AS name, contains(failed, name) AS fails,
           len(list_filter(chain[:step - 1], lambda earlier: contains(failed, earlier))) > 0 AS gone
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL), steps
),
counts AS (
    SELECT part, array_to_string(chain, '') AS filter_order, step::INT AS step,
           sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = name, n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone AND good, n, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone AND toxic, n, 0))::BIGINT AS toxic_lost, name
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (name), (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley, name AS "filter" FROM counts
"""
