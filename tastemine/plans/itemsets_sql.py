"""DuckDB reference queries for the basket and itemset plans."""

from tastemine.plans.common_sql import (
    LATEST_RATINGS_CTE,
    MOVIE_GENRES_CTE,
    RATED_PAIRS_CTE,
    RATING_LINES_CTE,
    USER_LINES_CTE,
)

# Recursive CTE that mines `entries(basket, item)` by extending each frequent itemset with every item that sorts after
# its last one. `{support}` is the minimum support.
_ITEMSETS = """grown(items, baskets) AS (
    SELECT [item], list(basket) FROM entries GROUP BY item HAVING count(*) >= {support}
    UNION ALL
    SELECT list_append(items, item), list(basket)
    FROM (SELECT items, unnest(baskets) AS basket FROM grown) JOIN entries USING (basket)
    WHERE item > items[-1]
    GROUP BY items, item HAVING count(*) >= {support}
),
itemsets AS (SELECT items, len(items)::INT AS set_size, len(baskets) AS support FROM grown)"""

_MOVIE_SETS = f"""entries AS (SELECT DISTINCT user_id AS basket, movie_id AS item FROM ratings),
{_ITEMSETS.format(support=12)},
one_less AS (
    SELECT [i FOR i IN items IF i <> removed] AS items, removed, support AS larger_support
    FROM (SELECT *, unnest(items) AS removed FROM itemsets)
)"""

_PAIRS = f"""{RATED_PAIRS_CTE},
pairs AS (
    SELECT user_id, a.movie_id AS movie_a, b.movie_id AS movie_b
    FROM rated a JOIN rated b USING (user_id) WHERE a.movie_id < b.movie_id
)"""

FREQUENT_MOVIE_SETS_JOB = f"""
WITH RECURSIVE {RATING_LINES_CTE}, {USER_LINES_CTE},
entries AS (
    SELECT DISTINCT user_id AS basket, movie_id AS item FROM rating_lines JOIN user_lines USING (user_id)
    WHERE gender = 'M'
),
{_ITEMSETS.format(support=8)}
SELECT items AS movie_ids, set_size, support FROM itemsets
"""

FREQUENT_VIEWER_SETS_JOB = f"""
WITH RECURSIVE {RATING_LINES_CTE}, {USER_LINES_CTE},
entries AS (
    SELECT DISTINCT movie_id AS basket, user_id AS item FROM rating_lines JOIN user_lines USING (user_id)
    WHERE gender = 'F'
),
{_ITEMSETS.format(support=5)}
SELECT items AS user_ids, set_size, support FROM itemsets
"""

ITEMSET_REPORT = f"""
WITH RECURSIVE entries AS (
    SELECT DISTINCT user_id AS basket, movie_id AS item FROM ratings JOIN viewers USING (user_id) WHERE gender = 'M'
),
{_ITEMSETS.format(support=15)}
SELECT set_size, count(*) AS n_sets, string_agg('(' || array_to_string(items, ', ') || ')', ', ' ORDER BY items) AS line
FROM itemsets GROUP BY set_size
"""

USER_BASKETS = f"""
WITH {RATED_PAIRS_CTE}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS n_movies
FROM rated JOIN viewers USING (user_id) WHERE gender = 'M' GROUP BY user_id
"""

MOVIE_RATER_BASKETS = f"""
WITH {RATED_PAIRS_CTE}
SELECT movie_id, list(user_id ORDER BY user_id) AS user_ids, count(*) AS n_users
FROM rated JOIN viewers USING (user_id) WHERE gender = 'F' GROUP BY movie_id
"""

TRIMMED_BASKETS = f"""
WITH {RATED_PAIRS_CTE},
kept AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS support FROM rated QUALIFY support >= 12)
SELECT *, count(*) OVER (PARTITION BY user_id) AS n_kept FROM kept
"""

MOVIE_PAIR_COUNTS = f"WITH {_PAIRS} SELECT movie_a, movie_b, count(*) AS support FROM pairs GROUP BY ALL"

FAVORITE_MOVIE_TRIPLES = f"""
WITH {LATEST_RATINGS_CTE}, favorites AS (SELECT * FROM latest WHERE rating = 5)
SELECT user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, c.movie_id AS movie_c
FROM favorites a JOIN favorites b USING (user_id) JOIN favorites c USING (user_id)
WHERE a.movie_id < b.movie_id AND b.movie_id < c.movie_id
"""

CHUNK_CANDIDATE_PAIRS = f"""
WITH {_PAIRS},
chunks AS (SELECT movie_a, movie_b, (user_id % 10 + 10) % 10 AS chunk, count(*) AS n FROM pairs GROUP BY ALL)
SELECT movie_a, movie_b, (count(*) FILTER (n >= 2))::INT AS n_chunks, sum(n)::BIGINT AS support,
       sum(n) >= 25 AS frequent
FROM chunks GROUP BY movie_a, movie_b HAVING max(n) >= 2
"""

CHUNK_CANDIDATE_ITEMSETS = f"""
WITH RECURSIVE entries AS (SELECT DISTINCT user_id AS basket, movie_id AS item FROM ratings),
{_ITEMSETS.format(support=25)},
occurrences AS (
    SELECT [item] AS movie_ids, basket FROM entries
    UNION ALL
    SELECT list_append(items, item), basket
    FROM (SELECT items, unnest(baskets) AS basket FROM grown) JOIN entries USING (basket) WHERE item > items[-1]
),
chunks AS (SELECT movie_ids, (basket % 10 + 10) % 10 AS chunk, count(*) AS n FROM occurrences GROUP BY ALL),
subsets AS (
    SELECT movie_ids, [i FOR i IN movie_ids IF i <> removed] AS items
    FROM (SELECT movie_ids, unnest(movie_ids) AS removed FROM chunks WHERE len(movie_ids) > 1)
)
SELECT movie_ids, len(movie_ids)::INT AS set_size, (count(*) FILTER (n >= 2))::INT AS n_chunks,
       sum(n)::BIGINT AS support, sum(n) >= 25 AS frequent
FROM chunks ANTI JOIN (SELECT movie_ids FROM subsets ANTI JOIN itemsets USING (items)) USING (movie_ids)
GROUP BY movie_ids HAVING max(n) >= 2
"""

CANDIDATE_TRIPLE_SUPPORTS = f"""
WITH {_PAIRS},
frequent_pairs AS (SELECT movie_a, movie_b FROM pairs GROUP BY movie_a, movie_b HAVING count(*) >= 12),
triples AS (
    SELECT ab.movie_a, ab.movie_b, bc.movie_b AS movie_c
    FROM frequent_pairs ab
    JOIN frequent_pairs bc ON bc.movie_a = ab.movie_b
    JOIN frequent_pairs ac ON ac.movie_a = ab.movie_a AND ac.movie_b = bc.movie_b
)
SELECT movie_a, movie_b, movie_c, count(c.user_id) AS support, count(c.user_id) >= 12 AS frequent
FROM triples JOIN pairs USING (movie_a, movie_b) LEFT JOIN rated c ON c.user_id = pairs.user_id AND c.movie_id = movie_c
GROUP BY ALL
"""

CLOSED_MOVIE_SETS = f"""
WITH RECURSIVE {_MOVIE_SETS}
SELECT items AS movie_ids, set_size, support, count(removed) = 0 AS maximal
FROM itemsets LEFT JOIN one_less USING (items)
GROUP BY items, set_size, support HAVING count(*) FILTER (larger_support = support) = 0
"""

FREQUENT_GENRE_SETS = f"""
WITH RECURSIVE {MOVIE_GENRES_CTE},
entries AS (SELECT DISTINCT user_id AS basket, genre AS item FROM ratings JOIN movie_genres USING (movie_id)),
total AS (SELECT count(DISTINCT basket) AS n FROM entries),
{_ITEMSETS.format(support="(SELECT n / 4 FROM total)")}
SELECT items AS genre_set, set_size, support, support / (SELECT n FROM total) AS share FROM itemsets
"""

MOVIE_ASSOCIATION_RULES = f"""
WITH RECURSIVE {_MOVIE_SETS},
shares AS (
    SELECT item AS removed, count(*) / (SELECT count(DISTINCT basket) FROM entries) AS share FROM entries GROUP BY item
)
SELECT items AS antecedent, removed AS consequent, larger_support AS support,
       larger_support / itemsets.support AS confidence, confidence / share AS lift
FROM one_less JOIN itemsets USING (items) JOIN shares USING (removed)
WHERE 5 * larger_support >= 3 * itemsets.support
"""

RULE_RECOMMENDATIONS = f"""
WITH {RATED_PAIRS_CTE},
supports AS (SELECT movie_id, count(*) AS n FROM rated GROUP BY ALL),
rules AS (
    SELECT x.movie_id AS because_of, y.movie_id, count(*) / any_value(n) AS confidence
    FROM rated x JOIN supports USING (movie_id) JOIN rated y ON y.user_id = x.user_id AND y.movie_id <> x.movie_id
    GROUP BY x.movie_id, y.movie_id HAVING count(*) >= 12
),
reached AS (
    SELECT user_id, rules.* FROM rated JOIN rules ON because_of = rated.movie_id
    QUALIFY row_number() OVER (PARTITION BY user_id, rules.movie_id ORDER BY confidence DESC, because_of) = 1
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, movie_id))::INT AS rank,
       movie_id, because_of, confidence
FROM reached ANTI JOIN rated USING (user_id, movie_id)
QUALIFY rank <= 5
"""

COHORT_PAIR_CONTRAST = f"""
WITH {_PAIRS},
raters AS (SELECT gender FROM viewers SEMI JOIN rated USING (user_id)),
counted AS (
    SELECT movie_a, movie_b, count(*) FILTER (gender = 'M') AS support_m, count(*) FILTER (gender = 'F') AS support_f
    FROM pairs JOIN viewers USING (user_id) GROUP BY movie_a, movie_b
)
SELECT *, support_m / (SELECT nullif(count(*), 0) FROM raters WHERE gender = 'M') AS share_m,
       support_f / (SELECT nullif(count(*), 0) FROM raters WHERE gender = 'F') AS share_f
FROM counted WHERE support_m >= 8 OR support_f >= 8
"""
