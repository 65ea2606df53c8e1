"""DuckDB SQL reference queries for the jobs in `serving`."""

from reelmatch.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    DOT_PRODUCT,
    VECTORS_CTE,
    round1,
)

_ALL_SCORES_CTE = (
    f"scores AS (SELECT user_id, item_id, {DOT_PRODUCT} + 0 AS score FROM users, items)"
)
_RANK = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)"

SAVED_MODEL_PREDICTIONS = f"""
WITH {CURRENT_RATINGS_CTE}, {VECTORS_CTE}
SELECT user_id, item_id, rating, {round1(DOT_PRODUCT)} AS prediction
FROM current_ratings JOIN users USING (user_id) JOIN items USING (item_id)"""

SAVED_MODEL_TOP_ITEMS = f"""
WITH {VECTORS_CTE}, {_ALL_SCORES_CTE},
bars AS (SELECT user_id, list_min(max(score, 10)) AS bar FROM scores GROUP BY user_id)
SELECT user_id, ({_RANK})::INTEGER AS rank, item_id, score
FROM scores JOIN bars USING (user_id) WHERE score >= bar QUALIFY rank <= 10"""

SAVED_MODEL_UNSEEN_TITLES = f"""
WITH {CURRENT_RATINGS_CTE}, {VECTORS_CTE}, {_ALL_SCORES_CTE},
unseen AS (FROM scores ANTI JOIN current_ratings USING (user_id, item_id)),
bars AS (SELECT user_id, list_min(max(score, 10)) AS bar FROM unseen GROUP BY user_id),
best AS (
    SELECT user_id, ({_RANK})::INTEGER AS rank, item_id, score
    FROM unseen JOIN bars USING (user_id) WHERE score >= bar QUALIFY rank <= 10)
SELECT user_id, rank, item_id, title, score FROM best LEFT JOIN movies USING (item_id)"""

POPULAR_FALLBACK_LISTS = f"""
WITH {CURRENT_RATINGS_CTE}, {VECTORS_CTE},
cold AS (SELECT DISTINCT user_id FROM current_ratings ANTI JOIN users USING (user_id)),
counts AS (SELECT item_id, count(*) AS n_ratings FROM current_ratings GROUP BY item_id)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, item_id))::INTEGER AS rank,
       item_id, n_ratings
FROM (FROM cold, counts) ANTI JOIN current_ratings USING (user_id, item_id) QUALIFY rank <= 10"""
