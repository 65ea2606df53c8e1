"""DuckDB SQL reference queries for the first run of each job in `maintenance`."""

from reelmatch.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    PARSED_MOVIE_LINES_CTE,
    LATEST_EVENTS_CTE,
    similarity_sql,
)

_MERGED_RATINGS_CTE = f"""
{CURRENT_RATINGS_CTE}, {LATEST_EVENTS_CTE},
applied AS (
    SELECT winners.* FROM winners LEFT JOIN current_ratings USING (user_id, item_id)
    WHERE current_ratings.ts IS NULL OR winners.ts >= current_ratings.ts),
merged AS (
    SELECT user_id, item_id, rating, ts, 'feed' AS origin FROM applied WHERE op = 'rate'
    UNION ALL
    SELECT user_id, item_id, rating, ts, 'stored' FROM current_ratings ANTI JOIN applied USING (user_id, item_id))"""

UPSERT_RATINGS = f"WITH {_MERGED_RATINGS_CTE} SELECT * FROM merged"

UPSERT_CATALOG = f"""
WITH {PARSED_MOVIE_LINES_CTE},
delivered AS (
    FROM parsed WHERE status = 'ok' QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1)
SELECT item_id, delivered.title, delivered.genres,
       CASE WHEN movies.item_id IS NULL THEN 'inserted'
            WHEN delivered.title IS DISTINCT FROM movies.title OR delivered.genres IS DISTINCT FROM movies.genres
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM delivered LEFT JOIN movies USING (item_id)
UNION ALL SELECT item_id, title, genres, 'unchanged' FROM movies ANTI JOIN delivered USING (item_id)"""

REFRESH_ITEM_SIMILARITY = f"""
WITH {_MERGED_RATINGS_CTE},
compared AS (
    SELECT item_a, item_b, was.cosine_score AS old_cosine, coalesce(was.num_pairs, 0) AS old_num_pairs,
           now.cosine_score AS new_cosine, coalesce(now.num_pairs, 0) AS new_num_pairs,
           old_num_pairs > 50 AND old_cosine > 0.97 AS was_strong, new_num_pairs > 50 AND new_cosine > 0.97 AS is_strong
    FROM {similarity_sql("current_ratings")} was FULL JOIN {similarity_sql("merged")} now USING (item_a, item_b))
SELECT * EXCLUDE (was_strong, is_strong),
       CASE WHEN NOT was_strong THEN 'entered' WHEN NOT is_strong THEN 'left' ELSE 'stayed' END AS outcome
FROM compared WHERE was_strong OR is_strong"""
