"""DuckDB SQL reference queries for the jobs in `exploration`."""

from reelmatch.plans.inputs_sql import CURRENT_RATINGS_CTE

INPUT_COUNTS = """
SELECT 'ratings' AS table_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items
FROM ratings
UNION ALL SELECT 'movies', count(*), NULL, count(DISTINCT item_id) FROM movies"""

RATINGS_PREVIEW = """
SELECT (row_number() OVER (ORDER BY user_id NULLS LAST, item_id NULLS LAST, ts NULLS LAST, rating NULLS LAST))::INTEGER
           AS row_no,
       user_id, item_id, rating, ts
FROM ratings QUALIFY row_no <= 20"""

VALIDATE_INPUTS = """
SELECT 'null_user' AS check_name, count(*) AS n_rows FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_item', count(*) FROM ratings WHERE item_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'off_scale', count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5) FROM ratings
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, item_id, rating, ts)) FROM ratings
UNION ALL SELECT 'repeated_key', count(*) - count(DISTINCT (user_id, item_id))
          FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
UNION ALL SELECT 'unknown_item', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
UNION ALL SELECT 'null_title', count(*) FROM movies WHERE title IS NULL
UNION ALL SELECT 'shared_title', count(*)
          FROM movies a SEMI JOIN movies b ON a.title = b.title AND a.item_id <> b.item_id
UNION ALL SELECT 'unrated_movie', count(*) FROM movies ANTI JOIN ratings USING (item_id)"""

RATINGS_WITH_TITLES = f"""
WITH {CURRENT_RATINGS_CTE} SELECT user_id, item_id, rating, ts, title, genres FROM current_ratings JOIN movies USING (item_id)"""

FILTER_RATINGS_BY_KEYS = """
SELECT user_id, item_id, rating, ts FROM ratings
WHERE user_id IN (SELECT user_id FROM user_vectors) AND item_id IN (SELECT item_id FROM movie_vectors)"""

USER_ITEM_MATRIX = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids,
       list(rating ORDER BY item_id) AS ratings
FROM current_ratings GROUP BY user_id"""

WIDE_RATING_MATRIX = f"""
WITH {CURRENT_RATINGS_CTE},
chart AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place FROM current_ratings GROUP BY 1)
SELECT user_id, {", ".join(f"max(rating) FILTER (place = {rank}) AS r{rank}" for rank in range(1, 11))}
FROM current_ratings JOIN chart USING (item_id) GROUP BY user_id"""

RELEVANT_ITEM_LISTS = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, list(item_id ORDER BY rating DESC, item_id) FILTER (rating >= 4) AS relevant_items, count(*) AS n_rated
FROM current_ratings GROUP BY user_id HAVING max(rating) >= 4"""

TITLE_LONG_TAIL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT title, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, title) AS rank
FROM current_ratings JOIN movies USING (item_id) WHERE title IS NOT NULL GROUP BY title"""

ITEM_LONG_TAIL = f"""
WITH {CURRENT_RATINGS_CTE},
totals AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM current_ratings GROUP BY item_id)
SELECT item_id, title, n_ratings, mean_rating, row_number() OVER chart AS rank,
       sum(n_ratings) OVER chart / sum(n_ratings) OVER () AS cumulative_share
FROM totals LEFT JOIN movies USING (item_id) WINDOW chart AS (ORDER BY n_ratings DESC, item_id)"""

GENRE_POPULARITY = f"""
WITH {CURRENT_RATINGS_CTE},
named AS (
    SELECT item_id,
           list_distinct([lower(trim(x, ' ')) FOR x IN string_split(genres, '|') IF trim(x, ' ') <> '']) AS names
    FROM movies),
tagged AS (SELECT item_id, unnest(if(len(names) > 0, names, ['(none)'])) AS genre FROM named)
SELECT genre, count(DISTINCT item_id) AS n_movies,
       count(DISTINCT item_id) FILTER (rating IS NOT NULL) AS n_rated_movies,
       count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM tagged LEFT JOIN current_ratings USING (item_id) GROUP BY genre"""
