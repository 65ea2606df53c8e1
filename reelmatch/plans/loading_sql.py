"""DuckDB SQL reference queries for the jobs in `loading`."""

from reelmatch.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    PARSED_MOVIE_LINES_CTE,
    PARSED_RATING_LINES_CTE,
    RATING_FIELDS_CTE,
    IS_VALID_RATING,
    bucket,
)

LOAD_RATINGS_CSV = (
    f"WITH {PARSED_RATING_LINES_CTE} SELECT * EXCLUDE (file_name) FROM parsed"
)

LOAD_MOVIES_CSV = f"WITH {PARSED_MOVIE_LINES_CTE} SELECT * FROM parsed"

INFER_CSV_TYPES = rf"""
WITH {RATING_FIELDS_CTE},
cells AS (
    SELECT file_name, column_name, line_no <> 1 AND len(f) = 4 AS counts, if(counts, f[place], NULL) AS x,
           regexp_full_match(x, '[+-]?[0-9]+') AS is_whole
    FROM fields, (VALUES (1, 'userId'), (2, 'movieId'), (3, 'rating'), (4, 'timestamp')) names(place, column_name))
SELECT file_name, column_name,
       CASE WHEN count(x) = 0 THEN 'string'
            WHEN bool_and(is_whole) AND count(try_cast(x AS INTEGER)) = count(x) THEN 'int'
            WHEN bool_and(is_whole) AND count(try_cast(x AS BIGINT)) = count(x) THEN 'bigint'
            WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(x) AS n_values, count(*) FILTER (counts AND x IS NULL) AS n_nulls
FROM cells GROUP BY file_name, column_name"""

CURRENT_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}, submitted AS (SELECT user_id, item_id, count(*) AS n_submitted FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL)
SELECT user_id, item_id, rating, ts, n_submitted FROM current_ratings JOIN submitted USING (user_id, item_id)"""

TRAIN_TEST_SPLIT = f"""
WITH {CURRENT_RATINGS_CTE},
buckets AS (
    SELECT *, {bucket("user_id", "item_id", 7856)} AS als, {bucket("user_id", "item_id", 42)} AS linear
    FROM current_ratings)
SELECT user_id, item_id, rating, if(als < 80, 'train', 'test') AS als_side,
       if(als < 80, als % 5, NULL)::INTEGER AS fold, if(linear < 80, 'train', 'test') AS linear_side
FROM buckets"""
