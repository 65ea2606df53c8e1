"""DuckDB reference queries for the jobs in `evaluation`."""

from reelmatch.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    RATED_SCORES_CTE,
    error_metrics_sql,
    round1,
    split,
)

SCORE_ERRORS = f"""
WITH {RATED_SCORES_CTE}
SELECT model, count(rating) AS n, {error_metrics_sql()}, {error_metrics_sql(round1("prediction"), "rounded_")}
FROM (SELECT DISTINCT model FROM score_log) LEFT JOIN scores USING (model) GROUP BY model"""

COMPARE_MODELS_COMMON_ROWS = f"""
WITH {RATED_SCORES_CTE}, models AS (SELECT DISTINCT model FROM scores),
shared AS (SELECT user_id, item_id FROM scores GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM models))
SELECT model, count(rating) AS n, {error_metrics_sql()}
FROM models LEFT JOIN (FROM scores JOIN shared USING (user_id, item_id)) USING (model) GROUP BY model"""

PREDICTIONS_SIDE_BY_SIDE = f"""
WITH {RATED_SCORES_CTE},
paired AS (
    SELECT user_id, item_id, live.rating, live.prediction AS live_prediction, trial.prediction AS trial_prediction,
           abs(live.rating - live.prediction) - abs(live.rating - trial.prediction) AS gap
    FROM scores live JOIN scores trial USING (user_id, item_id) WHERE live.model = 'live' AND trial.model = 'trial')
SELECT * EXCLUDE (gap), CASE WHEN abs(gap) < 1e-6 THEN 'tie' WHEN gap < 0 THEN 'live' ELSE 'trial' END AS closer
FROM paired"""

ERRORS_BY_POPULARITY = f"""
WITH {CURRENT_RATINGS_CTE}, {RATED_SCORES_CTE},
bands AS (SELECT item_id, pow(10, length(count(*)::VARCHAR) - 1)::BIGINT AS band FROM current_ratings GROUP BY item_id)
SELECT model, coalesce(band, 0) AS band, count(*) AS n, count(DISTINCT item_id) AS n_items, {error_metrics_sql()}
FROM scores LEFT JOIN bands USING (item_id) GROUP BY ALL"""

RANKING_INPUTS = f"""
WITH {RATED_SCORES_CTE}
SELECT model, user_id, list(item_id ORDER BY prediction DESC, item_id) AS ranked_items,
       list(item_id ORDER BY item_id) FILTER (rating >= 4) AS relevant_items
FROM scores GROUP BY model, user_id HAVING max(rating) >= 4"""

MEAN_AVERAGE_PRECISION = f"""
WITH {RATED_SCORES_CTE},
ranked AS (
    SELECT model, user_id, rating >= 4 AS hit, row_number() OVER best_first AS place,
           count(*) FILTER (rating >= 4) OVER best_first AS hits
    FROM scores WINDOW best_first AS (PARTITION BY model, user_id ORDER BY prediction DESC, item_id)),
per_user AS (
    SELECT model, sum(hits / place) / count(*) AS uncut,
           sum(if(place <= 10, hits / place, 0)) / least(count(*), 10) AS cut
    FROM ranked WHERE hit GROUP BY model, user_id)
SELECT model, count(uncut) AS n_users, avg(uncut) AS map_all, avg(cut) AS map_at_10
FROM (SELECT DISTINCT model FROM scores) LEFT JOIN per_user USING (model) GROUP BY model"""

COLD_START_REPORT = f"""
WITH {CURRENT_RATINGS_CTE}, {split(7856)},
statuses(status, known_user, known_item) AS (
    VALUES ('scorable', true, true), ('new_user', false, true), ('new_item', true, false), ('both_new', false, false)),
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS known_user, item_id IN (SELECT item_id FROM train) AS known_item
    FROM test)
SELECT status, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(rating) / greatest((SELECT count(*) FROM test), 1) AS share
FROM statuses LEFT JOIN marked USING (known_user, known_item) GROUP BY status"""
