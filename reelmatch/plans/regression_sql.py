"""DuckDB SQL reference queries for the jobs in `regression`."""

from reelmatch.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    bucket,
    error_metrics_sql,
    round1,
    split,
)


def _linear_fit_cte(relation: str, x: str, y: str) -> str:
    """Build the single-row `fit` CTE by applying Cramer's rule to the covariances of features `x` and `y`."""
    return f"""
moments AS (
    SELECT count(*) AS n_train, avg({x}) AS mean_x, avg({y}) AS mean_y, avg(rating) AS mean_r,
           var_pop({x}) AS xx, var_pop({y}) AS yy, covar_pop({x}, {y}) AS xy,
           covar_pop({x}, rating) AS xr, covar_pop({y}, rating) AS yr
    FROM {relation}),
fit AS (
    SELECT n_train, if(xx * yy - xy * xy > 1e-12 * xx * yy, xx * yy - xy * xy, NULL) AS determinant,
           (xr * yy - yr * xy) / determinant AS user_coef, (yr * xx - xr * xy) / determinant AS item_coef,
           mean_r - user_coef * mean_x - item_coef * mean_y AS intercept
    FROM moments)"""


def _bias_step_cte(
    cte_name: str, group_key: str, fixed_bias_cte: str, join_key: str
) -> str:
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT {group_key}, count(*) AS n_ratings, sum(rating - mean - bias) / (1.1::DOUBLE * count(*)) AS bias
    FROM current_ratings JOIN {fixed_bias_cte} USING ({join_key}), overall GROUP BY {group_key})"""


_FIT_SUMMARY_SQL = f"""
SELECT intercept, user_coef, item_coef, n_train, tested.*
FROM fit, (SELECT count(*) AS n_test, {error_metrics_sql()} FROM predicted) tested"""

_ID_PREDICTIONS_CTE = f"""
{CURRENT_RATINGS_CTE}, {split(42)}, {_linear_fit_cte("train", "user_id", "item_id")},
predicted AS (
    SELECT user_id, item_id, rating, {round1("user_coef * user_id + item_coef * item_id + intercept")} AS prediction
    FROM test, fit)"""

REGRESSION_FEATURES = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, item_id, rating, [user_id, item_id]::DOUBLE[] AS features,
       if({bucket("user_id", "item_id", 42)} < 80, 'train', 'test') AS side
FROM current_ratings"""

LINEAR_FIT = f"WITH {_ID_PREDICTIONS_CTE} {_FIT_SUMMARY_SQL}"

LINEAR_HOLDOUT_PREDICTIONS = f"WITH {_ID_PREDICTIONS_CTE} SELECT * FROM predicted"

_MEANS_CTE = """
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id),
item_means AS (SELECT item_id, avg(rating) AS item_mean FROM train GROUP BY item_id),
overall AS (SELECT avg(rating) AS mean FROM train)"""

LINEAR_FIT_ON_MEANS = f"""
WITH {CURRENT_RATINGS_CTE}, {split(42)}, {_MEANS_CTE},
{_linear_fit_cte("train JOIN user_means USING (user_id) JOIN item_means USING (item_id)", "user_mean", "item_mean")},
predicted AS (
    SELECT rating,
           user_coef * coalesce(user_mean, mean) + item_coef * coalesce(item_mean, mean) + intercept AS prediction
    FROM test LEFT JOIN user_means USING (user_id) LEFT JOIN item_means USING (item_id), overall, fit)
{_FIT_SUMMARY_SQL}"""

BASELINE_PREDICTIONS = f"""
WITH {CURRENT_RATINGS_CTE}, {split(7856)}, {_MEANS_CTE}
SELECT user_id, item_id, rating, {round1("user_mean + item_mean - mean")} AS prediction
FROM test JOIN user_means USING (user_id) JOIN item_means USING (item_id), overall"""

_BIAS_ITERATIONS_CTE = ",".join(
    f"{_bias_step_cte(f'items_{n}', 'item_id', f'users_{n - 1}', 'user_id')},"
    f"{_bias_step_cte(f'users_{n}', 'user_id', f'items_{n}', 'item_id')}"
    for n in range(1, 11)
)

RATING_BIAS_MODEL = f"""
WITH {CURRENT_RATINGS_CTE}, overall AS (SELECT avg(rating) AS mean FROM current_ratings),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM current_ratings), {_BIAS_ITERATIONS_CTE}
SELECT 'user' AS side, user_id AS id, n_ratings, mean + bias AS adjusted_mean FROM users_10, overall
UNION ALL SELECT 'item', item_id, n_ratings, mean + bias FROM items_10, overall"""
