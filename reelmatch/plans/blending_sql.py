"""DuckDB reference queries for the jobs in `blending` that read logged scores."""

from reelmatch.plans.inputs_sql import (
    RATED_SCORES_CTE,
    SCORES_CTE,
    STRONG_PAIRS_CTE,
    error_metrics_sql,
    round1,
)

_BLEND_INPUTS_CTE = """
best AS (SELECT item_a AS item_id, max(cosine_score) AS best_cosine FROM strong GROUP BY item_a),
parts AS (
    SELECT user_id, item_id, live.rating, live.prediction AS live, best_cosine, trend.prediction AS trend
    FROM (FROM scores WHERE model = 'live') live JOIN best USING (item_id)
    LEFT JOIN (FROM scores WHERE model = 'trend') trend USING (user_id, item_id))"""

_LIVE, _TREND = round1("live"), round1("trend")

BLEND_LOGGED_SCORES = f"""
WITH {STRONG_PAIRS_CTE}, {SCORES_CTE}, {_BLEND_INPUTS_CTE}
SELECT user_id, item_id, best_cosine, {round1(f"0.8 * {_LIVE} + 0.8 * best_cosine")} AS two_way,
       {round1(f"0.8 * {_LIVE} + 0.4 * best_cosine + 0.2 * {_TREND}")} AS three_way
FROM parts"""

WEIGHT_SWEEP_TWO_WAY = f"""
WITH {STRONG_PAIRS_CTE}, {RATED_SCORES_CTE}, {_BLEND_INPUTS_CTE},
grid(w_model, w_cosine) AS (VALUES (0.8::DOUBLE, 0.9::DOUBLE), (0.8, 0.8), (0.7, 0.8), (0.5, 0.5))
SELECT w_model, w_cosine, count(rating) AS n, {error_metrics_sql(round1(f"w_model * {_LIVE} + w_cosine * best_cosine"))}
FROM grid LEFT JOIN parts ON true GROUP BY w_model, w_cosine"""

WEIGHT_SWEEP_THREE_WAY = f"""
WITH {STRONG_PAIRS_CTE}, {RATED_SCORES_CTE}, {_BLEND_INPUTS_CTE},
grid(w_model, w_cosine, w_linear) AS (
    VALUES (0.5::DOUBLE, 0.5::DOUBLE, 0.2::DOUBLE), (0.7, 0.5, 0.2), (0.7, 0.3, 0.2), (0.7, 0.7, 0.2),
           (0.8, 0.8, 0.2), (0.8, 0.4, 0.2))
SELECT w_model, w_cosine, w_linear, count(rating) AS n,
       {error_metrics_sql(round1(f"w_model * {_LIVE} + w_cosine * best_cosine + w_linear * {_TREND}"))}
FROM grid LEFT JOIN (FROM parts WHERE trend IS NOT NULL) ON true GROUP BY w_model, w_cosine, w_linear"""

LEARNED_BLEND_WEIGHTS = f"""
WITH {STRONG_PAIRS_CTE}, {RATED_SCORES_CTE}, {_BLEND_INPUTS_CTE},
points AS (SELECT live AS x, best_cosine AS y, trend AS z, rating AS r FROM parts WHERE trend IS NOT NULL),
sums AS (
    SELECT fsum(x * x) AS xx, fsum(x * y) AS xy, fsum(x * z) AS xz, fsum(y * y) AS yy, fsum(y * z) AS yz,
           fsum(z * z) AS zz, fsum(x * r) AS xr, fsum(y * r) AS yr, fsum(z * r) AS zr
    FROM points),
fit AS (
    SELECT yy * zz - yz * yz AS cxx, xz * yz - xy * zz AS cxy, xy * yz - xz * yy AS cxz,
           xx * zz - xz * xz AS cyy, xy * xz - xx * yz AS cyz, xx * yy - xy * xy AS czz,
           xx * cxx + xy * cxy + xz * cxz AS volume, if(volume > 1e-14 * xx * yy * zz, volume, NULL) AS determinant,
           (cxx * xr + cxy * yr + cxz * zr) / determinant AS w_model,
           (cxy * xr + cyy * yr + cyz * zr) / determinant AS w_cosine,
           (cxz * xr + cyz * yr + czz * zr) / determinant AS w_linear
    FROM sums)
SELECT count(r) AS n, w_model, w_cosine, w_linear, avg(pow(r - w_model * x - w_cosine * y - w_linear * z, 2)) AS mse,
       avg(pow(r - 0.8 * x - 0.4 * y - 0.2 * z, 2)) AS default_mse
FROM fit LEFT JOIN points ON true GROUP BY w_model, w_cosine, w_linear"""

BEST_SCORE_PER_TITLE = f"""
WITH {STRONG_PAIRS_CTE}, {RATED_SCORES_CTE}, {_BLEND_INPUTS_CTE}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY max(best_cosine) DESC, title NULLS LAST))::INTEGER AS rank,
       title, max(best_cosine) AS cosine_score, max(rating) AS rating
FROM parts LEFT JOIN movies USING (item_id) GROUP BY user_id, title QUALIFY rank <= 10"""
