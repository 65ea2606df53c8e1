"""DuckDB SQL fragments shared by the reference queries. Input tables are exposed as views of the same name."""

# Check NaN explicitly: Parquet statistics ignore NaN, and DuckDB may use them to optimize away the range check.
RATING_IN_RANGE = "rating BETWEEN 0.5 AND 5 AND NOT isnan(rating)"
IS_VALID_RATING = f"user_id IS NOT NULL AND item_id IS NOT NULL AND {RATING_IN_RANGE}"


def bucket(first_key: str, second_key: str, seed: int) -> str:
    hash_expr = f"((1000003 * {first_key}::HUGEINT + 7919 * {second_key}::HUGEINT + 104729 * {seed}) % 2147483647)::BIGINT"
    for _ in range(2):
        hash_expr = f"(({hash_expr} * {hash_expr} + 12345) % 2147483647)"
    return f"({hash_expr} % 100)"


def round1(expr: str) -> str:
    return f"(floor(10 * ({expr}) + 0.5) / 10)"


def error_metrics_sql(prediction: str = "prediction", prefix: str = "") -> str:
    mse = f"avg(pow(rating - {prediction}, 2))"
    return f"sqrt({mse}) AS {prefix}rmse, {mse} AS {prefix}mse"


def split(seed: int) -> str:
    """Build the `train` and `test` CTEs from `current_ratings`."""
    return f"""
train AS (FROM current_ratings WHERE {bucket("user_id", "item_id", seed)} < 80),
test AS (FROM current_ratings WHERE {bucket("user_id", "item_id", seed)} >= 80)"""


def similarity_sql(ratings_table: str) -> str:
    return f"""(
    SELECT a.item_id AS item_a, b.item_id AS item_b,
           sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) AS cosine_score,
           count(*) AS num_pairs
    FROM {ratings_table} a JOIN {ratings_table} b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY ALL)"""


def strong_pairs_cte(ratings_table: str) -> str:
    """Build the `strong` CTE, and a `links` CTE that holds each strong pair in both directions."""
    return f"""
strong AS (FROM {similarity_sql(ratings_table)} WHERE cosine_score > 0.97 AND num_pairs > 50),
links AS (
    SELECT item_a AS item_id, item_b AS neighbor_id, cosine_score, num_pairs FROM strong
    UNION ALL SELECT item_b, item_a, cosine_score, num_pairs FROM strong)"""


def _latest_scores_sql(condition: str) -> str:
    return f"""(
    FROM score_log WHERE isfinite(prediction) AND {condition}
    QUALIFY row_number() OVER (PARTITION BY model, user_id, item_id ORDER BY score_id DESC) = 1)"""


def _valid_vectors_sql(table: str) -> str:
    return f"""(
    SELECT * REPLACE (features::DOUBLE[] AS features) FROM {table}
    WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10)"""


CURRENT_RATINGS_CTE = f"""
current_ratings AS (
    FROM ratings WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)"""

STRONG_PAIRS_CTE = f"{CURRENT_RATINGS_CTE}, {strong_pairs_cte('current_ratings')}"

SCORES_CTE = f"scores AS {_latest_scores_sql('true')}"

RATED_SCORES_CTE = f"scores AS {_latest_scores_sql(RATING_IN_RANGE)}"

VECTORS_CTE = f"users AS {_valid_vectors_sql('user_vectors')}, items AS {_valid_vectors_sql('movie_vectors')}"

DOT_PRODUCT = (
    "("
    + " + ".join(f"users.features[{i}] * items.features[{i}]" for i in range(1, 11))
    + ")"
)

LATEST_EVENTS_CTE = f"""
winners AS (
    FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
      AND (op = 'delete' OR op = 'rate' AND {RATING_IN_RANGE})
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) = 1)"""

RATING_FIELDS_CTE = r"""
fields AS (
    SELECT *, [nullif(regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1'), '')
               FOR field IN string_split(regexp_replace(line, '\r$', ''), ',')] AS f
    FROM rating_lines)"""

PARSED_RATING_LINES_CTE = rf"""{RATING_FIELDS_CTE},
checked AS (
    SELECT *, len(f) = 4 AND coalesce(regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'), true)
              AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL
                                 FOR x IN [f[1], f[2], f[4]]]) AS well_formed
    FROM fields WHERE line_no <> 1 AND line NOT IN ('', chr(13))),
parsed AS (
    SELECT line_id, file_name,
           if(well_formed, try_cast(f[1] AS BIGINT), NULL) AS user_id,
           if(well_formed, try_cast(f[2] AS BIGINT), NULL) AS item_id,
           if(well_formed, try_cast(f[3] AS DOUBLE), NULL) AS rating,
           if(well_formed, try_cast(f[4] AS BIGINT), NULL) AS ts,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN user_id IS NULL OR item_id IS NULL OR f[3] IS NULL THEN 'incomplete'
                WHEN rating BETWEEN 0.5 AND 5 THEN 'ok' ELSE 'off_scale' END AS status
    FROM checked)"""

PARSED_MOVIE_LINES_CTE = r"""
matched AS (
    SELECT line_id,
           regexp_extract(regexp_replace(line, '\r$', ''),
                          '^([+-]?[0-9]+|"[+-]?[0-9]+"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*")$',
                          ['id', 'title', 'genres']) AS raw
    FROM movie_lines WHERE line_no <> 1 AND line NOT IN ('', chr(13))),
fields AS (
    SELECT line_id, [nullif(replace(regexp_replace(x, '(?s)^"(.*)"$', '\1'), '""', '"'), '')
                     FOR x IN [raw.id, raw.title, raw.genres]] AS f
    FROM matched),
parsed AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS item_id,
           if(item_id IS NULL, NULL, f[2]) AS title, if(item_id IS NULL, NULL, f[3]) AS genres,
           if(item_id IS NULL, 'malformed', 'ok') AS status
    FROM fields)"""
