"""DuckDB SQL reference queries for the results of the `streams` jobs once all input has arrived."""

from reelmatch.plans.inputs_sql import (
    DOT_PRODUCT,
    RATING_IN_RANGE,
    PARSED_RATING_LINES_CTE,
    SCORES_CTE,
    IS_VALID_RATING,
    VECTORS_CTE,
    LATEST_EVENTS_CTE,
    error_metrics_sql,
    round1,
    similarity_sql,
)
from reelmatch.plans.lists_sql import LIST_ENTRIES_CTE

_ACTIVE_RATINGS_CTE = (
    f"{LATEST_EVENTS_CTE}, remaining AS (FROM winners WHERE op = 'rate')"
)
_RATE_EVENTS_CTE = f"events AS (SELECT DISTINCT ON (event_id) * FROM rating_feed WHERE op = 'rate' AND {IS_VALID_RATING})"

STREAM_INGEST_RATINGS_CSV = f"WITH {PARSED_RATING_LINES_CTE} SELECT * EXCLUDE (status) FROM parsed WHERE status = 'ok'"

STREAM_CURRENT_RATINGS = f"WITH {_ACTIVE_RATINGS_CTE} SELECT user_id, item_id, rating, ts, event_id FROM remaining"

STREAM_TITLE_POPULARITY = f"""
WITH {_ACTIVE_RATINGS_CTE}
SELECT title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM remaining JOIN movies USING (item_id) WHERE title IS NOT NULL GROUP BY title"""

STREAM_ITEM_SIMILARITY = (
    f"WITH {_ACTIVE_RATINGS_CTE} SELECT * FROM {similarity_sql('remaining')}"
)

STREAM_DAILY_TOP_ITEMS = f"""
WITH {_RATE_EVENTS_CTE},
counts AS (
    SELECT DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS day, item_id, count(*) AS n_events,
           avg(rating) AS mean_rating
    FROM events WHERE abs(epoch_us(received_at) - ts::HUGEINT * 1000000) <= 172800000000 GROUP BY ALL)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY n_events DESC, item_id))::INTEGER AS rank,
       item_id, n_events, mean_rating
FROM counts QUALIFY rank <= 10"""

STREAM_MODEL_ERRORS = f"""
WITH {_RATE_EVENTS_CTE}, {VECTORS_CTE},
scored AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS day, rating, {round1(DOT_PRODUCT)} AS prediction
    FROM events LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id))
SELECT day, count(*) AS n_events, count(prediction) AS n_scored, {error_metrics_sql()} FROM scored GROUP BY day"""

STREAM_TOP_SCORES = f"""
WITH {SCORES_CTE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id))::INTEGER AS rank,
       item_id, prediction
FROM scores WHERE model = 'live' QUALIFY rank <= 10"""

STREAM_LIST_FEEDBACK = f"""
WITH {LIST_ENTRIES_CTE},
shown AS (
    SELECT list_id, item_id, user_id, floor(epoch_us(shown_at) / 1000000)::BIGINT AS shown_ts, min(rank) AS rank
    FROM entries GROUP BY ALL)
SELECT list_id, item_id, user_id, rank, rating, ts - shown_ts AS delay_seconds
FROM shown JOIN ratings USING (user_id, item_id)
WHERE {RATING_IN_RANGE} AND ts BETWEEN shown_ts AND shown_ts + 86400
QUALIFY row_number() OVER (PARTITION BY list_id, item_id ORDER BY ts, rating DESC) = 1"""
