"""DuckDB SQL reference queries for the jobs in `lists`."""

from reelmatch.plans.inputs_sql import CURRENT_RATINGS_CTE, SCORES_CTE

LIST_ENTRIES_CTE = """
lists AS (SELECT DISTINCT ON (list_id) * FROM shown_lists),
entries AS (
    SELECT list_id, user_id, shown_at, rank::INTEGER AS rank, entry.item_id, entry.score
    FROM (SELECT *, unnest(recommendations) AS entry, generate_subscripts(recommendations, 1) AS rank FROM lists))"""

TOP_SCORES_PER_USER = f"""
WITH {SCORES_CTE}
SELECT model, user_id, count(*) AS n_candidates,
       list(struct_pack(item_id, title, score := prediction) ORDER BY prediction DESC, item_id)[:10] AS recommendations
FROM scores LEFT JOIN movies USING (item_id) GROUP BY model, user_id"""

FLATTEN_RECOMMENDATIONS = f"WITH {LIST_ENTRIES_CTE} SELECT list_id, rank, user_id, item_id, score FROM entries"

LABEL_RECOMMENDATIONS = f"""
WITH {LIST_ENTRIES_CTE},
labelled AS (
    SELECT list_id, list(title ORDER BY rank) AS titles, count(*) - count(title) AS n_untitled
    FROM entries LEFT JOIN movies USING (item_id) GROUP BY list_id)
SELECT list_id, user_id, if(len(recommendations) = 0, [], titles) AS titles, coalesce(n_untitled, 0) AS n_untitled
FROM lists LEFT JOIN labelled USING (list_id)"""

SHOWN_LIST_PRECISION = f"""
WITH {CURRENT_RATINGS_CTE}, {LIST_ENTRIES_CTE},
relevant AS (
    SELECT list_id, user_id, item_id FROM lists JOIN current_ratings USING (user_id)
    WHERE rating >= 4 AND ts::HUGEINT * 1000000 > epoch_us(shown_at)),
places AS (SELECT list_id, item_id, min(rank) AS place FROM entries WHERE rank <= 10 GROUP BY ALL),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY place NULLS LAST) AS hits
    FROM relevant LEFT JOIN places USING (list_id, item_id))
SELECT list_id, user_id, count(*) AS n_relevant, count(place) AS n_hits, count(place) / 10 AS precision_at_10,
       count(place) / count(*) AS recall_at_10, coalesce(sum(hits / place), 0) / least(count(*), 10) AS ap_at_10
FROM marked GROUP BY list_id, user_id"""

CATALOG_EXPOSURE = f"""
WITH {CURRENT_RATINGS_CTE}, {LIST_ENTRIES_CTE},
shown AS (SELECT item_id, count(DISTINCT list_id) AS lists, count(DISTINCT user_id) AS users FROM entries GROUP BY 1),
rated AS (SELECT item_id, count(*) AS n FROM current_ratings GROUP BY item_id)
SELECT item_id, coalesce(shown.lists, 0) AS n_lists, coalesce(users, 0) AS n_users, coalesce(n, 0) AS n_ratings,
       coalesce(shown.lists / n, 0) AS lists_per_rating
FROM movies LEFT JOIN shown USING (item_id) LEFT JOIN rated USING (item_id)"""
