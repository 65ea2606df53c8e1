"""DuckDB SQL reference queries for the jobs in `similarity`."""

from reelmatch.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    STRONG_PAIRS_CTE,
    bucket,
    similarity_sql,
    split,
    strong_pairs_cte,
)

CO_RATING_PAIRS = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
FROM current_ratings a JOIN current_ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id"""

PAIR_MOMENTS = f"""
SELECT item_a, item_b, sum(rating_a * rating_a) AS sum_aa, sum(rating_b * rating_b) AS sum_bb,
       sum(rating_a * rating_b) AS sum_ab, count(*) AS num_pairs
FROM ({CO_RATING_PAIRS}) GROUP BY item_a, item_b"""

ITEM_SIMILARITY = (
    f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM {similarity_sql('current_ratings')}"
)

SAMPLE_SIMILARITY_EDGES = (
    f"{ITEM_SIMILARITY} WHERE {bucket('item_a', 'item_b', 7856)} >= 80"
)

STRONG_PAIRS_WITH_TITLES = f"""
WITH {STRONG_PAIRS_CTE}
SELECT item_a, item_b, a.title AS title_a, b.title AS title_b, cosine_score, num_pairs
FROM strong LEFT JOIN movies a ON item_a = a.item_id LEFT JOIN movies b ON item_b = b.item_id"""

CAPPED_ITEM_SIMILARITY = f"""
WITH {CURRENT_RATINGS_CTE},
recent AS (
    FROM current_ratings QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, item_id) <= 100),
{strong_pairs_cte("recent")}
SELECT * FROM strong"""

SIMILARITY_GRAPH_EDGES = f"""
WITH {STRONG_PAIRS_CTE}
SELECT item_a AS src, item_b AS dst, (row_number() OVER (ORDER BY cosine_score DESC, item_a, item_b))::INTEGER AS rank,
       cosine_score AS weight, printf('%.2f', cosine_score) AS label
FROM strong QUALIFY rank <= 10"""

SIMILAR_ITEMS_TOP_TEN = f"""
WITH {STRONG_PAIRS_CTE}
SELECT links.item_id,
       (row_number() OVER (PARTITION BY links.item_id ORDER BY cosine_score DESC, neighbor_id))::INTEGER AS rank,
       neighbor_id, title AS neighbor_title, cosine_score, num_pairs
FROM links LEFT JOIN movies ON neighbor_id = movies.item_id QUALIFY rank <= 10"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE {STRONG_PAIRS_CTE},
nodes AS (SELECT item_id, count(*) AS degree, item_id < min(neighbor_id) AS is_lowest FROM links GROUP BY item_id),
reach(item_id, origin) AS (
    SELECT item_id, item_id FROM nodes WHERE is_lowest
    UNION SELECT neighbor_id, origin FROM reach JOIN links USING (item_id) WHERE origin < neighbor_id),
members AS (SELECT item_id, min(origin) AS component_id FROM reach GROUP BY item_id)
SELECT item_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size, degree
FROM members JOIN nodes USING (item_id)"""

HELD_OUT_NEIGHBORS = f"""
WITH {STRONG_PAIRS_CTE}, {split(7856)}
SELECT user_id, item_id, item_b AS neighbor_id, rating, cosine_score, num_pairs
FROM test JOIN strong ON item_id = item_a
WHERE user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)
  AND {bucket("item_a", "item_b", 7856)} >= 80"""

_TITLE_RANK = "(row_number() OVER (PARTITION BY user_id ORDER BY max(cosine_score) DESC, title NULLS LAST))::INTEGER"

HELD_OUT_TITLE_RANKING = f"""
SELECT user_id, {_TITLE_RANK} AS rank, title, max(cosine_score) AS cosine_score, max(rating) AS rating
FROM ({HELD_OUT_NEIGHBORS}) LEFT JOIN movies USING (item_id) GROUP BY user_id, title QUALIFY rank <= 10"""

NEIGHBOR_RECOMMENDATIONS = f"""
SELECT user_id, {_TITLE_RANK} AS rank, title, max(cosine_score) AS cosine_score
FROM ({HELD_OUT_NEIGHBORS}) LEFT JOIN movies ON neighbor_id = movies.item_id
GROUP BY user_id, title QUALIFY rank <= 10"""

BECAUSE_YOU_LIKED = f"""
WITH {STRONG_PAIRS_CTE},
candidates AS (
    SELECT user_id, neighbor_id AS item_id, liked.item_id AS liked_item_id, cosine_score
    FROM current_ratings liked JOIN links ON liked.item_id = links.item_id WHERE rating >= 4
    QUALIFY row_number() OVER (PARTITION BY user_id, neighbor_id ORDER BY cosine_score DESC, liked.item_id) = 1)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY cosine_score DESC, item_id))::INTEGER AS rank,
       item_id, liked_item_id, cosine_score
FROM candidates ANTI JOIN current_ratings USING (user_id, item_id) QUALIFY rank <= 10"""

ITEM_NEIGHBOR_PREDICTIONS = f"""
WITH {CURRENT_RATINGS_CTE}, {split(7856)}, {strong_pairs_cte("train")}
SELECT test.user_id, test.item_id, test.rating, count(*) AS n_neighbors,
       sum(cosine_score * train.rating) / sum(cosine_score) AS prediction
FROM test JOIN links ON test.item_id = links.item_id
JOIN train ON test.user_id = train.user_id AND neighbor_id = train.item_id
GROUP BY ALL"""
