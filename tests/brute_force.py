"""Single-machine reference implementations of the computations that cannot be expressed in SQL."""

from collections import defaultdict

import numpy as np

from reelmatch.plans import inputs_sql
from tests.support import rows_of, run_sql

Ratings = list[tuple[int, int, float]]
Vectors = dict[int, np.ndarray]


def bucket(first_key: int, second_key: int, seed: int = 7856) -> int:
    value = 1000003 * first_key + 7919 * second_key + 104729 * seed
    for _ in range(2):
        value = (value * value + 12345) % 2147483647
    return value % 100


def current_ratings(data_dir: str) -> Ratings:
    return rows_of(
        run_sql(
            f"WITH {inputs_sql.CURRENT_RATINGS_CTE} SELECT user_id, item_id, rating FROM current_ratings",
            data_dir,
        )
    )


def read_saved_vectors(data_dir: str, table: str) -> Vectors:
    rows = rows_of(
        run_sql(f"WITH {inputs_sql.VECTORS_CTE} SELECT * FROM {table}", data_dir)
    )
    return {key: np.array(features) for key, features in rows}


def split(ratings: Ratings, seed: int = 7856) -> tuple[Ratings, Ratings]:
    test_mask = [bucket(user, item, seed) >= 80 for user, item, _ in ratings]
    return [r for r, is_test in zip(ratings, test_mask) if not is_test], [
        r for r, is_test in zip(ratings, test_mask) if is_test
    ]


def scorable(train: Ratings, test: Ratings) -> Ratings:
    users = {user for user, _, _ in train}
    items = {item for _, item, _ in train}
    return [
        (user, item, rating)
        for user, item, rating in test
        if user in users and item in items
    ]


def solve_users(ratings: Ratings, items: Vectors, reg_param: float = 0.1) -> Vectors:
    histories = defaultdict(list)
    for user, item, rating in ratings:
        if item in items:
            histories[user].append((items[item], rating))
    user_vectors = {}
    for user, history in histories.items():
        y, r = map(np.array, zip(*history))
        user_vectors[user] = np.linalg.solve(
            y.T @ y + reg_param * len(r) * np.eye(y.shape[1]), y.T @ r
        )
    return user_vectors


def solve_items(ratings: Ratings, users: Vectors, reg_param: float = 0.1) -> Vectors:
    return solve_users(
        [(item, user, rating) for user, item, rating in ratings], users, reg_param
    )


def top_items(
    users: Vectors, items: Vectors, exclude: Ratings = (), k: int = 10
) -> list[tuple]:
    seen = {(user, item) for user, item, _ in exclude}
    rows = []
    for user, user_vec in users.items():
        scores = sorted(
            (-float(user_vec @ item_vec), item)
            for item, item_vec in items.items()
            if (user, item) not in seen
        )
        rows += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(scores[:k], 1)
        ]
    return rows


def strong_pairs(ratings: Ratings) -> dict[tuple[int, int], float]:
    ratings_by_item = defaultdict(dict)
    for user, item, rating in ratings:
        ratings_by_item[item][user] = rating
    frequent_items = sorted(
        item for item in ratings_by_item if len(ratings_by_item[item]) > 50
    )
    similarities = {}
    for a, b in ((a, b) for a in frequent_items for b in frequent_items if a < b):
        common_users = ratings_by_item[a].keys() & ratings_by_item[b].keys()
        x, y = (
            np.array([ratings_by_item[item][user] for user in common_users])
            for item in (a, b)
        )
        if (
            len(common_users) > 50
            and (cosine := float(x @ y / (np.sqrt(x @ x) * np.sqrt(y @ y)))) > 0.97
        ):
            similarities[a, b] = cosine
    return similarities


def pagerank(edges: dict[tuple[int, int], float]) -> dict[int, float]:
    nodes = sorted({node for pair in edges for node in pair})
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edges.items():
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))).tolist(),
        )
    )


def average_precision(
    ranked: list[int], relevant: set[int], k: int | None = None
) -> float:
    hit_ranks = [rank for rank, item in enumerate(ranked[:k], 1) if item in relevant]
    return sum(hits / rank for hits, rank in enumerate(hit_ranks, 1)) / min(
        len(relevant), k or len(relevant)
    )


def rmse(pairs) -> float:
    return float(
        np.sqrt(np.mean([(rating - prediction) ** 2 for rating, prediction in pairs]))
    )


def round1(value: float) -> float:
    return float(np.floor(10 * value + 0.5) / 10)
