"""Test the linear algebra kernels against naive loops, using random inputs with many ties and skewed group sizes."""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelmatch.kernels import moments, ridge, search
from tests import brute_force
from tests.support import assert_same_rows, assert_same_vectors

SEEDS = range(4)


def batches_to_rows(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("n_items", [1, 7, 64, 900])
def test_top_k_items_match_brute_force(seed, n_items, monkeypatch):
    monkeypatch.setattr(search, "STEP_USERS", 16)
    rng = np.random.default_rng(seed)
    item_ids = np.sort(rng.choice(10**6, n_items, replace=False)) - 1000
    items = rng.integers(-2, 3, (n_items, 3)) / 2
    users = rng.integers(-1, 2, (40, 3)) / 2
    seen = [
        item_ids[rng.random(n_items) < rng.choice([0, 0.3, 0.995, 1])].tolist()
        for _ in users
    ]
    seen_lists = pa.array(seen, pa.list_(pa.int64()))
    batch = pa.record_batch(
        {"user_id": range(40), "features": users.tolist(), "seen": seen_lists}
    )
    exclusions = [
        (user, item, None)
        for user, user_items in enumerate(seen)
        for item in user_items
    ]
    expected = brute_force.top_items(
        dict(enumerate(users)), dict(zip(item_ids.tolist(), items)), exclusions
    )
    assert batches_to_rows(search.top_k_items(batch, (item_ids, items), 10)) == expected


def test_identical_vectors_tie_exactly_regardless_of_position():
    rng = np.random.default_rng(0)
    items = np.tile(rng.normal(size=(37, 10)).astype(np.float32), (40, 1))
    users = pa.record_batch(
        {
            "user_id": range(99),
            "features": rng.normal(size=(99, 10)).tolist(),
            "seen": [[5]] * 99,
        }
    )
    top_ids = np.array(
        [
            item
            for _, _, item, _ in batches_to_rows(
                search.top_k_items(users, (np.arange(len(items)), items), 10)
            )
        ]
    )
    assert (np.diff(top_ids.reshape(99, 10)) == 37).all() and top_ids[
        ::10
    ].max() <= 37 + 5


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("chosen_share", [0, 0.3, 1])
def test_tile_moments_count_each_selected_pair_once(seed, chosen_share, monkeypatch):
    monkeypatch.setattr(moments, "SLAB_CELLS", 50)
    rng = np.random.default_rng(seed)
    rows, expected = [], defaultdict(int)
    for user in range(25):
        n_blocks = int(rng.integers(1, 5))
        items = sorted(rng.choice(30, rng.integers(1, 20), replace=False) - 9)
        history = [
            (int(item), rng.integers(1, 11) / 2, bool(rng.random() < chosen_share))
            for item in items
        ]
        for (a, x, a_chosen), (b, y, b_chosen) in itertools.combinations(history, 2):
            if a_chosen or b_chosen:
                expected[a, b] += np.array([x * x, y * y, x * y, 1])
        for (item, rating, chosen), other_block in itertools.product(
            history, range(n_blocks)
        ):
            block = item % n_blocks
            tile = min(block, other_block) * n_blocks + max(block, other_block)
            rows.append(
                (
                    user,
                    tile,
                    block > other_block,
                    block < other_block,
                    chosen,
                    item,
                    rating,
                )
            )
    columns = zip(*[rows[index] for index in rng.permutation(len(rows))])
    column_names = [
        "user_id",
        "tile",
        "side",
        "partner_side",
        "chosen",
        "item_id",
        "rating",
    ]
    tiles = pa.table(list(map(list, columns)), names=column_names)
    actual = defaultdict(int)
    for a, b, *sums in batches_to_rows(moments.partial_moments(tiles.to_batches(64))):
        actual[a, b] += np.array(sums)
    assert_same_rows(
        *(
            [(*pair, *sums) for pair, sums in totals.items()]
            for totals in (actual, expected)
        )
    )


@pytest.mark.parametrize("seed", SEEDS)
def test_two_model_sweep_matches_separate_ridge_regressions(seed, monkeypatch):
    monkeypatch.setattr(ridge, "CHUNK_CELLS", 20_000)
    rng = np.random.default_rng(seed)
    model_params = [(2, 0.3), (6, 0.05)]
    item_factors = rng.normal(size=(200, 8))
    item_ids = [
        np.sort(
            rng.choice(200, rng.choice([1, 3, 3, 8, 9, 150]), replace=False)
        ).tolist()
        for _ in range(900)
    ]
    rating_values = [
        rng.integers(1, 11, len(user_items)) / 2 for user_items in item_ids
    ]
    histories = pa.table(
        {"user_id": range(900), "item_ids": item_ids, "ratings": rating_values}
    ).to_batches(400)
    ratings = [
        (user, *item_rating)
        for user in range(900)
        for item_rating in zip(item_ids[user], rating_values[user])
    ]

    tasks = ridge.RidgeTasks(model_params)
    items = (np.arange(200), item_factors)
    partial_sums = pa.Table.from_batches(
        [
            sums
            for batch in histories
            for sums in tasks.sum_item_equations([batch], items)
        ]
    )
    partial_sums = partial_sums.sort_by("id").to_batches(250)
    solutions = batches_to_rows(tasks.solve_users(histories, items)), batches_to_rows(
        tasks.solve_equations(partial_sums)
    )
    for (_, reg_param), factor_slice in zip(model_params, (slice(0, 2), slice(2, 8))):
        users = brute_force.solve_users(
            ratings, dict(enumerate(item_factors[:, factor_slice])), reg_param
        )
        for actual, expected in zip(
            solutions, (users, brute_force.solve_items(ratings, users, reg_param))
        ):
            assert_same_vectors(
                {key: vector[factor_slice] for key, _, vector in actual},
                expected,
                tolerance=1e-10,
            )


def test_partial_sums_that_cancel_out_produce_no_vector():
    tasks = ridge.RidgeTasks([(2, 0.1)])
    features = [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]]
    batch = pa.record_batch(
        {"id": [1, 1, 2], "rating": [4.0, 2.0, 3.0], "features": features}
    )
    partial_sums = pa.Table.from_batches(
        [*tasks.sum_equations([batch]), *tasks.sum_equations([batch[1:]], sign=-1)]
    )
    assert_same_rows(
        batches_to_rows(
            tasks.solve_equations(partial_sums.sort_by("id").to_batches(1))
        ),
        [(1, 1, (4 / 1.1, 0.0))],
    )


@pytest.mark.parametrize("min_product", [0, 4, 7, 12, 100])
def test_pairs_are_ordered_by_descending_weight_and_pruned_below_min_product(
    min_product,
):
    weights = {5: 1, -3: 4, 9: 4, 2: 3, 8: 2}
    base_row = {
        "user_id": 1,
        "tile": 0,
        "side": False,
        "partner_side": False,
        "chosen": True,
        "rating": 2.0,
    }
    tiles = pa.RecordBatch.from_pylist(
        [{**base_row, "item_id": item, "weight": weights[item]} for item in weights]
    )
    pairs = itertools.combinations([-3, 9, 2, 8, 5], 2)
    expected = [
        (a, b, 4.0, 4.0, 4.0, 1)
        for a, b in pairs
        if weights[a] * weights[b] >= min_product
    ]
    assert batches_to_rows(moments.partial_moments([tiles], min_product)) == expected
