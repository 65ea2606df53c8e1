"""Tests for jobs on small inputs with hand-computed results, covering ties, nulls and boundary values."""

import itertools

import pytest

from reelmatch.plans.registry import JOBS
from tests.brute_force import bucket
from tests.odd_tables import EPOCH
from tests.support import assert_same_rows, write_tables

NAN = float("nan")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def is_held_out(user_id, item_id):
    return bucket(user_id, item_id) >= 80


def find_users_matching_split(n, train=(), test=(), start=1000):
    """Return the first `n` user IDs from `start` for which all `test` items and no `train` items are held out."""
    held_out = {**dict.fromkeys(train, False), **dict.fromkeys(test, True)}
    matching_users = (
        user
        for user in itertools.count(start)
        if all(is_held_out(user, item) == held_out[item] for item in held_out)
    )
    return list(itertools.islice(matching_users, n))


def generate_background_ratings(users, steady=(), wavering=()):
    """Generate ratings of 4 for `steady` items and alternating ratings of 3 and 4 for `wavering` items.

    Pass an even number of users to get equal counts of the alternating ratings.
    """
    rows = [(user, item, 4.0, 1) for user in users for item in steady]
    return rows + [
        (user, item, 3.0 + index % 2, 1)
        for index, user in enumerate(users)
        for item in wavering
    ]


# Cosine similarity is 1 for two constant-rated items, and (12 + 16) / (sqrt(32) * sqrt(25)) if one of them alternates.
ALTERNATING_RATINGS_COSINE = 28 / (32**0.5 * 5)


def build_impressions(*items):
    return [(item, None) for item in items]


def test_infer_csv_types(run):
    csv_lines = [
        "a,b,c,d",
        '2147483647, "-2147483649" ,4,\r',
        "-2147483648,1,9223372036854775808,",
        "x,y,z",
    ]
    rows = [(n, "a", n, line) for n, line in enumerate(csv_lines, 1)] + [
        (9, "b", 2, '1e3,1.,"",+0.5')
    ]
    assert_same_rows(
        run("infer_csv_types", rating_lines=rows),
        [
            ("a", "userId", "int", 2, 0),
            ("a", "movieId", "bigint", 2, 0),
            ("a", "rating", "double", 2, 0),
            ("a", "timestamp", "string", 0, 2),
            ("b", "userId", "string", 1, 0),
            ("b", "movieId", "string", 1, 0),
            ("b", "rating", "string", 0, 1),
            ("b", "timestamp", "double", 1, 0),
        ],
    )


def test_validate_inputs(run):
    ratings = [
        (1, 1, 0.5, 1),
        (1, 1, 5.0, 2),
        (2, 9, 5.5, 1),
        (3, None, None, 1),
        *[(None, 2, NAN, None)] * 3,
    ]
    movies = [
        (1, "A", None),
        (2, "A", None),
        (3, "a", None),
        (4, None, None),
        (5, None, None),
    ]
    expected = {
        "null_user": 3,
        "null_item": 1,
        "null_rating": 1,
        "null_ts": 3,
        "off_scale": 4,
        "repeated_row": 2,
    }
    expected |= {
        "repeated_key": 1,
        "unknown_item": 1,
        "null_title": 2,
        "shared_title": 2,
        "unrated_movie": 3,
    }
    assert_same_rows(
        run("validate_inputs", ratings=ratings, movies=movies), expected.items()
    )


def test_genre_popularity(run):
    movies = [
        (1, "A", "Drama| drama ||War"),
        (2, "B", "DRAMA"),
        (3, "C", None),
        (4, "D", " | "),
    ]
    ratings = [
        (1, 1, 1.0, 1),
        (1, 1, 5.0, 2),
        (2, 1, 3.0, None),
        (1, 2, 1.0, 1),
        (1, 9, 2.0, 1),
        (1, 3, 0.0, 1),
    ]
    expected = [
        ("drama", 2, 2, 3, 3.0),
        ("war", 1, 1, 2, 4.0),
        ("(none)", 2, 0, 0, None),
    ]
    assert_same_rows(run("genre_popularity", ratings=ratings, movies=movies), expected)


def test_item_long_tail(run):
    ratings = [
        (1, 9, 2.0, 1),
        (2, 9, 3.0, 1),
        (2, 9, 5.0, 1),
        (1, 2, 1.0, 1),
        (1, 1, 4.0, 0),
        (1, 1, 5.0, None),
    ]
    expected = [
        (9, None, 2, 3.5, 1, 0.5),
        (1, "Same", 1, 4.0, 2, 0.75),
        (2, "Same", 1, 1.0, 3, 1.0),
    ]
    assert_same_rows(
        run(
            "item_long_tail",
            ratings=ratings,
            movies=[(1, "Same", None), (2, "Same", None)],
        ),
        expected,
    )


def test_rating_bias_model(run):
    # With a global mean of 3, each iteration updates the user bias u to (2 - (2 - u) / 1.1) / 1.1, so the distance
    # between the residual 2 - u and its fixed point of 22 / 21 shrinks by a factor of 1.21.
    def compute_residual(iterations):
        return 22 / 21 + (2 - 22 / 21) / 1.21**iterations

    user_bias = 2 - compute_residual(10)
    item_bias = compute_residual(9) / 1.1
    expected = [
        ("user", 1, 1, 3 + user_bias),
        ("item", 7, 1, 3 + item_bias),
        ("user", 2, 1, 3 - user_bias),
        ("item", 8, 1, 3 - item_bias),
    ]
    assert_same_rows(
        run(
            "rating_bias_model",
            ratings=[(1, 7, 5.0, 1), (2, 8, 1.0, 1), (2, 7, NAN, 1)],
        ),
        expected,
    )


def test_learned_blend_weights(run):
    # Each rating is 0.5 * live + 1 * cosine + 0.25 * trend. The default weights give errors of -0.1, 0.5, -0.2 and 1.1.
    samples = [(2.5, 2.0, 2.0), (3.5, 4.0, 2.0), (3.0, 2.0, 4.0), (4.5, 6.0, 2.0)]
    log = [
        ("live", 0, 1, 1.0, 9.0),
        ("live", 8, 2, 1.0, 9.0),
        ("trend", 8, 2, 1.0, 9.0),
        ("live", 9, 1, 1.0, 9.0),
    ]
    for user, (rating, live, trend) in enumerate(samples):
        log += [
            ("live", user, 1, rating, live),
            ("trend", user, 1, 0.5, trend),
            ("live", user, 1, rating, NAN),
        ]
    weights = run(
        "learned_blend_weights",
        ratings=generate_background_ratings(range(52), [1, 2]),
        score_log=add_score_ids_and_timestamps(log),
    )
    assert_same_rows(
        weights,
        [(4, 0.5, 1.0, 0.25, 0.0, (0.01 + 0.25 + 0.04 + 1.21) / 4)],
        tolerance=1e-6,
    )


def add_score_ids_and_timestamps(log):
    return [(score_id, *row, EPOCH) for score_id, row in enumerate(log)]


def test_best_score_per_title(run):
    ratings = generate_background_ratings(range(52), steady=[1, 3, 4, 9], wavering=[5])
    movies = [
        (1, "Twice", None),
        (5, "Twice", None),
        (3, None, None),
        (9, "Highest id", None),
    ]
    log = [
        ("live", 7, item, rating, 3.0)
        for item, rating in {1: 2.0, 5: 5.0, 3: 1.0, 4: 1.5, 9: 4.0}.items()
    ]
    log += [
        ("live", 8, 5, 3.0, 3.0),
        ("live", 8, 1, None, 3.0),
        ("trial", 8, 3, 3.0, 3.0),
    ]
    expected = [
        (7, 1, "Twice", 1.0, 5.0),
        (7, 2, None, 1.0, 1.5),
        (8, 1, "Twice", ALTERNATING_RATINGS_COSINE, 3.0),
    ]
    assert_same_rows(
        run(
            "best_score_per_title",
            ratings=ratings,
            movies=movies,
            score_log=add_score_ids_and_timestamps(log),
        ),
        expected,
    )


def test_cold_start_report(run):
    (known_user,), (other_user,) = find_users_matching_split(
        1, train=[1], test=[2, 3, 4]
    ), find_users_matching_split(1, train=[2])
    (new_user,) = find_users_matching_split(1, test=[3], start=5000)
    ratings = (
        generate_background_ratings([known_user], [1, 2, 3, 4])
        + generate_background_ratings([other_user], [2])
        + generate_background_ratings([new_user], [3])
    )
    expected = [
        ("scorable", 1, 1, 1, 0.25),
        ("new_item", 2, 1, 2, 0.5),
        ("both_new", 1, 1, 1, 0.25),
    ]
    assert_same_rows(
        run("cold_start_report", ratings=ratings),
        [*expected, ("new_user", 0, 0, 0, 0.0)],
    )


def test_label_recommendations(run):
    shown_lists = [
        (1, None, EPOCH, [*build_impressions(2, 1, 2, None, 9, 3), None])
    ] * 2 + [(2, 5, EPOCH, None), (3, 5, EPOCH, [])]
    labeled_df = run(
        "label_recommendations",
        shown_lists=shown_lists,
        movies=[(1, "", None), (2, " B", None), (3, None, None)],
    )
    assert_same_rows(
        labeled_df,
        [(1, None, [" B", "", " B", *[None] * 4], 4), (2, 5, None, 0), (3, 5, [], 0)],
    )


def test_shown_list_precision(run):
    ratings = [(1, item, 4.0, 1) for item in (1, 2, 3)] + [
        (1, 4, 5.0, 0),
        (1, 5, 5.0, None),
        (1, 6, 3.5, 1),
    ]
    shown_lists = [
        (1, 1, EPOCH, build_impressions(4, 1, 1, None, 5, 6, 7, 8, 9, 2, 3)),
        (2, 1, EPOCH, None),
        (3, 2, EPOCH, build_impressions(1)),
    ]
    expected = [
        (1, 1, 3, 2, 0.2, 2 / 3, (1 / 2 + 2 / 10) / 3),
        (2, 1, 3, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        run("shown_list_precision", ratings=ratings, shown_lists=shown_lists * 2),
        expected,
    )


def test_catalog_exposure(run):
    shown_lists = [
        *[(1, 7, EPOCH, build_impressions(1, 1, 9))] * 2,
        (2, 7, EPOCH, build_impressions(1)),
        (3, None, EPOCH, build_impressions(1, 2)),
    ]
    ratings = [
        (1, 1, 4.0, 1),
        (1, 1, 3.0, 2),
        (2, 1, 4.0, 1),
        (1, 3, 4.0, 1),
        (1, 2, None, 1),
    ]
    exposure = run(
        "catalog_exposure",
        shown_lists=shown_lists,
        ratings=ratings,
        movies=[(n, "", "") for n in (1, 2, 3)],
    )
    assert_same_rows(
        exposure, [(1, 3, 1, 2, 1.5), (2, 1, 0, 0, 0.0), (3, 0, 0, 1, 0.0)]
    )
