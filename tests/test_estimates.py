from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmatch.operators.estimates import (
    approx_distinct_raters,
    likely_strong_pairs,
    shortlisted_top_items,
)
from reelmatch.operators.vectors import recommend_top_items
from reelmatch.plans import estimates, inputs_sql, serving_sql
from reelmatch.plans.inputs import load_strong_pairs, read_saved_model
from reelmatch.scaling.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, rows_of, run_sql


def valid_keys(data_dir):
    return rows_of(
        run_sql(
            f"SELECT user_id, item_id FROM ratings WHERE {inputs_sql.IS_VALID_RATING}",
            data_dir,
        )
    )


def test_approx_audience_sizes_are_exact_at_low_cardinality(spark, odd_data):
    keys = set(valid_keys(odd_data))
    expected = [
        *Counter(item for _, item in keys).items(),
        (None, len({user for user, _ in keys})),
    ]
    assert_same_rows(estimates.approx_audience_sizes(spark, odd_data), expected)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    ratings = spark.range(150_000).selectExpr(
        "id * 7919 AS user_id", "least(id % 15, 1) AS item_id"
    )
    sizes = dict(approx_distinct_raters(ratings).collect())
    assert sizes == pytest.approx({0: 10_000, 1: 140_000, None: 150_000}, rel=0.04)
    assert (
        dict(
            approx_distinct_raters(
                ratings.union(ratings.sample(0.5, seed=1)).repartition(7)
            ).collect()
        )
        == sizes
    )


def test_popular_items_are_exactly_those_meeting_min_support(spark, medium_data):
    counts = Counter(item for _, item in valid_keys(medium_data))
    expected = [
        (item, n, counts.total())
        for item, n in counts.items()
        if n * 200 >= counts.total()
    ]
    assert_same_rows(estimates.approx_popular_items(spark, medium_data), expected)


def test_approx_quantiles_are_within_rank_error(spark, odd_data):
    keys = set(valid_keys(odd_data))
    counts = {
        side: sorted(Counter(key[index] for key in keys).values())
        for index, side in enumerate(("user", "item"))
    }
    rows = rows_of(estimates.approx_long_tail_quantiles(spark, odd_data))
    assert len(rows) == 10
    for side, quantile, n_keys, n_ratings in rows:
        assert n_keys == len(counts[side])
        assert n_ratings in [
            n
            for rank, n in enumerate(counts[side], 1)
            if abs(rank - quantile * n_keys) <= 1
        ]


def test_pairs_with_few_raters_are_counted_exactly(spark, odd_data, large_scale):
    strong_pairs = brute_force.strong_pairs(brute_force.current_ratings(odd_data))
    expected = [(*pair, cosine) for pair, cosine in strong_pairs.items()]
    assert_same_rows(
        estimates.approx_strong_pairs(spark, odd_data).drop("num_pairs"), expected
    )


def test_approx_strong_pairs_have_high_recall_and_exact_statistics(spark, large_data):
    exact_pairs = set(rows_of(load_strong_pairs(spark, large_data)))
    approx_pairs = set(rows_of(estimates.approx_strong_pairs(spark, large_data)))
    high_margin_pairs = {row for row in exact_pairs if row[2] > 0.975 and row[3] > 60}
    assert approx_pairs < exact_pairs and len(approx_pairs) > 0.97 * len(exact_pairs)
    assert len(approx_pairs & high_margin_pairs) > 0.98 * len(high_margin_pairs)


def test_pilot_sample_detects_co_rated_rare_items(spark):
    def make_ratings(items_expr):
        return spark.range(12_000).selectExpr(
            "id AS user_id", f"explode({items_expr}) AS item_id", "4D AS rating"
        )

    rare = make_ratings("array(100 + id % 200 * 2, 101 + id % 200 * 2)")
    popular = make_ratings("array(0L, 1L, 2L)")
    ratings = materialize(
        rare.union(popular.withColumn("user_id", -1 - F.col("user_id")))
    )
    assert likely_strong_pairs(ratings).count() == 200 + 3


def test_approx_top_items_have_high_but_imperfect_recall(spark, large_data):
    cutoffs = (
        recommend_top_items(*read_saved_model(spark, large_data))
        .filter("rank = 10")
        .selectExpr("user_id", "score AS bar")
    )
    recommendations = estimates.approx_top_items(spark, large_data).join(
        cutoffs, "user_id"
    )
    n_rows, n_hits = recommendations.selectExpr(
        "count(*)", "count_if(score >= bar)"
    ).first()
    assert n_rows == 10 * cutoffs.count() and 0.93 < n_hits / n_rows < 1


def test_approx_top_items_are_exact_for_small_user_counts(spark, odd_data):
    assert_same_rows(
        estimates.approx_top_items(spark, odd_data),
        run_sql(serving_sql.SAVED_MODEL_TOP_ITEMS, odd_data),
    )


def test_shortlist_approximately_respects_max_miss_rate(spark, medium_data):
    users, items = read_saved_model(spark, medium_data)
    cutoffs = {
        user: score
        for user, rank, _, score in rows_of(recommend_top_items(users, items))
        if rank == 10
    }
    recommendations = rows_of(
        shortlisted_top_items(users, items, max_miss_rate=0.1, first_pilots=250)
    )
    user_vectors, item_vectors = (
        brute_force.read_saved_vectors(medium_data, side) for side in ("users", "items")
    )
    rankings = defaultdict(list)
    for user, _, item, score in recommendations:
        assert score == user_vectors[user] @ item_vectors[item]
        rankings[user].append((-score, item))
    assert all(
        len(rankings[user]) == 10 and rankings[user] == sorted(set(rankings[user]))
        for user in cutoffs
    )
    assert (
        0.88
        < np.mean([score >= cutoffs[user] for user, _, _, score in recommendations])
        < 1
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (estimates.approx_audience_sizes, [(None, 0)]),
        (estimates.approx_popular_items, []),
        (estimates.approx_strong_pairs, []),
        (estimates.approx_top_items, []),
    ],
)
def test_approx_jobs_handle_empty_tables(spark, empty_data, job, expected):
    assert rows_of(job(spark, empty_data)) == expected
