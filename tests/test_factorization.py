"""Tests for training and tuning, validated against brute-force results, MLlib and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from reelmatch.operators import als
from reelmatch.operators.least_squares import AlsParams, Solver
from tests import brute_force
from tests.brute_force import round1
from tests.support import (
    assert_same_vectors,
    ratings_frame,
    rows_of,
    settings,
    collect_vectors,
)

LOW_RANK_RATINGS = [
    (
        user,
        item,
        3 + math.sin(user) * math.cos(item) + math.cos(2 * user) * math.sin(3 * item),
    )
    for user in range(120)
    for item in range(40)
]


def collect_user_item_vectors(factors):
    return [
        collect_vectors(factors.filter(factors.side == side).drop("side"))
        for side in ("user", "item")
    ]


def test_als_objective_and_accuracy_match_mllib(spark):
    train, test = (
        ratings_frame(spark, split) for split in brute_force.split(LOW_RANK_RATINGS)
    )
    mllib_model = (
        ALS(rank=5, regParam=0.05, userCol="user_id", itemCol="item_id", seed=1)
        .setNumBlocks(2)
        .fit(train)
    )
    mllib_item_factors = mllib_model.itemFactors.selectExpr(
        "bigint(id) AS item_id", "features"
    )
    user_factors = Solver([AlsParams(5, 0.05)]).solve_users(train, mllib_item_factors)
    assert_same_vectors(
        collect_vectors(user_factors),
        collect_vectors(mllib_model.userFactors),
        tolerance=1e-5,
    )

    predictions = als.fit_als(train, AlsParams(5, 0.05)).predict(test, digits=None)
    rmse = brute_force.rmse(row[2:] for row in rows_of(predictions))
    mllib_rmse = brute_force.rmse(
        row[2:] for row in rows_of(mllib_model.transform(test))
    )
    assert rmse <= 1.02 * mllib_rmse < 0.2


def with_best_cosine(predictions, links):
    max_cosine_by_item = dict(sorted(links))
    return [
        (*row, max_cosine_by_item[row[1]])
        for row in predictions
        if row[1] in max_cosine_by_item
    ]


def sampled_links(ratings):
    strong_pairs = brute_force.strong_pairs(ratings)
    return [
        (a, cosine)
        for (a, b), cosine in strong_pairs.items()
        if brute_force.bucket(a, b) >= 80
    ]


def all_links(ratings):
    return [
        (item, cosine)
        for pair, cosine in brute_force.strong_pairs(ratings).items()
        for item in pair
    ]


def with_linear_predictions(component_rows, train, test):
    design_matrices = [
        np.array([(1, user / 2**63, item / 2**63) for user, item, _ in split])
        for split in (train, test)
    ]
    weights, *_ = np.linalg.lstsq(
        design_matrices[0], [rating for _, _, rating in train]
    )
    linear_predictions = {
        row[:2]: round1(value) for row, value in zip(test, design_matrices[1] @ weights)
    }
    return [
        (*row, linear_predictions[row[:2]])
        for row in component_rows
        if row[:2] in linear_predictions
    ]


def reference_blend(component_rows, weights):
    assert component_rows
    return [
        (*row, round1(sum(np.multiply(weights, row[3 : 3 + len(weights)]))))
        for row in component_rows
    ]


def compute_error_metrics(rows, prediction_index=-1):
    rmse = brute_force.rmse((row[2], row[prediction_index]) for row in rows)
    return len(rows), rmse, rmse**2
