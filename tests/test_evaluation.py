"""Tests for metrics and regressions, validated against MLlib where it has an equivalent metric."""

import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from reelmatch.operators.metrics import compare_models, prediction_errors
from reelmatch.sources.literals import literal_frame
from tests.support import assert_same_rows

SCHEMA = "user_id long, item_id long, rating double, prediction double"


@pytest.fixture
def predictions(spark):
    rng = random.Random(5)
    keys = [
        (user * 10**8, item) for user in range(40) for item in range(rng.randint(1, 40))
    ]
    return literal_frame(
        spark,
        [(*key, rng.randint(1, 10) / 2, rng.randint(0, 30) / 5) for key in keys],
        SCHEMA,
    )


def test_prediction_errors_match_mllib(predictions):
    evaluator = RegressionEvaluator(labelCol="rating")
    expected = [
        evaluator.setMetricName(metric).evaluate(predictions)
        for metric in ("rmse", "mse")
    ]
    assert_same_rows(prediction_errors(predictions), [(predictions.count(), *expected)])


def test_compare_models_evaluates_all_or_only_common_rows(spark):
    full_coverage = literal_frame(spark, [(1, 1, 4, 3), (1, 2, 4, 1)], SCHEMA)
    partial_coverage = literal_frame(spark, [(1, 1, 4, 2)], SCHEMA)
    all_row_metrics = compare_models(
        {
            "wide": full_coverage,
            "narrow": partial_coverage,
            "idle": partial_coverage.limit(0),
        }
    )
    assert_same_rows(
        all_row_metrics,
        [("wide", 2, 5**0.5, 5.0), ("narrow", 1, 2.0, 4.0), ("idle", 0, None, None)],
    )
    common_row_metrics = compare_models(
        {"wide": full_coverage, "narrow": partial_coverage}, common_rows=True
    )
    assert_same_rows(
        common_row_metrics, [("wide", 1, 1.0, 1.0), ("narrow", 1, 2.0, 4.0)]
    )
