"""Tests comparing item pair generation tiled by catalog block with tiling by user history."""

import random

import pytest
from pyspark.sql import functions as F

from reelmatch.operators import estimates, pairs, similarity
from reelmatch.operators.neighborhood import predict_from_neighbors
from reelmatch.scaling.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_query_plan,
    ratings_frame,
    rows_of,
    settings,
)

# A row limit under which the catalog fits in a single task but the ratings do not.
SMALL_TASK_SETTINGS = {"spark.reelmatch.taskRows": 1000}


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate ratings with item skew, wide-ranging IDs, histories of length 1 and up, and non-half-star values."""
    rng = random.Random(7)
    items = [(index - 30) * 2**40 for index in range(90)]
    rows = [(-1, item, 2.5) for item in items]
    for user in range(200):
        rated_items = sorted(
            set(
                rng.choices(
                    items, [1 / rank for rank in range(1, 91)], k=rng.randint(1, 40)
                )
            )
        )
        rows += [
            (user << 33, item, rng.choice([3.0, 3.5, 4.0, 4.125]))
            for item in rated_items
        ]
    return materialize(ratings_frame(spark, rows))


def test_pair_sums_are_not_shuffled_when_items_have_many_ratings(spark, ratings):
    expected = rows_of(pairs.pair_moments(ratings))
    with settings(spark, SMALL_TASK_SETTINGS):
        moments = pairs.pair_moments(ratings)
        assert "hashpartitioning(item_a" not in get_query_plan(moments)
        assert rows_of(moments) == expected


def test_oversized_tile_is_split_across_tasks(spark, ratings, monkeypatch):
    expected = rows_of(pairs.pair_moments(ratings))
    monkeypatch.setattr(pairs, "PACKED_TASK_FACTOR", 1)
    with settings(spark, {"spark.reelmatch.taskRows": 500}):
        tiling = pairs.choose_tiling(ratings)
        tiles = tiling.tiles(ratings)
        assert tiles.select("slice").distinct().count() == 2
        assert_same_rows(tiling.sum_tiles(tiles), expected)


def test_large_sparse_catalog_uses_history_tiling(spark):
    sparse_ratings = spark.range(4000).selectExpr(
        "id div 2 AS user_id", "id AS item_id", "3D AS rating"
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        assert isinstance(pairs.choose_tiling(sparse_ratings), pairs.Tiling)


def test_moment_deltas_avoid_pair_shuffle_and_match_full_recompute(spark, ratings):
    bucket = F.pmod(F.hash("user_id", "item_id"), F.lit(9))
    rating = F.col("rating")
    rating_cols = {
        "old_rating": F.when(bucket != 0, rating),
        "new_rating": F.when(bucket == 1, 1.0).when(bucket != 2, rating),
    }
    old, new = (
        pairs.pair_moments(ratings.withColumn("rating", column).dropna())
        for column in rating_cols.values()
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        deltas = pairs.compute_moment_deltas(
            ratings.withColumns(rating_cols).drop("rating")
        )
    assert "hashpartitioning(item_a" not in get_query_plan(deltas)
    assert rows_of(pairs.add_moments(old.union(deltas))) == rows_of(new)


@pytest.mark.parametrize("task_factor", [64, 0.3])
def test_neighbor_predictions_avoid_sort_merge_join_on_large_input(
    spark, ratings, monkeypatch, task_factor
):
    edges = materialize(
        similarity.sample_edges(similarity.item_similarity(ratings), fraction=0.5)
    )
    is_held_out = F.hash("user_id", "item_id") % 4 == 0
    filtered_ratings = ratings.filter("item_id != 0")
    train = filtered_ratings.filter(~is_held_out)
    test = filtered_ratings.filter(is_held_out).withColumn(
        "rating", F.nullif("rating", F.lit(3.0))
    )
    expected = rows_of(predict_from_neighbors(train, test, edges))
    monkeypatch.setattr(pairs, "PACKED_TASK_FACTOR", task_factor)
    with settings(spark, SMALL_TASK_SETTINGS):
        predictions = predict_from_neighbors(train, test, edges)
    assert "SortMergeJoin" not in get_query_plan(predictions)
    assert_same_rows(predictions, expected)


def test_deltas_equal_moments_on_initial_load_and_are_empty_when_unchanged(
    spark, ratings
):
    expected = rows_of(pairs.pair_moments(ratings))
    histories = ratings.withColumnRenamed("rating", "new_rating")
    with settings(spark, SMALL_TASK_SETTINGS):
        assert (
            rows_of(
                pairs.compute_moment_deltas(
                    histories.withColumn("old_rating", F.lit(None).cast("double"))
                )
            )
            == expected
        )
        assert pairs.compute_moment_deltas(
            histories.withColumn("old_rating", F.col("new_rating"))
        ).isEmpty()


def test_likely_strong_pairs_avoids_pair_shuffle_and_prunes_same_pairs_on_large_input(
    spark, ratings, monkeypatch
):
    def estimate_strong_pairs():
        return rows_of(
            estimates.likely_strong_pairs(
                ratings, min_pairs=3, max_miss_rate=0.3, n_pilots=20
            )
        )

    expected = estimate_strong_pairs()
    assert (
        0
        < len(expected)
        < similarity.compute_strong_pairs(ratings, min_pairs=3).count()
    )
    monkeypatch.delattr(pairs, "tile_moments")
    with settings(spark, SMALL_TASK_SETTINGS):
        assert estimate_strong_pairs() == expected
