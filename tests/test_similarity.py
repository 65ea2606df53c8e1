import random
import re
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelmatch.operators import graph, pairs, similarity
from reelmatch.operators.neighborhood import (
    join_neighbors,
    neighbor_titles,
    predict_from_neighbors,
    similar_to_liked,
)
from reelmatch.scaling.scratch import materialize
from reelmatch.sources.literals import literal_frame
from tests import brute_force
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    max_task_fraction,
    get_query_plan,
    ratings_frame,
    rows_of,
    settings,
)

TINY_RATINGS = {
    1: {10: 5, 20: 4, 30: 1},
    2: {10: 4, 20: 5, 30: 2},
    3: {10: 3, 20: 3, 40: 4.5},
    4: {30: 5, 40: 0.5},
    5: {50: 0, 60: 2},
}
PREDICTIONS_SCHEMA = "user_id long, item_id long, rating double, prediction double"


@pytest.fixture
def tiny(spark):
    return ratings_frame(
        spark,
        [
            (user, *entry)
            for user, history in TINY_RATINGS.items()
            for entry in history.items()
        ],
    )


@pytest.fixture
def tiny_edges(tiny):
    return similarity.compute_strong_pairs(tiny, min_pairs=1)


@pytest.fixture
def predictions(spark):
    return literal_frame(
        spark,
        [(1, 10, 5, 4.6), (2, 20, 5, 4.1), (3, 40, 4.5, 4.0), (4, 30, 5, 3.0)],
        PREDICTIONS_SCHEMA,
    )


def create_edges_df(spark, edges):
    rows = [(*pair, cosine) for pair, cosine in edges.items()]
    return literal_frame(spark, rows, "item_a long, item_b long, cosine_score double")


def test_cosine_similarity_uses_only_co_ratings(tiny):
    expected = [
        (10, 20, 0.98, 3),
        (10, 30, 0.907959, 2),
        (20, 30, 0.977802, 2),
        (50, 60, 0.0, 1),
    ]
    expected += [(item, 40, 1.0, 1) for item in (10, 20, 30)]
    assert_same_rows(similarity.item_similarity(tiny), expected, tolerance=1e-6)


def test_strong_pair_thresholds_are_exclusive(spark):
    rows = [(1, 2, 0.97, 51), (1, 3, 0.98, 50), (1, 4, 0.9701, 51)]
    pairs_df = literal_frame(
        spark, rows, "item_a long, item_b long, cosine_score double, num_pairs long"
    )
    assert rows_of(similarity.filter_strong_pairs(pairs_df)) == rows[2:]


def test_pair_moments_are_additive_across_disjoint_users(tiny):
    in_subset = F.col("user_id") < 3
    partial_moments = pairs.pair_moments(tiny.filter(in_subset)).union(
        pairs.pair_moments(tiny.filter(~in_subset))
    )
    assert rows_of(pairs.add_moments(partial_moments)) == rows_of(
        pairs.pair_moments(tiny)
    )


def test_long_user_history_yields_all_pairs_without_skew(spark, large_scale):
    co_ratings = pairs.build_co_ratings(
        ratings_frame(spark, [(1, item, 3.0) for item in range(150)])
    )
    assert co_ratings.count() == co_ratings.distinct().count() == 150 * 149 / 2
    assert max_task_fraction(co_ratings) < 0.15


@pytest.mark.parametrize("block", [1, 100])
def test_pair_join_shuffles_each_side_once(spark, tiny, block):
    with settings(spark, {"spark.reelmatch.historyBlock": block}):
        assert (
            get_query_plan(pairs.build_co_ratings(materialize(tiny))).count(
                "Exchange hashpartitioning"
            )
            == 2
        )


def test_pair_moments_match_aggregated_rating_products_without_join(spark, tiny):
    aggregates = [F.sum("aa"), F.sum("bb"), F.sum("ab"), F.count("*")]
    expected = rows_of(
        pairs.with_rating_products(pairs.build_co_ratings(tiny))
        .groupBy(*pairs.PAIR_KEY)
        .agg(*aggregates)
    )
    assert "Join" not in get_query_plan(pairs.pair_moments(tiny))
    assert rows_of(pairs.pair_moments(tiny)) == expected
    with settings(spark, {"spark.reelmatch.historyBlock": 1}):
        assert rows_of(pairs.pair_moments(tiny)) == expected


def test_pair_moments_distribute_popular_item_across_tasks(spark):
    ratings = ratings_frame(
        spark, [(user, item, 4.0) for user in range(1, 400) for item in (0, user)]
    )
    assert max_task_fraction(pairs.pair_moments(ratings)) < 0.2


def test_edge_sampling_is_pushed_below_pair_shuffle(tiny):
    plan = get_query_plan(
        similarity.sample_edges(similarity.compute_strong_pairs(tiny, min_pairs=1))
    )
    assert re.search(
        r"Exchange hashpartitioning\(item_a.*\n.* Filter .*pmod.*\n.* MapInArrow", plan
    )


@pytest.fixture
def dense(spark):
    """Ratings and the edges of a dense similarity graph in which every item has many neighbors."""
    rng = random.Random(5)
    rows = [
        (user, item, rng.choice([2.0, 4.0]))
        for user in range(30)
        for item in rng.sample(range(40), 20)
    ]
    ratings = materialize(ratings_frame(spark, rows))
    return ratings, materialize(
        similarity.sample_edges(similarity.item_similarity(ratings), fraction=0.5)
    )


@contextmanager
def intermediate_tables():
    """Yield a list that records the column names of each Parquet table written within the context."""
    column_sets = []
    original_write = DataFrameWriter.parquet

    def write_and_record_columns(writer, path):
        original_write(writer, path)
        column_sets.append(
            set(pq.ParquetDataset(path.removeprefix("file:")).schema.names)
        )

    with patch.object(DataFrameWriter, "parquet", write_and_record_columns):
        yield column_sets


def test_predictions_do_not_materialize_pairs_when_broadcast_is_disabled(spark, dense):
    ratings, edges = dense
    train = ratings.filter("item_id % 3 > 0")
    test = ratings.filter("item_id % 3 = 0")
    expected = rows_of(predict_from_neighbors(train, test, edges))
    with settings(spark, LARGE_SCALE_SETTINGS), intermediate_tables() as column_sets:
        assert_same_rows(predict_from_neighbors(train, test, edges), expected)
    assert not [columns for columns in column_sets if {"user_id", "item_a"} <= columns]


def test_liked_ratings_are_materialized_once_when_broadcast_is_disabled(spark, dense):
    expected = rows_of(similar_to_liked(*dense))
    with settings(spark, LARGE_SCALE_SETTINGS), intermediate_tables() as column_sets:
        assert_same_rows(similar_to_liked(*dense), expected)
    assert (
        len([columns for columns in column_sets if {"user_id", "item_id"} <= columns])
        == 1
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_neighbor_join_sizes_partitions_by_output_rows(spark, dense, broadcast_bytes):
    with settings(
        spark,
        {
            "spark.reelmatch.broadcastBytes": broadcast_bytes,
            "spark.reelmatch.taskRows": 1000,
        },
    ):
        sizes = [
            size
            for _, size in join_neighbors(*dense, "both")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) > 10_000 and max(sizes) < 2500


def test_neighbor_pruning_matches_brute_force_on_dense_graph_with_ties(spark):
    rng = random.Random(3)
    edges = {
        (a, b): rng.randint(970, 999) / 1000
        for a in range(90)
        for b in range(a + 1, 90)
        if rng.random() < 0.7
    }
    history_sizes = {user: rng.choice([1, 2, 5, 30, 85]) for user in range(40)}
    histories = {
        user: {item: rng.choice([2.0, 4.0]) for item in rng.sample(range(90), n)}
        for user, n in history_sizes.items()
    }
    directed_edges = [
        (*endpoints, cosine)
        for pair, cosine in edges.items()
        for endpoints in (pair, pair[::-1])
    ]
    expected = []
    for user, history in histories.items():
        candidates = [
            (-cosine, b, a)
            for a, b, cosine in directed_edges
            if history.get(a) == 4 and b not in history
        ]
        ranked = sorted(
            {
                item: (neg_cosine, item, liked)
                for neg_cosine, item, liked in sorted(candidates, reverse=True)
            }.values()
        )
        expected += [
            (user, rank, item, liked, -neg_cosine)
            for rank, (neg_cosine, item, liked) in enumerate(ranked[:10], 1)
        ]
    ratings = ratings_frame(
        spark,
        [
            (user, *entry)
            for user, history in histories.items()
            for entry in history.items()
        ],
    )
    assert_same_rows(similar_to_liked(ratings, create_edges_df(spark, edges)), expected)


def test_similar_to_liked_joins_only_when_broadcast_neighbors_are_insufficient(
    spark, dense
):
    ratings, edges = dense
    ratings = ratings.union(
        ratings_frame(spark, [(-1, item, 2.0 if item else 4.0) for item in range(33)])
    )
    with settings(spark, {"spark.reelmatch.broadcastBytes": 0}):
        expected = rows_of(similar_to_liked(ratings, edges))
    actual = similar_to_liked(ratings, edges)
    assert "Join" not in get_query_plan(actual) and rows_of(actual) == expected
    # This broadcast limit fits four neighbors per item, too few for the user who has rated nearly every item.
    with settings(spark, {"spark.reelmatch.broadcastBytes": 4000}):
        actual = similar_to_liked(ratings, edges, k=3)
    assert "Union" in get_query_plan(actual) and rows_of(actual) == [
        row for row in expected if row[1] <= 3
    ]


def test_candidate_titles_are_ranked_without_shuffle(spark, dense):
    movies = spark.range(35).selectExpr("id AS item_id", "string(id % 30) AS title")
    with settings(spark, {"spark.reelmatch.broadcastBytes": 0}):
        expected = rows_of(neighbor_titles(*dense, movies))
    actual = neighbor_titles(*dense, movies)
    assert "Exchange" not in get_query_plan(actual).split("BroadcastHashJoin")[0]
    assert rows_of(actual) == expected


def test_connected_components_on_long_path_graph(spark):
    chain = random.Random(1).sample(range(10, 310), 300)
    edges = {tuple(sorted(pair)): 1.0 for pair in zip(chain, chain[1:])} | {
        (-5, 1000): 1.0
    }
    expected = [
        (item, 10, 300, 1 if item in (chain[0], chain[-1]) else 2) for item in chain
    ]
    expected += [(-5, -5, 2, 1), (1000, -5, 2, 1)]
    assert_same_rows(
        graph.connected_components(create_edges_df(spark, edges)), expected
    )


def test_pagerank_is_within_tolerance_on_star_graph_with_attached_path(
    spark, large_scale
):
    edges = {(0, leaf): 0.97 + leaf / 1e4 for leaf in range(1, 200)} | {
        (n, n + 1): 0.99 for n in range(199, 230)
    }
    edges[-2, -1] = 1.0
    scores = graph.pagerank(create_edges_df(spark, edges)).drop("degree")
    assert_same_rows(scores, brute_force.pagerank(edges).items(), tolerance=5e-4)
