import pytest
from pyspark.sql import functions as F
from reelmatch.operators.splits import sample_keys
from reelmatch.plans import exploration
from reelmatch.sources.stored import read_stored_table
from reelmatch.sources.tables import read_table
from tests.support import get_query_plan, rows_of, write_tables


def test_sampled_matrix_is_empty_without_ratings(spark, empty_data):
    assert exploration.sampled_matrix(spark, empty_data).count() == 0


def test_sample_keys_is_not_biased_toward_hot_keys(spark):
    skewed_df = spark.range(2000).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") % 2 * 20))
    )
    hot_key_flags = [key % 2 for (key,) in sample_keys(skewed_df, "id", 400).collect()]
    assert sum(hot_key_flags) == pytest.approx(200, abs=30)


def test_wide_rating_matrix_writes_column_to_item_mapping(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ratings=[(1, 8, 4.0, 1), (2, 8, 3.0, 1), (2, 5, 1.0, 1)]
    )
    matrix = exploration.wide_rating_matrix(spark, data_dir, str(tmp_path / "out"))
    assert rows_of(matrix) == [(1, 4.0, *[None] * 9), (2, 3.0, 1.0, *[None] * 8)]
    assert rows_of(
        read_stored_table(spark, f"{tmp_path}/out/matrix_columns").dropna()
    ) == [("r1", 8), ("r2", 5)]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_data):
    pushed_filters = "PushedFilters: [IsNotNull(rating), IsNotNull(user_id)"
    assert pushed_filters in get_query_plan(
        exploration.user_item_matrix(spark, sample_data)
    )
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in get_query_plan(
        exploration.input_counts(spark, sample_data)
    )
