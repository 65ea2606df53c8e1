import threading
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from reelmatch.scaling.joins import join_lookup, salted_join
from reelmatch.scaling.limits import measure_size
from reelmatch.scaling.ordering import (
    running_count,
    running_min,
    running_sum,
    top_k,
    with_running_aggregates,
)
from reelmatch.scaling.scratch import (
    materialize,
    materialize_if_shuffled,
    scratch_scope,
    get_checkpoint_root,
)
from tests.support import assert_same_rows, max_task_fraction, get_query_plan, settings


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which half the rows are duplicates of one row and a few have a null key."""
    key = (
        F.when(F.col("id") % 2 == 0, 7)
        .when(F.col("id") % 101 != 0, F.col("id") % 400)
        .cast("long")
    )
    return spark.range(0, 6000, 1, 40).select(
        key.alias("key"), (F.col("id") % 2 * F.col("id")).alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(300).select(
        F.col("id").cast("int").alias("key"), F.repeat(F.lit("x"), 100).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, large_scale, how):
    assert_same_rows(
        salted_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_tasks(skewed, lookup, large_scale):
    assert max_task_fraction(skewed.join(lookup, "key", "left")) > 0.5
    assert max_task_fraction(salted_join(skewed, lookup, "key", "left")) < 0.25


def test_join_lookup_broadcasts_only_within_size_threshold(spark, skewed, lookup):
    size = measure_size(lookup)
    assert size.rows == 300 and size.bytes > 300 * 100
    with settings(spark, {"spark.reelmatch.broadcastBytes": size.bytes}):
        assert "BroadcastHashJoin" in get_query_plan(join_lookup(skewed, lookup, "key"))
    with settings(spark, {"spark.reelmatch.broadcastBytes": size.bytes - 1}):
        assert "Broadcast" not in get_query_plan(join_lookup(skewed, lookup, "key"))


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_running_aggregates_match_window_functions(spark, any_scale, keys):
    df = spark.range(2000).selectExpr(
        "id", "if(id % 3 > 0, 5, id % 11) AS group", "hash(id) % 50 AS value"
    )
    order_by = [F.desc("value"), "id"]
    sparse_id = F.when(F.col("id") % 301 == 0, F.col("id"))
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected = df.select(
        "*",
        F.count("*").over(window),
        F.sum("value").over(window),
        F.min(sparse_id).over(window),
    )
    aggregates = {
        "n": running_count(),
        "total": running_sum(F.col("value")),
        "low": running_min(sparse_id),
    }
    actual = with_running_aggregates(df, keys, order_by, **aggregates)
    assert_same_rows(actual, expected)


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = get_query_plan(top_k(skewed, ["key"], ["value"], 3))
    assert (
        "Partial" in plan[plan.index("Exchange") :]
        and "WindowGroupLimit" in plan[plan.index("Exchange") :]
    )


def test_materializes_only_plans_with_shuffle(skewed, lookup):
    broadcast_joined_df = skewed.join(F.broadcast(lookup), "key")
    assert materialize_if_shuffled(broadcast_joined_df) is broadcast_joined_df
    assert "Exchange" not in get_query_plan(materialize_if_shuffled(skewed.distinct()))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "not_ours").write_text("stays")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            outer_df = materialize(spark.range(3))
            with scratch_scope(spark):
                scoped_files = [
                    Path(uri.removeprefix("file:"))
                    for uri in materialize(spark.range(3)).inputFiles()
                ]
                assert all(
                    path.exists() and path.is_relative_to(tmp_path)
                    for path in scoped_files
                )
    assert not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3 and (tmp_path / "not_ours").exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
