"""Tests for keyed tables whose parts are too large for a single task."""

from unittest.mock import patch

from reelmatch.operators.changes import rating_transitions, winning_events
from reelmatch.sources.stored import StoredTable
from reelmatch.streaming.ratings import IncrementalRatings
from tests.support import assert_same_rows, get_query_plan


def test_large_initial_load_is_written_once_and_supports_lookup_by_user(
    spark, tmp_path, large_scale
):
    ratings = spark.range(1000).selectExpr(
        "id div 2 AS user_id", "id % 2 AS item_id", "4D AS rating", "id AS ts"
    )
    store = IncrementalRatings(spark, str(tmp_path))
    with patch.object(
        StoredTable, "draft", autospec=True, side_effect=StoredTable.draft
    ) as draft_spy:
        store.start_from(ratings)
    assert (
        draft_spy.call_count == 1
        and len(list(tmp_path.glob("winning_events/*/bucket=*"))) > 1
    )
    assert_same_rows(store.current().drop("event_id"), ratings)
    assert_same_rows(
        store.current(only=spark.range(3).toDF("user_id")).drop("event_id"),
        ratings.filter("user_id < 3"),
    )


def test_rated_keys_exclude_only_keys_whose_latest_event_is_a_delete(
    spark, tmp_path, any_scale
):
    store = IncrementalRatings(spark, str(tmp_path))
    store.start_from(
        spark.range(90).selectExpr(
            "id div 9 AS user_id", "id % 9 AS item_id", "4D AS rating", "5L AS ts"
        )
    )
    event_exprs = (
        "id AS event_id",
        "id div 9 AS user_id",
        "id % 9 AS item_id",
        "3D AS rating",
        "id % 10 AS ts",
    )
    store.update(
        spark.range(50, 120).selectExpr(
            *event_exprs, "if(id % 3 = 0, 'rate', 'delete') AS op"
        ),
        1,
    )
    assert_same_rows(
        store.rated_keys().distinct(), store.current().select("user_id", "item_id")
    )


def test_large_batch_prefilters_ratings_before_joining_events(
    spark, tmp_path, large_scale
):
    store = IncrementalRatings(spark, str(tmp_path))
    store.start_from(
        spark.range(400).selectExpr(
            "id div 9 AS user_id", "id % 9 AS item_id", "4D AS rating", "5L AS ts"
        )
    )
    event_exprs = (
        "id AS event_id",
        "id AS user_id",
        "id % 11 AS item_id",
        "3D AS rating",
        "id % 10 AS ts",
    )
    events = spark.range(50).selectExpr(
        *event_exprs, "if(id % 3 = 0, 'delete', 'rate') AS op"
    )
    transitions = store.advance(events, 1, ["user_id"])
    assert "_bits" in get_query_plan(transitions)
    assert_same_rows(
        transitions,
        rating_transitions(store.winners.read(before=1), winning_events(events)),
    )
