"""Tests for streaming jobs with out-of-order input, multiple micro-batches and mid-batch failures."""

import random

import pytest

from reelmatch.plans import streams
from reelmatch.sources.stored import read_stored_table
from reelmatch.streaming.factors import IncrementalFactorModel
from reelmatch.streaming.ratings import IncrementalRatings
from reelmatch.streaming.runner import start_stream, stream_table
from tests import brute_force
from tests.odd_tables import DAY_SECONDS, EPOCH, TABLES
from tests.support import (
    assert_same_rows,
    assert_same_vectors,
    rows_of,
    settings,
    stop_at_commit,
    collect_vectors,
    write_rows,
    write_tables,
)

STATIC_TABLES = ("movies", "user_vectors", "movie_vectors")


def write_batch_file(data_dir, table, batch_id, rows):
    write_rows(data_dir / f"{table}.parquet" / f"{batch_id}.parquet", table, rows)


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "rating_lines"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "b.csv").write_text("userId,movieId,rating,timestamp\n1,2,3,4\n")
    streams.stream_ingest_ratings_csv(spark, str(tmp_path), output_dir)
    (input_dir / "a.csv").write_text("userId,movieId,rating,timestamp\ncut,\n1,2,3,4\n")
    with stop_at_commit("ratings"):
        streams.stream_ingest_ratings_csv(spark, str(tmp_path), output_dir)
    ingested_df = streams.stream_ingest_ratings_csv(spark, str(tmp_path), output_dir)
    assert rows_of(ingested_df) == [
        (2, "b.csv", 1, 2, 3.0, 4),
        (5, "a.csv", 1, 2, 3.0, 4),
    ]
    quarantine_df = read_stored_table(spark, f"{output_dir}/quarantine").select(
        "file_name", "line_no", "line"
    )
    assert rows_of(quarantine_df) == [("a.csv", 2, "cut,")]


def test_ratings_can_be_streamed_from_csv(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, shown_lists=[(9, 1, EPOCH, [(5, 0.0), (2, 0.0), (3, 0.0)])]
    )
    (tmp_path / "ratings.csv").write_text(
        f"userId,movieId,rating,timestamp\n1,2,3.5,{DAY_SECONDS}\n1,3,4,{DAY_SECONDS + 1}\n"
    )
    assert rows_of(
        streams.stream_list_feedback(spark, data_dir, str(tmp_path / "out"))
    ) == [(9, 2, 1, 2, 3.5, DAY_SECONDS)]


def test_late_events_are_written_to_side_output_once(spark, tmp_path):
    late = (1, 1, 1, "rate", 4.0, -2 * DAY_SECONDS - 1, EPOCH)
    on_time = (2, 1, 1, "rate", 4.0, -2 * DAY_SECONDS, EPOCH)
    for batch_id in range(2):
        write_batch_file(tmp_path, "rating_feed", batch_id, [late, late, on_time])
        top_items = streams.stream_daily_top_items(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert rows_of(top_items.select("n_events")) == [(1,)]
    assert rows_of(
        read_stored_table(spark, f"{tmp_path}/out/untimely_events").select("event_id")
    ) == [(1,)]


def test_out_of_order_event_does_not_restore_deleted_rating_in_running_query(
    spark, tmp_path
):
    write_batch_file(tmp_path, "rating_feed", 0, [(1, 1, 1, "delete", None, 9, EPOCH)])
    write_rows(
        tmp_path / "next",
        "rating_feed",
        [(2, 1, 1, "rate", 4.0, 8, EPOCH), (3, 1, 2, "rate", 4.0, 8, EPOCH)],
    )
    ratings = IncrementalRatings(spark, str(tmp_path / "out"))
    feed = stream_table(spark, f"{tmp_path}/rating_feed.parquet", "rating_feed")
    query = start_stream(
        feed, ratings.update, str(tmp_path / "out"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "next").rename(tmp_path / "rating_feed.parquet/1.parquet")
        # Wait twice: the first call can return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(ratings.current()) == [(1, 2, 4.0, 8, 3)]


class BruteForceModel:
    """Reference implementation of `IncrementalFactorModel` that computes each update from all ratings."""

    def __init__(self, data_dir):
        self.ratings = {
            (user, item): rating
            for user, item, rating in brute_force.current_ratings(data_dir)
        }
        self.users, self.items = (
            brute_force.read_saved_vectors(data_dir, side)
            for side in ("users", "items")
        )
        self.candidates = {}

    def update(self, changes):
        affected_users = {user for user, _ in changes}
        previous_ratings = self.ratings
        self.ratings = {
            key: rating
            for key, rating in (previous_ratings | changes).items()
            if rating
        }
        affected_items = {
            item
            for user, item in previous_ratings | self.ratings
            if user in affected_users
        }
        rows = [(*key, rating) for key, rating in self.ratings.items()]
        self.users = self._renewed(
            self.users, brute_force.solve_users(rows, self.items), affected_users
        )
        self.items = self._renewed(
            self.items, brute_force.solve_items(rows, self.users), affected_items
        )
        self.candidates = {
            user: {
                item: float(user_vec @ item_vec)
                for item, item_vec in self.items.items()
                if (user, item) not in self.ratings
            }
            for user, user_vec in self.users.items()
        }

    def check(self, recommendations):
        """Assert that each rank has a distinct candidate with the expected score. Rounding may reorder exact ties."""
        top_scores = {
            user: sorted(scores.values(), reverse=True)[:10]
            for user, scores in self.candidates.items()
        }
        expected = [
            (user, rank, score)
            for user in top_scores
            for rank, score in enumerate(top_scores[user], 1)
        ]
        rows = rows_of(recommendations)
        assert_same_rows(
            [(user, rank, score) for user, rank, _, score in rows], expected
        )
        assert_same_rows(
            [(user, rank, self.candidates[user][item]) for user, rank, item, _ in rows],
            expected,
        )
        assert len({(user, item) for user, _, item, _ in rows}) == len(rows)

    @staticmethod
    def _renewed(old, new, affected_ids):
        return {key: old[key] for key in old.keys() - affected_ids} | {
            key: new[key] for key in new.keys() & affected_ids
        }


def build_rating_events(changes, batch_id):
    return [
        (
            100 * batch_id + index,
            user,
            item,
            "rate" if rating else "delete",
            rating,
            50 * DAY_SECONDS + batch_id,
            EPOCH,
        )
        for index, ((user, item), rating) in enumerate(changes.items())
    ]


def test_incremental_model_applies_each_batch_across_restart(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **{table: TABLES[table] for table in (*STATIC_TABLES, "ratings")}
    )
    output_dir = str(tmp_path / "out")
    reference = BruteForceModel(data_dir)
    first_batch = {
        (20, 1): 0.5,
        (20, 2): None,
        (21, 7000): 4.0,
        (6000, 3): 5.0,
        (6001, 4): 2.0,
    }
    second_batch = {(6000, 3): None, (20, 7000): 1.0, (30, 2): 5.0}

    write_batch_file(tmp_path, "rating_feed", 0, build_rating_events(first_batch, 0))
    reference.update(first_batch)
    reference.check(streams.stream_model_refresh(spark, data_dir, output_dir))

    write_batch_file(tmp_path, "rating_feed", 1, build_rating_events(second_batch, 1))
    reference.update(second_batch)
    with stop_at_commit("item_vectors"):
        streams.stream_model_refresh(spark, data_dir, output_dir)
    reference.check(streams.stream_model_refresh(spark, data_dir, output_dir))
    model = IncrementalFactorModel(spark, output_dir)
    assert_same_vectors(collect_vectors(model.users.read()), reference.users)
    assert_same_vectors(collect_vectors(model.items.read()), reference.items)
    assert 6000 not in reference.users and 7000 in reference.items


def test_recommendations_refresh_for_all_users_when_item_is_added_and_removed(
    spark, tmp_path
):
    def make_vector(first_component):
        return [first_component] + [0.0] * 9

    users = [(1, make_vector(1.0)), (2, make_vector(-1.0))]
    items = [(item, make_vector(item / 20)) for item in range(1, 26)]
    data_dir = write_tables(
        tmp_path, ratings=[], user_vectors=users, movie_vectors=items
    )
    reference = BruteForceModel(data_dir)
    user_1_top_items = []
    # Item 13 is in neither user's top 10. Rating it gives user 3 a vector, which is then used to solve for item 99.
    for batch_id, changes in enumerate(
        [{(3, 13): 1.0}, {(3, 99): 5.0}, {(3, 99): None}]
    ):
        write_batch_file(
            tmp_path, "rating_feed", batch_id, build_rating_events(changes, batch_id)
        )
        reference.update(changes)
        recommendations = streams.stream_model_refresh(
            spark, data_dir, str(tmp_path / "out")
        )
        reference.check(recommendations)
        user_1_top_items.append(rows_of(recommendations)[0][2])
    assert user_1_top_items == [25, 99, 25]
