"""Tests for inputs that could silently produce incorrect results."""

import pytest

from reelmatch import cli
from reelmatch.operators.ratings import filter_valid_ratings
from reelmatch.plans import exploration, loading, streams
from reelmatch.sources.csv_files import read_items, read_ratings
from reelmatch.sources.stored import read_stored_table, overwrite_table
from tests.odd_tables import DAY_SECONDS, EPOCH, TABLES
from tests.support import rows_of, settings, write_tables

HEADER = "userId,movieId,rating,timestamp"


def make_line_rows(*lines, file_name="a.csv"):
    return [
        (line_number, file_name, line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def test_stream_and_downstream_jobs_read_latest_loader_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, shown_lists=[(9, 1, EPOCH, [(5, 0.0), (2, 0.0)])])
    for item in (2, 5):
        write_tables(
            tmp_path, rating_lines=make_line_rows(HEADER, f"1,{item},3.5,{DAY_SECONDS}")
        )
        loading.load_ratings_csv(spark, data_dir, data_dir)
        feedback = streams.stream_list_feedback(spark, data_dir, f"{tmp_path}/out")
        assert rows_of(
            exploration.user_item_matrix(spark, data_dir).select("item_ids")
        ) == [((item,),)]
        loading.current_ratings(spark, data_dir, data_dir)
    assert rows_of(feedback) == [
        (9, 2, 1, 2, 3.5, DAY_SECONDS),
        (9, 5, 1, 1, 3.5, DAY_SECONDS),
    ]


def test_csv_loaders_and_direct_readers_accept_same_lines(spark, tmp_path):
    # The corrupt lines are synthetic test data.
    corrupt_lines = {
        "rating_lines": ["1,2,3,5,1700000000", "1,2,4d,5", "1e3,2,4,5"],
        "movie_lines": ['7,"open,x'],
    }
    for table, lines in corrupt_lines.items():
        (tmp_path / table).mkdir()
        text = "".join(
            f"{line}\n" for line in [row[3] for row in sorted(TABLES[table])] + lines
        )
        (tmp_path / table / "all.csv").write_bytes(text.encode())
    ratings = filter_valid_ratings(read_ratings(spark, f"{tmp_path}/rating_lines"))
    movies = read_items(spark, f"{tmp_path}/movie_lines")
    for loader, direct_df in [
        (loading.load_ratings_csv, ratings),
        (loading.load_movies_csv, movies),
    ]:
        valid_rows = rows_of(
            loader(spark, str(tmp_path))
            .filter("status = 'ok'")
            .select(*direct_df.columns)
        )
        assert valid_rows and rows_of(direct_df) == valid_rows


def test_direct_read_fails_when_one_file_has_swapped_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n" + "1,2,3,4\n" * 9)
    (tmp_path / "b.csv").write_text("movieId,userId,rating,timestamp\n2,1,3,4\n")
    with pytest.raises(Exception, match="has the header"):
        filter_valid_ratings(read_ratings(spark, str(tmp_path))).collect()


def test_loaders_use_separate_quarantine_tables_and_report_header_mismatches(
    spark, tmp_path
):
    rating_lines = make_line_rows(
        "movieId,userId,rating,timestamp", "bad rating", "1,2,3,4"
    )
    movie_lines = make_line_rows('﻿"movieId",title,genres\r', "bad movie")
    data_dir = write_tables(
        tmp_path, rating_lines=rating_lines, movie_lines=movie_lines
    )
    for job in (
        loading.load_ratings_csv,
        loading.load_movies_csv,
        loading.current_ratings,
    ):
        job(spark, data_dir, data_dir)
    for table, expected_lines in {
        "ratings_quarantine": ["bad rating"],
        "movies_quarantine": ["bad movie"],
        "ratings_wrong_headers": ["movieId,userId,rating,timestamp"],
        "movies_wrong_headers": [],
    }.items():
        assert [
            row.line
            for row in read_stored_table(spark, f"{data_dir}/{table}").collect()
        ] == expected_lines


def test_cli_lists_only_superseded_versions_without_deleting_them(
    spark, tmp_path, capsys
):
    for n_rows in range(1, 5):
        overwrite_table(spark.range(n_rows), str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        cli.main(["superseded", str(tmp_path)])
    versions = sorted(map(str, tmp_path.glob("v*")))
    assert len(versions) == 4 and capsys.readouterr().out.split() == versions[:2]
