import pytest
from pyspark.sql import functions as F

from reelmatch.operators.csv_lines import parse_movie_lines, parse_rating_lines
from reelmatch.operators.ratings import filter_by_keys, project_ratings
from reelmatch.operators.splits import train_test_split
from reelmatch.plans import loading
from reelmatch.sources.literals import literal_frame
from reelmatch.sources.schemas import SCHEMAS
from reelmatch.sources.stored import read_stored_table
from tests.odd_tables import NAN
from tests.support import get_query_plan, rows_of, write_tables

MALFORMED = (None, None, None, None, "malformed")


def parse(spark, parser, lines):
    lines_df = literal_frame(
        spark,
        [(i, "f.csv", i + 2, line) for i, line in enumerate(lines)],
        SCHEMAS["rating_lines"],
    )
    return {row.line: tuple(row[4:]) for row in parser(lines_df).collect()}


def test_rating_line_statuses(spark):
    # Synthetic lines, some deliberately corrupted.
    expected = {
        '"1", +2 ,3,\r': (1, 2, 3.0, None, "ok"),
        '1,"",9,4': (1, None, 9.0, 4, "incomplete"),
        "1,2,5.5,4": (1, 2, 5.5, 4, "off_scale"),
        ",2,3,later": MALFORMED,
        '1,2,"3,5",4': MALFORMED,
        "9223372036854775808,2,3,4": MALFORMED,
    }
    assert parse(spark, parse_rating_lines, [*expected, "", "\r"]) == expected


def test_movie_line_statuses(spark):
    # Synthetic lines, some deliberately corrupted.
    expected = {
        '"1","A, ""B""",""\r': (1, 'A, "B"', None, "ok"),
        '2, a\\b ,""""': (2, " a\\b ", '"', "ok"),
        '3,a"b,c': MALFORMED[1:],
        " 4,a,b": MALFORMED[1:],
    }
    assert parse(spark, parse_movie_lines, expected) == expected


def test_loading_csv_files_is_idempotent(spark, tmp_path):
    (tmp_path / "rating_lines").mkdir()
    (tmp_path / "rating_lines/a.csv").write_bytes(
        b"userId,movieId,rating,timestamp\r\n1,2,3,4\r\n\r\n1;2\r\n"
    )
    for _ in range(2):
        report = loading.load_ratings_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows_of(report) == [(2, 1, 2, 3.0, 4, "ok"), (4, *MALFORMED)]
    assert rows_of(read_stored_table(spark, f"{tmp_path}/out/ratings")) == [
        (2, "a.csv", 1, 2, 3.0, 4)
    ]
    assert rows_of(read_stored_table(spark, f"{tmp_path}/out/ratings_quarantine")) == [
        (4, "a.csv", 4, "1;2\r", *MALFORMED)
    ]


def test_invalid_ratings_are_quarantined_and_do_not_supersede_valid_ones(
    spark, tmp_path
):
    ratings = [
        (1, 1, 5.0, None),
        (1, 1, 2.0, 3),
        (1, 1, 3.0, 3),
        (1, 1, NAN, 9),
        (None, 1, 3.0, 1),
        (1, 2, None, 1),
    ]
    current = loading.current_ratings(
        spark, write_tables(tmp_path, ratings=ratings), str(tmp_path / "out")
    )
    assert rows_of(current) == [(1, 1, 3.0, 3, 3)]
    reasons = read_stored_table(
        spark, f"{tmp_path}/out/current_ratings_quarantine"
    ).select("reason")
    assert rows_of(reasons) == [("null_rating",), ("null_user",), ("off_scale",)]


def test_reading_one_stored_split_uses_partition_pruning(spark, odd_data, tmp_path):
    loading.train_test_split(spark, odd_data, str(tmp_path))
    test_split = read_stored_table(spark, f"{tmp_path}/splits").filter(
        F.col("als_side") == "test"
    )
    assert "PartitionFilters: [isnotnull(als_side" in get_query_plan(test_split)


@pytest.mark.parametrize("method", ["hash", "random"])
def test_splits_are_disjoint_complete_and_match_requested_fraction(spark, method):
    ratings = spark.range(5000).selectExpr("id div 50 AS user_id", "id % 50 AS item_id")
    _, train, test = map(rows_of, train_test_split(ratings, 0.3, method=method))
    assert sorted(train + test) == rows_of(ratings)
    assert len(test) == pytest.approx(1500, rel=0.1)


def test_hash_split_is_independent_of_partitioning(spark):
    ratings = spark.range(500).selectExpr("id div 50 AS user_id", "id % 50 AS item_id")
    assert rows_of(train_test_split(ratings).test) == rows_of(
        train_test_split(ratings.repartition(7)).test
    )


def test_source_tables_are_projected_to_ratings_schema_and_filtered_by_ids(spark):
    source_df = literal_frame(
        spark, [(1, 10, 4), (1, 20, 5), (2, 10, 3)], "who int, what int, stars int"
    )
    ratings = project_ratings(source_df, "who", "what", "stars")
    assert ratings.dtypes == [
        ("user_id", "bigint"),
        ("item_id", "bigint"),
        ("rating", "double"),
        ("ts", "bigint"),
    ]
    assert rows_of(filter_by_keys(ratings, users=[1, 3], items=[10])) == [
        (1, 10, 4.0, None)
    ]
    assert rows_of(filter_by_keys(ratings, users=[])) == []
