import re

import pyarrow.parquet as pq
import pytest

from reelmatch.sources.csv_files import read_items, read_lines, read_ratings
from reelmatch.sources.literals import literal_frame
from reelmatch.sources.merged import (
    AppendOnlyTable,
    MergeOnReadTable,
    merge_by_sum,
    merge_by_latest,
)
from reelmatch.sources.schemas import SchemaError
from reelmatch.sources.stored import StoredTable, read_stored_table, overwrite_table
from reelmatch.sources.tables import read_table
from tests.support import get_query_plan, rows_of, settings, stop_at_commit


def test_reads_ratings_csv_with_explicit_and_inferred_schema(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n5000000000,2,3.5,9\n1,3,4,\n"
    )
    expected = [(1, 3, 4.0, None), (5_000_000_000, 2, 3.5, 9)]
    assert rows_of(read_table(spark, str(tmp_path), "ratings")) == expected
    inferred_df = read_ratings(spark, str(tmp_path / "ratings.csv"), infer=True)
    assert rows_of(inferred_df) == expected
    assert inferred_df.dtypes == [
        ("user_id", "bigint"),
        ("item_id", "int"),
        ("rating", "double"),
        ("ts", "int"),
    ]


def test_reads_catalog_csv_with_quoted_titles(spark, tmp_path):
    (tmp_path / "m.csv").write_text(
        'movieId,title,genres\n1,"Beta, ""The""",A|B\n2,back\\slash,\n'
    )
    assert rows_of(read_items(spark, str(tmp_path / "m.csv"))) == [
        (1, 'Beta, "The"', "A|B"),
        (2, "back\\slash", None),
    ]


def test_read_table_raises_on_schema_mismatch_or_missing_input(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("movieId,userId,rating,timestamp\n1,2,3,4\n")
    spark.range(1).toDF("item_id").write.parquet(str(tmp_path / "movies.parquet"))
    with pytest.raises(SchemaError, match="header"):
        read_table(spark, str(tmp_path), "ratings")
    with pytest.raises(SchemaError, match="title"):
        read_table(spark, str(tmp_path), "movies")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "score_log")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {"a.csv": [f"line {n}\r" for n in range(3000)] + [""], "b.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        actual = rows_of(read_lines(spark, str(tmp_path)))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


def test_interrupted_overwrite_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "table")
    original_df = overwrite_table(spark.range(2), path)
    with stop_at_commit("table"):
        overwrite_table(spark.range(10, 15), path)
    assert rows_of(read_stored_table(spark, path)) == [(0,), (1,)]
    assert rows_of(overwrite_table(spark.range(7, 8), path)) == [(7,)]
    assert rows_of(original_df) == [(0,), (1,)]


def test_ensure_rebuilds_only_when_metadata_changes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.ensure({"input": (1, 2)}, lambda: spark.range(1)).count() == 1
    assert table.ensure({"input": (1, 2)}, lambda: spark.range(2)).count() == 1
    assert table.ensure({"input": (1, 3)}, lambda: spark.range(3)).count() == 3


def test_batches_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    schema = "key int, n long"
    table = MergeOnReadTable(
        spark, str(tmp_path), schema, merge_by_sum(["key"], "n"), "key"
    )
    with settings(spark, {"spark.reelmatch.maxCommits": 2}):
        for batch_id in range(6):
            changes = literal_frame(
                spark,
                [(0, 1), (batch_id + 1, 1)] + [(batch_id, -1)] * bool(batch_id),
                schema,
            )
            table.apply(batch_id, changes)
            table.apply(batch_id, changes)
    assert table.n_parts() <= 2 and len(list(tmp_path.glob("v*"))) <= 4
    assert rows_of(table.read()) == [(0, 6), (6, 1)]
    assert rows_of(table.read(before=5)) == [(0, 5), (5, 1)]
    with pytest.raises(ValueError, match="missed"):
        table.apply(8, changes)


def test_compaction_retains_versions_from_previous_runs(spark, tmp_path):
    schema = "key int, version long"
    with settings(spark, {"spark.reelmatch.maxCommits": 1}):
        for batch_id in range(4):
            table = MergeOnReadTable(
                spark,
                str(tmp_path),
                schema,
                merge_by_latest(["key"], ["version"]),
                "key",
            )
            table.apply(batch_id, literal_frame(spark, [(1, -batch_id)], schema))
    assert rows_of(table.read()) == [(1, 0)]
    assert len(list(tmp_path.glob("v*"))) == 4


def get_row_counts_by_file(folder):
    return {path: pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")}


def test_append_only_table_is_never_rewritten(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id long")
    with settings(spark, {"spark.reelmatch.maxCommits": 1}):
        for batch_id in (0, 1, 1, 2, 3):
            table.apply(batch_id, spark.range(100))
    assert table.read().count() == sum(get_row_counts_by_file(tmp_path).values()) == 400


def test_small_batches_preserve_base_files_and_lookups_prune_partitions(
    spark, tmp_path
):
    schema = "key long, n long"
    table = MergeOnReadTable(
        spark, str(tmp_path), schema, merge_by_sum(["key"], "n"), "key"
    )
    with settings(
        spark, {"spark.reelmatch.maxCommits": 2, "spark.reelmatch.taskRows": 1000}
    ):
        table.apply(0, spark.range(10_000).selectExpr("id AS key", "1L AS n"))
        base_files = get_row_counts_by_file(tmp_path)
        for batch_id in range(1, 9):
            table.apply(
                batch_id, literal_frame(spark, [(0, 1), (batch_id, -1)], schema)
            )
    all_files = get_row_counts_by_file(tmp_path)
    assert (
        base_files.items() <= all_files.items()
        and sum(all_files.values()) < 10_050
        and table.n_parts() <= 4
    )

    result_df = table.read(only=literal_frame(spark, [(0,)], "key int"))
    assert re.search(
        r"PartitionFilters: \[.*\(bucket#\d+L = \d+\)", get_query_plan(result_df)
    )
    assert (
        "SortMergeJoin" not in get_query_plan(result_df)
        and len({path.parent for path in base_files}) == 16
    )
    assert rows_of(result_df) == [(0, 9)] and table.read().count() == 10_000 - 8
