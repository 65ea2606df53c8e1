import csv

import numpy as np

from reelmatch import cli
from reelmatch.plans import exploration_sql
from reelmatch.plans.registry import JOBS
from reelmatch.sources.schemas import CSV_HEADERS
from reelmatch.sources.stored import read_stored_table
from reelmatch.sources.tables import read_table
from tests.support import assert_same_rows, rows_of, run_sql, settings


def export_csv(data_dir, table, path):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [list(CSV_HEADERS[table]), *rows_of(run_sql(f"FROM {table}", data_dir))]
        )
    return str(path)


def test_cli_lists_all_jobs(capsys):
    cli.main(["jobs"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_cli_runs_job_and_writes_output(spark, odd_data, tmp_path, capsys):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        cli.main(["run", "input_counts", "--data", odd_data, "--output", str(tmp_path)])
    assert "n_users" in capsys.readouterr().out
    assert_same_rows(
        read_stored_table(spark, f"{tmp_path}/input_counts"),
        run_sql(exploration_sql.INPUT_COUNTS, odd_data),
    )
