"""Command-line interface to list jobs, run a job or the full study, and list superseded table versions."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmatch.plans.registry import JOBS
from reelmatch.plans.study import Study
from reelmatch.session import build_session
from reelmatch.sources.schemas import SchemaError
from reelmatch.sources.stored import StoredTable, overwrite_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmatch", description="Movie recommendation analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="folder for the job's tables; give it again to resume or update them",
    )

    study_parser = subparsers.add_parser("study", help="train and compare all models")
    study_parser.add_argument(
        "--ratings", required=True, help="a *.parquet table, or CSV files with a header"
    )
    study_parser.add_argument(
        "--movies", required=True, help="a *.parquet table, or CSV files with a header"
    )
    study_parser.add_argument(
        "--output",
        required=True,
        help="folder for the results; give it again to resume",
    )

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders of a stored table that can be deleted"
    )
    superseded_parser.add_argument("table", help="the table's folder")

    for subparser in (run_parser, study_parser):
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
    return parser


def run_job(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a job by name. Pass `output` to the job if it accepts it; otherwise save to `output`/`name` when set."""
    job = JOBS[name]
    if "output" in inspect.signature(job).parameters:
        return job(spark, data_dir, output)
    result = job(spark, data_dir)
    return overwrite_table(result, f"{output}/{name}") if output else result


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = build_session()
    if args.command == "superseded":
        for folder in StoredTable(spark, args.table).superseded_folders():
            print(folder)
        return
    try:
        if args.command == "run":
            result = run_job(spark, args.job, args.data, args.output)
        else:
            result = Study(spark, args.ratings, args.movies, args.output).run()
    except (FileNotFoundError, SchemaError) as error:
        raise SystemExit(f"reelmatch: {error}") from error
    result.show(args.show, truncate=60)
