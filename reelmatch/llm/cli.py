"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from reelmatch.llm import jobs
from reelmatch.session import build_session
from reelmatch.sources.stored import overwrite_table

JOBS = (
    jobs.archive_pages,
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.simhash_duplicates,
    jobs.embedding_duplicates,
    jobs.mix_sources,
    jobs.byte_bpe_round_trip,
    jobs.pack_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reelmatch.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's result and files"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(args.job).parameters
        else {}
    )
    result = args.job(build_session(), args.data, **job_kwargs)
    overwrite_table(result, f"{args.output}/{args.job.__name__}").show(truncate=60)
