"""Command-line interface that runs one corpus operator with its production settings and writes the result."""

import argparse
import inspect
from collections.abc import Sequence

from orderlens.llm import queries
from orderlens.session import build_session
from orderlens.sources import files

JOBS = {
    job.__name__: job
    for job in (
        queries.personal_data,
        queries.url_verdicts,
        queries.shuffled_shards,
        queries.secrets,
        queries.benchmark_leaks,
        queries.content_lines,
        queries.quality_grades,
        queries.training_sequences,
        queries.near_duplicates,
        queries.source_mix,
    )
}


def build_base_parser(program: str, description: str) -> argparse.ArgumentParser:
    """Build an argument parser with the options common to all corpus jobs."""
    parser = argparse.ArgumentParser(
        program, description=description, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the corpus tables, named <table>.parquet",
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus job into a new folder. Its result is a Parquet table, or token shards with their index."""
    parser = build_base_parser("python -m orderlens.llm", main.__doc__)
    job_summaries = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser.add_argument(
        "job", choices=list(JOBS), metavar="JOB", help="\n".join(job_summaries)
    )
    args = parser.parse_args(arguments)
    spark = build_session(args.master)
    job = JOBS[args.job]
    # Fail fast: most jobs train or search before writing, so Spark would only detect an existing path much later.
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if job is queries.training_sequences:
        queries.write_training_shards(
            queries.read_table(spark, args.data, "documents"), args.output
        )
    else:
        job(spark, args.data).write.parquet(args.output)
