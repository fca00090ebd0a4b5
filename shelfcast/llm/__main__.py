"""CLI for the corpus jobs: ``python -m shelfcast.llm <job> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import jobs
from shelfcast.session import build_session
from shelfcast.sources.folders import Folder

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.quality_scores,
        jobs.document_languages,
        jobs.toxicity_scores,
        jobs.simhash_components,
        jobs.embedding_components,
        jobs.nearest_neighbours,
        jobs.token_counts,
        jobs.sampled_segmentations,
        jobs.packed_documents,
    )
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm",
        description="Preparing corpora for language-model training on Spark.",
        epilog="\n".join(
            [
                "jobs:",
                *(f"  {name}: {inspect.getdoc(job)}" for name, job in JOBS.items()),
            ]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the result is stored under the job's name",
    )
    return parser.parse_args(argv)


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and write its output table."""
    return (Folder(spark, args.output) / args.job).write_table(
        JOBS[args.job](spark, args.input)
    )


def main() -> None:
    """Run a job from the command line and show the first rows of its result."""
    args = parse_arguments()
    with build_session() as spark:
        run_job(spark, args).show(truncate=40)


if __name__ == "__main__":
    main()
