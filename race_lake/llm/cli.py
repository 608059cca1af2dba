"""Command-line interface for the corpus jobs. See ``python -m race_lake.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from race_lake.llm import jobs
from race_lake.session import build_session

JOBS = (
    jobs.url_verdicts,
    jobs.archived_pages,
    jobs.page_articles,
    jobs.compression_verdicts,
    jobs.quality_scores,
    jobs.personal_data_report,
    jobs.simhash_groups,
    jobs.benchmark_leaks,
    jobs.source_mix,
    jobs.token_shard_checksums,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and either write its result as Parquet or print a preview."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="race_lake.llm",
        description="Prepare pages and documents as training data.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.replace("%", "%%"), description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet, instead of a preview",
        )
        if "folder" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--folder",
                help="new folder for the job's files, instead of scratch space",
            )
    return parser
