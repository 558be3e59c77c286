"""Run one corpus job from the command line and save its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from promptmeter.llm import jobs
from promptmeter.session import build_session

JOBS = (
    jobs.document_languages,
    jobs.url_verdicts,
    jobs.near_duplicates,
    jobs.benchmark_overlap,
    jobs.nearest_embeddings,
    jobs.document_token_counts,
    jobs.formatted_chats,
    jobs.packed_pieces,
    jobs.document_shards,
    jobs.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="promptmeter.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder of the input tables")
        subparser.add_argument("save", help="the new Parquet folder for the result")
        for option in {"tokenizer", "output"} & inspect.signature(
            job
        ).parameters.keys():
            subparser.add_argument(f"--{option}", metavar="PATH")
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    save_path = arguments.pop("save")
    job(build_session(), **arguments).write.parquet(save_path)


if __name__ == "__main__":
    main()
