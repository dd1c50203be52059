"""Command-line entry point for running a corpus job: ``python -m arpent.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from arpent.llm import queries
from arpent.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "arpent.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
            subparser.set_defaults(job=job)
            subparser.add_argument("tables", help="folder of Parquet tables")
            subparser.add_argument("result", help="new folder for the result")
    args = parser.parse_args(argv)
    args.job(get_or_create_session(), args.tables).write.parquet(args.result)


if __name__ == "__main__":
    main()
