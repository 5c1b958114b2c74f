"""Run one corpus report on a dataset and write all its rows."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import reports
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(reports, inspect.isfunction):
        if report.__module__ == reports.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=report.__doc__)
            subparser.add_argument("data_dir", help="the dataset's folder")
            subparser.add_argument("output", help="a new Parquet folder")
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
