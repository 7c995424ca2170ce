"""Write one report on a corpus: ``python -m bequestry.llm <report> --input ... --output ...``."""

import argparse
import inspect
from collections.abc import Sequence

from bequestry.llm import queries
from bequestry.session import build_session
from bequestry.storage.exports import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bequestry.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(title="reports", metavar="REPORT", required=True)
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(report).replace("``", "")
            )
            subparser.add_argument(
                "--input", required=True, help="folder with documents.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for the Parquet report"
            )
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    write_table(args.report(build_session(), args.input), args.output)


if __name__ == "__main__":
    main()
