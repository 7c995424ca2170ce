"""Command-line interface: ``python -m bequestry <job> --input ... --output ...``."""

import argparse
import inspect
from collections.abc import Sequence
from typing import get_args, get_origin

from pyspark.sql import SparkSession

import bequestry
from bequestry.charity import Charity
from bequestry.jobs import Job, discover_jobs, get_job_summary
from bequestry.plans.conditions import ScorecardError
from bequestry.session import build_session
from bequestry.sources import DonorData, SourceError
from bequestry.sources.jdbc import Database
from bequestry.storage import files
from bequestry.storage.exports import write_csv, write_table

_OUTPUT_WRITERS = {"parquet": write_table, "csv": write_csv}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _run_job(build_session(), args)
    except (SourceError, ScorecardError, FileNotFoundError, FileExistsError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result = args.job(spark, _load_source(spark, args), **options)
    if "output" not in options:
        _OUTPUT_WRITERS[args.format](result, args.output)


def _load_source(spark: SparkSession, args: argparse.Namespace) -> DonorData:
    charity = Charity(
        args.organization_id,
        args.board_record_type_id,
        args.giving_year,
        args.prospect_score,
        args.max_sharing,
    )
    if args.database:
        return Database.from_toml(files.read_text(spark, args.database)).donor_data(
            spark, charity
        )
    if args.catalog:
        return DonorData.from_catalog(spark, args.catalog, charity)
    return DonorData.from_folder(spark, args.input, charity)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bequestry", description=bequestry.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    common = _build_common_parser()
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, parents=[common], help=get_job_summary(job), description=description
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", metavar="FOLDER", help="folder with a <table>.parquet per table"
    )
    source.add_argument(
        "--catalog", metavar="NAMESPACE", help="catalog namespace with the tables"
    )
    source.add_argument(
        "--database", metavar="FILE", help="TOML file describing a JDBC source"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where the job writes"
    )

    charity = parser.add_argument_group("the charity")
    # Required because the board rule would silently award no points with another charity's IDs.
    charity.add_argument(
        "--organization-id", metavar="ID", required=True, help="its own account"
    )
    charity.add_argument(
        "--board-record-type-id",
        metavar="ID",
        required=True,
        help="record type of its board seats",
    )
    for flag, default, help_text in (
        ("--giving-year", Charity.giving_year, "the current giving year"),
        ("--prospect-score", Charity.prospect_score, "the score that makes a prospect"),
        (
            "--max-sharing",
            Charity.max_sharing,
            "the most accounts that share an e-mail or phone",
        ),
    ):
        charity.add_argument(
            flag,
            metavar="N",
            type=int,
            default=default,
            help=f"{help_text} (default: {default})",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Expose each job-specific parameter as a CLI flag with the same name, type and default."""
    options = {option.name: option for option in _get_job_options(job)}
    if options.pop("output", None) is None:
        parser.add_argument("--format", choices=_OUTPUT_WRITERS, default="parquet")
    for name, option in options.items():
        if option.annotation is bool:
            kwargs = {"action": "store_true"}
        else:
            kwargs = {"type": (*get_args(option.annotation), option.annotation)[0]}
            if get_origin(option.annotation) is Sequence:
                kwargs["nargs"] = "+"
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=option.default, help="default: %(default)s", **kwargs
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]
