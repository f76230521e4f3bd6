"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence

from aircast.catalog import Job, get_all_jobs
from aircast.errors import AircastError
from aircast.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, show the first rows of its result and return the process exit code."""
    options = vars(_build_parser().parse_args(argv))
    run = options.pop("run")
    num_rows = options.pop("show")
    result_path = options.pop("save_result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("aircast").setLevel(logging.INFO)
    try:
        result_df = run(build_session(), **options)
    except AircastError as error:
        print(f"aircast: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
        result_df = result_df.sparkSession.read.parquet(result_path)
    if num_rows:
        result_df.show(num_rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aircast", description="Air-quality features, models and forecasts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, run in get_all_jobs().items():
        doc = inspect.getdoc(run)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(run=run)
        _add_job_arguments(subparser, run)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="a new Parquet folder for the whole result",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, run: Job) -> None:
    for parameter in list(inspect.signature(run).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(option, type=arg_type, required=True)
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
