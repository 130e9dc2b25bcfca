"""Command-line interface: `python -m ordertrail <job> <data folder> [options]`.

Each job's options are derived from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pkgutil import resolve_name
from typing import get_args

from pyspark.sql import DataFrame

from ordertrail.catalog import GROUPS, JOBS, Job
from ordertrail.session import build_session
from ordertrail.stores.documents import ConnectionFactory

# Help text for shared parameters. Job-specific ones are documented in the job's docstring.
_OPTION_HELP = {
    "data_dir": "the folder that holds the job's inputs",
    "out_dir": "the folder for the job's tables; without it nothing is kept",
    "topic": "a folder or kafka://servers/name",
    "batch_size": "messages per batch; without it a batch takes all that waits",
    "connect": "a function that opens a connection, as package.module:function",
    "as_of": "the UTC time that stands for the present, or 'now'",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save or show its result."""
    options = vars(build_parser().parse_args(argv))
    name, save_to, show_rows = (options.pop(key) for key in ("job", "save_to", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordertrail").setLevel(logging.INFO)
    _output_result(
        JOBS[name](build_session(f"ordertrail {name}"), **options), save_to, show_rows
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ordertrail",
        description="Order event analytics on Spark. `ordertrail <job> --help` describes a job.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        _add_options(subparsers.add_parser(name, description=inspect.getdoc(job)), job)
    return parser


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        hint = parameter.annotation
        arg_type = (
            resolve_name if hint == ConnectionFactory else (get_args(hint) or [hint])[0]
        )
        help_text = _OPTION_HELP.get(parameter.name, "")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type, help=help_text)
            continue
        if parameter.default is not None:
            help_text += " (default: %(default)s)"
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )
    parser.add_argument(
        "--save-to", metavar="FOLDER", help="write the result there as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def _format_job_list() -> str:
    lines = []
    for title, jobs in GROUPS.items():
        lines += [
            "",
            f"{title}:",
            *[f"  {job.__name__:33}{summary(job)}" for job in jobs],
        ]
    return "\n".join(lines)


def _output_result(result: DataFrame, save_to: str | None, show_rows: int) -> None:
    if save_to:
        result.write.parquet(save_to)
        result = result.sparkSession.read.schema(result.schema).parquet(save_to)
    if show_rows:
        result.show(show_rows, truncate=40)
