"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType

from pyspark.errors import AnalysisException

from chipledger.jobs import Job, all_commands, summary
from chipledger.session import start_session
from chipledger.sources.manifests import ConcurrentCommitError


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: _parse_date,
    datetime: datetime.fromisoformat,
}
_FOLDER_HELP = {
    "data_dir": "a registry, or a folder of NAME.parquet tables",
    "registry": "a registry",
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    hint = parameter.annotation
    value_type = next(
        arg for arg in typing.get_args(hint) or [hint] if arg is not NoneType
    )
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_CONVERTERS[value_type],
        nargs="+" if typing.get_origin(hint) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for `jobs`, which defaults to the registry commands."""
    parser = argparse.ArgumentParser(
        prog="chipledger", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or all_commands()).items():
        subparser = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        _, dir_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_param.name, help=_FOLDER_HELP[dir_param.name])
        for parameter in options:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, then print the first rows or write the full result to Parquet."""
    jobs = jobs or all_commands()
    args = vars(build_parser(jobs).parse_args(argv))
    name, output, num_rows = (args.pop(option) for option in ("job", "output", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chipledger").setLevel(logging.INFO)

    try:
        result = jobs[name](start_session(name), **args)
        if output:
            result.write.parquet(output)
        else:
            result.show(num_rows, truncate=60)
    except (AnalysisException, ConcurrentCommitError, ValueError) as exc:
        raise SystemExit(f"{name}: {exc}") from exc
