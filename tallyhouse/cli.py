"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import JOB_GROUPS, COMMANDS, EXTERNAL_SOURCE_JOBS
from tallyhouse.quality.suite import QualityGateError
from tallyhouse.session import build_session
from tallyhouse.streaming.runner import Schedule

MAX_DISPLAY_ROWS = 40
_ARG_PARSERS = {
    int: int,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _format_overview() -> str:
    lines = []
    for group, jobs in (JOB_GROUPS | {"Other sources": EXTERNAL_SOURCE_JOBS}).items():
        lines += [
            "",
            f"{group}:",
            *(
                f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines).replace("``", "")


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "--source", required=True, help="the folder, or JDBC URL, of the input tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "target":
            parser.add_argument(
                flag, required=True, help="the folder that the job writes its tables to"
            )
        elif name == "older":
            parser.add_argument(
                flag, required=True, help="the folder to compare the source with"
            )
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif parameter.annotation in _ARG_PARSERS:
            parser.add_argument(
                flag,
                type=_ARG_PARSERS[parameter.annotation],
                default=default,
                help="default: %(default)s",
            )
        elif name == "collections":
            parser.add_argument(
                flag,
                nargs="+",
                metavar="NAME",
                default=default,
                help=f"default: {' '.join(default)}",
            )
        elif isinstance(default, Schedule):
            help_text = (
                "keep running, and look for new files this often, such as '5 minutes'"
            )
            parser.add_argument(
                "--every",
                dest=name,
                metavar="INTERVAL",
                type=Schedule,
                default=default,
                help=help_text,
            )


def build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="tallyhouse", epilog=_format_overview(), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, description=description, formatter_class=formatter
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code: 1 if a strict quality gate fails, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = COMMANDS[name](spark or build_session(f"tallyhouse {name}"), **options)
    except QualityGateError as error:
        print(f"The quality gate failed: {error}", file=sys.stderr)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
