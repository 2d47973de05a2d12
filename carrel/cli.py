"""Command-line interface: `carrel <job> --data DIR --out DIR [options]`.

Each job's options are generated from its keyword-only parameters, and its help text from its docstring.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carrel import streaming
from carrel.plans import (
    anomalies,
    capacity,
    forecasting,
    grouping,
    homepage,
    ingest,
    network,
    portrait,
    prediction,
    privacy,
    recommendation,
    satisfaction,
)
from carrel.session import build_session
from carrel.sources import Output

JOB_MODULES = (
    ingest,
    portrait,
    grouping,
    capacity,
    forecasting,
    prediction,
    anomalies,
    homepage,
    recommendation,
    satisfaction,
    network,
    privacy,
    streaming,
)
Jobs = dict[str, Callable[..., DataFrame]]
JOBS: Jobs = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    run(build_session(f"carrel {name}"), jobs[name], **options)


def run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    out_dir: str,
    **options,
) -> None:
    """Run `job` with output to `out_dir`. If it writes no tables itself, save its result under the job's name."""
    if "out_dir" in inspect.signature(job).parameters:
        job(spark, data_dir, out_dir, **options)
    else:
        Output(spark, out_dir).replace(job.__name__, job(spark, data_dir, **options))


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="carrel", description="Usage analytics for university libraries."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder with the input tables",
        )
        subparser.add_argument(
            "--out", dest="out_dir", required=True, help="folder for the output tables"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "key":
        # Read the key from a file to keep it out of the shell history and the process list.
        parser.add_argument(
            "--key-file",
            dest="key",
            type=_read_key,
            required=True,
            help="file with the secret key",
        )
    else:
        arg_type = (
            date.fromisoformat if parameter.annotation is date else parameter.annotation
        )
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def _read_key(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
