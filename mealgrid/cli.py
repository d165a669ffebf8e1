"""Command-line interface: ``python -m mealgrid list`` and ``python -m mealgrid run JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from mealgrid.catalog import discover_jobs
from mealgrid.session import build_session
from mealgrid.sources import scratch


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only parameter of a job, inferring its type from the default value."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                nargs="+",
                type=type(default[0]),
                default=default,
                help="default: %(default)s",
            )
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mealgrid", description="Analytics jobs for a meal-kit service."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    job_parsers = subparsers.add_parser("run", help="run one job").add_subparsers(
        dest="job", metavar="JOB", required=True
    )
    for name, job in discover_jobs().items():
        job_parser = job_parsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument("data_dir", help="the folder of raw tables")
        job_parser.add_argument(
            "--output",
            help="where to store the result; without it, the first rows are shown",
        )
        _add_options(job_parser, job)
    return parser


def run_job(
    spark: SparkSession, job: str, data_dir: str, output: str | None, **options
) -> None:
    """Run a job by name and write its result to ``output`` as Parquet, or show it if no path is given.

    Jobs that write their own tables receive ``output`` as an argument, and their result is shown.
    """
    job_fn = discover_jobs()[job]
    if "output_dir" in inspect.signature(job_fn).parameters:
        job_fn(spark, data_dir, output, **options).show()
    elif output:
        job_fn(spark, data_dir, **options).write.parquet(output)
    else:
        job_fn(spark, data_dir, **options).show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its scratch data."""
    options = vars(_build_parser().parse_args(argv))
    if options.pop("command") == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    try:
        run_job(spark, **options)
    finally:
        scratch.clear_scratch(spark)
