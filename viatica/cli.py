"""Command-line interface: ``python -m viatica JOB SOURCE [options]``. Options are derived from job parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from viatica.errors import PublishError
from viatica.jobs import all_jobs
from viatica.runtime import scratch_scope
from viatica.session import build_session


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``source``."""
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(
    program: str, description: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, where each job takes ``(spark, source, ...)``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.partition("\n")[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="a warehouse, a folder of Parquet tables, or the deliveries"
        )
        for parameter in _job_parameters(job):
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if parameter.name == "target":
                subparser.add_argument(
                    flag,
                    help="the warehouse to publish to; without it, nothing is kept",
                )
            elif isinstance(default, bool):
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(
        build_parser(
            "viatica", "Load, check and analyse travel records.", all_jobs()
        ).parse_args(argv)
    )


def run_command(args: argparse.Namespace) -> int:
    """Run the selected job and return its exit code. On failure, print the reason and return 1."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("viatica").setLevel(logging.INFO)
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _job_parameters(args.job)
    }
    try:
        spark = build_session(
            settings=dict(setting.partition("=")[::2] for setting in args.conf)
        )
        with scratch_scope(spark):
            result_df = args.job(spark, args.source, **options)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show(args.show, truncate=60)
    except (PublishError, PySparkException, Py4JJavaError, ValueError) as error:
        reason = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        print(f"{args.job.__name__} failed: {reason}", file=sys.stderr)
        return 1
    return 0
