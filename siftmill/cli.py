"""Run a job: ``python -m siftmill JOB --data FOLDER [options]``. The options are the job's keyword arguments."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from siftmill.catalog import JOBS, JobRegistry
from siftmill.session import build_session
from siftmill.sources.outputs import save

OPTION_PARSERS = {str: str, int: int, float: float, dict: json.loads}


def _get_keyword_only_params(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    """Add a CLI option. Models, encoders and scorers are specified as 'package.module:object'."""
    flag = f"--{name.replace('_', '-')}"
    help_text = "default: %(default).70s"
    is_optional = NoneType in get_args(arg_type)
    arg_type = get_args(arg_type)[0] if is_optional else arg_type
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    elif get_origin(arg_type) in (Sequence, tuple):
        parser.add_argument(
            flag, nargs="+", type=get_args(arg_type)[0], default=default, help=help_text
        )
    else:
        converter = OPTION_PARSERS.get(arg_type, pkgutil.resolve_name)

        def parse_value(text: str) -> object:
            return None if is_optional and text == "none" else converter(text)

        parser.add_argument(flag, type=parse_value, default=default, help=help_text)


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters expand to one option per field."""
    parser = argparse.ArgumentParser(
        prog="siftmill", description="Spark jobs for search, churn and service data."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            description=description,
            help=description.split("\n")[0].replace("%", "%%"),
        )
        command.set_defaults(function=job)
        command.add_argument(
            "--data", required=True, help="the folder of input tables or files"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="store the result instead of showing it",
        )
        for param in _get_keyword_only_params(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    _add_option(command, field.name, field.type, field.default)
            else:
                _add_option(command, param.name, param.annotation, param.default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments."""
    job, arg_values, job_kwargs = args.function, vars(args), {}
    for param in _get_keyword_only_params(job):
        if dataclasses.is_dataclass(param.default):
            overrides = {
                field.name: arg_values[field.name]
                for field in dataclasses.fields(param.default)
            }
            job_kwargs[param.name] = dataclasses.replace(param.default, **overrides)
        else:
            job_kwargs[param.name] = arg_values[param.name]
    return job(spark, args.data, **job_kwargs)


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("siftmill").setLevel(logging.INFO)
    result_df = run(build_session(args.master), args)
    if args.save_result:
        save(result_df, args.save_result)
    else:
        result_df.show(truncate=60)
