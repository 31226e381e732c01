"""Command-line interface: ``python -m lookalike <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from lookalike import plans, streaming
from lookalike.operators.encoding import MAX_LEVELS_SETTING
from lookalike.session import build_session
from lookalike.sources.folders import clear_scratch

_ARG_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    Path: Path,
    date: date.fromisoformat,
    range: lambda text: range(*map(int, text.split(":"))),
}

JOBS = tuple(
    getattr(package, name) for package in (plans, streaming) for name in package.__all__
)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="lookalike", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="store the result as a new Parquet table instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--max-levels",
            help="the most levels that a feature vector may have; default: 10000",
        )
        subparser.set_defaults(job=job)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    if is_dataclass(parameter.default):
        for field in inspect.signature(parameter.annotation).parameters.values():
            _add_option(
                parser, field.replace(default=getattr(parameter.default, field.name))
            )
        return
    origin = get_origin(parameter.annotation)
    value_type = (
        get_args(parameter.annotation)[0]
        if origin in (UnionType, Sequence)
        else parameter.annotation
    )
    if value_type is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        option_kwargs = {
            "type": _ARG_PARSERS[value_type],
            "nargs": "*" if origin is Sequence else None,
        }
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, **option_kwargs, default=parameter.default, help="default: %(default)s"
    )


def build_job_kwargs(job: Callable, options: dict) -> dict:
    """Build the job's keyword arguments from parsed options, rebuilding dataclasses from their flattened fields."""
    kwargs = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if is_dataclass(default := parameter.default):
            kwargs[name] = replace(
                default,
                **{field.name: options[field.name] for field in fields(default)},
            )
        else:
            kwargs[name] = options[name]
    return kwargs


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lookalike").setLevel(logging.INFO)
    spark = build_session(
        options.master,
        {MAX_LEVELS_SETTING: options.max_levels} if options.max_levels else {},
    )
    try:
        result_df = options.job(spark, **build_job_kwargs(options.job, vars(options)))
        if options.result:
            result_df.write.parquet(options.result)
        else:
            result_df.show(truncate=40)
    finally:
        clear_scratch(spark)
