"""CLI with one subcommand per job or report, and options derived from its function signature."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, is_dataclass, replace
from typing import Any, get_args

from pyspark.sql import DataFrame

from shelfcast.plans import (
    baselines,
    deliveries,
    encoding,
    features,
    forecasting,
    hindsight,
    linear_training,
    planning,
    preparation,
    streams,
    studies,
    tree_training,
)
from shelfcast.session import build_session
from shelfcast.sources.formats import publish_table

PLAN_MODULES = (
    preparation,
    deliveries,
    features,
    encoding,
    baselines,
    planning,
    linear_training,
    tree_training,
    forecasting,
    hindsight,
    studies,
    streams,
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Map command names to public plan functions that take ``spark`` and return a DataFrame."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_job = (
                "spark" in signature.parameters
                and signature.return_annotation is DataFrame
            )
            if (
                is_job
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name.replace("_", "-")] = function
    return jobs


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    value_type, *_ = get_args(annotation) or [annotation]
    option = "--" + name.replace("_", "-")
    help_text = f"default: {default}"
    if value_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        converter = dt.date.fromisoformat if value_type is dt.date else value_type
        nargs = "+" if isinstance(default, tuple) else None
        parser.add_argument(
            option, type=converter, nargs=nargs, default=default, help=help_text
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name)
            elif is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(command, field.name, field.type, default)
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def build_job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments, reconstructing dataclasses from flat options."""

    def resolve(parameter: inspect.Parameter) -> Any:
        if not is_dataclass(parameter.default):
            return getattr(options, parameter.name)
        overrides = {
            field: getattr(options, field) for field in asdict(parameter.default)
        }
        return replace(parameter.default, **overrides)

    return {
        parameter.name: resolve(parameter)
        for parameter in _get_job_parameters(options.job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"shelfcast {options.job.__name__}")
    result = options.job(spark, **build_job_arguments(options))
    if options.save:
        publish_table(result, options.save)
    else:
        result.show()
