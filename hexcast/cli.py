"""Command-line interface. Each job is a subcommand whose options are generated from its function signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from enum import Enum

import hexcast
from hexcast.jobs import JOBS
from hexcast.session import EXTERNAL_KEY_SETTING, build_session
from hexcast.sources.scratch import temporary_steps

_HELP = {
    "source": "the namespace to read: a folder of tables, or catalog:<catalog>.<schema>",
    "output": "the namespace to write tables to: a folder, or catalog:<catalog>.<schema>",
}


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, defaults: dict | None = None
) -> None:
    """Add a CLI option for each function parameter. Dataclasses such as `BoostingParams` get one option per field."""
    for parameter in _get_job_parameters(function):
        flag = f"--{parameter.name.replace('_', '-')}"
        default = (defaults or {}).get(parameter.name, parameter.default)
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if parameter.name in _HELP:
            parser.add_argument(flag, required=True, help=_HELP[parameter.name])
        elif dataclasses.is_dataclass(arg_type):
            _add_options(parser, arg_type, vars(default))
        elif arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            choices = list(arg_type) if issubclass(arg_type, Enum) else None
            parser.add_argument(
                flag,
                type=arg_type,
                choices=choices,
                default=default,
                help="default: %(default)s",
            )


def _build_job_arguments(function: Callable, options: dict) -> dict:
    kwargs = {}
    for parameter in _get_job_parameters(function):
        name, cls = parameter.name, parameter.annotation
        kwargs[name] = (
            cls(**_build_job_arguments(cls, options))
            if dataclasses.is_dataclass(cls)
            else options[name]
        )
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="hexcast", description=hexcast.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(command, job)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the job's result to this new folder as Parquet",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="print this many rows of the result",
        )
        command.add_argument(
            "--cell-key",
            help="what input tables and calls name the cell key, if not cell_id",
        )
        command.add_argument(
            "--master",
            help="the Spark master, if the job is not started by spark-submit",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and clean up its temporary tables."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hexcast").setLevel(logging.INFO)

    spark = build_session(options.master)
    job = JOBS[options.job]
    if options.cell_key:
        spark.conf.set(EXTERNAL_KEY_SETTING, options.cell_key)
    with temporary_steps(spark):
        result = job(spark, **_build_job_arguments(job, vars(options)))
        if options.save:
            result.write.parquet(options.save)
            result = spark.read.parquet(options.save)
        if options.show:
            result.show(options.show)
