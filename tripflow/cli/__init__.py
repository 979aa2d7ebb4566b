"""Command-line interface.

A command is a function whose first parameter is the SparkSession. Its other positional parameters
become CLI arguments and its keyword-only parameters become options. It may return an exit status.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tripflow.cli import batch, streams
from tripflow.session import build_session


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_hint = parameter.annotation
    if type_hint is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(type_hint) is Literal:
        kwargs = {"choices": get_args(type_hint)}
    else:
        kwargs = {"type": next(iter(get_args(type_hint)), type_hint)}
    if get_origin(type_hint) is Sequence:
        kwargs["nargs"] = "+"

    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
        return
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs["default"] = parameter.default
        kwargs["help"] = "default: %(default)s" if parameter.default else None
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(commands: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripflow", description="Jobs for trip and event data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        docstring = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Sequence[Callable] = (*batch.COMMANDS, *streams.COMMANDS),
) -> int:
    """Run one command and return its exit status."""
    parsed_args = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    return parsed_args.pop("command")(spark or build_session(), **parsed_args) or 0
