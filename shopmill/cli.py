"""Command-line interface. Each function in a module's `COMMANDS` becomes a subcommand.

Function parameters without a default become positional arguments; the rest become options.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin

from shopmill import commands
from shopmill.session import build_session, get_local_config


def main(argv: Sequence[str] | None = None, jobs: ModuleType = commands) -> int:
    """Run one job and return the exit code: 1 if the job returns False, otherwise 0."""
    options = vars(build_parser(jobs).parse_args(argv))
    command = options.pop("command")
    cores = options.pop("local")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopmill").setLevel(logging.INFO)
    spark = build_session(
        f"shopmill {command.__name__}", get_local_config(cores) if cores else None
    )
    return 1 if command(spark, **options) is False else 0


def build_parser(jobs: ModuleType) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each function in `jobs.COMMANDS`."""
    parser = argparse.ArgumentParser(jobs.__package__, description=jobs.__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in jobs.COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_parameter_argument(
                subparser, parameter, jobs.PARAMETER_HELP.get(parameter.name)
            )
    return parser


def _add_parameter_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str | None
) -> None:
    param_type = parameter.annotation
    kwargs = {"help": help_text}
    if get_origin(param_type) is Sequence:
        (param_type,), kwargs["nargs"] = get_args(param_type), "+"
    if get_origin(param_type) is Literal:
        choices_help = f"{kwargs['help'] or 'one of'}: %(choices)s"
        kwargs |= {
            "choices": get_args(param_type),
            "metavar": "NAME",
            "help": choices_help,
        }
    elif param_type is bool:
        kwargs["action"] = "store_true"
    elif param_type is int:
        kwargs["type"] = int
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, default=parameter.default, **kwargs)
