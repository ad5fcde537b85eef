"""Command-line interface: `python -m cotejo COMMAND DATA_DIR`, with one command per report or job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

import cotejo
from cotejo import settings
from cotejo.session import session_builder

COMMAND_PACKAGES = "duplicates finance jobs members models plans quality sources steps streaming".split()

Commands = dict[str, Callable[..., DataFrame]]


def _is_command(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required_params = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and bool(function.__doc__)
        and not function.__name__.startswith("_")
    )


def discover_commands(modules: Iterable[ModuleType]) -> Commands:
    """Find the documented public functions whose only required parameters are `spark` and `data_dir`."""
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: function
        for name, function in sorted(dict(functions).items())
        if _is_command(function)
    }


def get_audit_commands() -> Commands:
    """Return the audit commands discovered in `COMMAND_PACKAGES`."""
    packages = [import_module(f"cotejo.{name}") for name in COMMAND_PACKAGES]
    listings = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in packages
    )
    return discover_commands(
        import_module(module.name) for listing in listings for module in listing
    )


def build_parser(offered: Commands) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cotejo", description=cotejo.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in offered.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "LOCATION"),
            help="take an input table, or the `roster`, from a path, a job's output or the catalog",
        )
        for option in list(inspect.signature(function).parameters.values())[2:]:
            is_list = isinstance(option.default, tuple)
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=str if option.default is None or is_list else type(option.default),
                nargs="*" if is_list else None,
                default=option.default,
                required=option.name == "out_dir",
                help=(
                    "where the job keeps its output"
                    if option.name == "out_dir"
                    else f"default: {option.default}"
                ),
            )
    return parser


def main(argv: Sequence[str] | None = None, offered: Commands | None = None) -> None:
    args = vars(build_parser(offered or get_audit_commands()).parse_args(argv))
    function, save_path, table_overrides = (
        args.pop(name) for name in ("function", "save", "table")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cotejo").setLevel(logging.INFO)
    spark = session_builder().getOrCreate().newSession()
    for name, location in table_overrides:
        spark.conf.set(settings.TABLE_LOCATION + name, location)
    result = function(spark, **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
