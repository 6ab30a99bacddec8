"""Run any job from the command line: `python -m houselights JOB SOURCE [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from houselights.learning.seasons import Season
from houselights.session import build_session

_JOB_PACKAGES = ("houselights.plans", "houselights.streaming", "houselights.learning")
_PARSERS = {
    "int": int,
    "float": float,
    "Fraction": Fraction,
    "date": date.fromisoformat,
    "Season": Season.parse,
}


def discover_jobs() -> dict[str, Callable]:
    """Return jobs by name: public functions that take `spark` and read a source or start a stream."""
    modules = [
        import_module(module_info.name)
        for package in map(import_module, _JOB_PACKAGES)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="houselights", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if inspect.signature(job).return_annotation == "DataFrame":
            subparser.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result. Streaming jobs block until the query terminates."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    save_path = arguments.pop("save", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("houselights").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show(40, truncate=40)


def _is_job(function: Callable) -> bool:
    name = function.__name__
    parameters = inspect.signature(function).parameters
    has_input = "source" in parameters or name.startswith("start_")
    return "spark" in parameters and has_input and not name.startswith("_")


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    arg_type = _PARSERS.get(parameter.annotation, str)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif parameter.annotation == "bool":
        parser.add_argument(option, action="store_true")
    else:
        help_text = "default: %(default)s"
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )
