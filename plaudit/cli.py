"""Command-line interface: ``python -m plaudit JOB DATA_DIR [options]``.

Options and help text are generated from each job's signature and docstring to keep them in sync.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from plaudit.plans import (
    assessment,
    language,
    lexicons,
    loading,
    preparation,
    profiling,
    recommendation,
    refresh,
    serving,
    terms,
    topics,
    training,
    tuning,
)
from plaudit.session import build_session
from plaudit.streaming import ingest, monitors, reviews

_JOB_MODULES = (
    loading,
    preparation,
    language,
    lexicons,
    terms,
    topics,
    training,
    tuning,
    assessment,
    profiling,
    recommendation,
    refresh,
    serving,
    ingest,
    reviews,
    monitors,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plaudit", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    cores = options.pop("local")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)

    result_df = job(build_session(cores), **options)
    if output_path is None:
        result_df.show()
    else:
        result_df.write.parquet(output_path)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter if it accepts bool, int, float or str values."""
    flag = "--" + parameter.name.replace("_", "-")
    allowed_types = typing.get_args(parameter.annotation) or [parameter.annotation]
    arg_type = next((t for t in (bool, int, float, str) if t in allowed_types), None)
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif arg_type is not None:
        nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )
