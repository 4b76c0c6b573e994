"""Run a job from the command line. Each keyword-only job parameter is exposed as an option."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from cratemill.plans import (
    analysis,
    audits,
    catalog,
    cleaning,
    crawl_planning,
    end_to_end,
    exchange,
    imports,
    ingest,
    maintenance,
    network,
    profiles,
    sound,
)
from cratemill.session import build_session
from cratemill.sources.workspace import Workspace
from cratemill.streaming import jobs as streaming

_JOB_MODULES = (
    end_to_end,
    imports,
    ingest,
    exchange,
    cleaning,
    catalog,
    profiles,
    crawl_planning,
    audits,
    maintenance,
    analysis,
    network,
    sound,
    streaming,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run a job, write its result unless the job writes its own output, and show the first rows."""
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name, cores, show_rows = (options.pop(key) for key in ("job", "cores", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cratemill").setLevel(logging.INFO)
    spark = build_session(f"cratemill {name}", cores)

    if "out_dir" in inspect.signature(jobs[name]).parameters:
        result = jobs[name](spark, **options)
    else:
        workspace = Workspace(spark, options["data_dir"], options.pop("out_dir"))
        result = workspace.write(name, jobs[name](spark, **options))
    if show_rows:
        result.show(show_rows)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cratemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument("out_dir", help="folder for the outputs")
        command.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
        command.add_argument(
            "--show", type=int, default=10, help="rows of the result to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(param_type) is Sequence:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": param_type}
    flag = "--" + parameter.name.replace("_", "-")
    command.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
