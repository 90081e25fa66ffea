"""Command-line interface: ``python -m strayfinder <job> [options]``. Each job's parameters become its options."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from strayfinder.plans import (
    access,
    activity,
    cohorts,
    groceries,
    homes,
    incremental,
    ingest,
    profiles,
    roles,
    sales,
    stands,
    traffic,
    watchlist,
)
from strayfinder.session import get_local_session
from strayfinder.sources.csv_files import acquire_csv
from strayfinder.sources.database import read_query
from strayfinder.sources.scratch import scratch_scope
from strayfinder.sources.versions import write_table
from strayfinder.streaming import jobs as streams

_PLAN_MODULES = (
    traffic,
    activity,
    cohorts,
    roles,
    access,
    ingest,
    stands,
    groceries,
    homes,
    sales,
    profiles,
    incremental,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


def get_all_jobs() -> Jobs:
    """Return the batch jobs, the streaming jobs and the two data acquisition jobs."""
    return {
        **discover_jobs(*_PLAN_MODULES, watchlist, streams),
        "acquire_csv": acquire_csv,
        "read_query": read_query,
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="strayfinder", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--save-to",
            help="store the result as a table here, instead of showing its first rows",
        )
        subparser.add_argument(
            "--local",
            metavar="CORES",
            help="run on this machine; leave out under spark-submit",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_argparse_options(parameter.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job and clean up its scratch space afterwards."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_to = options.pop("save_to")
    cores = options.pop("local")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strayfinder").setLevel(logging.INFO)
    spark = (
        get_local_session(cores)
        if cores
        else SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    )
    with scratch_scope(spark):
        result = job(spark, **options)
        if save_to:
            write_table(result, save_to)
        else:
            result.show()


def _argparse_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    type_args = typing.get_args(annotation)
    if typing.get_origin(annotation) is Sequence:
        return {
            "nargs": "+",
            "type": type_args[0] if type_args[0] in (str, int, float) else json.loads,
        }
    return {"type": type_args[0] if type_args else annotation}
