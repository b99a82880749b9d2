"""CLI that exposes each job and report as a subcommand, with arguments from its signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    drift,
    evaluation,
    features,
    feedback,
    ingestion,
    monitoring,
    preprocessing,
    promotion,
    release,
    scoring,
    training,
)
from starsift.sources.outputs import write_and_reload
from starsift.streaming import dashboard, intake
from starsift.streaming.jobs import Schedule

logger = logging.getLogger(__package__)

_PATH_JOBS = {
    "ingest": ingestion.run_ingest,
    "preprocess": preprocessing.run_preprocess,
    "train": training.run_training,
    "best-run": promotion.best_run,
    "promote": promotion.run_promotion,
    "deployed": promotion.read_production_metadata,
    "model-info": promotion.read_model_info,
    "drift": drift.run_drift_report,
    "release": release.run_release,
}
_PROMOTION_JOBS = (
    promotion.run_promotion,
    promotion.promote_model,
    promotion.promote_stored_model,
)
_MODULES = (
    ingestion,
    preprocessing,
    features,
    training,
    evaluation,
    promotion,
    release,
    feedback,
    scoring,
    drift,
    monitoring,
    intake,
    dashboard,
)


def discover_jobs(*modules: types.ModuleType) -> dict[str, Callable]:
    """Map command names to the public functions that take `data_dir` and return a DataFrame."""
    jobs = {}
    for module in modules:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            annotations = func.__annotations__
            is_data_dir_job = (
                "data_dir" in annotations and annotations.get("return") is DataFrame
            )
            if (
                is_data_dir_job
                and func.__module__ == module.__name__
                and name[0] != "_"
            ):
                jobs[name.replace("_", "-")] = func
    return jobs


def get_commands() -> dict[str, Callable]:
    """Return all review jobs, whether they take explicit paths or a data directory."""
    return _PATH_JOBS | discover_jobs(*_MODULES)


def _add_arguments(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        param_type = parameter.annotation
        flag = f"--{name.replace('_', '-')}"
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is SparkSession:
            continue
        if param_type is Schedule:
            _add_arguments(parser, Schedule)
        elif parameter.default is parameter.empty:
            parser.add_argument(name)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(param_type) is Sequence:
            parser.add_argument(flag, nargs="+", default=parameter.default)
        else:
            converter = date.fromisoformat if param_type is date else param_type
            parser.add_argument(flag, type=converter, default=parameter.default)


def _parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Text analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run a command. Return exit code 1 for a rejected promotion and 2 for a missing input."""
    args = vars(_parser(jobs or get_commands()).parse_args(argv))
    job, num_rows, output_path, overrides = map(
        args.pop, ("function", "show", "save", "conf")
    )
    if "schedule" in job.__annotations__:
        schedule_args = {
            name: args.pop(name) for name in inspect.signature(Schedule).parameters
        }
        args["schedule"] = Schedule(**schedule_args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    config = {
        "spark.ui.enabled": "false",
        **dict(entry.split("=", 1) for entry in overrides),
    }
    spark = SparkSession.builder.appName(job.__name__).config(map=config).getOrCreate()
    try:
        result = job(spark, **args)
    except FileNotFoundError as error:
        logger.error("%s", error)
        return 2
    (write_and_reload(result, output_path) if output_path else result).show(num_rows)
    return int(job in _PROMOTION_JOBS and promotion.refused(result))
