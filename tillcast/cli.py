"""Command-line interface: ``python -m tillcast JOB DATA_DIR [options]``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast.config import load_settings
from tillcast.plans import (
    columns,
    deliveries,
    forecasting,
    history,
    inference,
    monitoring,
    preparation,
    retail,
    rollups,
    storage,
    streams,
    uploads,
    validation,
    weekly,
)
from tillcast.session import build_session
from tillcast.sources.workspace import delete_temp_tables

_JOB_MODULES = (
    weekly,
    storage,
    deliveries,
    rollups,
    retail,
    history,
    columns,
    preparation,
    validation,
    uploads,
    monitoring,
    forecasting,
    inference,
    streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_JOB_MODULES)

# argparse settings for the job parameters that follow spark and data_dir.
_OPTIONS = {
    "settings": {
        "type": load_settings,
        "metavar": "YAML",
        "help": "file that overrides the default settings",
    },
    "output_dir": {
        "help": "where the job stores its tables (default: a new folder in spark.checkpoint.dir)"
    },
    "inbox": {
        "help": "folder in which new Parquet files arrive (default: replay the raw table)"
    },
    "model_dir": {"help": "output folder of the job that trained the model"},
    "refit": {"action": "store_true", "help": "replace the stored training statistics"},
    "run_id": {"help": "name of the run; repeat it to resume after a failure"},
    "days": {"type": int, "help": "number of days"},
    "start": {
        "type": datetime.date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "first date",
    },
    "end": {
        "type": datetime.date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "last date",
    },
}


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run a job over a folder of raw tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the raw tables as NAME.parquet"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table, not the screen",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_spark_option,
            metavar="KEY=VALUE",
            help="a Spark option",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS.get(parameter.name, {}),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    spark = build_session(options=dict(options.pop("conf")))
    try:
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=False)
    finally:
        delete_temp_tables(spark)


def _spark_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not KEY=VALUE")
    return key, value
