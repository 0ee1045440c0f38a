"""Command-line interface: ``holdfast <job> <data_dir> [options]``.

Each job is a subcommand, with help text taken from its docstring and options derived from its parameters.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.forest import ForestShape
from holdfast.operators.quality import Rule
from holdfast.plans import (
    cleaning,
    daily,
    estimates,
    evaluation,
    feature_store,
    features,
    ingestion,
    migration,
    model_inputs,
    monitoring,
    scoring,
    snapshots,
    training,
    validation,
    versioning,
)
from holdfast.session import build_session
from holdfast.settings import SUCCESS
from holdfast.sources.text_files import CSV_OPTIONS
from holdfast.streaming import customers, health, transactions

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    daily,
    ingestion,
    validation,
    cleaning,
    features,
    feature_store,
    snapshots,
    model_inputs,
    training,
    scoring,
    evaluation,
    estimates,
    versioning,
    monitoring,
    migration,
    transactions,
    customers,
    health,
)

# Help text for each supported input argument.
_INPUT_ARG_HELP = {
    "data_dir": "the folder of the input tables",
    "namespace": "the catalog and database of the input tables",
}

# Predicates for jobs that act as quality gates: the command fails if any result row matches.
_FAILURE_CONDITIONS = {
    "daily_churn_run": f"status != '{SUCCESS}'",
    "validate_customers": "item = 'passed' and result = 0",
    "validate_customer_files": "not passed",
    "quality_rules": "blocking",
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: public functions that take a session and an input location and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> int:
    """Run one job and show or save its result. Return exit code 1 if a quality gate or pipeline stage failed."""
    options = vars(_build_parser(discover_jobs(modules)).parse_args(argv))
    name, master, save, file_format, show = (
        options.pop(key) for key in ("job", "master", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)

    result_df = discover_jobs(modules)[name](spark or build_session(master), **options)
    if save:
        result_df.write.save(
            save, file_format, **(CSV_OPTIONS if file_format == "csv" else {})
        )
    else:
        result_df.show(show, truncate=60)
    return int(
        name in _FAILURE_CONDITIONS
        and not result_df.filter(_FAILURE_CONDITIONS[name]).isEmpty()
    )


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_input = list(signature.parameters)[:2] in [
        ["spark", name] for name in _INPUT_ARG_HELP
    ]
    return (
        takes_input
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Customer churn analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        _, input_parameter, *parameters = inspect.signature(job).parameters.values()
        command.add_argument(
            input_parameter.name, help=_INPUT_ARG_HELP[input_parameter.name]
        )
        for parameter in parameters:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit doesn't name one"
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        command.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="for --save",
        )
        command.add_argument(
            "--show", type=int, default=30, metavar="ROWS", help="how many rows to show"
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    now = datetime.now(UTC).replace(microsecond=0, tzinfo=None)
    overrides = {
        "output_dir": {
            "required": True,
            "help": "the folder of everything that this deployment stores",
        },
        "run_time": {
            "type": _utc_time,
            "default": now,
            "help": "in ISO form; default: now",
        },
        "run_dates": {"type": date.fromisoformat, "nargs": "+"},
        "steps": {
            "choices": daily.STAGES,
            "nargs": "+",
            "metavar": "STAGE",
            "help": "any of %(choices)s",
        },
        "rules": {
            "type": _make_json_list_parser(Rule),
            "metavar": "FILE",
            "help": "a JSON list of quality rules",
        },
        "grid": {
            "type": _make_json_list_parser(ForestShape),
            "metavar": "FILE",
            "help": "a JSON list of forest shapes",
        },
        "shape": {
            "type": _forest_shape,
            "metavar": "TREES,DEPTH,LEAF",
            "help": "the forest's size, such as 100,12,10",
        },
        "multiline": {
            "action": "store_true",
            "help": "quoted CSV fields may span lines",
        },
        "tables": {"nargs": 3, "metavar": ("CUSTOMERS", "TRANSACTIONS", "TICKETS")},
        "order_by": {"nargs": "+", "metavar": "COLUMN"},
    }
    fallback = {
        "type": str if parameter.default is None else type(parameter.default),
        "help": "default: %(default)s",
    }
    return {"default": parameter.default} | overrides.get(parameter.name, fallback)


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _forest_shape(text: str) -> ForestShape:
    return ForestShape(*map(int, text.split(",")))


def _make_json_list_parser(item_type: type) -> Callable[[str], list]:
    def parse_file(path: str) -> list:
        try:
            return [
                item_type(**fields)
                for fields in json.loads(Path(path).read_text(encoding="utf-8"))
            ]
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"{path}: {error}") from error

    return parse_file
