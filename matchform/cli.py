"""Command-line interface: ``python -m matchform <job> --data-dir FOLDER [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from matchform.plans import (
    audits,
    collection,
    documents,
    experiments,
    exports,
    features,
    forecasts,
    imports,
    outlook,
    rebuild,
    release,
    reports,
    scoring,
    stages,
    team_log,
    training,
)
from matchform.session import build_session
from matchform.sources.store import Store
from matchform.streaming import forecasts as forecast_streams
from matchform.streaming import model_updates, responses
from matchform.streaming import team_log as team_log_streams

_JOB_MODULES = (
    imports,
    collection,
    documents,
    team_log,
    audits,
    features,
    stages,
    exports,
    training,
    rebuild,
    experiments,
    release,
    scoring,
    outlook,
    forecasts,
    reports,
    responses,
    team_log_streams,
    forecast_streams,
    model_updates,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = date.fromisoformat if value_type is date else value_type
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="matchform", description="Run a matchform job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="publish the result there, under the job's name",
        )
        subparser.add_argument(
            "--csv", action="store_true", help="save as CSV instead of Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    save_to = options.pop("save_to")
    as_csv = options.pop("csv")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("matchform").setLevel(logging.INFO)
    spark = build_session()
    result = get_jobs()[name](spark, **options)
    if save_to is not None:
        store = Store(spark, save_to)
        save = store.overwrite_csv if as_csv else store.overwrite
        save(name, result)
        result = store.read(name)
    result.show()
