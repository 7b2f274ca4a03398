"""Command-line interface: one subcommand per job, with an option for each of the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bank.load import load_delivery
from tallyhouse.bank.searches import (
    find_account,
    find_audit_rows,
    find_customer,
    find_transactions,
)
from tallyhouse.jobs import get_all_jobs
from tallyhouse.plans.saved_views import (
    drop_saved_view,
    register_tables_and_views,
    rename_saved_view,
    save_view,
)
from tallyhouse.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query over the tables and saved views in ``data_dir``."""
    register_tables_and_views(spark, data_dir)
    return spark.sql(query)


_VIEW_COMMANDS = (sql, save_view, rename_saved_view, drop_saved_view)
_BANK_COMMANDS = (
    load_delivery,
    find_account,
    find_customer,
    find_transactions,
    find_audit_rows,
)
COMMANDS = get_all_jobs() | {
    command.__name__: command for command in (*_VIEW_COMMANDS, *_BANK_COMMANDS)
}


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        subparser.description = description
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument(
        "data_dir",
        help="the folder of input tables, or the output folder of an earlier job",
    )
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.kind is parameter.VAR_KEYWORD:
            continue
        arg_type = (typing.get_args(hints[name]) or (hints[name],))[0]
        kwargs = (
            {"action": "store_true"}
            if arg_type is bool
            else {"type": _PARSERS.get(arg_type, arg_type)}
        )
        if parameter.default is parameter.empty:
            subparser.add_argument(name, **kwargs)
        else:
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder instead of showing it",
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path, mode="errorifexists")
    else:
        result.show()
