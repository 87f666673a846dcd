"""Run any job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from panelforge.jobs import JOBS
from panelforge.operators.headers import HeaderError
from panelforge.plans.updates.stores import StoreMismatchError
from panelforge.session import create_local_session
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.parquet import save_table

log = logging.getLogger("panelforge")

_PARSERS = {int: int, date: date.fromisoformat, str: str, str | None: str}
_HELP = {
    "files": "the file name of each input table that has another one",
    "csv_options": "sep=;, encoding=ISO-8859-1, or malformed=skip to pass bad records by",
    "stores_dir": "output folder of the update jobs, whose merged tables are then read",
    "on_changed_base": "if a store's main file has changed: stop (default), keep or rebuild",
    "date_formats": "further date spellings, such as d-MMM-yyyy",
    "time_formats": "spellings of a time of day, such as HH:mm:ss, which then joins the key",
    "missing_tokens": "the texts that mean no value, in place of the usual ones",
    "column_types": "string, bigint, double or date for stock columns that pass through",
    "infer_types": "give the other such columns the type that all their cells fit",
    "prepared_dir": "output folder of prepare_all_datasets, whose tables are then reused",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result and return the exit code."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        settings = _settings(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.local:
        spark = create_local_session(args.local, args.memory)
    else:
        spark = SparkSession.builder.appName(f"panelforge {args.job}").getOrCreate()
    try:
        run_job(spark, args.job, args.input, args.output, settings).show(args.show)
    except (
        HeaderError,
        StoreMismatchError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a job by name. Save its result under that name unless the job writes its own output."""
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir, settings=settings)
    path = files.join(output_dir, name)
    saved_df = save_table(job(spark, data_dir, settings=settings), path)
    log.info("Saved %s", path)
    return saved_df


def _parser() -> argparse.ArgumentParser:
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="panelforge",
        description="Prepare stock, accounting and factor panels with Spark.",
        epilog="jobs:\n" + "\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--input", required=True, help="folder with the raw Parquet or CSV files"
    )
    parser.add_argument(
        "--output", required=True, help="folder in which results are saved"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--memory", default="4g", help="heap size with --local (default 4g)"
    )

    group = parser.add_argument_group("settings")
    for setting in fields(Settings):
        flag = "--" + setting.name.replace("_", "-")
        default = getattr(DEFAULTS, setting.name)
        if isinstance(default, dict):
            kwargs = {"type": _pair, "nargs": "+", "metavar": "KEY=VALUE"}
        elif isinstance(default, tuple):
            kwargs = {
                "type": get_args(setting.type)[0],
                "nargs": "+",
                "metavar": "VALUE",
            }
        elif isinstance(default, bool):
            kwargs = {"action": "store_true"}
        else:
            kwargs = {"type": _PARSERS.get(setting.type, float), "metavar": "VALUE"}
        group.add_argument(
            flag, help=_HELP.get(setting.name, f"default {default}"), **kwargs
        )
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _settings(args: argparse.Namespace) -> Settings:
    overrides = {}
    for setting in fields(Settings):
        value = getattr(args, setting.name)
        default = getattr(DEFAULTS, setting.name)
        if value is not None:
            overrides[setting.name] = (
                type(default)(value) if isinstance(value, list) else value
            )
    return Settings(**overrides)
