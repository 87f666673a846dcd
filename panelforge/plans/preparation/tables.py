"""Preparation jobs that clean a raw file, save the table and write a summary report."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from panelforge.datasets import FUNDAMENTALS, STOCKS
from panelforge.operators import recipes
from panelforge.operators.headers import add_missing_columns, with_clean_headers
from panelforge.operators.regimes import regime_features
from panelforge.operators.summary import SUMMARY_SCHEMA, summarize
from panelforge.plans.inputs import Inputs
from panelforge.plans.parallel import run_in_parallel
from panelforge.plans.prepared import (
    FUNDAMENTALS_TABLE,
    PREPARED_TABLES,
    REGIME_TABLE,
    STOCK_PANEL,
    PreparedTable,
    is_current,
    mark_finished,
)
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.literals import literal_table
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import new_scratch_path, output_path

log = logging.getLogger(__name__)

REPORT_FILE = "_report.json"


def clean_stock_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save one valid row per stock and date, for stocks that meet the minimum history.

    A valid row has an ID, a date and a return above -100%. Deduplication keeps the last valid row
    per key in file order. The table is sorted by stock and date.
    """
    return _save(STOCK_PANEL, Inputs(spark, data_dir, settings), output_dir)


def clean_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save one accounting report per firm and date, dropping features that are too sparse.

    Dropped features are omitted from the saved table but returned as all-null columns, so the
    returned schema depends on the input header rather than on the data.
    """
    inputs = Inputs(spark, data_dir, settings)
    saved_df = _save(FUNDAMENTALS_TABLE, inputs, output_dir)
    source_df = with_clean_headers(inputs.raw(FUNDAMENTALS), FUNDAMENTALS)
    features = FUNDAMENTALS.features(source_df.columns)
    padded_df = add_missing_columns(saved_df, features, "double")
    return recipes.select_known_fields_first(padded_df, FUNDAMENTALS, features)


def clean_factor_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the file's last valid return per factor and date, as input to all regime analysis."""
    return Inputs(spark, data_dir, settings).factor_returns()


def factor_regime_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save eight features per date that summarize aggregate factor performance.

    The features are the cross-factor averages of short- and long-window mean return, volatility
    and Sharpe ratio; cross-sectional return dispersion and its long-window mean; and the counts of
    factors with positive short- and long-window means. Dates with any null feature are dropped.
    """
    return _save(REGIME_TABLE, Inputs(spark, data_dir, settings), output_dir)


def prepare_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save all three clean tables, resuming if interrupted, and return a summary row for each.

    All headers are validated before any write, then the jobs run concurrently. A table is complete
    once its completion marker exists. The marker is written last and records the input files,
    settings and output files. A rerun rebuilds only the tables for which these have changed.
    """
    inputs = Inputs(spark, data_dir, settings)
    for table in PREPARED_TABLES:
        with_clean_headers(inputs.raw(table.dataset), table.dataset)

    output_dir = output_dir or new_scratch_path(spark, "output")
    reports = run_in_parallel(
        spark, PREPARED_TABLES, lambda table: _ensure_table(table, inputs, output_dir)
    )
    report_rows = [
        (table.dataset.name, json.dumps(report)) for table, report in reports.items()
    ]
    reports_df = literal_table(spark, report_rows, "dataset string, report string")
    parsed_df = reports_df.withColumn("report", from_json("report", SUMMARY_SCHEMA))
    return parsed_df.select("dataset", "report.*")


def summarize_table(table: PreparedTable, rows: DataFrame) -> DataFrame:
    """Summarize a clean table in one row; stocks have no features and regimes have no entities."""
    if table is STOCK_PANEL:
        return summarize(rows, STOCKS.entity)
    if table is FUNDAMENTALS_TABLE:
        return summarize(
            rows, FUNDAMENTALS.entity, len(FUNDAMENTALS.features(rows.columns))
        )
    return summarize(rows, n_features=len(rows.columns) - 1)


def _build_sorted_table(table: PreparedTable, inputs: Inputs) -> DataFrame:
    raw_df = inputs.raw(table.dataset)
    settings = inputs.settings
    dataset = inputs.dataset(table.dataset)
    if table is STOCK_PANEL:
        return recipes.sorted_stock_panel(raw_df, settings.min_history, dataset)
    if table is FUNDAMENTALS_TABLE:
        fundamentals_df = recipes.fundamentals(
            raw_df, settings.max_missing_share, dataset=dataset
        )
        return fundamentals_df.orderBy(*dataset.keys)
    return regime_features(inputs.factor_returns(), settings.windows).orderBy("date")


def _save(table: PreparedTable, inputs: Inputs, output_dir: str | None) -> DataFrame:
    """Overwrite the table, then write and log a summary report computed from the saved data."""
    path = output_path(inputs.spark, output_dir, table.name)
    saved_df = save_table(_build_sorted_table(table, inputs), path)
    string_casts = {
        name: col(name).cast("string") for name in ("first_date", "last_date")
    }
    report = summarize_table(table, saved_df).withColumns(string_casts).first().asDict()
    files.create_json(
        inputs.spark, files.join(path, REPORT_FILE), {"path": path, **report}
    )
    log.info("Saved %s: %s", path, report)
    return saved_df


def _ensure_table(
    table: PreparedTable, inputs: Inputs, output_dir: str
) -> dict[str, Any]:
    """Build the table if it is missing, incomplete or stale, then return its report."""
    spark = inputs.spark
    path = files.join(output_dir, table.name)
    lineage = inputs.origin(table)
    if is_current(spark, path, lineage):
        log.info("Keeping %s, which is finished and up to date", path)
    else:
        _save(table, inputs, output_dir)
        mark_finished(spark, path, lineage)
    return files.read_json(spark, files.join(path, REPORT_FILE))
