"""Intermediate output of each cleaning step, for debugging dropped or changed values.

Outputs that may contain duplicates include ``ord`` to trace each row back to the raw file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelforge.datasets import FACTORS, FUNDAMENTALS, ORDER, STOCKS, Dataset
from panelforge.functions.quoting import quoted
from panelforge.operators.cleaning import history_length, is_complete, keep_latest
from panelforge.operators.headers import reduce_headers, with_clean_headers
from panelforge.operators.sparsity import missing_shares
from panelforge.plans.inputs import Inputs, union_dataset_reports
from panelforge.plans.preparation.tables import summarize_table
from panelforge.plans.prepared import FUNDAMENTALS_TABLE, REGIME_TABLE, STOCK_PANEL
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import output_path


def resolve_headers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw stock rows with canonical column names and unchanged values."""
    return with_clean_headers(Inputs(spark, data_dir, settings).raw(STOCKS), STOCKS)


def normalize_headers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw fundamentals with each header normalized to its match key."""
    return reduce_headers(Inputs(spark, data_dir, settings).raw(FUNDAMENTALS))


def coerce_numbers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the ID, returns and absolute price from each raw stock row."""
    typed_df = Inputs(spark, data_dir, settings).typed(STOCKS)
    return typed_df.select(ORDER, "stock_id", "stock_return", "mkt_return", "price")


def parse_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stock row's raw date string and parsed date (month-first)."""
    return _select_raw_and_converted(Inputs(spark, data_dir, settings), STOCKS, "date")


def parse_dates_day_first(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each accounting report's raw date string and parsed date (day-first)."""
    return _select_raw_and_converted(
        Inputs(spark, data_dir, settings), FUNDAMENTALS, "date"
    )


def clean_identifiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return trimmed identifiers for accounting reports with a usable CUSIP."""
    typed_df = Inputs(spark, data_dir, settings).typed(FUNDAMENTALS)
    with_cusip_df = typed_df.filter("cusip IS NOT NULL")
    return with_cusip_df.select(ORDER, "cusip", "ticker", "company_name", "gvkey")


def coerce_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse all candidate features in valid reports as numbers, before sparse ones are dropped."""
    valid_df = Inputs(spark, data_dir, settings).valid(FUNDAMENTALS)
    features = FUNDAMENTALS.features(valid_df.columns)
    return valid_df.selectExpr(ORDER, *FUNDAMENTALS.keys, *map(quoted, features))


def drop_incomplete(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop stock rows with a missing ID, date or return."""
    typed_df = Inputs(spark, data_dir, settings).typed(STOCKS)
    return typed_df.filter(is_complete(STOCKS)).select(ORDER, *STOCKS.required)


def return_floor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep complete stock rows whose return is strictly above -100%."""
    return (
        Inputs(spark, data_dir, settings).valid(STOCKS).select(ORDER, *STOCKS.required)
    )


def keep_last(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate by stock and date, keeping the last valid row."""
    valid_df = Inputs(spark, data_dir, settings).valid(STOCKS)
    return keep_latest(valid_df, STOCKS.keys).select(ORDER, *STOCKS.required)


def min_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep rows for stocks that meet the minimum history, with the observation count ``n_obs``."""
    deduped_df = Inputs(spark, data_dir, settings).unique(STOCKS)
    with_counts_df = deduped_df.select(
        *STOCKS.required, history_length(STOCKS.entity).alias("n_obs")
    )
    return with_counts_df.filter(col("n_obs") >= settings.min_history)


def missing_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the null rate of each optional column in the valid stock and factor rows."""
    inputs = Inputs(spark, data_dir, settings)

    def compute_null_rates(dataset: Dataset) -> DataFrame:
        valid_df = inputs.valid(dataset)
        optional_cols = [
            name for name in valid_df.columns if name not in (ORDER, *dataset.required)
        ]
        return missing_shares(valid_df, optional_cols)

    return union_dataset_reports(compute_null_rates, [STOCKS, FACTORS])


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the clean fundamentals with exactly the columns that would be saved."""
    return Inputs(spark, data_dir, settings).fundamentals()


def parquet_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save all typed stock rows, sorted by key for fast lookup of a record's versions."""
    typed_df = (
        Inputs(spark, data_dir, settings).typed(STOCKS).orderBy(*STOCKS.keys, ORDER)
    )
    return save_table(typed_df, output_path(spark, output_dir, "typed_stock_rows"))


def panel_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each clean table's rows, entities, date range and features as a dry run."""
    inputs = Inputs(spark, data_dir, settings)
    summaries = {
        STOCKS: summarize_table(STOCK_PANEL, inputs.stock_panel()),
        FUNDAMENTALS: summarize_table(FUNDAMENTALS_TABLE, inputs.fundamentals()),
        FACTORS: summarize_table(REGIME_TABLE, inputs.regimes()),
    }
    return union_dataset_reports(summaries.get)


def _select_raw_and_converted(
    inputs: Inputs, dataset: Dataset, col_name: str
) -> DataFrame:
    df = with_clean_headers(inputs.raw(dataset), dataset)
    parsed_col = inputs.dataset(dataset).reader(col_name)(col_name)
    return df.select(
        ORDER, col(col_name).alias(f"{col_name}_text"), parsed_col.alias(col_name)
    )
