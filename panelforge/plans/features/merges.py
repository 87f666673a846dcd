"""Join regime features and accounting reports to stocks without dropping or duplicating rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    substring,
    try_divide,
    year,
)

from panelforge.datasets import STOCKS
from panelforge.functions.cells import trim_to_null
from panelforge.functions.months import month_number
from panelforge.operators.as_of import as_of_join
from panelforge.operators.cleaning import keep_latest
from panelforge.operators.headers import add_missing_columns
from panelforge.plans.inputs import Inputs
from panelforge.plans.stocks.identifiers import CODE_LENGTH
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import output_path

# Assets, liabilities, equity, revenue and net income.
HEADLINE_ITEMS = ("atq", "ltq", "ceqq", "saleq", "niq")


def attach_regime_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join market-wide regime features to each stock row by calendar month."""
    inputs = Inputs(spark, data_dir, settings)
    return with_regimes(inputs.stock_panel().select(*STOCKS.required), inputs.regimes())


def attach_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each stock row to the latest accounting report published as of its date.

    Saves the merged panel with all retained features and returns the headline items.
    """
    inputs = Inputs(spark, data_dir, settings)
    panel = inputs.stock_panel(whole_rows=True)
    reports = inputs.fundamentals()
    merged = with_lagged_fundamentals(panel, reports, settings.publication_lag_months)
    saved = save_table(
        merged, output_path(spark, output_dir, "stocks_with_fundamentals")
    )
    saved = add_missing_columns(saved, HEADLINE_ITEMS, "double")
    saved = add_missing_columns(saved, ["gvkey"], "string")
    return saved.select(
        *STOCKS.required, "report_cusip", "report_date", "gvkey", *HEADLINE_ITEMS
    )


def merge_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the stock panel's regime and report join coverage, and report age, by year."""
    inputs = Inputs(spark, data_dir, settings)
    rows = with_regimes(inputs.stock_panel(), inputs.regimes())
    rows = with_lagged_fundamentals(
        rows, inputs.fundamentals(only=[]), settings.publication_lag_months
    )
    age_days = datediff("date", "report_date")
    stock_years = rows.groupBy(year("date").alias("data_year"), "stock_id").agg(
        count("*").alias("n_rows"),
        count("regime_date").alias("n_with_regime"),
        count("report_date").alias("n_with_report"),
        expr("count(regime_date, report_date) AS n_with_both"),
        F.sum(age_days).alias("total_age"),
        F.max(age_days).alias("max_age"),
    )
    return stock_years.groupBy("data_year").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_stocks"),
        *(
            F.sum(name).alias(name)
            for name in ("n_with_regime", "n_with_report", "n_with_both")
        ),
        count_if(col("max_age").isNull()).alias("n_unmatched_stocks"),
        try_divide(F.sum("total_age"), F.sum("n_with_report")).alias("mean_age_days"),
        F.max("max_age").alias("max_age_days"),
    )


def with_regimes(rows: DataFrame, regimes: DataFrame) -> DataFrame:
    """Left join ``regime_date`` and the features from each month's latest regime row.

    The join key is the month because stocks use trading days and factors use month ends. The
    lookup has at most one row per month, so it is broadcast to avoid shuffling the stock rows.
    """
    latest = keep_latest(
        regimes.withColumn("_month", month_number("date")), ["_month"], ["date"]
    )
    monthly = broadcast(latest.withColumnRenamed("date", "regime_date"))
    return rows.join(monthly, month_number("date") == col("_month"), "left").drop(
        "_month"
    )


def with_lagged_fundamentals(
    rows: DataFrame, fundamentals: DataFrame, lag_months: int
) -> DataFrame:
    """As-of join the latest report that is at least ``lag_months`` calendar months old.

    The join key is ``hdr_cusip``, falling back to ``cusip``; unmatched rows get nulls. Ties on
    report date are broken by the highest ``cusip``. Report key columns, and any others that
    collide with stock columns, are prefixed with ``report_``.
    """
    rows = add_missing_columns(rows, ["hdr_cusip", "cusip"], "string")
    stock_cols = {name.lower() for name in rows.columns}
    reports = fundamentals.withColumnsRenamed(
        {
            name: f"report_{name}"
            for name in fundamentals.columns
            if name.lower() in stock_cols
        }
    )
    join_key = coalesce(trim_to_null("hdr_cusip"), trim_to_null("cusip"))
    return as_of_join(
        rows.withColumn("_code", join_key),
        reports.withColumn("_code", substring("report_cusip", 1, CODE_LENGTH)),
        keys=["_code"],
        month=month_number("date"),
        available=month_number("report_date") + lag_months,
        order=["report_date", "report_cusip"],
    ).drop("_code")
