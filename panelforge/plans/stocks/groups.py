"""Monthly stock aggregations at the market, firm and industry level.

Group sizes grow with the data, so these jobs only use aggregates that support partial (map-side)
aggregation before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, grouping, substring, when

from panelforge.functions.cells import trim_to_null
from panelforge.functions.statistics import (
    ZERO_TOLERANCE,
    approx_percentiles,
    sample_std,
)
from panelforge.operators.regimes import PanelSpec, regime_features
from panelforge.plans.inputs import Inputs
from panelforge.plans.stocks.monthly import by_month, adjacent_month_value
from panelforge.settings import DEFAULTS, Settings

# Stock returns have few decimals and often cancel exactly; rounding error must not count as a gain.
INDUSTRY_PANEL = PanelSpec(
    "stock_id",
    "month_end",
    "stock_return",
    ("industry",),
    positive_above=ZERO_TOLERANCE,
)


def market_return_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's most frequent market return alongside the mean stock return.

    Ties resolve to the smaller value. Also counts rows with a different or null market return.
    """
    monthly_df = by_month(Inputs(spark, data_dir, settings).stock_panel())
    grouping_sets = [["month_end", "mkt_return"], ["month_end"]]
    stats_df = monthly_df.groupingSets(grouping_sets, "month_end", "mkt_return").agg(
        (grouping("mkt_return") == 1).alias("is_total"),
        count("*").alias("n"),
        avg("stock_return").alias("mean"),
        sample_std("stock_return").alias("dispersion"),
    )
    frequency_sql = "IF(mkt_return IS NULL, 0, n)"
    return stats_df.groupBy("month_end").agg(
        expr("max(n) AS n_stocks"),
        expr(f"max_by(mkt_return, struct({frequency_sql}, -mkt_return)) AS mkt_return"),
        expr(f"sum({frequency_sql}) - max({frequency_sql}) AS n_disagree"),
        expr(f"max(n) - sum({frequency_sql}) AS n_missing"),
        expr("max_by(mean, is_total) AS mean_stock_return"),
        expr("max_by(dispersion, is_total) AS stock_dispersion"),
    )


def approx_return_breakpoints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the 1st, 20th, 50th, 80th and 99th return percentiles for each month."""
    monthly_df = by_month(Inputs(spark, data_dir, settings).stock_panel())
    return monthly_df.groupBy("month_end").agg(
        count("*").alias("n_stocks"),
        F.min("stock_return").alias("min_return"),
        *approx_percentiles("stock_return", [1, 20, 50, 80, 99]),
        F.max("stock_return").alias("max_return"),
    )


def firm_month_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each firm's securities into a monthly return and total market cap.

    The value-weighted return uses the previous month's market cap, because the current month's
    already reflects the return being weighted.
    """
    monthly_df = by_month(Inputs(spark, data_dir, settings).stock_panel())
    market_cap = when(col("market_cap") > 0, col("market_cap"))
    securities_df = monthly_df.select(
        trim_to_null("firm_id").alias("firm_id"),
        "month_end",
        "stock_return",
        market_cap.alias("value"),
        adjacent_month_value(market_cap, -1).alias("weight"),
    )
    return (
        securities_df.filter("firm_id IS NOT NULL")
        .groupBy("firm_id", "month_end")
        .agg(
            count("*").alias("n_stocks"),
            count("weight").alias("n_weighted"),
            F.sum("value").alias("total_market_cap"),
            avg("stock_return").alias("equal_return"),
            expr(
                "try_divide(sum(weight * stock_return), sum(weight)) AS weighted_return"
            ),
        )
    )


def industry_regime_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute regime features per two-digit SIC industry, treating its stocks as factors.

    Industry is assigned per row. Rows without a four-digit SIC code are excluded.
    """
    monthly_df = by_month(Inputs(spark, data_dir, settings).stock_panel())
    sic_code = trim_to_null("siccd")
    industry_df = monthly_df.filter(sic_code.rlike(r"^\d{4}\z")).withColumn(
        "industry", substring(sic_code, 1, 2)
    )
    return regime_features(industry_df, settings.windows, INDUSTRY_PANEL)
