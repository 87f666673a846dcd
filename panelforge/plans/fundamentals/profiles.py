"""Profile an arbitrary number of accounting features.

Features are unpivoted and partially aggregated within each task, which keeps query plans small and
limits the shuffle to roughly one row per task and group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, year

from panelforge.datasets import FUNDAMENTALS
from panelforge.functions.quoting import quoted
from panelforge.functions.statistics import approx_percentiles, sample_std
from panelforge.operators.correlations import pairwise_correlations
from panelforge.operators.sparsity import melt, missing_shares
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings


def fundamentals_missing_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feature's null rate in valid rows (with duplicates) and whether it is kept."""
    valid_df = Inputs(spark, data_dir, settings).valid(FUNDAMENTALS)
    null_rates = missing_shares(valid_df, FUNDAMENTALS.features(valid_df.columns))
    is_kept = coalesce(col("missing_share") <= settings.max_missing_share, lit(False))
    return null_rates.withColumnRenamed("n_rows", "n_valid").withColumn("kept", is_kept)


def fundamentals_yearly_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile retained features by year to show when coverage starts and outliers occur."""
    reports = Inputs(spark, data_dir, settings).fundamentals()
    features = FUNDAMENTALS.features(reports.columns)
    reports = reports.withColumn("data_year", year("date"))
    # Aggregate by firm and year before unpivoting to avoid shuffling one row per feature.
    max_exprs = [expr(f"max({name}) AS {name}") for name in map(quoted, features)]
    firm_years = reports.groupBy("data_year", "cusip").agg(count("*"), *max_exprs)
    report_values = melt(reports, ["data_year", lit(True).alias("is_report")], features)
    firm_values = melt(firm_years, ["data_year"], features).withColumnRenamed(
        "feature_value", "of_firm"
    )
    return (
        report_values.unionByName(firm_values, allowMissingColumns=True)
        .groupBy("data_year", "feature")
        .agg(
            count("is_report").alias("n_reports"),
            count("feature_value").alias("n_values"),
            count("of_firm").alias("n_firms"),
            avg("feature_value").alias("mean_value"),
            sample_std("feature_value").alias("std_value"),
            F.min("feature_value").alias("min_value"),
            F.max("feature_value").alias("max_value"),
        )
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each retained feature's quartiles and tail percentiles for outlier detection."""
    reports = Inputs(spark, data_dir, settings).fundamentals()
    return (
        melt(reports, [], FUNDAMENTALS.features(reports.columns))
        .groupBy("feature")
        .agg(
            count("feature_value").alias("n_values"),
            *approx_percentiles("feature_value", [1, 25, 50, 75, 99]),
        )
    )


def fundamentals_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations between retained features to identify redundant ones."""
    reports = Inputs(spark, data_dir, settings).fundamentals()
    return pairwise_correlations(reports, FUNDAMENTALS.features(reports.columns))
