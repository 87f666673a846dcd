"""Regime feature variants: feature subsets, per-market features and window length sweeps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from panelforge.datasets import FACTORS
from panelforge.functions.names import safe_name
from panelforge.operators import recipes
from panelforge.operators.regimes import (
    PanelSpec,
    cross_sections,
    has_regime,
    mean_dispersion,
    regime_columns,
    regime_feature_names,
    regime_features,
    regimes_on_all_dates,
    cross_section_column,
)
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import output_path

MARKETS_TABLE = "factor_markets"
SWEEP_LENGTHS = (3, 6, 12, 24, 60)
_PARTITION_COLUMNS = ("market", "weighting")


def cross_section_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average the rolling means, volatility and Sharpe ratio across factors per panel date."""
    return _select_regime_features(Inputs(spark, data_dir, settings), "factor_")


def return_dispersion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cross-sectional return dispersion and its long-window mean per panel date."""
    return _select_regime_features(
        Inputs(spark, data_dir, settings), "return_dispersion"
    )


def positive_factor_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count factors with a positive mean per panel date, for the short and long windows.

    Counts are 0 during warm-up.
    """
    return _select_regime_features(
        Inputs(spark, data_dir, settings), "number_positive_"
    ).fillna(0)


def factor_cross_section(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the factors per panel date, showing why the regime table omits some dates."""
    windows = settings.windows
    lengths = [windows.short, windows.long]
    cross_sections_df = cross_sections(
        Inputs(spark, data_dir, settings).factor_returns(), lengths
    )
    return cross_sections_df.select("*", *regime_columns(windows)).select(
        "date",
        cross_section_column(1)["n_series"].alias("n_factors"),
        cross_section_column(1)["n_positive"].alias("n_positive"),
        cross_section_column(1)["mean"].alias("mean_return"),
        "return_dispersion",
        f"return_dispersion_{windows.long}m",
        *(
            coalesce(cross_section_column(n)["n_series"], lit(0)).alias(f"n_full_{n}m")
            for n in lengths
        ),
        has_regime(windows).alias("has_regime"),
    )


def regime_window_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    lengths: tuple[int, ...] = SWEEP_LENGTHS,
) -> DataFrame:
    """Compute regime statistics for several window lengths in one pass over the returns.

    Returns one row per window length and date where at least one factor has a full window.
    """

    def build_stats_struct(length: int) -> Column:
        stats = cross_section_column(length)
        return struct(
            lit(length).alias("window_length"),
            "date",
            stats["n_series"].alias("n_factors"),
            stats["mean"].alias("mean_return"),
            stats["volatility"].alias("volatility"),
            stats["sharpe"].alias("sharpe"),
            mean_dispersion(length).alias("mean_dispersion"),
            stats["n_positive"].alias("n_positive"),
        )

    cross_sections_df = cross_sections(
        Inputs(spark, data_dir, settings).factor_returns(), lengths
    )
    stats_df = cross_sections_df.select(
        array(*map(build_stats_struct, sorted(set(lengths)))).alias("lengths")
    )
    return stats_df.select(inline("lengths")).filter("n_factors IS NOT NULL")


def regime_features_by_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute and save regime features independently for each market and weighting.

    The table is partitioned by both, so :func:`read_market` can read a single partition.
    """
    raw_df = Inputs(spark, data_dir, settings).table(MARKETS_TABLE)
    returns_df = recipes.factor_returns(
        raw_df, _PARTITION_COLUMNS, FACTORS.configured(settings)
    )
    regimes_df = regime_features(
        returns_df, settings.windows, PanelSpec(groups=_PARTITION_COLUMNS)
    )
    partition_cols = {
        f"{name}_folder": safe_name(col(name)) for name in _PARTITION_COLUMNS
    }
    path = output_path(spark, output_dir, "regime_features_by_market")
    # Creating many small files dominates the cost, so use more tasks than the data size requires.
    n_partitions = spark.sparkContext.defaultParallelism
    partitioned_df = regimes_df.withColumns(partition_cols).repartition(
        n_partitions, *partition_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, "date")
    return save_table(sorted_df, path, list(partition_cols)).drop(*partition_cols)


def read_market(
    spark: SparkSession, path: str, market: str, weighting: str
) -> DataFrame:
    """Read the saved regime features for one market and weighting using partition pruning."""
    regimes_df = files.load(spark.read, path)
    for name, value in zip(_PARTITION_COLUMNS, (market, weighting)):
        partition_col = f"{name}_folder"
        regimes_df = regimes_df.filter(
            col(partition_col) == safe_name(lit(value))
        ).drop(partition_col)
    return regimes_df


def _select_regime_features(inputs: Inputs, prefix: str) -> DataFrame:
    windows = inputs.settings.windows
    names = [name for name in regime_feature_names(windows) if name.startswith(prefix)]
    return regimes_on_all_dates(inputs.factor_returns(), windows).select("date", *names)
