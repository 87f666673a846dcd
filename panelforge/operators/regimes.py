"""Market regime features: rolling statistics per return series, averaged across series by date.

Windows run over *panel dates*, the dates on which any series has a return. A gap in one series
invalidates its windows spanning that gap, while a month missing from all series is skipped.

Returns are scanned once and stay in long format, with no pivot or calendar join. Each series
computes statistics over its last ``n`` rows and records the window's start date. Those rows cover
the last ``n`` panel dates if and only if that date matches the start of the panel's window. Series
are therefore aggregated by date and start, and the check is deferred until one row per date remains.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    stddev_samp,
    struct,
    when,
)

from panelforge.functions.statistics import (
    count_positive,
    finite_or_null,
    sample_std,
    sharpe_ratio,
)
from panelforge.settings import Windows


@dataclass(frozen=True)
class PanelSpec:
    """Column layout of a long-format table of non-null returns, unique by group, series and date.

    Each combination of ``groups`` is a separate panel with its own dates. A mean counts as
    positive if it exceeds ``positive_above``.
    """

    series: str = "factor_name"
    date: str = "date"
    value: str = "return"
    groups: tuple[str, ...] = ()
    positive_above: float = 0.0

    @property
    def date_keys(self) -> list[str]:
        return [*self.groups, self.date]

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by panel and ordered by date.

        Use only on tables with one row per date, where the calendar bounds the partition size.
        """
        return Window.partitionBy(*self.groups).orderBy(self.date)


FACTOR_PANEL = PanelSpec()


def regime_feature_names(windows: Windows) -> list[str]:
    """Return the names of the eight regime features in output order."""
    short, long = windows.short, windows.long
    return [
        f"factor_mean_return_{short}m",
        f"factor_mean_return_{long}m",
        f"factor_volatility_{long}m",
        f"factor_sharpe_{long}m",
        "return_dispersion",
        f"return_dispersion_{long}m",
        f"number_positive_factors_{short}m",
        f"number_positive_factors_{long}m",
    ]


def regime_features(
    returns_df: DataFrame, windows: Windows, panel: PanelSpec = FACTOR_PANEL
) -> DataFrame:
    """Compute the eight regime features, keeping only panel dates where all are non-null."""
    return regimes_on_all_dates(returns_df, windows, panel).filter(has_regime(windows))


def regimes_on_all_dates(
    returns_df: DataFrame, windows: Windows, panel: PanelSpec = FACTOR_PANEL
) -> DataFrame:
    """Compute the regime features for every panel date.

    Features are null during warm-up and after dates with too few series.
    """
    cross_sections_df = cross_sections(returns_df, [windows.short, windows.long], panel)
    return cross_sections_df.select(*panel.date_keys, *regime_columns(windows, panel))


def regime_columns(windows: Windows, panel: PanelSpec = FACTOR_PANEL) -> list[Column]:
    """Return the eight feature expressions to select from the output of :func:`cross_sections`."""
    short_stats = cross_section_column(windows.short)
    long_stats = cross_section_column(windows.long)
    features = [
        short_stats["mean"],
        long_stats["mean"],
        long_stats["volatility"],
        long_stats["sharpe"],
        cross_section_column(1)["dispersion"],
        mean_dispersion(windows.long, panel),
        short_stats["n_positive"],
        long_stats["n_positive"],
    ]
    return [
        feature.alias(name)
        for feature, name in zip(features, regime_feature_names(windows))
    ]


def has_regime(windows: Windows) -> Column:
    """Return a predicate that is true when all regime features are non-null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in regime_feature_names(windows))
    )


def cross_section_column(length: int) -> Column:
    """Return the struct column that :func:`cross_sections` produces for this window length."""
    return col(f"last_{length}")


def mean_dispersion(length: int, panel: PanelSpec = FACTOR_PANEL) -> Column:
    """Average return dispersion over the last ``length`` panel dates; null if any is missing."""
    dispersion = cross_section_column(1)["dispersion"]
    frame = panel.timeline().rowsBetween(1 - length, 0)
    return when(count(dispersion).over(frame) == length, avg(dispersion).over(frame))


def cross_sections(
    returns_df: DataFrame, lengths: Sequence[int], panel: PanelSpec = FACTOR_PANEL
) -> DataFrame:
    """Compute cross-sectional statistics per panel date, with one struct per window length.

    A struct is null if no series has a full window. Otherwise it summarizes the series that do:
    their count ``n_series``, their average ``mean``, ``volatility`` and ``sharpe``, the
    ``dispersion`` of their means and the count of positive means ``n_positive``. Length 1 is always
    included and summarizes the returns on that date.
    """
    lengths = sorted({1, *lengths})
    grouped_by_start = _series_window_stats(returns_df, lengths, panel).groupBy(
        *panel.date_keys, "length", "start"
    )
    summaries_df = grouped_by_start.agg(
        struct(
            "start",
            count("*").alias("n_series"),
            finite_or_null(avg("mean")).alias("mean"),
            finite_or_null(avg("volatility")).alias("volatility"),
            finite_or_null(avg(sharpe_ratio("mean", "volatility"))).alias("sharpe"),
            finite_or_null(sample_std("mean")).alias("dispersion"),
            count_positive("mean", panel.positive_above).alias("n_positive"),
        ).alias("summary")
    )
    # A gap can only make a window start earlier, so only the latest start can be a full window.
    candidates_df = summaries_df.groupBy(*panel.date_keys).agg(
        *(
            expr(f"max_by(summary, IF(length = {n}, start, NULL)) AS last_{n}")
            for n in lengths
        )
    )
    date_window = panel.timeline()

    def null_if_incomplete(length: int) -> Column:
        panel_start = lag(panel.date, length - 1).over(date_window)
        return when(
            cross_section_column(length)["start"] == panel_start,
            cross_section_column(length),
        )

    return candidates_df.withColumns(
        {f"last_{length}": null_if_incomplete(length) for length in lengths[1:]}
    )


def _series_window_stats(
    returns_df: DataFrame, lengths: Sequence[int], panel: PanelSpec
) -> DataFrame:
    """Compute the start date, mean and volatility of a series' trailing rows, per row and length."""
    series_window = Window.partitionBy(panel.series, *panel.groups).orderBy(panel.date)

    def build_stats_struct(length: int) -> Column:
        if length == 1:
            start = col(panel.date)
            mean = col(panel.value)
            volatility = expr("double(NULL)")
        else:
            frame = series_window.rowsBetween(1 - length, 0)
            start = lag(panel.date, length - 1).over(series_window)
            mean = avg(panel.value).over(frame)
            volatility = stddev_samp(panel.value).over(frame)
        return struct(
            lit(length).alias("length"),
            start.alias("start"),
            mean.alias("mean"),
            volatility.alias("volatility"),
        )

    stats_df = returns_df.select(
        *panel.date_keys, array(*map(build_stats_struct, lengths)).alias("windows")
    )
    return stats_df.select(*panel.date_keys, inline("windows")).filter(
        "start IS NOT NULL"
    )
