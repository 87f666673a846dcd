"""Build a panel calendar and align long-format tables to it as dense grids or vectors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DateType

from panelforge.functions.arrays import densify


def build_panel_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct ``date`` with a 1-based ``date_number`` and the total ``n_dates``."""
    date_window = Window.orderBy("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar_cols = {
        "date_number": row_number().over(date_window),
        "n_dates": count("*").over(unbounded_window).cast("int"),
    }
    return df.select("date").distinct().withColumns(calendar_cols)


def join_calendar(df: DataFrame, calendar_df: DataFrame, on: str = "date") -> DataFrame:
    """Inner-join a calendar with one row per date, broadcasting it if ``date`` is a ``DateType``.

    Dates have bounded cardinality. Timestamps do not, so Spark picks their join strategy by size.
    """
    is_date_type = isinstance(calendar_df.schema["date"].dataType, DateType)
    return df.join(broadcast(calendar_df) if is_date_type else calendar_df, on)


def fill_missing_dates(
    df: DataFrame, calendar_df: DataFrame, series_col: str, value_col: str
) -> DataFrame:
    """Return one row per series and panel date, with a null ``value_col`` for missing dates.

    Each row is exploded to fill the gap before the next row, and the first row of a series also
    fills any earlier dates. The cost scales with the output and no cross join is needed.
    """
    series_window = Window.partitionBy(series_col).orderBy("date_number")
    date_number = col("date_number")
    ranges_df = join_calendar(df, calendar_df).select(
        series_col,
        value_col,
        date_number.alias("own"),
        when(lag(date_number).over(series_window).isNull(), 1)
        .otherwise(date_number)
        .alias("first"),
        coalesce(lead(date_number).over(series_window) - 1, "n_dates").alias("last"),
    )
    exploded_df = ranges_df.select(
        series_col, value_col, "own", explode(sequence("first", "last"))
    )
    grid_df = exploded_df.select(
        series_col,
        col("col").alias("date_number"),
        when(col("col") == col("own"), col(value_col)).alias(value_col),
    )
    dated_df = join_calendar(grid_df, calendar_df, on="date_number")
    return dated_df.select("date", series_col, "date_number", value_col)


def centered_vectors(
    df: DataFrame, calendar_df: DataFrame, series_col: str, value_col: str
) -> DataFrame:
    """Return the observation count ``n_obs`` and a mean-centered ``vector`` for each series.

    The vector covers all panel dates, with 0 for missing observations. A constant series yields
    exactly the zero vector. The list collected per series is bounded by the calendar length.
    """
    series_df = (
        join_calendar(df, calendar_df)
        .groupBy(series_col, "n_dates")
        .agg(
            count("*").alias("n_obs"),
            when(F.min(value_col) == F.max(value_col), F.min(value_col))
            .otherwise(avg(value_col))
            .alias("mean"),
            sort_array(collect_list(struct("date_number", value_col))).alias("cells"),
        )
    )
    deviations = transform("cells", lambda cell: cell[value_col] - col("mean"))
    vector = densify(col("cells.date_number"), deviations, col("n_dates"), fill=0.0)
    return series_df.select(series_col, "n_obs", vector.alias("vector"))
