"""Build the date-by-factor returns matrix in long and wide format."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_list, lit, sort_array, struct

from panelforge.functions.arrays import densify
from panelforge.functions.names import safe_name
from panelforge.functions.quoting import quoted
from panelforge.operators.panel_dates import fill_missing_dates
from panelforge.plans.inputs import Inputs
from panelforge.session import session_for_width
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.literals import literal_table
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import materialize, output_path

COLUMNS_FILE = "_columns.json"
# Tasks and files incur per-column overhead, so size each to about one Parquet row group.
_CELLS_PER_TASK = 16_000_000


def factor_return_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per panel date and factor, with nulls for missing returns."""
    inputs = Inputs(spark, data_dir, settings)
    return fill_missing_dates(
        inputs.factor_returns(), inputs.factor_calendar(), "factor_name", "return"
    )


def factor_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the cleaned returns to one row per date and one column per factor, without saving."""
    wide_df, _ = pivot_returns(Inputs(spark, data_dir, settings).factor_returns())
    return wide_df


def factor_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the cleaned returns as a wide table with one row per date and one column per factor.

    Not every factor name is a valid column name, so a sidecar file in the table directory maps
    columns to factors. The result is returned without reading the table back, which is slow for
    very wide tables.
    """
    path = output_path(spark, output_dir, "factor_wide_table")
    wide_df, column_to_factor = pivot_returns(
        Inputs(spark, data_dir, settings).factor_returns()
    )
    save_table(wide_df, path)
    files.create_json(spark, files.join(path, COLUMNS_FILE), column_to_factor)
    return wide_df


def pivot_returns(
    returns_df: DataFrame, max_width: int | None = None
) -> tuple[DataFrame, dict[str, str]]:
    """Pivot returns by factor and return the wide table with its column-to-factor mapping.

    One shuffle collects the values into an array per date, which is then projected into columns.
    Spark's built-in ``pivot`` would plan an aggregation buffer for every column. A very wide table
    uses a separate session, so the caller's SQL can only access it through a global temp view.

    Raises ``ValueError`` if ``max_width`` is set and the number of factors exceeds it.
    """
    returns_df = materialize(
        returns_df.select("factor_name", "date", "return"), "returns"
    )
    factors_df = returns_df.select("factor_name").distinct()
    n_factors = factors_df.count()
    if max_width is not None and n_factors > max_width:
        raise ValueError(
            f"{n_factors} factors are more than the {max_width} columns that are allowed; "
            "factor_return_grid gives the same cells in long form"
        )
    names_df = factors_df.select(safe_name(col("factor_name")), "factor_name")
    column_to_factor = dict(sorted(names_df.collect()))

    indexed_factors = enumerate(column_to_factor.values(), 1)
    positions_df = literal_table(
        returns_df.sparkSession, indexed_factors, "place int, factor_name string"
    )
    by_date_df = (
        returns_df.join(broadcast(positions_df), "factor_name")
        .groupBy("date")
        .agg(sort_array(collect_list(struct("place", "return"))).alias("cells"))
    )
    vector = densify(col("cells.place"), col("cells.return"), lit(n_factors), fill=None)
    vectors_df = by_date_df.select("date", vector.alias("line"))
    vectors_df = materialize(
        vectors_df,
        "lines",
        reader=session_for_width(returns_df.sparkSession, n_factors),
    )
    n_partitions = max(1, math.ceil(vectors_df.count() * n_factors / _CELLS_PER_TASK))
    factor_cols = [
        f"get(line, {i}) AS {quoted(name)}" for i, name in enumerate(column_to_factor)
    ]
    return (
        vectors_df.coalesce(n_partitions).selectExpr("date", *factor_cols),
        column_to_factor,
    )
