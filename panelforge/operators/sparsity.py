"""Which columns of a wide table are filled often enough to keep."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode, try_divide

from panelforge.functions.quoting import literal, quoted


@dataclass(frozen=True)
class Coverage:
    """How many rows there are, and in how many of them each feature has a value."""

    n_rows: int
    n_values: Mapping[str, int]

    def __add__(self, other: Coverage) -> Coverage:
        """The coverage of both sets of rows; a feature that one lacks is missing in its rows."""
        names = {**self.n_values, **other.n_values}
        totals = {
            name: self.n_values.get(name, 0) + other.n_values.get(name, 0)
            for name in names
        }
        return Coverage(self.n_rows + other.n_rows, totals)

    def kept(self, max_missing_share: float) -> list[str]:
        """The features missing in at most that share of rows, in order; none without rows."""
        return [
            name
            for name, n_values in self.n_values.items()
            if self.n_rows
            and (self.n_rows - n_values) / self.n_rows <= max_missing_share
        ]


def measure_coverage(rows: DataFrame, features: Sequence[str]) -> Coverage:
    """Count all features in one pass. This runs a job, because a schema depends on the answer."""
    n_rows, n_values = _count_non_nulls(rows, features).first()
    return Coverage(n_rows, dict(zip(features, n_values)))


def missing_shares(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: ``n_rows``, ``n_missing`` and ``missing_share``, null without rows."""
    counts = _count_non_nulls(rows, features).select("n_rows", posexplode("n_values"))
    n_missing = col("n_rows") - col("col")
    return counts.select(
        feature_name_at(features, "pos").alias("feature"),
        "n_rows",
        n_missing.alias("n_missing"),
        try_divide(n_missing, "n_rows").alias("missing_share"),
    )


def feature_array(features: Sequence[str]) -> Column:
    """The values of numeric ``features`` as one array, which may be empty."""
    return expr(f"CAST(array({', '.join(map(quoted, features))}) AS ARRAY<DOUBLE>)")


def feature_name_at(features: Sequence[str], position: str) -> Column:
    """The name of the feature at the zero-based place given by the column ``position``."""
    names = f"CAST(array({', '.join(map(literal, features))}) AS ARRAY<STRING>)"
    return expr(f"get({names}, {quoted(position)})")


def melt(
    rows: DataFrame, ids: Sequence[str | Column], features: Sequence[str]
) -> DataFrame:
    """One row per row and feature: ``ids``, ``feature`` and ``feature_value``, nulls included.

    Unlike ``unpivot`` this accepts no features at all, and its plan does not grow with the square
    of their number.
    """
    exploded = rows.select(
        *ids, posexplode(feature_array(features)).alias("_place", "_value")
    )
    named = {
        "feature": feature_name_at(features, "_place"),
        "feature_value": col("_value"),
    }
    return exploded.withColumns(named).drop("_place", "_value")


def _count_non_nulls(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    counts = ", ".join(f"count({quoted(name)})" for name in features)
    return rows.selectExpr(
        "count(*) AS n_rows", f"CAST(array({counts}) AS ARRAY<BIGINT>) AS n_values"
    )
