"""As-of joins: match each row to the latest version of a record available in its month.

Sorting both sides together by key would put all rows of a hot key into one task, and joining on
the key alone would pair every row with every version. Instead, each version gets a validity
interval in months and is exploded into every multi-year bucket that the interval overlaps. Rows
are then equi-joined on key and bucket, so each is compared with only a few versions. Spark
broadcasts the intervals if they are small enough, and otherwise splits any skewed partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

_BUCKET_MONTHS = 36
_FIRST_BLOCK_YEAR, _LAST_BLOCK_YEAR = 1900, 2030
_OPEN_END_MONTH = 2**31 - 1


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    month: Column,
    available: Column,
    order: Sequence[str],
) -> DataFrame:
    """Left-join on ``keys`` to the latest version that is ``available`` on or before ``month``.

    Both columns are month numbers. Ties on ``available`` go to the greatest value of ``order``.
    Rows are never dropped or duplicated, the lookback is unlimited, and null keys never match.
    """
    return join_validity_intervals(
        df, build_validity_intervals(versions_df, keys, available, order), keys, month
    )


def build_validity_intervals(
    versions_df: DataFrame, keys: Sequence[str], available: Column, order: Sequence[str]
) -> DataFrame:
    """Build the right side of an as-of join. Rows per key are bounded by the number of months."""
    version_window = Window.partitionBy(*keys).orderBy("_from", *order)
    valid_until = lead("_from", 1, _OPEN_END_MONTH).over(version_window) - 1
    # A version superseded within the same month has an empty interval and is filtered out.
    intervals_df = versions_df.withColumn("_from", available).withColumn(
        "_until", valid_until
    )
    intervals_df = intervals_df.filter("_from <= _until")
    buckets = sequence(_month_bucket(col("_from")), _month_bucket(col("_until")))
    return intervals_df.withColumn("_block", explode(buckets))


def join_validity_intervals(
    df: DataFrame, intervals_df: DataFrame, keys: Sequence[str], month: Column
) -> DataFrame:
    """Left-join the output of :func:`build_validity_intervals`, which callers may hint or reuse."""
    interval_keys = {key: f"_span_{key}" for key in keys}
    condition = (_month_bucket(month) == col("_block")) & month.between(
        col("_from"), col("_until")
    )
    for key, interval_key in interval_keys.items():
        condition &= col(key) == col(interval_key)
    joined_df = df.join(
        intervals_df.withColumnsRenamed(interval_keys), condition, "left"
    )
    return joined_df.drop("_from", "_until", "_block", *interval_keys.values())


def _month_bucket(month: Column) -> Column:
    """Return the bucket for a month. Bucketing affects only performance, never the result.

    Months are clamped to a fixed range, so an outlier date cannot explode into excessive buckets.
    """
    min_month = lit(_FIRST_BLOCK_YEAR * 12)
    max_month = lit(_LAST_BLOCK_YEAR * 12)
    return floor(least(greatest(month, min_month), max_month) / _BUCKET_MONTHS)
