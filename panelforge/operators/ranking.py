"""Exact ranking within groups of any size, such as all stocks in a month.

A window function sorts each group in a single task, which is fastest for small groups. Larger
groups are range-partitioned, ranked within each partition, and offset by the group's row count
in the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, rank, spark_partition_id

from panelforge.sources.scratch import materialize

MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Ranker:
    """Ranks rows within groups defined by the non-null ``groups`` columns.

    Uses range partitioning if ``sliced`` and a single window otherwise, with identical results.
    """

    groups: tuple[str, ...]
    sliced: bool

    @classmethod
    def sized_for(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        max_rows_per_task: int = MAX_ROWS_PER_TASK,
    ) -> Ranker:
        """Choose a strategy by counting rows per group; ``df`` should be cheap to read."""
        oversized_df = (
            df.groupBy(*group_cols).count().filter(col("count") > max_rows_per_task)
        )
        return cls(tuple(group_cols), sliced=not oversized_df.isEmpty())

    def with_position(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Add a 1-based ``position``, ascending by ``order_cols``, and ``group_size``."""
        return self._with_running_total(df, order_cols, lit(1))

    def with_average_rank(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the ascending rank of the non-null ``value_col``; ties get their average rank."""
        if not self.sliced:
            rank_window = Window.partitionBy(*self.groups).orderBy(value_col)
            min_rank = rank().over(rank_window)
            max_rank = count("*").over(rank_window)
            return df.withColumn(output_col, (min_rank + max_rank) / 2)

        # Aggregate ties first so that a very frequent value cannot skew a partition.
        value_counts_df = df.groupBy(*self.groups, value_col).count()
        ranks_df = self._with_running_total(
            value_counts_df, [value_col], col("count")
        ).select(
            *self.groups,
            value_col,
            (col("position") - (col("count") - 1) / 2).alias(output_col),
        )
        return df.join(ranks_df, [*self.groups, value_col])

    def _with_running_total(
        self, df: DataFrame, order_cols: Sequence[str], weight: Column
    ) -> DataFrame:
        if not self.sliced:
            running_sum, total_sum = _running_and_total_sums(
                weight, self.groups, order_cols
            )
            return df.withColumns({"position": running_sum, "group_size": total_sum})

        # Range bounds are sampled, so materialize to give both branches the same partition IDs.
        partitioned_df = df.repartitionByRange(*self.groups, *order_cols)
        materialized_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id()), "rank-slices"
        )
        partition_keys = [*self.groups, "_slice"]
        sizes_df = materialized_df.groupBy(*partition_keys).agg(
            F.sum(weight).alias("_size")
        )
        running_sum, total_sum = _running_and_total_sums(
            col("_size"), self.groups, ["_slice"]
        )
        offset = running_sum - col("_size")
        offsets_df = sizes_df.select(
            *partition_keys, offset.alias("_before"), total_sum.alias("group_size")
        )
        local_position, _ = _running_and_total_sums(weight, partition_keys, order_cols)
        ranked_df = materialized_df.withColumn("position", local_position).join(
            offsets_df, partition_keys
        )
        return ranked_df.withColumn("position", expr("position + _before")).drop(
            "_slice", "_before"
        )


def _running_and_total_sums(
    weight: Column, group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[Column, Column]:
    """Return the running sum and the group total of ``weight``."""
    group_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(weight).over(running_window), F.sum(weight).over(unbounded_window)
