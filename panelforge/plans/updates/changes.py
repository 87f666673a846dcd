"""Upsert changed rows into a published table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from panelforge.operators.cleaning import keep_latest
from panelforge.operators.joins import MAX_BROADCAST_ROWS
from panelforge.operators.upsert import intersect_keys, exclude_keys
from panelforge.sources.scratch import materialize
from panelforge.sources.snapshots import PARTITION_COLUMN, Snapshot

_ROWS_PER_BUCKET = 200_000


@dataclass(frozen=True)
class ChangeSet:
    """Rows to upsert, unique by ``keys``, and the partitions that ``part`` assigns them to.

    If ``is_gathered`` is set, the rows are already co-located by partition and skip rebalancing.
    """

    rows: DataFrame
    keys: Sequence[str]
    part: Column
    parts: frozenset[str]
    n_rows: int
    is_gathered: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        partition_expr: Column,
        is_gathered: bool = False,
    ) -> ChangeSet:
        """Create a change set, collecting its partition values and row count.

        ``rows`` should be cheap to read, and ``partition_expr`` must evaluate to a calendar period.
        """
        partitions, n_rows = rows.agg(collect_set(partition_expr), count("*")).first()
        return cls(
            rows, keys, partition_expr, frozenset(partitions), n_rows, is_gathered
        )

    @property
    def is_large(self) -> bool:
        """Whether the number of keys exceeds the broadcast threshold."""
        return self.n_rows > MAX_BROADCAST_ROWS

    def applied(self, snapshot: Snapshot, table: str) -> Snapshot:
        """Rewrite the affected partitions of ``table``, or all of them if the rows add columns.

        Existing rows are filtered without a shuffle, unless a large number may be replaced.
        """
        updates_df = self.rows.withColumn(PARTITION_COLUMN, self.part)
        partitions = None
        output_df = (
            updates_df
            if self.is_gathered
            else updates_df.hint("rebalance", PARTITION_COLUMN)
        )
        if table in snapshot.tables:
            existing_cols = snapshot.schema(table).names
            if set(self.rows.columns) <= set(existing_cols):
                partitions = self.parts
            existing_df = snapshot.read(table, partitions).withColumn(
                PARTITION_COLUMN, self.part
            )
            if (replaced_keys_df := self._few_replaced_keys(existing_df)) is None:
                output_df = self._merged_in_buckets(existing_df, updates_df)
            else:
                unchanged_df = exclude_keys(existing_df, broadcast(replaced_keys_df))
                output_df = unchanged_df.unionByName(
                    output_df, allowMissingColumns=True
                )
        return snapshot.write(
            table,
            output_df.sortWithinPartitions(PARTITION_COLUMN, *self.keys),
            partitions,
        )

    def _few_replaced_keys(self, existing_df: DataFrame) -> DataFrame | None:
        """Return a broadcastable set of keys covering every replaced row, or None.

        A large batch is mostly inserts, so its keys are first intersected with the existing keys.
        This is skipped for rows barely wider than their keys, where it has no benefit.
        """
        if not self.is_large:
            return self.rows.select(*self.keys)
        if len(self.rows.columns) <= 2 * len(self.keys):
            return None
        replaced_keys_df = materialize(
            intersect_keys(existing_df, self.rows, self.keys), "replaced-keys"
        )
        return (
            replaced_keys_df if replaced_keys_df.count() <= MAX_BROADCAST_ROWS else None
        )

    def _merged_in_buckets(
        self, existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Upsert rows and set the file layout in one shuffle by partition and first-key bucket.

        A join on all keys would scatter each entity's rows, reducing compression, and make every
        task write to every partition.
        """
        n_buckets = math.ceil(
            (existing_df.count() + self.n_rows) / len(self.parts) / _ROWS_PER_BUCKET
        )
        combined_df = existing_df.unionByName(
            updates_df.withColumn("_is_new", lit(True)), allowMissingColumns=True
        )
        combined_df = combined_df.withColumn(
            "_bucket", pmod(xxhash64(self.keys[0]), n_buckets)
        )
        bucketed_df = combined_df.repartition(PARTITION_COLUMN, "_bucket")
        merged_df = keep_latest(
            bucketed_df, [PARTITION_COLUMN, *self.keys, "_bucket"], ["_is_new"]
        )
        return merged_df.drop("_is_new", "_bucket")


def assign_partition_buckets(
    rows: DataFrame, entity: str, partition_expr: Column
) -> Column:
    """Return a bucket id that splits the partitions of ``rows`` into buckets of bounded size.

    Rows are hashed by ``entity``. The bucket count scales with each partition's size, so small
    partitions are not split.
    """
    partition_sizes = rows.groupBy(partition_expr).count().collect()
    bucket_counts = [
        (partition, math.ceil(n_rows / _ROWS_PER_BUCKET))
        for partition, n_rows in partition_sizes
    ]
    n_buckets = create_map(*(lit(value) for pair in bucket_counts for value in pair))[
        partition_expr
    ]
    return F.hash(partition_expr, pmod(xxhash64(entity), n_buckets))
