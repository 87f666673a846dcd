"""Which version of a row counts when deliveries follow an initial load.

The sender's sequence number ``ord`` decides and arrival does not, so deliveries may come in any
order and any number of times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import IntegralType

from panelforge.datasets import ORDER, RECEIVED_AT, Dataset
from panelforge.functions.quoting import quoted
from panelforge.operators.cleaning import keep_latest, deduplicate_skewed_entities


def get_latest_records(
    valid: DataFrame,
    dataset: Dataset,
    known: DataFrame | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Each key's last valid row in a delivery, with the ``ord`` that later ones compare against.

    A row is left out unless it outranks the ``ord`` that is ``known`` for its key. Both meet in one
    shuffle, where a join would shuffle the whole rows once more. It is by entity, or by a ``group``
    that depends on the keys alone, and each group's rows stay together in the result.
    """
    keys = dataset.keys
    rows = deduplicate_skewed_entities(valid.drop(RECEIVED_AT), dataset)
    if known is not None:
        marks = known.selectExpr(*keys, f"{ORDER} AS _mark").filter("_mark IS NOT NULL")
        rows = rows.unionByName(marks, allowMissingColumns=True)
    if group is not None:
        keys = ["_group", *keys]
        rows = rows.withColumn("_group", group)
    rows = rows.repartition(keys[0])
    if known is None:
        return keep_latest(rows, keys).drop("_group")
    versions = Window.partitionBy(*keys).orderBy(desc(ORDER))
    everything = versions.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marked = rows.withColumn("_known", F.max("_mark").over(everything)).filter(
        "_mark IS NULL"
    )
    newer = keep_latest(marked, keys).filter(f"nvl({ORDER} > _known, true)")
    return newer.drop("_group", "_mark", "_known")


def filter_unseen_rows(delivered: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One copy of each delivered row whose ``ord`` is not in ``seen``.

    Sequence numbers grow with time, so limiting ``seen`` to the delivery's range skips nearly all
    of a long history by Parquet's statistics alone.
    """
    distinct = keep_latest(delivered, [ORDER])
    if seen is None:
        return distinct
    if has_sequence_numbers(delivered):
        seen = seen.filter(
            col(ORDER).between(*delivered.agg(F.min(ORDER), F.max(ORDER)).first())
        )
    return distinct.join(seen.select(ORDER), ORDER, "left_anti")


def upsert_rows(saved: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows in place of saved ones with their keys; a column that one side lacks is null."""
    return exclude_keys(saved, rows.select(*keys)).unionByName(
        rows, allowMissingColumns=True
    )


def exclude_keys(saved: DataFrame, keys: DataFrame) -> DataFrame:
    """The saved rows that match no row of ``keys``, with their columns in unchanged order."""
    return saved.join(keys, keys.columns, "left_anti").selectExpr(
        *map(quoted, saved.columns)
    )


def intersect_keys(saved: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that two key-unique tables have in common.

    Unlike a join, a shuffle by the first key keeps an entity's keys together, so they compress.
    """
    both = saved.select(*keys).union(rows.select(*keys)).repartition(keys[0])
    return both.groupBy(*keys).count().filter("count > 1").drop("count")


def has_sequence_numbers(rows: DataFrame) -> bool:
    """Whether ``ord`` is the sender's own number, and not a place in a file."""
    return isinstance(rows.schema[ORDER].dataType, IntegralType)
