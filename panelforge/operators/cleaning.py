"""Type conversion, validation, deduplication and minimum-history filtering.

Raw data may be heavily skewed towards one entity or key. :func:`keep_latest` drops duplicates in
each input task before the shuffle, and its output has at most one row per entity and date.
Per-entity windows always run after it, so their size is bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from panelforge.datasets import METADATA_COLUMNS, ORDER, Dataset
from panelforge.functions.quoting import quoted
from panelforge.operators.headers import require_columns, with_clean_headers

# Entities with more raw rows than this are deduplicated before repartitioning by entity.
MAX_ENTITY_ROWS = 10_000


def with_pushdown_barrier(columns: Sequence[Column]) -> Column:
    """Wrap the named ``columns`` to block predicate pushdown, so later filters reuse their values.

    Catalyst pushes a filter below a projection by copying its expressions, which would convert
    every key value twice. Filters stay above a generator, and this one yields a single row.
    """
    return inline(array(struct(*columns)))


def convert_cells(
    rows: DataFrame,
    dataset: Dataset,
    passthrough_cols: Sequence[str] = METADATA_COLUMNS,
) -> DataFrame:
    """Convert the types of columns that already have clean names, preserving names and order."""
    names = rows.columns
    converted_cols = {
        name: (
            col(name)
            if name in passthrough_cols
            else dataset.reader(name)(name).alias(name)
        )
        for name in names
    }
    required_cols = with_pushdown_barrier(
        [converted_cols.pop(name) for name in dataset.required]
    )
    return rows.select(required_cols, *converted_cols.values()).selectExpr(
        *map(quoted, names)
    )


def parse_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Normalise column names and convert types, without filtering any rows."""
    return convert_cells(with_clean_headers(raw, dataset), dataset)


def is_complete(dataset: Dataset) -> Column:
    """Check that every required column of a parsed row is non-null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in dataset.required)
    )


def is_above_floor(dataset: Dataset) -> Column:
    """Check that a complete row's return exceeds the floor. Vendors encode missing as <= -1."""
    if dataset.return_floor is None:
        return lit(True)
    return col(dataset.return_column) > dataset.return_floor


def is_valid(dataset: Dataset) -> Column:
    """Check that a parsed row is valid for the clean table. The result is never null."""
    return is_complete(dataset) & is_above_floor(dataset)


def parse_valid_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse raw rows and keep the valid ones, including duplicates."""
    return parse_rows(raw, dataset).filter(is_valid(dataset))


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (ORDER,)
) -> DataFrame:
    """Keep the latest row per key by ``order``, including its null fields. Nulls rank lowest.

    Spark plans this as a window group limit on both sides of the shuffle, so each key contributes
    at most one row per input task, however many duplicates it has.
    """
    require_columns(rows, [*keys, *order], "de-duplication")
    dedup_window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        rows.withColumn("_age", row_number().over(dedup_window))
        .filter("_age = 1")
        .drop("_age")
    )


def unique_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest valid row per key. A later invalid row never replaces a valid one."""
    return keep_latest(parse_valid_rows(raw, dataset), dataset.keys).drop(
        *METADATA_COLUMNS
    )


def deduplicate_within_splits(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the latest row per key in each input split, making it safe to repartition by entity.

    An entity's rows share names and codes, so co-locating them improves shuffle compression.
    No group is larger than a split.
    """
    with_split_df = rows.withColumn("_split", spark_partition_id())
    repartitioned_df = with_split_df.repartition(dataset.entity, "_split")
    return keep_latest(repartitioned_df, [*dataset.keys, "_split"]).drop("_split")


def deduplicate_skewed_entities(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate the valid ``rows`` of skewed entities, leaving other entities unchanged.

    Only skewed entities' rows are shuffled, so ``rows`` is scanned several times. There is at most
    one skewed entity per ``MAX_ENTITY_ROWS`` rows, which bounds the broadcast size.
    """
    counts_df = rows.groupBy(col(dataset.entity).alias("_crowded")).count()
    skewed_df = broadcast(
        counts_df.filter(col("count") > MAX_ENTITY_ROWS).select("_crowded")
    )
    is_skewed = col(dataset.entity) == col("_crowded")
    deduplicated_df = keep_latest(
        rows.join(skewed_df, is_skewed, "left_semi"), dataset.keys
    )
    return rows.join(skewed_df, is_skewed, "left_anti").unionByName(deduplicated_df)


def unique_rows_by_entity(
    raw: DataFrame, dataset: Dataset, ranged: bool = False
) -> DataFrame:
    """Like :func:`unique_rows`, for jobs using all columns; hash- or range-partitioned by entity."""
    deduplicated_df = deduplicate_within_splits(parse_valid_rows(raw, dataset), dataset)
    repartition = (
        deduplicated_df.repartitionByRange if ranged else deduplicated_df.repartition
    )
    return keep_latest(repartition(dataset.entity), dataset.keys).drop(
        *METADATA_COLUMNS
    )


def history_length(entity: str) -> Column:
    """Return a window expression for each entity's total row count. Expects deduplicated rows."""
    # Ordering by date lets later windows over the same entity reuse this sort.
    entity_window = Window.partitionBy(entity).orderBy("date")
    unbounded_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count("*").over(unbounded_window)


def filter_by_min_history(rows: DataFrame, entity: str, min_history: int) -> DataFrame:
    """Keep entities with at least ``min_history`` rows, which need not be consecutive.

    The count covers the whole sample, so this filter introduces look-ahead bias.
    """
    with_count_df = rows.withColumn("_history", history_length(entity))
    return with_count_df.filter(col("_history") >= min_history).drop("_history")
