"""Assign documents to size-balanced shards, clustered by metadata using a k-d tree.

Each node is split along its widest dimension at the byte-weighted median until every leaf reaches
the target size. All nodes on a level are split together. Medians are found by radix selection over
a few histogram passes, which avoids sorting or shuffling the rows, and the text is read only once.
The implementation uses only DataFrame operations.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    floor,
    greatest,
    length,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from panelforge.functions.quoting import quoted
from panelforge.functions.statistics import finite_or_null
from panelforge.operators.joins import broadcast_if_small, join_skewed_groups
from panelforge.operators.ranking import Ranker
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import working_tables

# Duplicate groups larger than this fraction of a shard may be split across shards.
MAX_GROUP_FRACTION = 0.2

# A point's sort key is its quantized position within the node, followed by a tie-breaking hash.
_PLACE_BITS, _TIE_BITS, _DIGIT_BITS = 24, 24, 12


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    Pass either ``target_bytes``, or ``n_shards`` to divide the total bytes evenly. A node with an
    odd leaf count is split off-median, in proportion to the leaves on each side. ``size`` is the
    text's UTF-8 byte length plus 1, and ``slot`` is the 0-based position in the shard by ``doc_id``.

    Numeric, date and timestamp dimensions are min-max scaled. Other dimensions are treated as
    categorical and hashed. Duplicate texts go to the shard of the duplicate with the smallest id,
    unless together they exceed a fifth of a shard and a split point falls within the group.

    Null text is treated as empty, and null or non-finite coordinates as the minimum. Ties within a
    dimension are broken by hash, so one value may span many shards. Duplicate rows and rows with a
    null id each get a slot. Texts are never split, so one larger than the target can leave other
    shards empty. Empty input produces empty output, and other columns are ignored.
    """
    if (target_bytes is None) == (n_shards is None) or (
        target_bytes or n_shards or 0
    ) < 1:
        raise ValueError("Give a positive value for either target_bytes or n_shards")
    if not dimensions:
        raise ValueError("Name at least one dimension")

    with working_tables(documents.sparkSession, "sharding") as materialize:
        rows = materialize(_measure_documents(documents, dimensions))
        total_bytes, extents = rows.agg(
            F.sum("size"), _extents(len(dimensions))
        ).first()
        n_shards = n_shards or max(1, math.ceil((total_bytes or 0) / target_bytes))
        rows = _split_large_groups(
            rows, MAX_GROUP_FRACTION * (total_bytes or 0) / n_shards, n_shards
        )
        points = materialize(_build_root_points(rows, extents, n_shards))
        for _ in range((n_shards - 1).bit_length()):
            points = materialize(_split_level(points, len(dimensions), n_shards))

        leaves = points.select("group", "piece", "n_rows", "shard")
        assigned = join_skewed_groups(rows, leaves, ["group", "piece"], "n_rows")
        assigned = materialize(assigned.select("doc_id", "size", "text_crc32", "shard"))
        ranked = Ranker(("shard",), sliced=True).with_position(
            assigned, ["doc_id", "text_crc32"]
        )
    return ranked.select(*assigned.columns, (col("position") - 1).alias("slot"))


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> DataFrame:
    """Write documents to Parquet, partitioned by shard in slot order, and return the written rows.

    ``assignments`` is the output of ``assign_shards`` for these documents. An existing ``shard``
    column is replaced.
    """
    shard_lookup = assignments.groupBy(struct("doc_id", "text_crc32").alias("key")).agg(
        F.min("shard").alias("shard")
    )
    rows = documents.drop("shard").select(
        struct("doc_id", crc32(_utf8_text()).alias("text_crc32")).alias("key"),
        struct("*").alias("row"),
    )
    ordered = rows.join(shard_lookup, "key").repartitionByRange("shard", "key")
    ordered = ordered.sortWithinPartitions("shard", "key")
    return save_table(ordered.select("row.*", "shard"), path, partition_by=["shard"])


def _utf8_text() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _measure_documents(documents: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    def to_coordinate(name: str) -> Column:
        value = col(quoted(name))
        data_type = documents.schema[name].dataType
        if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
            return value.cast("timestamp").cast("double")
        if isinstance(data_type, NumericType):
            # Halve the values so that the difference between any two cannot overflow.
            return finite_or_null(value.cast("double")) / 2
        return when(value.isNotNull(), F.hash(value).cast("double"))

    return documents.select(
        "doc_id",
        (length(_utf8_text()).cast("long") + 1).alias("size"),
        crc32(_utf8_text()).alias("text_crc32"),
        xxhash64(_utf8_text()).alias("group"),
        array(*map(to_coordinate, dimensions)).alias("at"),
    )


def _extents(n_dimensions: int) -> Column:
    """Aggregate each dimension's range (``width``), index (``axis``) and minimum (``low``)."""

    def axis_extent(axis: int) -> Column:
        low = F.min(col("at")[axis])
        high = F.max(col("at")[axis])
        return struct(
            (high - low).alias("width"), lit(axis).alias("axis"), low.alias("low")
        )

    return array(*map(axis_extent, range(n_dimensions)))


def _min_max_scale(value: Column, low: Column, width: Column) -> Column:
    return coalesce(try_divide(value - low, width), lit(0.0))


def _first_duplicate_coordinates() -> Column:
    return F.min(struct("doc_id", "at"))["at"]


def _split_large_groups(rows: DataFrame, max_bytes: float, n_shards: int) -> DataFrame:
    """Salt oversized duplicate groups into pieces with the same coordinates; others get piece 0."""
    groups = rows.groupBy("group").agg(
        F.sum("size").alias("bytes"), _first_duplicate_coordinates().alias("group_at")
    )
    oversized = groups.filter(col("bytes") > max_bytes)
    joined = rows.join(
        broadcast_if_small(oversized, int(n_shards / MAX_GROUP_FRACTION)),
        "group",
        "left",
    )
    salt = pmod(xxhash64("doc_id"), ceil(try_divide("bytes", lit(max_bytes))))
    updates = {"piece": coalesce(salt, lit(0)), "at": coalesce("group_at", "at")}
    return joined.withColumns(updates).drop("bytes", "group_at")


def _build_root_points(rows: DataFrame, extents: Sequence, n_shards: int) -> DataFrame:
    """Build one weighted point per piece in the unit cube. A node's id is its first ``shard``."""
    points = rows.groupBy("group", "piece").agg(
        F.sum("size").alias("weight"),
        count("*").alias("n_rows"),
        _first_duplicate_coordinates().alias("at"),
    )
    scaled = [
        _min_max_scale(col("at")[axis], lit(low), lit(width))
        for width, axis, low in extents
    ]
    tiebreaker = pmod(shiftright("group", 32) + col("piece"), lit(1 << _TIE_BITS))
    return points.withColumns(
        {
            "at": array(*scaled),
            "tie": tiebreaker,
            "shard": lit(0),
            "n_leaves": lit(n_shards),
        }
    )


def _split_level(points: DataFrame, n_dimensions: int, n_shards: int) -> DataFrame:
    """Split every non-leaf node, assigning each of its points to the left or right child."""
    n_left = shiftright("n_leaves", 1)
    nodes = (
        points.filter("n_leaves > 1")
        .groupBy("shard")
        .agg(
            array_max(_extents(n_dimensions)).alias("widest"),
            (F.sum("weight") * F.max(n_left / col("n_leaves"))).alias("wanted"),
        )
    )
    splits = _weighted_medians(
        points, nodes.select("shard", "widest.*", "wanted"), n_shards
    )
    is_right_child = _sort_key() >= col("cut")
    child_columns = {
        "shard": col("shard") + when(is_right_child, n_left).otherwise(0),
        "n_leaves": when(is_right_child, col("n_leaves") - n_left).otherwise(
            greatest(n_left, lit(1))
        ),
    }
    joined = points.join(broadcast_if_small(splits, n_shards), "shard", "left")
    return joined.withColumns(child_columns).select(*points.columns)


def _sort_key() -> Column:
    scaled = _min_max_scale(col("at")[col("axis")], col("low"), col("width"))
    return shiftleft(floor(scaled * ((1 << _PLACE_BITS) - 1)), _TIE_BITS) + col("tie")


def _weighted_medians(points: DataFrame, nodes: DataFrame, n_shards: int) -> DataFrame:
    """Find each node's split key (``cut``) so the total weight below it is closest to ``wanted``.

    Each pass selects the next radix digit from a histogram of the points matching the prefix so far.
    """
    node_columns = ["shard", "axis", "low", "width"]
    nodes = nodes.withColumn("prefix", lit(0))
    for shift in reversed(range(0, _PLACE_BITS + _TIE_BITS, _DIGIT_BITS)):
        histogram = (
            points.join(broadcast_if_small(nodes.drop("bytes"), n_shards), "shard")
            .filter(shiftright(_sort_key(), shift + _DIGIT_BITS) == col("prefix"))
            .groupBy(
                *node_columns, "wanted", shiftright(_sort_key(), shift).alias("prefix")
            )
            .agg(F.sum("weight").alias("bytes"))
        )
        bytes_before = F.sum("bytes").over(
            Window.partitionBy("shard").orderBy("prefix")
        ) - col("bytes")
        remaining = histogram.withColumn("wanted", col("wanted") - bytes_before)
        nodes = remaining.filter("wanted > 0 AND wanted <= bytes")
    return nodes.selectExpr(*node_columns, "prefix + int(2 * wanted >= bytes) AS cut")
