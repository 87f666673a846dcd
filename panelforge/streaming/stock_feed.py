"""Streaming jobs that monitor and enrich the stock update feed.

Redelivered rows share the same ``ord`` and are counted once, however far apart they arrive.
Streaming ``dropDuplicates`` would send all duplicates of a row to one task, so both jobs instead
combine duplicates map-side, before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    when,
)
from pyspark.sql.types import TimestampType

from panelforge.datasets import ORDER, RECEIVED_AT, STOCKS, Dataset
from panelforge.functions.months import month_number
from panelforge.operators.as_of import build_validity_intervals, join_validity_intervals
from panelforge.operators.cleaning import is_valid, parse_rows, parse_valid_rows
from panelforge.operators.upsert import has_sequence_numbers, filter_unseen_rows
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import materialize, output_path
from panelforge.sources.snapshots import PARTITION_COLUMN, Snapshot
from panelforge.streaming.runner import run_available_now, read_feed

DAILY_TOTALS_TABLE = "days"
_BLOCKS_TABLE = "blocks"
_BLOCK_KEYS = ("received_day", "block")
_REGIMES_TABLE = "regimes"


def stream_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily counts of received, invalid and backdated rows in the stock feed.

    Rows are grouped by UTC arrival date. A valid row older than the previous month is backdated.
    """
    stream_dir = output_path(spark, output_dir, "delivery_monitor_stream")
    feed = read_feed(Inputs(spark, data_dir, settings), STOCKS.feed, stream_dir)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _merge_arrivals(Snapshot.latest(spark, stream_dir), batch_df).publish()

    bitmaps_df = to_arrival_bitmaps(feed, STOCKS.configured(settings))
    run_available_now(bitmaps_df.writeStream.foreachBatch(process_batch), stream_dir)
    return Snapshot.latest(spark, stream_dir).read(DAILY_TOTALS_TABLE)


def stream_attach_regimes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich each valid stock update with the latest regime for its month and append to Parquet.

    The regime table is computed on the first run and then stays fixed, so enrichment is consistent
    across restarts. Each micro-batch writes its own partition, which is overwritten on replay.
    """
    inputs = Inputs(spark, data_dir, settings)
    stream_dir = output_path(spark, output_dir, "enriched_stock_stream")
    sink_path = files.join(stream_dir, "rows")
    snapshot = Snapshot.latest(spark, stream_dir)
    if not snapshot.tables:
        snapshot = snapshot.write(_REGIMES_TABLE, inputs.regimes()).publish()
    regimes_df = snapshot.read(_REGIMES_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_df = None
        if batch_id > 0:
            schema = batch_df.select(
                ORDER, lit(None).cast("long").alias("batch")
            ).schema
            existing_df = files.load(spark.read.schema(schema), sink_path)
            processed_df = existing_df.filter(col("batch") < batch_id)
        enriched_df = with_latest_regime(
            filter_unseen_rows(batch_df, processed_df), regimes_df
        )
        save_table(enriched_df, files.join(sink_path, f"batch={batch_id}"))

    feed = parse_valid_rows(
        read_feed(inputs, STOCKS.feed, stream_dir), STOCKS.configured(settings)
    )
    run_available_now(
        feed.select(ORDER, *STOCKS.required).writeStream.foreachBatch(process_batch),
        stream_dir,
    )
    return files.load(spark.read, sink_path).drop("batch")


def to_arrival_bitmaps(feed: DataFrame, dataset: Dataset = STOCKS) -> DataFrame:
    """Encode each row as one bit in a bitmap keyed by arrival day and block of 64 sequence numbers.

    Setting a bit is idempotent, so duplicate rows and replayed batches need no deduplication.
    The state takes only a few bits per row when sequence numbers are dense.
    """
    sequence_expr = ORDER if has_sequence_numbers(feed) else f"xxhash64({ORDER})"
    arrivals_df = parse_rows(feed, dataset).select(
        _utc_arrival_date(feed).alias("received_day"),
        expr(f"shiftright({sequence_expr}, 6) AS block"),
        expr(f"shiftleft(1L, int({sequence_expr} & 63)) AS bit"),
        when(is_valid(STOCKS), col("date")).alias("date"),
    )
    previous_month_start = "add_months(trunc(received_day, 'month'), -1)"
    return arrivals_df.selectExpr(
        *_BLOCK_KEYS,
        "bit AS arrived",
        "IF(date IS NULL, bit, 0) AS invalid",
        f"IF(date < {previous_month_start}, bit, 0) AS backdated",
        "date AS oldest_date",
        "date AS newest_date",
    )


def merge_bitmap_blocks(bitmaps_df: DataFrame) -> DataFrame:
    """Merge :func:`to_arrival_bitmaps` rows and existing blocks into one row per day and block."""
    return bitmaps_df.groupBy(*_BLOCK_KEYS).agg(
        *(bit_or(name).alias(name) for name in ("arrived", "invalid", "backdated")),
        F.min("oldest_date").alias("oldest_date"),
        F.max("newest_date").alias("newest_date"),
    )


def daily_totals(blocks_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`merge_bitmap_blocks` by arrival day."""
    return blocks_df.groupBy("received_day").agg(
        F.sum(bit_count("arrived")).alias("n_rows"),
        F.sum(bit_count("invalid")).alias("n_invalid"),
        F.sum(bit_count("backdated")).alias("n_backdated"),
        F.min("oldest_date").alias("oldest_date"),
        F.max("newest_date").alias("newest_date"),
    )


def with_latest_regime(rows: DataFrame, regimes_df: DataFrame) -> DataFrame:
    """Join the latest regime as of each row's month end (unbounded lookback), or nulls if none."""
    renamed_df = regimes_df.withColumnRenamed("date", "regime_date")
    intervals_df = build_validity_intervals(
        renamed_df, [], month_number("regime_date"), ["regime_date"]
    )
    return join_validity_intervals(
        rows, broadcast(intervals_df), [], month_number("date")
    )


def _merge_arrivals(snapshot: Snapshot, bitmaps_df: DataFrame) -> Snapshot:
    """Merge a batch's bitmaps into stored blocks and recompute daily totals for affected weeks."""
    week = expr("nvl(string(trunc(received_day, 'week')), 'unknown')")
    blocks_df = materialize(merge_bitmap_blocks(bitmaps_df), "blocks")
    (affected_weeks,) = blocks_df.agg(collect_set(week)).first()
    unchanged_totals_df = daily_totals(blocks_df).limit(0)
    if snapshot.tables:
        blocks_df = merge_bitmap_blocks(
            blocks_df.unionByName(snapshot.read(_BLOCKS_TABLE, affected_weeks))
        )
        unchanged_totals_df = snapshot.read(DAILY_TOTALS_TABLE).filter(
            ~week.isin(affected_weeks)
        )
    partitioned_df = blocks_df.withColumn(PARTITION_COLUMN, week).hint(
        "rebalance", PARTITION_COLUMN
    )
    return snapshot.side_by_side(
        lambda base: base.write(
            _BLOCKS_TABLE, partitioned_df, replacing=affected_weeks
        ),
        lambda base: base.write(
            DAILY_TOTALS_TABLE, daily_totals(blocks_df).unionByName(unchanged_totals_df)
        ),
    )


def _utc_arrival_date(feed: DataFrame) -> Column:
    """Return the UTC arrival date in any session time zone, treating naive timestamps as UTC."""
    if isinstance(feed.schema[RECEIVED_AT].dataType, TimestampType):
        return expr(
            f"date_from_unix_date(int(floor(unix_seconds({RECEIVED_AT}) / 86400)))"
        )
    return col(RECEIVED_AT).try_cast("date")
