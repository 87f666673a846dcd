"""Cleaned tables that are republished after every micro-batch.

Spark may replay a batch after a failure. Every merge here is idempotent and commits atomically,
so no row is lost or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelforge.datasets import FACTORS, FUNDAMENTALS, ORDER, STOCKS, Dataset
from panelforge.operators.cleaning import keep_latest, parse_valid_rows
from panelforge.operators.headers import add_missing_columns
from panelforge.operators.joins import broadcast_if_small
from panelforge.operators.upsert import filter_unseen_rows
from panelforge.plans.features.merges import HEADLINE_ITEMS
from panelforge.plans.inputs import Inputs
from panelforge.plans.updates.stores import RegimeStore, StockPanelStore, Store
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.scratch import materialize, output_path
from panelforge.sources.snapshots import Snapshot
from panelforge.streaming.runner import run_available_now, read_feed

LATEST_REPORTS_TABLE = "latest_reports"
_COUNTED_TABLE = "counted"


def stream_stock_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the cleaned stock panel from a stream of raw rows, which may arrive out of order.

    A stock is excluded until it has enough history, at which point its earlier rows are backfilled.
    """
    store = StockPanelStore(
        spark, output_path(spark, output_dir, "stock_panel_stream"), settings
    )
    return _stream_into_store(
        store, read_feed(Inputs(spark, data_dir, settings), STOCKS.table, store.path)
    )


def stream_regime_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the regime features from a stream of factor returns, including late-arriving data.

    A new panel date shifts the windows that cover it, so published rows may change or be removed.
    """
    store = RegimeStore(
        spark, output_path(spark, output_dir, "regime_stream"), settings
    )
    inputs = Inputs(spark, data_dir, settings)
    return _stream_into_store(store, read_feed(inputs, FACTORS.table, store.path))


def stream_latest_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a table of each firm's latest report and that report's version count.

    A restatement replaces the report for its own period, never one for a newer period.
    """
    stream_dir = output_path(spark, output_dir, "latest_fundamentals_stream")
    feed = read_feed(Inputs(spark, data_dir, settings), FUNDAMENTALS.feed, stream_dir)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_latest_reports(Snapshot.latest(spark, stream_dir), batch_df).publish()

    reports_df = headline_reports(feed, FUNDAMENTALS.configured(settings))
    run_available_now(reports_df.writeStream.foreachBatch(process_batch), stream_dir)
    return Snapshot.latest(spark, stream_dir).read(LATEST_REPORTS_TABLE)


def headline_reports(feed: DataFrame, dataset: Dataset = FUNDAMENTALS) -> DataFrame:
    """Select identifiers and headline items from valid reports, without dropping sparse columns."""
    id_columns = ["ticker", "company_name", "gvkey"]
    valid_df = add_missing_columns(
        parse_valid_rows(feed, dataset), id_columns, "string"
    )
    reports_df = add_missing_columns(valid_df, HEADLINE_ITEMS, "double")
    return reports_df.select(*FUNDAMENTALS.keys, ORDER, *id_columns, *HEADLINE_ITEMS)


def upsert_latest_reports(snapshot: Snapshot, reports_df: DataFrame) -> Snapshot:
    """Upsert reports into the table holding each firm's latest report.

    Only firms with new reports are shuffled, and the table is written once. Processed sequence
    numbers are recorded so that each report version is counted exactly once.
    """
    keys = FUNDAMENTALS.keys
    processed_df = snapshot.read(_COUNTED_TABLE) if snapshot.tables else None
    new_df = materialize(filter_unseen_rows(reports_df, processed_df), "fresh")
    versions_df = new_df.select(
        *reports_df.columns, lit(1).cast("long").alias("n_versions")
    )
    existing_df = (
        snapshot.read(LATEST_REPORTS_TABLE) if snapshot.tables else versions_df.limit(0)
    )
    updated_firms_df = broadcast_if_small(new_df.select("cusip"))

    versions_df = versions_df.unionByName(
        existing_df.join(updated_firms_df, "cusip", "left_semi")
    )
    counts_df = versions_df.groupBy(*keys).agg(F.sum("n_versions").alias("n_versions"))
    latest_df = keep_latest(
        versions_df.drop("n_versions"), ["cusip"], ["date", ORDER]
    ).join(counts_df, keys)
    merged_df = existing_df.join(updated_firms_df, "cusip", "left_anti").unionByName(
        latest_df
    )
    return snapshot.write(LATEST_REPORTS_TABLE, merged_df).append(
        _COUNTED_TABLE, new_df.select(ORDER)
    )


def _stream_into_store(store: Store, stream_df: DataFrame) -> DataFrame:
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: store.merge(batch_df)
    )
    run_available_now(writer, store.path)
    return store.read()
