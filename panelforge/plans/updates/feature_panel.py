"""Propagate incremental updates from all three feeds to the stored feature panel."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.plans.features.panel import panel_rows
from panelforge.plans.inputs import Inputs
from panelforge.plans.parallel import run_in_parallel
from panelforge.plans.prepared import CLEAN_TABLE
from panelforge.plans.updates.deliveries import load_main_file, open_store
from panelforge.plans.updates.stores import (
    FundamentalsStore,
    RegimeStore,
    StockPanelStore,
    Store,
)
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.scratch import new_scratch_path
from panelforge.sources.snapshots import PARTITION_COLUMN, Snapshot

# The year-partitioned table of each store.
_YEARLY_TABLES = {
    StockPanelStore: CLEAN_TABLE,
    FundamentalsStore: CLEAN_TABLE,
    RegimeStore: RegimeStore.RETURNS,
}


def refresh_features_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge all three feeds and refresh the stored feature panel, matching a full rebuild."""
    output_dir = output_dir or new_scratch_path(spark, "output")
    inputs = Inputs(spark, data_dir, replace(settings, stores_dir=output_dir))
    stores = [open_store(store_cls, inputs, output_dir) for store_cls in _YEARLY_TABLES]
    snapshot = Snapshot.latest(spark, files.join(output_dir, "features_panel_store"))

    run_in_parallel(spark, stores, lambda store: load_main_file(store, inputs))
    snapshot = _refresh_feature_panel(snapshot, stores, inputs)
    run_in_parallel(
        spark, stores, lambda store: store.merge(inputs.table(store.dataset.feed))
    )
    return _refresh_feature_panel(snapshot, stores, inputs).read(CLEAN_TABLE)


def _refresh_feature_panel(
    snapshot: Snapshot, stores: list[Store], inputs: Inputs
) -> Snapshot:
    """Recompute the panel from the earliest year rewritten in any upstream store.

    Features have no look-ahead, so earlier partitions remain valid.
    """
    lag = inputs.settings.publication_lag_months
    current_sources = {
        f"{store.table.store}/{folder}": int(year)
        for store in stores
        for year, folder in store.snapshot()
        .folders(_YEARLY_TABLES[type(store)])
        .items()
    }
    previous_sources = (
        snapshot.notes["sources"] if snapshot.notes.get("lag") == lag else {}
    )
    changed_years = [
        year for _, year in current_sources.items() ^ previous_sources.items()
    ]
    if snapshot.tables and not changed_years:
        return snapshot

    start_year = min(changed_years, default=0)
    year = F.year("month_end")
    panel_df = (
        panel_rows(inputs)
        .filter(year >= start_year)
        .withColumn(PARTITION_COLUMN, year.cast("string"))
    )
    stale_partitions = [
        partition
        for partition in snapshot.folders(CLEAN_TABLE)
        if int(partition) >= start_year
    ]
    refreshed = snapshot.write(
        CLEAN_TABLE,
        panel_df.hint("rebalance", PARTITION_COLUMN),
        replacing=stale_partitions,
    )
    return refreshed.noting(sources=current_sources, lag=lag).publish()
