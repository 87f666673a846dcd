"""Jobs that upsert an incremental batch into a stored table or preview its changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from panelforge.datasets import FUNDAMENTALS, STOCKS, Dataset
from panelforge.operators.cleaning import unique_rows
from panelforge.operators.headers import add_missing_columns
from panelforge.operators.recipes import select_known_fields_first
from panelforge.plans.inputs import Inputs
from panelforge.plans.updates.stores import (
    FundamentalsStore,
    RegimeStore,
    StockPanelStore,
    Store,
)
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.scratch import output_path

_COMPARED_COLUMNS = ("stock_return", "mkt_return", "price")


def upsert_stock_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert new months and corrections into the stored stock panel, matching a full rebuild.

    If the batch brings a stock up to the minimum history, all its earlier rows are backfilled.
    """
    store = _refresh_store(
        StockPanelStore, Inputs(spark, data_dir, settings), output_dir
    )
    return store.read()


def upsert_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert new and restated reports into the stored fundamentals and re-evaluate sparsity.

    Features dropped from the table are returned as all-null columns.
    """
    store = _refresh_store(
        FundamentalsStore, Inputs(spark, data_dir, settings), output_dir
    )
    features = store.all_features()
    padded_df = add_missing_columns(store.read(), features, "double")
    return select_known_fields_first(padded_df, FUNDAMENTALS, features)


def refresh_regime_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the stored regime features with new and corrected factor returns."""
    store = _refresh_store(RegimeStore, Inputs(spark, data_dir, settings), output_dir)
    return store.read()


def stock_panel_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the batch's changes to the stock panel so that downstream results can be recomputed."""
    inputs = Inputs(spark, data_dir, settings)
    raw_df = inputs.raw(STOCKS)
    updates_df = inputs.table(STOCKS.feed)
    return panel_changes(
        raw_df, updates_df, settings.min_history, inputs.dataset(STOCKS)
    )


def panel_changes(
    raw_df: DataFrame,
    updates_df: DataFrame,
    min_history: int,
    dataset: Dataset = STOCKS,
) -> DataFrame:
    """Classify each changed key as ``new_stock``, ``new_date`` or ``revised`` (a numeric change).

    Old and new values and history lengths are all compared in a single shuffle by stock.
    """

    def select_compared_values(df: DataFrame, alias: str) -> DataFrame:
        padded_df = add_missing_columns(
            unique_rows(df, dataset), _COMPARED_COLUMNS, "double"
        )
        return padded_df.select(*STOCKS.keys, struct(*_COMPARED_COLUMNS).alias(alias))

    combined_df = select_compared_values(raw_df, "old").unionByName(
        select_compared_values(updates_df, "update"), allowMissingColumns=True
    )
    versions_df = (
        combined_df.repartition("stock_id")
        .groupBy(*STOCKS.keys)
        .agg(
            F.max("old").alias("old"),
            coalesce(F.max("update"), F.max("old")).alias("new"),
        )
    )

    stock_window = Window.partitionBy("stock_id")
    change_kind = (
        when(count("new").over(stock_window) < min_history, None)
        .when(count("old").over(stock_window) < min_history, "new_stock")
        .when(col("old").isNull(), "new_date")
        .when(col("old") != col("new"), "revised")
    )
    diff_exprs = [
        expression
        for name in _COMPARED_COLUMNS
        for expression in (
            f"IF(change_kind = 'revised', old.{name}, NULL) AS old_{name}",
            f"new.{name} AS new_{name}",
        )
    ]
    changes_df = versions_df.withColumn("change_kind", change_kind).filter(
        "change_kind IS NOT NULL"
    )
    return changes_df.selectExpr(*STOCKS.keys, "change_kind", *diff_exprs)


def open_store[Kind: Store](
    store_cls: type[Kind], inputs: Inputs, output_dir: str | None
) -> Kind:
    path = output_path(inputs.spark, output_dir, store_cls.table.store)
    return store_cls(inputs.spark, path, inputs.settings)


def load_main_file(store: Store, inputs: Inputs) -> None:
    store.load(inputs.raw(store.dataset), origin=inputs.fingerprint(store.dataset))


def _refresh_store[Kind: Store](
    store_cls: type[Kind], inputs: Inputs, output_dir: str | None
) -> Kind:
    """Load the main file into the store unless it is already loaded, then merge the feed."""
    store = open_store(store_cls, inputs, output_dir)
    load_main_file(store, inputs)
    store.merge(inputs.table(store.dataset.feed))
    return store
