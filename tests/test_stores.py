"""Incremental merges match a full rebuild, regardless of batch order or failures."""

from dataclasses import replace
from datetime import date
from threading import Barrier

import pytest
from pyspark.sql.functions import expr, lit

from panelforge import Settings
from panelforge.operators import recipes
from panelforge.operators.joins import MAX_BROADCAST_ROWS
from panelforge.operators.regimes import regime_features, regimes_on_all_dates
from panelforge.plans.prepared import CLEAN_TABLE
from panelforge.plans.updates import stores
from panelforge.plans.updates.changes import ChangeSet
from panelforge.plans.updates.deliveries import panel_changes
from panelforge.plans.updates.stores import (
    FundamentalsStore,
    RegimeStore,
    StockPanelStore,
    StoreMismatchError,
)
from panelforge.sources.snapshots import Snapshot
from tests.building import (
    SimulatedCrash,
    month_end,
    raw,
    collect_sorted_rows,
    fail_on_call,
)
from tests.comparing import assert_same_rows

SETTINGS = Settings(min_history=3, max_missing_share=0.5, short_window=2, long_window=3)
STOCK_HEADERS = "permno,date,ret,prc"
BASE_ROWS = [
    (1, "1990-01-31", 0.1, 1),
    (1, "1990-02-28", 0.2, 2),
    (1, "2020-01-31", 0.3, 3),
    (2, "1990-01-31", 0.4, 4),
    (2, "1990-02-28", 0.5, 5),
]
UPDATE_ROWS = [
    (1, "2020-01-31", 0.6, 6),
    (1, "2020-01-31", 0.7, None),
    (1, "2020-01-31", -66, 8),
    (2, "2020-01-31", 0.9, 9),
    (3, "2020-01-31", 1.0, 10),
    (1, "2020-02-28", 1.1, 11),
]


def make_updates(spark, *indices):
    return raw(spark, STOCK_HEADERS, [UPDATE_ROWS[i] for i in indices], ords=indices)


@pytest.fixture
def stocks(spark, tmp_path):
    store = StockPanelStore(spark, tmp_path, SETTINGS)
    store.load(
        raw(spark, STOCK_HEADERS, BASE_ROWS, ords=range(100, 105)), origin="first"
    )
    return store


@pytest.fixture
def copies(stocks, monkeypatch):
    """Record the columns of each DataFrame materialized after the initial load."""
    materialize = stores.materialize
    materialized_columns = []

    def spy_materialize(df, label):
        materialized_columns.append(df.columns)
        return materialize(df, label)

    monkeypatch.setattr(stores, "materialize", spy_materialize)
    return materialized_columns


def test_stock_merge_handles_split_reordered_and_replayed_batches(spark, stocks):
    for indices in [(1, 3, 3), (5, 4, 2), (0,), (1, 3)]:
        stocks.merge(make_updates(spark, *indices))
    rebuilt_df = recipes.stock_panel(
        raw(spark, STOCK_HEADERS, BASE_ROWS + UPDATE_ROWS), min_history=3
    )
    assert_same_rows(stocks.read(), rebuilt_df)


def test_merge_rewrites_only_affected_partitions_and_files_match_rebuild(spark, stocks):
    before = stocks.snapshot().folders(CLEAN_TABLE)
    stocks.merge(make_updates(spark, 0))
    after = stocks.snapshot().folders(CLEAN_TABLE)
    assert after["1990"] == before["1990"] and after["2020"] != before["2020"]
    rebuilt_df = recipes.stock_panel(
        raw(spark, STOCK_HEADERS, BASE_ROWS + UPDATE_ROWS[:1]), min_history=3
    )
    assert_same_rows(spark.read.parquet(*stocks.paths()), rebuilt_df)


def test_merge_materializes_batch_once(spark, stocks, copies):
    stocks.merge(make_updates(spark, 1, 3))
    assert sum("price" in columns for columns in copies) == 1


def test_subsequent_merge_materializes_batch_once(spark, stocks, copies):
    stocks.merge(make_updates(spark, 1))
    copies.clear()
    stocks.merge(make_updates(spark, 0, 1, 5))
    assert sum("price" in columns for columns in copies) == 1
    assert collect_sorted_rows(stocks.read(), "stock_return") == [
        (0.1,),
        (0.2,),
        (0.7,),
        (1.1,),
    ]


def test_upsert_above_broadcast_limit_writes_one_file_per_partition(
    spark, tmp_path, configure
):
    def make_changes(start, end, value):
        df = spark.range(start, end).selectExpr("id", f"{value} AS value")
        return ChangeSet.of(df, ["id"], expr("string(2000 + id % 10)"))

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    snapshot = make_changes(0, 600, "1").applied(
        Snapshot(spark, str(tmp_path)), CLEAN_TABLE
    )
    large_changes = replace(
        make_changes(400, 1000, "int(NULL)"), n_rows=MAX_BROADCAST_ROWS + 1
    )
    merged_df = large_changes.applied(snapshot, CLEAN_TABLE).read(CLEAN_TABLE)
    assert collect_sorted_rows(merged_df) == [
        (n, 1 if n < 400 else None) for n in range(1000)
    ]
    assert len(merged_df.inputFiles()) == 10


def test_merge_allows_missing_and_new_columns(spark, stocks):
    stocks.merge(raw(spark, "permno,date,ret,ticker", [(1, "2020-01-31", 0.5, "A")]))
    assert collect_sorted_rows(stocks.read(), "price", "ticker") == [
        (None, "A"),
        (1.0, None),
        (2.0, None),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, stocks, monkeypatch
):
    before = collect_sorted_rows(stocks.read())
    fail_on_call(monkeypatch, Snapshot, "publish", 1)
    with pytest.raises(SimulatedCrash):
        stocks.merge(make_updates(spark, 3))
    assert collect_sorted_rows(stocks.read()) == before

    stocks.merge(make_updates(spark, 3))
    assert stocks.read().filter("stock_id = 2").count() == 3


def test_auxiliary_table_write_failure_aborts_merge(spark, stocks, monkeypatch):
    before = stocks.snapshot()
    original_write = Snapshot.write

    def fail_on_roster_write(snapshot, table, *args):
        if table == stocks.ROSTER:
            raise SimulatedCrash
        return original_write(snapshot, table, *args)

    monkeypatch.setattr(Snapshot, "write", fail_on_roster_write)
    with pytest.raises(SimulatedCrash):
        stocks.merge(make_updates(spark, 3))
    assert stocks.snapshot() == before


def test_snapshot_steps_run_concurrently_without_lost_updates(spark, tmp_path):
    start_barrier = Barrier(2, timeout=60)

    def make_write_step(table):
        def step(snapshot):
            start_barrier.wait()
            return snapshot.write(table, spark.range(2)).noting(**{table: "new"})

        return step

    old = Snapshot(spark, str(tmp_path), notes={"a": "old", "c": "old"}).write(
        "a", spark.range(1)
    )
    new = old.side_by_side(make_write_step("a"), make_write_step("b"))
    assert [new.read(table).count() for table in "ab"] == [2, 2]
    assert new.notes == {"a": "new", "b": "new", "c": "old"}


def test_merged_batches_are_discarded_only_on_explicit_rebuild(spark, stocks):
    def load_changed_base(policy):
        store = StockPanelStore(
            spark, stocks.path, replace(SETTINGS, on_changed_base=policy)
        )
        store.load(raw(spark, STOCK_HEADERS, []), origin="touched or moved")

    stocks.merge(make_updates(spark, 5))
    stocks.load(raw(spark, STOCK_HEADERS, BASE_ROWS), origin="first")
    with pytest.raises(StoreMismatchError, match="on_changed_base"):
        load_changed_base("stop")
    load_changed_base("keep")
    assert stocks.read().count() == 4
    load_changed_base("rebuild")
    assert stocks.read().count() == 0


def test_rejects_mismatched_settings_and_concurrent_writer(spark, stocks):
    with pytest.raises(ValueError, match="min_history"):
        StockPanelStore(spark, stocks.path).merge(make_updates(spark, 0))
    stale_snapshot = stocks.snapshot()
    stocks.snapshot().publish()
    with pytest.raises(FileExistsError):
        stale_snapshot.publish()


def test_panel_changes_classifies_new_and_revised_rows(spark):
    unchanged_row = (1, "1990-01-31", "1e-1", -1)
    batch_df = raw(spark, STOCK_HEADERS, [*UPDATE_ROWS, unchanged_row])
    changes_df = panel_changes(
        raw(spark, STOCK_HEADERS, BASE_ROWS), batch_df, min_history=3
    )
    assert collect_sorted_rows(
        changes_df, "stock_id", "date", "change_kind", "old_price", "new_price"
    ) == [
        (1, date(2020, 1, 31), "revised", 3.0, None),
        (1, date(2020, 2, 28), "new_date", None, 11.0),
        (2, date(1990, 1, 31), "new_stock", None, 4.0),
        (2, date(1990, 2, 28), "new_stock", None, 5.0),
        (2, date(2020, 1, 31), "new_stock", None, 9.0),
    ]


def test_merge_backfills_and_drops_features_without_double_counting(spark, tmp_path):
    headers = "cusip,date,rising,falling,steady"
    day = "31/12/2000"
    store = FundamentalsStore(spark, tmp_path, SETTINGS)
    reports = [("A", day, 1, 2, 3), ("B", day, None, 4, 5), ("C", day, None, None, 6)]
    store.load(raw(spark, headers, reports))
    assert store.read().columns == ["cusip", "date", "falling", "steady"]

    batch_df = raw(
        spark, headers, [("D", "31/12/2020", 7, None, None)] * 4, ords=[1, 1, 2, 3]
    )
    for _ in range(2):
        store.merge(batch_df)
        assert spark.read.parquet(*store.paths()).columns == [
            "cusip",
            "date",
            "rising",
            "steady",
        ]
    assert collect_sorted_rows(store.read(), "cusip", "rising") == [
        ("A", 1),
        ("B", None),
        ("C", None),
        ("D", 7),
    ]


def test_regime_inserts_updates_and_deletes_match_rebuild(spark, tmp_path):
    def make_returns(months, names="ab"):
        return [
            (name, month_end(m, 2014), (m * ord(name)) % 11 / 64)
            for m in months
            for name in names
        ]

    all_rows = make_returns([*range(1, 9), *range(10, 14)])
    store = RegimeStore(spark, tmp_path, SETTINGS)
    store.load(raw(spark, "name,date,ret", all_rows))
    new_month = make_returns([14], "abc")
    single_factor_backfill = make_returns([9], "a")
    invalid = [("a", "?", 1)]
    outlier_year = [("a", "0214-01-31", 1)]
    for batch in (new_month, single_factor_backfill, invalid, outlier_year):
        store.merge(raw(spark, "name,date,ret", batch))
        all_rows += batch
        rebuilt_df = recipes.factor_returns(raw(spark, "name,date,ret", all_rows))
        assert_same_rows(store.read(), regime_features(rebuilt_df, SETTINGS.windows))
    assert_same_rows(store.returns(), rebuilt_df)


def test_historical_correction_recomputes_twelve_dates(spark, tmp_path, monkeypatch):
    def compute_regimes_with_sentinel(returns, windows):
        assert returns.select("date").distinct().count() == 23
        return regimes_on_all_dates(returns, windows).withColumn(
            "return_dispersion", lit(-1.0)
        )

    store = RegimeStore(spark, tmp_path)
    rows = [
        (name, month_end(m), m * ord(name) % 11) for name in "ab" for m in range(1, 61)
    ]
    store.load(raw(spark, "name,date,ret", rows))
    monkeypatch.setattr(stores, "regimes_on_all_dates", compute_regimes_with_sentinel)
    store.merge(raw(spark, "name,date,ret", [("a", month_end(25), 0.5)]))
    recomputed_dates = collect_sorted_rows(
        store.read().filter("return_dispersion < 0"), "date"
    )
    assert recomputed_dates == [(month_end(m),) for m in range(25, 37)]
