"""Tests that merging a batch with too many keys to broadcast limits shuffle and matches a rebuild."""

import random

import pytest
from pyspark.sql.functions import col, count_distinct

from panelforge import Settings
from panelforge.datasets import STOCKS
from panelforge.operators import cleaning, recipes
from panelforge.plans.updates import changes
from panelforge.plans.updates.stores import (
    FundamentalsStore,
    RegimeStore,
    StockPanelStore,
)
from tests.building import month_end, raw, collect_sorted_rows
from tests.comparing import assert_same_rows

HEADERS = "permno,date,ret,prc,securitynm"
NAME_BYTES = 4000


@pytest.fixture(autouse=True)
def twenty_rows_are_many(monkeypatch):
    monkeypatch.setattr(changes, "MAX_BROADCAST_ROWS", 20)


def stock_rows(stocks, months, value):
    # The synthetic names are random, incompressible text, so they dominate the shuffle size.
    rng = random.Random(value)
    return [
        (stock, month_end(month), value, 1, rng.randbytes(NAME_BYTES // 2).hex())
        for stock in stocks
        for month in months
    ]


def bytes_shuffled(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_merge_shuffles_incoming_rows_once_without_shuffling_existing_rows(
    spark, tmp_path
):
    store = StockPanelStore(spark, tmp_path, Settings(min_history=3))
    base = stock_rows(range(10), range(1, 37), 0.1) + stock_rows([98, 99], [1, 50], 0.2)
    updates = stock_rows(range(10, 20), range(1, 37), 0.3) + stock_rows(
        [0, 99], [1, 2], 0.4
    )
    stale = stock_rows([1, 98], [1], 0.5)
    store.merge(raw(spark, HEADERS, base))

    bytes_before = bytes_shuffled(spark)
    ordinals = [-2, -1, *range(1000, 1000 + len(updates))]
    store.merge(raw(spark, HEADERS, stale + updates, ordinals))
    assert (
        0.9 < (bytes_shuffled(spark) - bytes_before) / (len(updates) * NAME_BYTES) < 1.3
    )
    rebuilt_df = recipes.stock_panel(
        raw(spark, HEADERS, stale + base + updates), min_history=3
    )
    assert_same_rows(store.read(), rebuilt_df)


def test_merge_upserts_more_rows_than_broadcast_limit(spark, tmp_path):
    store = StockPanelStore(spark, tmp_path, Settings(min_history=3))
    base = stock_rows(range(4), range(1, 25), 0.1)
    updates = stock_rows(range(5), range(9, 30), 0.2)
    store.load(raw(spark, HEADERS, base))
    store.merge(raw(spark, HEADERS, updates))
    assert_same_rows(
        store.read(), recipes.stock_panel(raw(spark, HEADERS, base + updates), 3)
    )


def test_large_fundamentals_and_factor_merges_match_rebuild(spark, tmp_path):
    def make_rows(months, value):
        return [(name, month_end(m), value, m, 1) for name in "AB" for m in months]

    base = make_rows(range(1, 15), 0.1)
    updates = make_rows(range(12, 30), 0.2)
    report_store = FundamentalsStore(spark, tmp_path / "a")
    regime_store = RegimeStore(spark, tmp_path / "b")
    for store, read, rebuild, headers in [
        (
            report_store,
            report_store.read,
            recipes.fundamentals,
            "cusip,date,atq,ltq,niq",
        ),
        (
            regime_store,
            regime_store.returns,
            recipes.factor_returns,
            "name,date,ret,n_stocks,direction",
        ),
    ]:
        store.load(raw(spark, headers, base))
        store.merge(raw(spark, headers, updates))
        assert_same_rows(read(), rebuild(raw(spark, headers, base + updates)))


def test_only_skewed_stocks_are_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "MAX_ENTITY_ROWS", 2)
    rows = [(stock, month_end(1), 0.1) for stock in (1, 1, 1, 2, 2)]
    valid_df = cleaning.parse_valid_rows(raw(spark, "permno,date,ret", rows), STOCKS)
    assert collect_sorted_rows(
        cleaning.deduplicate_skewed_entities(valid_df, STOCKS), "ord"
    ) == [(3,), (4,), (5,)]


def test_only_large_year_partitions_are_split_into_buckets(spark, monkeypatch):
    monkeypatch.setattr(changes, "_ROWS_PER_BUCKET", 100)
    df = spark.range(1050).selectExpr("id", "IF(id < 50, '1990', '2020') AS year")
    bucket = changes.assign_partition_buckets(df, "id", col("year"))
    bucket_counts_df = df.groupBy("year").agg(count_distinct(bucket))
    assert collect_sorted_rows(bucket_counts_df) == [("1990", 1), ("2020", 10)]
