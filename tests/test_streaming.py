"""Streams process multiple micro-batches, recover after a restart and ingest new files."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelforge import Settings
from panelforge.plans.inputs import Inputs
from panelforge.sources.parquet import save_table
from panelforge.sources.snapshots import Snapshot
from panelforge.streaming import live_tables, stock_feed
from panelforge.streaming.runner import read_feed
from tests.building import (
    SimulatedCrash,
    month_end,
    raw_table,
    collect_sorted_rows,
    write_inputs,
)


def write_feed_file(feed_dir, table: pa.Table):
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


def make_feed_record(seq_num, received_at, event_date):
    table = raw_table("permno,date,ret", [(1, event_date, 0.1)], ords=[seq_num])
    return table.append_column(
        "received_at", pa.array([received_at.replace(tzinfo=UTC)])
    )


def test_stock_is_emitted_once_new_file_satisfies_min_history(spark, tmp_path):
    feed_dir = tmp_path / "[in]" / "stock_monthly.parquet"

    def run_stream():
        io_dirs = str(tmp_path / "[in]"), str(tmp_path / "[out]")
        return collect_sorted_rows(
            live_tables.stream_stock_panel(spark, *io_dirs, Settings(min_history=2))
        )

    for seq_num, value in [(5, 0.5), (4, 0.4), (6, "C")]:
        write_feed_file(
            feed_dir,
            raw_table("permno,date,ret", [(1, "1990-01-31", value)], ords=[seq_num]),
        )
    assert run_stream() == []
    write_feed_file(
        feed_dir, raw_table("permno,date,ret", [(1, "2020-01-31", 0.1)], ords=[1])
    )
    assert (
        run_stream()
        == run_stream()
        == [(1, date(1990, 1, 31), 0.5), (1, date(2020, 1, 31), 0.1)]
    )
    assert not list((tmp_path / "[out]").glob("*/landing"))


@pytest.mark.parametrize("n_files", [1, 2, 3, 12])
def test_deduplication_keeps_last_row_without_sequence_numbers(
    spark, tmp_path, n_files
):
    feed_dir = tmp_path / "stock_monthly.parquet"
    table = raw_table(
        "permno,date,ret", [(1, "2020-01-31", n) for n in range(12)]
    ).drop("ord")
    rows_per_file = 12 // n_files
    write_inputs(
        feed_dir,
        **{
            f"{n:02d}": table.slice(n * rows_per_file, rows_per_file)
            for n in reversed(range(n_files))
        },
    )
    panel_df = live_tables.stream_stock_panel(
        spark, str(tmp_path), settings=Settings(min_history=1)
    )
    assert collect_sorted_rows(panel_df, "stock_return") == [(11.0,)]


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    feed_dir = tmp_path / "[in] put" / "stock_monthly.csv"
    feed_dir.mkdir(parents=True)
    for name, n_rows, n_landed in [("a.csv", 30, 30), ("b.csv", 1, 31)]:
        (feed_dir / name).write_text(
            "permno,date,ret\n" + "1,2020-01-31,0.1\n" * n_rows
        )
        read_feed(Inputs(spark, str(feed_dir.parent)), "stock_monthly", str(tmp_path))
        assert pq.read_table(tmp_path / "landing").num_rows == n_landed


def test_monitor_counts_distinct_rows_per_utc_day(spark, configure, tmp_path):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    before_utc_midnight = datetime(2025, 4, 30, 23, 59)
    for seq_num, event_date in [
        (1, "2025-03-01"),
        (2, "2025-02-28"),
        (3, "soon"),
        (1, "2025-03-01"),
    ]:
        write_feed_file(
            tmp_path / "stock_updates.parquet",
            make_feed_record(seq_num, before_utc_midnight, event_date),
        )
    assert collect_sorted_rows(
        stock_feed.stream_delivery_monitor(spark, str(tmp_path))
    ) == [(date(2025, 4, 30), 3, 1, 1, date(2025, 2, 28), date(2025, 3, 1))]


def test_monitor_deduplicates_across_restarts_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    def run_stream(*arrivals):
        for seq_num, day in arrivals:
            record = make_feed_record(seq_num, datetime(2025, 4, day), "2025-03-31")
            write_feed_file(tmp_path / "stock_updates.parquet", record)
        daily_df = stock_feed.stream_delivery_monitor(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        snapshot = Snapshot.latest(
            spark, str(tmp_path / "out" / "delivery_monitor_stream")
        )
        return (
            collect_sorted_rows(daily_df, "received_day", "n_rows"),
            snapshot.folders("blocks")["2025-03-31"],
        )

    _, first_week_partition = run_stream((1, 1), (2, 15))
    expected_counts = [(date(2025, 4, 1), 1), (date(2025, 4, 15), 2)]
    assert run_stream((2, 15), (3, 15)) == (expected_counts, first_week_partition)


def test_enriched_rows_are_appended_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    returns = [
        (name, month_end(m), m * len(name)) for name in ("a", "bb") for m in (1, 2, 3)
    ]
    data_dir = write_inputs(
        tmp_path / "[in]", factor_monthly=raw_table("name,date,ret", returns)
    )
    event_dates = ["2020-01-31", "2020-02-03", "2031-01-31", "2020-03-02"]

    def run_stream(seq_nums):
        for seq_num in seq_nums:
            record = make_feed_record(
                seq_num, datetime(2031, 2, 1), event_dates[seq_num]
            )
            write_feed_file(tmp_path / "[in]" / "stock_updates.parquet", record)
        settings = Settings(short_window=1, long_window=2)
        enriched_df = stock_feed.stream_attach_regimes(
            spark, data_dir, str(tmp_path / "[out]"), settings
        )
        return collect_sorted_rows(enriched_df, "ord", "regime_date")

    expected = list(enumerate([None, month_end(2), month_end(3), month_end(3)]))
    assert run_stream([0, 1, 2]) == expected[:3]

    def crash_after_save(df, path):
        save_table(df, path)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stock_feed, "save_table", crash_after_save)
        run_stream([1, 3])
    assert run_stream([3]) == expected


def test_bitmaps_deduplicate_sequence_numbers_across_int64_range(spark):
    seq_nums = [*range(-70, 200), -(2**63), 2**63 - 1, 10**15]
    records = [
        make_feed_record(seq_num, datetime(2025, 4, 1), "2025-03-31")
        for seq_num in seq_nums
    ]
    feed_df = spark.createDataFrame(
        pa.concat_tables(records + records[:50] + [records[0]] * 500)
    )
    totals_df = stock_feed.daily_totals(
        stock_feed.merge_bitmap_blocks(stock_feed.to_arrival_bitmaps(feed_df))
    )
    assert collect_sorted_rows(totals_df, "n_rows", "n_invalid", "n_backdated") == [
        (len(seq_nums), 0, 0)
    ]


def test_restated_prior_period_does_not_overwrite_latest_period(spark, tmp_path):
    def run_stream(*reports):
        for seq_num, report_date, assets in reports:
            table = raw_table(
                "cusip,date,atq", [("A", report_date, assets)], ords=[seq_num]
            )
            write_feed_file(tmp_path / "firm_updates.parquet", table)
        latest_df = live_tables.stream_latest_fundamentals(
            spark, str(tmp_path), str(tmp_path)
        )
        return collect_sorted_rows(latest_df, "ord", "atq", "n_versions")

    march, june = "31/03/2025", "30/06/2025"
    assert run_stream((2, march, None), (1, march, 1), (2, march, None)) == [
        (2, None, 2)
    ]
    assert run_stream((3, june, 3), (4, march, 4), (1, march, 1)) == [(3, 3.0, 1)]
