"""Tests for the output files and resume behaviour of the preparation jobs."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelforge import Settings
from panelforge.cli import main
from panelforge.operators.headers import HeaderError
from panelforge.plans.features.panel import features_panel
from panelforge.plans.inputs import Inputs
from panelforge.plans.preparation import tables
from panelforge.plans.prepared import COMPLETION_MARKER_FILE
from panelforge.plans.quality.rows import rejected_rows
from tests.building import (
    SimulatedCrash,
    month_end,
    raw_table,
    collect_sorted_rows,
    write_inputs,
)
from tests.comparing import assert_same_rows, run_statement

FACTOR_FILE = "[home]_[all]_[monthly].csv"
SETTINGS = Settings(
    min_history=2, short_window=2, long_window=3, files={"factor_monthly": FACTOR_FILE}
)
EXPECTED_SUMMARY = [
    ("factors", 2, None, date(2020, 3, 31), date(2020, 4, 30), 8),
    ("fundamentals", 1, 1, date(2020, 4, 3), date(2020, 4, 3), 1),
    ("stocks", 2, 1, date(2020, 1, 31), date(2020, 2, 28), None),
]


@pytest.fixture
def csv_dir(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    stock_csv = (
        "PERMNO,date,ret\n1,2020-01-31,0.1\n1,2020-02-28,0.2\n2,2020-01-31,0.3\n"
    )
    factor_lines = "".join(
        f"{name},{month_end(m)},{m * len(name)}\n"
        for name in ("a", "bb")
        for m in range(1, 5)
    )
    (raw_dir / "stock_monthly.csv").write_text(stock_csv)
    (raw_dir / "firm_reports.csv").write_text(
        "cusip,datadate,atq,note\nA,03/04/2020,1,text\n"
    )
    (raw_dir / FACTOR_FILE).write_text("name,date,ret\n" + factor_lines)
    return raw_dir


def data_files(output_dir: Path) -> dict[str, set[str]]:
    return {
        table.name: {part.name for part in table.glob("part-*")}
        for table in output_dir.iterdir()
    }


def find_rewritten_tables(run_job, output_dir: Path) -> set[str]:
    files_before = data_files(output_dir)
    run_job()
    return {
        table
        for table, parts in data_files(output_dir).items()
        if parts != files_before.get(table)
    }


def test_saved_tables_are_sorted_across_part_files(
    spark, configure, small_dir, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    tables.prepare_all_datasets(spark, small_dir, str(tmp_path))
    sort_keys = {
        "stock_panel": ["stock_id", "date"],
        "fundamentals": ["cusip", "date"],
        "regime_features": ["date"],
    }
    for name, columns in sort_keys.items():
        part_files = sorted((tmp_path / name).glob("part-*"))
        saved_table = pa.concat_tables(
            pq.read_table(part, columns=columns) for part in part_files
        )
        report = json.loads((tmp_path / name / tables.REPORT_FILE).read_text())
        assert saved_table.equals(
            saved_table.sort_by([(column, "ascending") for column in columns])
        )
        assert (report["path"], report["n_rows"]) == (
            str(tmp_path / name),
            saved_table.num_rows,
        )
    assert len(data_files(tmp_path)["stock_panel"]) > 1
    assert "busdesc" not in pq.read_table(tmp_path / "fundamentals").column_names


def test_rerun_rebuilds_only_incomplete_or_stale_tables(
    spark, csv_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "new" / "processed"
    save_table = tables.save_table

    def run_job(settings=SETTINGS):
        return collect_sorted_rows(
            tables.prepare_all_datasets(spark, str(csv_dir), str(output_dir), settings)
        )

    def crash_after_writing_fundamentals(df, path):
        saved_df = save_table(df, path)
        if path.endswith("fundamentals"):
            raise SimulatedCrash
        return saved_df

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "save_table", crash_after_writing_fundamentals)
        run_job()
    assert not (output_dir / "fundamentals" / COMPLETION_MARKER_FILE).exists()
    assert find_rewritten_tables(run_job, output_dir) == {"fundamentals"}
    assert find_rewritten_tables(run_job, output_dir) == set()
    assert run_job() == EXPECTED_SUMMARY

    next((output_dir / "regime_features").glob("part-*")).write_bytes(b"cut short")
    (csv_dir / "firm_reports.csv").write_text("cusip,datadate\n")
    assert find_rewritten_tables(run_job, output_dir) == {
        "fundamentals",
        "regime_features",
    }
    assert run_job()[1] == ("fundamentals", 0, 0, None, None, 0)
    assert find_rewritten_tables(
        lambda: run_job(replace(SETTINGS, min_history=1)), output_dir
    ) == {"stock_panel"}


def test_downstream_jobs_read_prepared_tables_only_when_up_to_date(
    spark, small_dir, tmp_path
):
    def reads_from_prepared(settings):
        inputs = Inputs(spark, small_dir, settings)
        clean_dfs = inputs.stock_panel(), inputs.fundamentals(), inputs.regimes()
        return [str(tmp_path) in df.inputFiles()[0] for df in clean_dfs]

    settings = Settings(prepared_dir=str(tmp_path))
    assert reads_from_prepared(settings) == [False, False, False]
    tables.prepare_all_datasets(spark, small_dir, str(tmp_path), settings)
    assert reads_from_prepared(settings) == [True, True, True]
    assert reads_from_prepared(replace(settings, min_history=12)) == [False, True, True]
    features_df = features_panel(spark, small_dir, settings=settings)
    assert_same_rows(features_df, run_statement("features_panel", small_dir))


def test_rejected_rows_combines_sources_with_and_without_ord_column(
    spark, csv_dir, tmp_path
):
    write_inputs(
        csv_dir, firm_reports=raw_table("cusip,date", [("A", "never")], ords=[7])
    )
    rejections = collect_sorted_rows(
        rejected_rows(spark, str(csv_dir), str(tmp_path), SETTINGS)
    )
    assert rejections[0] == ("fundamentals", "7", "no_date", None)
    assert (
        "stock_monthly.csv" in rejections[1][1] and rejections[1][2] == "short_history"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "fundamentals"))
    assert collect_sorted_rows(quarantined_df, "ord", "cells.*") == [(7, "A", "never")]


def test_invalid_header_fails_before_any_write(spark, csv_dir, tmp_path):
    (csv_dir / FACTOR_FILE).write_text("name,date\n")
    with pytest.raises(HeaderError, match="return"):
        tables.prepare_all_datasets(
            spark, str(csv_dir), str(tmp_path / "out"), SETTINGS
        )
    assert not (tmp_path / "out").exists()


def test_non_table_directory_is_not_overwritten(spark, csv_dir, tmp_path):
    (tmp_path / "stock_panel").mkdir()
    (tmp_path / "stock_panel" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.clean_stock_panel(spark, str(csv_dir), str(tmp_path))


def test_cli_passes_settings_and_saves_results(spark, csv_dir, tmp_path, capsys):
    dir_args = ["--input", str(csv_dir), "--output", str(tmp_path / "out")]
    window_args = ["--short-window", "2", "--long-window", "4"]
    file_args = ["--files", f"factor_monthly={FACTOR_FILE}"]
    assert main(["factor_regime_features", *dir_args, *window_args, *file_args]) == 0
    assert "factor_sharpe_4m" in capsys.readouterr().out

    stock_path = csv_dir / "stock_monthly.csv"
    stock_path.write_text(stock_path.read_text().replace(",", ";"))
    option_args = ["--min-history", "2", "--csv-options", "sep=;"]
    assert main(["stock_history_profile", *dir_args, *option_args]) == 0
    saved_df = spark.read.parquet(str(tmp_path / "out" / "stock_history_profile"))
    assert collect_sorted_rows(saved_df, "stock_id", "kept") == [(1, True), (2, False)]

    assert main(["clean_factor_returns", *dir_args]) == 1
    with pytest.raises(SystemExit):
        main(["clean_stock_panel", *dir_args, "--min-history", "0"])
