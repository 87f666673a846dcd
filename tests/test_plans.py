"""Tests for physical plan properties that determine whether a job scales on a cluster."""

import io
import re
from contextlib import redirect_stdout
from itertools import pairwise
from types import SimpleNamespace

import pytest

from panelforge.datasets import STOCKS
from panelforge.jobs import JOBS
from panelforge.operators.recipes import sorted_stock_panel
from panelforge.operators.upsert import filter_unseen_rows
from panelforge.plans.features import merges
from panelforge.plans.features.merges import with_lagged_fundamentals
from panelforge.plans.inputs import Inputs
from panelforge.plans.quality.rows import find_rejected_rows
from panelforge.sources.scratch import materialize, get_checkpoint_dir
from tests.building import month_end, raw, raw_table, collect_sorted_rows, write_inputs


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def parse_operators(plan: str) -> list[str]:
    """Return the operator names of a formatted plan in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "n_scans", "n_shuffles"),
    [
        ("clean_factor_returns", 1, 1),
        ("factor_cross_section", 1, 5),
        ("regime_window_sweep", 1, 5),
        ("factor_performance", 1, 2),
        ("factor_return_grid", 3, 6),
        ("stock_rolling_features", 1, 2),
        ("next_month_targets", 1, 2),
        ("rolling_market_beta", 1, 2),
        ("identifier_history", 1, 2),
        ("firm_month_returns", 1, 3),
        ("industry_regime_features", 1, 5),
        ("rolling_train_windows", 1, 4),
        ("unparsed_cells", 3, 2),
    ],
)
def test_jobs_run_in_jvm_within_scan_and_shuffle_limits(
    spark, small_dir, name, n_scans, n_shuffles
):
    operators = parse_operators(explain_plan(JOBS[name](spark, small_dir)))
    assert not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]
    assert 1 <= operators.count("Scan") <= n_scans
    assert operators.count("Exchange") <= n_shuffles


def test_duplicates_are_dropped_before_first_shuffle(spark, small_dir):
    operators = parse_operators(
        explain_plan(JOBS["monthly_stock_panel"](spark, small_dir))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_sorted_stock_panel_does_not_hash_partition_by_date(spark):
    raw_df = raw(
        spark, "permno,date,ret", [(1, month_end(1 + n % 2), n) for n in range(40)]
    )
    panel_df = sorted_stock_panel(raw_df.repartition(5), min_history=2)
    assert not re.search(r"hashpartitioning\([^)]*date#", explain_plan(panel_df))
    assert collect_sorted_rows(panel_df) == [
        (1, month_end(1), 38.0),
        (1, month_end(2), 39.0),
    ]


def test_quarantine_shuffles_raw_cells_once_and_not_by_date(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(1, month_end(1), value) for value in (0.1, 0.2, 0.3, "C")]
    rejected_df = find_rejected_rows(
        raw(spark, "permno,date,ret", rows, [1, 2, 10**6, 10**6 + 1]), STOCKS, 2
    )
    shuffles = re.findall(
        r"Exchange\nInput .*cells#.*\nArguments: (.*)", explain_plan(rejected_df)
    )
    assert len(shuffles) == 1 and "date#" not in shuffles[0]
    assert collect_sorted_rows(
        rejected_df, "ord", "reason", "winner_ord", "cells.ret"
    ) == [
        (1, "superseded", 10**6, "0.1"),
        (2, "superseded", 10**6, "0.2"),
        (10**6, "short_history", None, "0.3"),
        (10**6 + 1, "no_return", None, "C"),
    ]


def test_unparsed_cells_applies_top_n_limit_before_shuffle(spark, small_dir):
    operators = parse_operators(explain_plan(JOBS["unparsed_cells"](spark, small_dir)))
    assert ("WindowGroupLimit", "Exchange") in pairwise(operators)


def test_redelivered_rows_are_deduplicated_before_first_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    incoming_df, seen_df = (
        spark.range(n).selectExpr("id % 5 AS ord") for n in (100, 3)
    )
    unseen_df = filter_unseen_rows(incoming_df, seen_df)
    operators = parse_operators(explain_plan(unseen_df))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert sorted(unseen_df.collect()) == [(3,), (4,)]


def test_as_of_join_splits_skewed_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    date_expr = "make_date(2020, 1 + int(id % 12), 1) AS date"
    stocks_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id AS stock_id", "string(IF(id % 50 = 0, id, 0)) AS cusip", date_expr
    )
    reports_df = spark.range(1000).selectExpr("string(id) AS cusip", date_expr)
    joined_df = with_lagged_fundamentals(stocks_df, reports_df, lag_months=3)
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in explain_plan(joined_df)


def test_fundamentals_join_uses_six_shuffles(spark, configure, small_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = Inputs(spark, small_dir)
    joined_df = with_lagged_fundamentals(
        inputs.stock_panel(), inputs.fundamentals(), lag_months=3
    )
    assert parse_operators(explain_plan(joined_df)).count("Exchange") == 6


def test_attach_fundamentals_does_not_sort_entire_input_split(
    spark, tmp_path, monkeypatch
):
    save_table, plans = merges.save_table, []

    def capture_plan_and_save(df, path):
        plans.append(explain_plan(df))
        return save_table(df, path)

    monkeypatch.setattr(merges, "save_table", capture_plan_and_save)
    stock_rows = [(1 + n // 48, month_end(1 + n % 24), n, "A") for n in range(50)]
    data_dir = write_inputs(
        tmp_path,
        stock_monthly=raw_table("permno,date,ret,cusip", stock_rows),
        firm_reports=raw_table("cusip,date,atq", [("A", "31/01/2020", 7)]),
    )
    joined_rows = collect_sorted_rows(
        merges.attach_fundamentals(spark, data_dir), "stock_return", "atq"
    )
    assert joined_rows == [(n, 7 if n >= 27 else None) for n in range(24, 48)]
    operators = parse_operators(plans[0])
    assert operators.index("Exchange") < operators.index("Sort")


def test_columns_are_pruned_and_parsed_once(spark, small_dir):
    plan = explain_plan(JOBS["stock_rolling_features"](spark, small_dir))
    assert (
        "ReadSchema: struct<ord:bigint,permno:string,mthcaldt:string,mthret:string>"
        in plan
    )
    assert plan.count("regexp_replace(date#") == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "probe").inputFiles()
    assert paths and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in paths
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
