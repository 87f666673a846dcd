"""Tests for window-based and sliced ranking against pandas, and for rank-based statistics."""

import random
from datetime import date

import pandas as pd
import pytest

from panelforge.operators.ranking import Ranker
from panelforge.plans.forecasts.evaluation import area_under_curve, net_returns
from panelforge.plans.signals.checks import long_short_legs, rank_correlations
from panelforge.sources.literals import literal_table
from tests.building import collect_sorted_rows

SCHEMA = "stock_id int, g string, x double, beats_market int"


@pytest.fixture(params=[False, True], ids=["windows", "slices"])
def ranker(request, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 7)
    return Ranker(("g",), sliced=request.param)


@pytest.fixture(scope="module")
def values():
    """Return two tiny groups and a large one where about a third of the values are 0.0 or -0.0."""
    rng = random.Random(3)
    pool = [0.0, -0.0] * 25 + [rng.gauss(0, 1) for _ in range(100)]
    rows = [(n, "large", rng.choice(pool), rng.randrange(2)) for n in range(900)]
    rows += [(900, "single", 1.0, 1), (901, "equal", 2.0, 0), (902, "equal", 2.0, 1)]
    return pd.DataFrame(rows, columns=["stock_id", "g", "x", "beats_market"])


@pytest.fixture
def table(spark, values):
    return literal_table(spark, values.itertuples(index=False), SCHEMA)


def test_positions_match_pandas(table, values, ranker):
    groups = values.groupby("g")["x"]
    expected = zip(
        values["stock_id"], groups.rank(method="first"), groups.transform("size")
    )
    ranked_df = ranker.with_position(table, ["x", "stock_id"])
    assert collect_sorted_rows(ranked_df, "stock_id", "position", "group_size") == list(
        expected
    )


def test_average_ranks_match_pandas(table, values, ranker):
    expected = zip(values["stock_id"], values.groupby("g")["x"].rank())
    assert collect_sorted_rows(
        ranker.with_average_rank(table, "x", "r"), "stock_id", "r"
    ) == list(expected)


def test_ranking_strategy_depends_on_largest_group_size(table):
    assert Ranker.sized_for(table, ["g"], max_rows_per_task=899).sliced
    assert not Ranker.sized_for(table, ["g"], max_rows_per_task=900).sliced


def test_rank_correlation(table, values, ranker):
    large_group = values[values["g"] == "large"]
    spearman = large_group["x"].rank().corr(large_group["beats_market"].rank())
    assert collect_sorted_rows(
        rank_correlations(table, ranker, "x", "beats_market")
    ) == [
        ("equal", 2, None),
        ("large", 900, pytest.approx(spearman)),
        ("single", 1, None),
    ]


def test_auc_matches_pairwise_comparison(table, values, ranker):
    large_group = values[values["g"] == "large"]
    positives, negatives = (
        large_group["x"][large_group["beats_market"] == label].to_numpy()
        for label in (1, 0)
    )
    expected = (
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    ).mean()
    auc_df = area_under_curve(table.withColumnRenamed("x", "probability"), ranker)
    assert dict(collect_sorted_rows(auc_df, "g", "auc")) == {
        "equal": 0.5,
        "large": pytest.approx(expected),
        "single": None,
    }


def test_leg_size_is_unaffected_by_floating_point_error(spark):
    df = literal_table(spark, [(n, "g", 0.0, 0) for n in range(100)], SCHEMA)
    legs_df = long_short_legs(df, Ranker(("g",), sliced=False), "x", 0.29)
    expected = [(n, -1) for n in range(29)] + [(n, 1) for n in range(71, 100)]
    assert collect_sorted_rows(legs_df, "stock_id", "side") == expected


def test_turnover_counts_entries_switches_and_exits(spark):
    january = date(2020, 1, 31)
    february = date(2020, 2, 29)
    march = date(2020, 3, 31)
    legs_df = literal_table(
        spark,
        [(1, january, 1, 1, 0.5), (2, january, -1, 1, 0.25)]
        + [(1, february, 1, 1, 0.0), (3, february, -1, 1, 0.5)],
        "stock_id int, month_end date, side int, leg_size long, next_return double",
    )
    assert collect_sorted_rows(
        net_returns(legs_df, [0.125]), "month_end", "turnover", "net_return"
    ) == [
        (january, 2.0, 0.0),
        (february, 2.0, -0.75),
        (march, 2.0, -0.25),
    ]
