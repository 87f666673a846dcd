"""Tests for the as-of join against a brute-force search over all versions."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from panelforge.operators.as_of import as_of_join, build_validity_intervals
from panelforge.plans.features.merges import with_regimes, with_lagged_fundamentals
from panelforge.sources.literals import literal_table
from tests.building import collect_sorted_rows


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_matches_brute_force_with_skew_null_keys_and_outlier_dates(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(7)
    months = [*range(23_900, 24_100), 12, 13, 22_000, 30_000, 119_999]
    keys = ["hot"] * 4 + ["a", "b", "c", None]
    versions = [(rng.choice(keys), rng.choice(months), n) for n in range(150)]
    versions += [("a", 12, 150), ("a", 30_000, 151), ("a", 119_999, 152)]
    rows = [
        (n, rng.choice([*keys, "unknown"]), rng.choice(months)) for n in range(3000)
    ]

    joined = as_of_join(
        literal_table(spark, rows, "n int, key string, month int"),
        literal_table(spark, versions, "key string, available int, version int"),
        ["key"],
        col("month"),
        col("available"),
        ["version"],
    )

    def get_latest_version(key, month):
        candidates = [
            (m, n)
            for k, m, n in versions
            if key is not None and k == key and m <= month
        ]
        return max(candidates, default=(None, None))

    assert collect_sorted_rows(joined) == [
        (n, key, month, *get_latest_version(key, month)) for n, key, month in rows
    ]


def test_outlier_date_does_not_inflate_interval_count(spark):
    versions = literal_table(spark, [(12,), (119_999,)], "available int")
    assert (
        build_validity_intervals(versions, [], col("available"), ["available"]).count()
        < 100
    )


def test_joins_latest_report_after_lag_without_filling_nulls(spark):
    reports = literal_table(
        spark,
        [
            ("AAAAAAAA1", date(2019, 9, 30), 1.0),
            ("AAAAAAAA9", date(2019, 12, 1), 2.0),
            ("AAAAAAAA1", date(2019, 12, 31), 3.0),
            ("AAAAAAAA2", date(2019, 12, 31), None),
        ],
        "cusip string, date date, price double",
    )
    stocks = literal_table(
        spark,
        [
            (1, " AAAAAAAA", "other", date(2020, 2, 29), 5.0),
            (2, " ", "AAAAAAAA", date(2020, 3, 1), 5.0),
            (3, "aaaaaaaa", "AAAAAAAA", date(2020, 3, 1), 5.0),
        ],
        "stock_id int, hdr_cusip string, cusip string, date date, price double",
    )
    joined = with_lagged_fundamentals(stocks, reports, 3)
    assert collect_sorted_rows(joined, "stock_id", "report_cusip", "report_price") == [
        (1, "AAAAAAAA1", 1.0),
        (2, "AAAAAAAA2", None),
        (3, None, None),
    ]
    assert collect_sorted_rows(
        with_lagged_fundamentals(stocks, reports, 6), "report_price"
    ) == [(None,), (None,), (1.0,)]


def test_joins_regimes_by_month_without_forward_fill(spark):
    regimes = literal_table(
        spark, [(date(2020, 1, 15), 1), (date(2020, 1, 31), 2)], "date date, x int"
    )
    days = [date(2020, 1, 2), date(2020, 2, 3), date(2021, 1, 29)]
    stocks = literal_table(spark, [(day,) for day in days], "date date")
    assert collect_sorted_rows(with_regimes(stocks, regimes), "date", "x") == list(
        zip(days, [2, None, None])
    )
