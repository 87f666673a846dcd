"""Tests for parsing raw cell values. All malformed inputs are synthetic test data."""

import math
import re
import sys
from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelforge.functions import cells
from tests.building import raw, collect_sorted_rows


def convert(spark, parser, texts):
    df = raw(spark, "a.b `c`", [(text,) for text in texts])
    return [value for _, value in collect_sorted_rows(df, "ord", parser("a.b `c`"))]


def assert_converts(spark, parser, expected: dict):
    assert dict(zip(expected, convert(spark, parser, expected))) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_numbers(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "+7": 7,
        "-.5": -0.5,
        "5.": 5,
        "1.2E-02": 0.012,
        "\t1\xa0": 1,
        "007": 7,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        "C",
        "5%",
        "1,204.5",
        "1d",
        "2F",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        ".",
        "1e",
    ]
    invalid += ["1_000", "1 2", "\x001", "--1", "9" * 400, "\N{ARABIC-INDIC DIGIT ONE}"]
    assert_converts(spark, cells.to_number, valid | dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("0123456789+-.eEdx \t\n\xa0", max_size=5), min_size=60, max_size=60
    )
)
def test_number_parsing_matches_decimal_grammar(spark, texts):
    def reference_parse(text):
        decimal_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()
        )
        return float(text) if decimal_match and math.isfinite(float(text)) else None

    assert convert(spark, cells.to_number, texts) == [
        reference_parse(text) for text in texts
    ]


def test_to_unsigned_number_returns_absolute_value(spark):
    assert_converts(
        spark, cells.to_unsigned_number, {"-12.5": 12.5, "3": 3, "$3": None}
    )


def test_integers_truncate_toward_zero_and_are_null_on_overflow(spark):
    expected = {
        "10001.0": 10001,
        "2.9": 2,
        "-2.9": -2,
        " 1e3 ": 1000,
        "5000000000": 5 * 10**9,
    }
    expected |= {
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1e30": None,
        "10 001": None,
    }
    assert_converts(spark, cells.to_integer, expected)


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_dates(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    same_day = [
        "2020-03-04",
        "2020-3-4",
        "2020/3/04",
        "20200304",
        "3/4/2020",
        "\xa02020-03-04\t",
    ]
    same_day += ["2020-03-04 23:59:59", "2020-03-04T00:00", "03/04/2020 junk\nmore"]
    invalid = [
        None,
        "",
        "2020",
        "03-2020",
        "2020-3",
        "2021-02-29",
        "2020-13-01",
        "2020-03/04",
    ]
    invalid += [
        "13/1/2020",
        "20-03-04",
        "02020-03-04",
        "0000-01-01",
        "2020-03-04x",
        "2020-03-04\t0:00",
    ]
    invalid += ["2020-03-", "T2020-03-04", "2020-003-04", "2020-00", "202003"]
    expected = dict.fromkeys(same_day, date(2020, 3, 4)) | dict.fromkeys(invalid)
    expected |= {
        "2020-03": date(2020, 3, 1),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    assert_converts(spark, cells.to_date, expected)


def test_day_first_parsing_does_not_affect_iso_dates(spark):
    expected = {
        "03/04/2020": date(2020, 4, 3),
        "2020-03-04": date(2020, 3, 4),
        "1/13/2020": None,
    }
    assert_converts(spark, cells.to_day_first_date, expected)


def test_custom_date_formats_override_defaults(spark):
    parse_dotted_date = partial(cells.to_date, formats=["dd.MM.yyyy"])
    expected = {"03.04.2020": date(2020, 4, 3), "03x04x2020": None, "2020-04-03": None}
    assert_converts(spark, parse_dotted_date, expected)
    with pytest.raises(ValueError, match="yy-M"):
        cells.to_date("a", ["yy-M"])


def test_timestamps_preserve_time_of_day(spark):
    expected = {
        "3/4/2020 09:30:15": datetime(2020, 3, 4, 9, 30, 15),
        " 20200304T09:30 ": datetime(2020, 3, 4, 9, 30),
        "2020-03-04": datetime(2020, 3, 4),
        "2020-03-04 25:00": None,
    }
    assert_converts(spark, cells.to_timestamp, expected)


def test_missing_tokens_match_exactly(spark):
    unchanged = {text: text for text in (" NA", "na", "Null", " ", "it's")}
    assert_converts(
        spark, cells.to_text, dict.fromkeys(cells.MISSING_TOKENS) | unchanged
    )
    assert_converts(
        spark, partial(cells.to_text, missing=["\\'"]), {"NA": "NA", "\\'": None}
    )


def test_trims_text_and_identifiers(spark):
    padded = cells.WHITE_SPACE + "0 1" + cells.WHITE_SPACE
    assert_converts(
        spark, cells.to_trimmed_text, {padded: "0 1", " ": "", "NA": None, " NA": "NA"}
    )
    assert_converts(
        spark,
        cells.to_identifier,
        {padded: "0 1", " ": None, " nAn": None, " NA": "NA"},
    )


def test_whitespace_matches_python_except_information_separators():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    assert set(cells.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_to_whole_number_avoids_failed_casts_on_invalid_input(
    spark, configure, monkeypatch
):
    configure("spark.sql.ansi.enabled", True)
    original_expr = cells.F.expr
    monkeypatch.setattr(
        cells.F, "expr", lambda sql: original_expr(sql.replace("try_cast", "cast"))
    )
    expected = dict.fromkeys(
        ["Acme", "0.25", "7.0", "", " ", "-", "1 2", "9" * 20, None]
    )
    expected |= {
        "7": 7,
        "　-007\t": -7,
        "+0": 0,
        "0" * 30 + "5": 5,
        str(-(2**63)): -(2**63),
    }
    assert convert(spark, cells.to_whole_number, expected) == list(expected.values())
