"""Tests for validating and loading downloads. The malformed headers and lines are synthetic."""

import csv
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from panelforge import FACTORS
from panelforge.functions.csv_records import split_record
from panelforge.plans.extracts import loading
from panelforge.plans.inputs import Inputs
from tests.building import raw, collect_sorted_rows, write_inputs

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
DOWNLOADS = [
    (
        1,
        "factors",
        "name,date,ret,n stocks",
        ["a,2020-01-31,1,10", "b,2020-01-31,2", None, "\r"],
    ),
    (
        2,
        "factors",
        f'{BOM}"Return",Month,Factor\r',
        ["3,1/31/2020,a\r", '4,2020-01,"x,""y"""'],
    ),
    (
        3,
        "factors",
        "name,date,ret",
        ["name,date,ret", "a,2020-01-31,5,6", 'a,2020-01-31,"5'],
    ),
    (4, "factors", "name,Factor,date,Tag,TAG", ["a,a,2020-01-31"]),
    (5, "factors", '"name,date,ret', ["a"]),
    (6, "factors", None, []),
    (7, "Factors", "name,date,ret", ["a,2020-01-31,7"]),
    (
        8,
        "fundamentals",
        "cusip,date,Sale_Q,eps.px",
        ["A,03/04/2020,1,2", "B,03/04/2020,3,4"],
    ),
    (9, "fundamentals", "SALEQ,CUSIP,datadate,note,ORD,", ["5,A,03/04/2020,text,6,"]),
]


@pytest.fixture(scope="module")
def download_dir(tmp_path_factory):
    files = [
        {
            "file_id": file_id,
            "dataset": dataset,
            "file_name": "a.csv",
            "header_text": header,
        }
        for file_id, dataset, header, _ in DOWNLOADS
    ]
    raw_lines = [
        (file_id, text) for file_id, *_, lines in reversed(DOWNLOADS) for text in lines
    ]
    lines = [
        {"ord": ordinal, "file_id": file_id, "line_text": text}
        for ordinal, (file_id, text) in enumerate([*raw_lines, (99, "a,2020-01-31,8")])
    ]
    return write_inputs(
        tmp_path_factory.mktemp("downloads"),
        extract_files=pa.Table.from_pylist(files),
        extract_lines=pa.Table.from_pylist(lines),
    )


def test_split_record_parses_valid_and_rejects_malformed_records(spark):
    def parse_reference(text):
        """Return the parsed fields if they round-trip to the same text, otherwise None."""
        fields = next(csv.reader([text]))
        quoting_variants = [
            {'"' + field.replace('"', '""') + '"'}
            | (set() if set(field) & set('",') else {field})
            for field in fields
        ]
        return (
            fields
            if any(
                ",".join(candidate) == text for candidate in product(*quoting_variants)
            )
            else None
        )

    records = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    df = raw(spark, "text", [(text,) for text in records])
    parsed = collect_sorted_rows(df, "text", split_record(col("text")))
    assert dict(parsed) == {text: parse_reference(text) for text in records}


def test_split_record_handles_very_long_record(spark):
    df = raw(spark, "text", [('"' + 'a""\n' * 50_000 + '"' + ',"b"' * 50_000,)])
    assert df.select(split_record(col("text"))).first()[0] == [
        'a"\n' * 50_000,
        *"b" * 50_000,
    ]


def test_check_extract_files_reports_header_and_line_errors(spark, download_dir):
    required_columns = "date|factor_name|return"
    assert collect_sorted_rows(
        loading.check_extract_files(spark, download_dir).drop("dataset")
    )[:6] == [
        (1, 4, "factor_name|date|return|n_stocks", "", "", True, 2, 0),
        (2, 3, "return|date|factor_name", "", "", True, 2, 0),
        (3, 3, "factor_name|date|return", "", "", True, 3, 2),
        (
            4,
            5,
            "factor_name|factor_name|date|Tag|TAG",
            "return",
            "factor_name|tag",
            False,
            1,
            0,
        ),
        (5, 0, "", required_columns, "", False, 1, 1),
        (6, 0, "", required_columns, "", False, 0, 0),
    ]


def test_load_deduplicates_by_latest_file_and_records_rejects(
    spark, download_dir, tmp_path
):
    loaded_df = loading.load_factor_extracts(spark, download_dir, str(tmp_path))
    assert collect_sorted_rows(loaded_df.drop("ord")) == [
        ("a", date(2020, 1, 31), 3.0, None, 2),
        ("b", date(2020, 1, 31), 2.0, None, 1),
        ('x,"y"', date(2020, 1, 1), 4.0, None, 2),
    ]
    malformed_df = spark.read.parquet(
        str(tmp_path / "factors_extracts" / "malformed_lines")
    )
    assert collect_sorted_rows(malformed_df, "file_id", "line_text") == [
        (3, 'a,2020-01-31,"5'),
        (3, "a,2020-01-31,5,6"),
    ]
    file_status_df = spark.read.parquet(str(tmp_path / "factors_extracts" / "files"))
    rejection_reasons = dict(
        collect_sorted_rows(file_status_df, "file_id", "refused_because")
    )
    assert rejection_reasons[1] is None
    assert (
        rejection_reasons[4]
        == "missing columns: return; colliding columns: factor_name, tag"
    )


@pytest.mark.parametrize(
    ("max_files", "join"), [(100, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_headers_are_broadcast_only_within_file_limit(
    spark, configure, download_dir, monkeypatch, capsys, max_files, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(loading, "MAX_BROADCAST_FILES", max_files)
    valid_df = loading.ExtractLoader(
        Inputs(spark, download_dir), FACTORS, None
    ).valid_lines(FACTORS.required)
    valid_df.explain()
    assert join in capsys.readouterr().out
    assert collect_sorted_rows(valid_df, "return") == [(1,), (2,), (3,), (4,)]


def test_load_unions_features_across_file_schemas(spark, download_dir):
    loaded_df = loading.load_fundamentals_extracts(spark, download_dir)
    assert collect_sorted_rows(
        loaded_df, "cusip", "feature", "feature_value", "file_id"
    ) == [
        ("A", "eps.px", None, 9),
        ("A", "ord", 6.0, 9),
        ("A", "saleq", 5.0, 9),
        ("B", "eps.px", 4.0, 8),
        ("B", "ord", None, 8),
        ("B", "saleq", 3.0, 8),
    ]
