"""Tests for reading raw files while preserving row order."""

import gzip
from datetime import date

import pyarrow as pa
import pytest

from panelforge import FACTORS
from panelforge.operators import recipes
from panelforge.operators.headers import HeaderError, with_clean_headers
from panelforge.sources.raw import find_table_path, read_csv, read_raw
from tests.building import collect_sorted_rows, write_inputs


def collect_in_order(df):
    return [tuple(row) for row in df.orderBy("ord").drop("ord").collect()]


def test_read_csv_handles_quotes_whitespace_leading_zeros_and_glob_characters(
    spark, tmp_path
):
    path = tmp_path / "[home]_{all} factors.csv"
    text = 'code, Name ,eps.px\r\n007,"Beta ""B"", Inc", 1 \r\n\r\n008,back\\slash\r\n'
    path.write_text(text, encoding="utf-8-sig", newline="")
    df = read_csv(spark, str(path))
    assert df.columns == ["code", " Name ", "eps.px", "ord"]
    assert collect_in_order(df) == [
        ("007", 'Beta "B", Inc', " 1 "),
        ("008", "back\\slash", None),
    ]


@pytest.mark.parametrize("split_bytes", [700, 10**6])
def test_row_order_is_preserved_at_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    input_dir = tmp_path / "[parts]"
    input_dir.mkdir()
    for name, numbers in {"a.csv": range(100), "b.csv": range(100, 2000)}.items():
        (input_dir / name).write_text("n\n" + "".join(f"{n}\n" for n in numbers))
    assert collect_in_order(read_csv(spark, str(input_dir))) == [
        (str(n),) for n in range(2000)
    ]


def test_deduplication_keeps_last_row_per_key_in_compressed_file(spark, tmp_path):
    text = "name,date,ret\n" + "".join(f"a,2020-01-31,{n}\n" for n in (3, 9, 5))
    (tmp_path / "factor_monthly.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = read_csv(spark, find_table_path(spark, str(tmp_path), "factor_monthly"))
    assert collect_sorted_rows(recipes.factor_returns(df), "return") == [(5.0,)]


def test_existing_ord_column_defines_row_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ord,n\n10,late\n9,early\n")
    assert collect_in_order(read_csv(spark, str(tmp_path / "a.csv"))) == [
        ("early",),
        ("late",),
    ]


def test_typed_parquet_table_is_cleaned_in_file_order(spark, tmp_path):
    returns = [9.0, 1 / 3, float("nan"), float("inf")]
    table = pa.table(
        {"name": ["a"] * 4, "date": [date(2020, 1, 31)] * 4, "ret": returns}
    )
    path = find_table_path(spark, write_inputs(tmp_path, factors=table), "factors")
    assert collect_sorted_rows(recipes.factor_returns(read_raw(spark, path))) == [
        ("a", date(2020, 1, 31), 1 / 3)
    ]


def test_quoted_newlines_are_preserved_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 50)
    rows = [(f"one\n\n,{n}\r\ntwo" if n % 3 else "plain", f"{n}\n") for n in range(20)]
    (tmp_path / "[a].csv").write_text(
        "a,b\n" + "".join(f'"{a}","{b}"\r\n' for a, b in rows)
    )
    assert collect_in_order(read_csv(spark, str(tmp_path / "[a].csv"))) == rows


# Synthetic records, deliberately malformed for this test.
@pytest.mark.parametrize("record", ["Surplus,1,204.5", '"Unclosed,5\nswallowed,6'])
def test_malformed_records_raise_unless_skipped(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"conm,atq\nShort\n{record}\n")
    with pytest.raises(Exception, match="Malformed CSV record in .*a.csv"):
        read_csv(spark, str(tmp_path)).select("conm").collect()
    assert collect_in_order(read_csv(spark, str(tmp_path), malformed="skip")) == [
        ("Short", None)
    ]


def test_custom_separator_and_encoding(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('a|b\n"é|"|1,5\n'.encode("latin-1"))
    df = read_csv(spark, str(tmp_path), sep="|", encoding="ISO-8859-1")
    assert collect_in_order(df) == [("é|", "1,5")]


def test_duplicate_header_raises_instead_of_being_renamed(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,date,ret,ret\na,2020-01-31,1,2\n")
    with pytest.raises(HeaderError, match="colliding"):
        with_clean_headers(read_csv(spark, str(tmp_path / "a.csv")), FACTORS)


def test_empty_file_raises_missing_columns_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(HeaderError, match="missing"):
        with_clean_headers(read_csv(spark, str(tmp_path / "a.csv")), FACTORS)


def test_mismatched_headers_across_files_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stock_monthly"):
        find_table_path(spark, str(tmp_path), "stock_monthly")
