"""Tests for header alias resolution and validation errors."""

import pytest

from panelforge import FACTORS, FUNDAMENTALS, STOCKS
from panelforge.operators.headers import HeaderError, with_clean_headers
from tests.building import raw


def resolve_headers(spark, headers, dataset):
    return with_clean_headers(raw(spark, headers, []), dataset).columns[1:]


def test_stock_aliases_resolve_in_order_and_unknown_headers_are_only_trimmed(spark):
    columns = resolve_headers(
        spark, "Mth_Ret, Perm No ,\tMy_Note ,CALDT,HdrCUSIP", STOCKS
    )
    assert columns == ["stock_return", "stock_id", "My_Note", "date", "hdr_cusip"]


@pytest.mark.parametrize(
    "dataset", [STOCKS, FUNDAMENTALS, FACTORS], ids=lambda dataset: dataset.name
)
def test_canonical_names_are_unchanged(spark, dataset):
    assert (
        resolve_headers(spark, ",".join(dataset.field_names), dataset)
        == dataset.field_names
    )


def test_feature_names_are_normalized_but_metadata_columns_are_not(spark):
    columns = resolve_headers(
        spark, "CUSIP,Report_Date,Sale_Q,EPS.PX,received_at", FUNDAMENTALS
    )
    assert columns == ["cusip", "date", "saleq", "eps.px", "received_at"]
    assert FUNDAMENTALS.features(columns) == ["saleq", "eps.px"]


def test_header_error_lists_missing_and_available_columns(spark):
    with pytest.raises(
        HeaderError, match=r"missing required columns \['cusip'\].*'gvkey'"
    ):
        resolve_headers(spark, "gvkey,datadate", FUNDAMENTALS)


@pytest.mark.parametrize(
    ("extra", "name"), [("MthRet", "stock_return"), ("Tag,TAG", "tag")]
)
def test_header_error_lists_colliding_columns(spark, extra, name):
    with pytest.raises(HeaderError, match=rf"colliding columns \['{name}'\]"):
        resolve_headers(spark, f"permno,date,ret,{extra}", STOCKS)


def test_parser_override_rejects_unknown_field():
    with pytest.raises(ValueError, match="sector"):
        STOCKS.reading(sector=str)
