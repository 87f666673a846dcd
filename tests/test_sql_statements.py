"""Tests that each job with an equivalent SQL statement returns the same rows as that statement."""

import pytest

from panelforge.jobs import JOBS
from panelforge.sql_statements import has_statement
from tests.comparing import assert_same_rows, run_statement


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_sql_statement(spark, sample_dir, name):
    expected = run_statement(name, sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, sample_dir), expected)


def test_sparse_columns_are_dropped_rather_than_set_to_null(spark, sample_dir):
    missing_shares = run_statement("fundamentals_missing_share", sample_dir).to_pylist()
    sparse_columns = [row["feature"] for row in missing_shares if not row["kept"]]
    expected = run_statement("clean_fundamentals", sample_dir).drop_columns(
        sparse_columns
    )
    assert sparse_columns
    assert_same_rows(JOBS["drop_sparse_columns"](spark, sample_dir), expected)
