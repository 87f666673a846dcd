"""Helpers for comparing results regardless of row order, with DuckDB as the reference."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.sql_statements import load_statement


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query against the Parquet tables in ``data_dir``."""
    return run_sql(load_statement(name), data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types, nulls and values match, with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-7, 1e-11, equal_nan=False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)
