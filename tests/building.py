"""Test helpers for building small raw tables and collecting results."""

import calendar
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def month_end(number: int, first_year: int = 2020) -> date:
    """Return the last day of the ``number``-th month, counting January of ``first_year`` as 1."""
    year, month = divmod(first_year * 12 + number - 1, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def raw_table(headers: str, rows, ords=None) -> pa.Table:
    """Build a table of strings from comma-separated headers, numbered from 1 or by ``ords``."""
    rows = list(rows)
    columns = {
        "ord": pa.array(range(1, len(rows) + 1) if ords is None else ords, pa.int64())
    }
    for index, header in enumerate(headers.split(",")):
        values = [None if row[index] is None else str(row[index]) for row in rows]
        columns[header] = pa.array(values, pa.string())
    return pa.table(columns)


def raw(spark, headers: str, rows, ords=None):
    return spark.createDataFrame(raw_table(headers, rows, ords))


def write_inputs(data_dir: Path, **tables: pa.Table) -> str:
    """Write tables as Parquet files in a job's input directory and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_pandas(df):
    return df.toArrow().to_pandas()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def fail_on_call(monkeypatch, target, name: str, number: int) -> list:
    """Patch a function to fail on call ``number``; return a list recording each call's args."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls
