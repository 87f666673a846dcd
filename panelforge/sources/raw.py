"""Readers for raw CSV and Parquet inputs that track source row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from panelforge.datasets import ORDER
from panelforge.session import limit_task_size
from panelforge.sources import files
from panelforge.sources.csv_files import read_records

_SUFFIXES = (".parquet", ".csv", ".csv.gz", ".csv.bz2")


def find_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``, preferring Parquet over CSV."""
    for suffix in _SUFFIXES:
        path = files.join(data_dir, table + suffix)
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{data_dir} holds no {table} ending in {', '.join(_SUFFIXES)}"
    )


def is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def read_raw(
    spark: SparkSession, path: str, only_files: Sequence[str] = (), **csv_options: str
) -> DataFrame:
    """Read ``path`` as Parquet if it ends in ``.parquet``, otherwise as CSV with a header row.

    Large inputs reduce the session's task size; see :func:`panelforge.session.limit_task_size`.
    """
    if files.exists(spark, path):
        limit_task_size(spark, files.total_bytes(spark, path))
    paths = only_files or [path]
    if is_parquet(path):
        return with_stored_order(files.load(spark.read, *paths))
    return read_csv(spark, *paths, **csv_options)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``ord``, if missing, to a Parquet scan or stream, using the file path and row index."""
    if ORDER in df.columns:
        return df
    return df.withColumn(ORDER, struct("_metadata.file_path", "_metadata.row_index"))


def read_csv(
    spark: SparkSession, *paths: str, malformed: str = "stop", **dialect: str
) -> DataFrame:
    """Read CSV files or directories that share a header, with all fields as strings.

    Types are not inferred, so codes keep their leading zeros. Headers, including duplicates, and
    quoted line breaks are preserved. A record with extra fields or a stray quote fails the job
    unless ``malformed`` is ``skip``. If the file has no ``ord`` column, one is added that sorts
    rows in file order regardless of how Spark splits the input.
    ``dialect`` can override ``sep`` and ``encoding``.
    """
    if malformed not in ("stop", "skip"):
        raise ValueError(f"malformed must be stop or skip, not {malformed!r}")
    return read_records(spark, *paths, **dialect).table(
        skip_malformed=malformed == "skip"
    )
