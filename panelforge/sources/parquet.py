"""Utilities for writing results as plain Parquet tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources import files

_SPARK_OUTPUT_PATTERN = re.compile(r"[_.]|part-.*\.parquet$|\w+=")


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, creating directories as needed, and read it back.

    Sort order is preserved when the part files are read in file name order.
    Raises ``FileExistsError`` if the directory contains anything other than a Spark-written table.
    """
    validate_overwrite_path(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(str(path))
    saved_df = files.load(rows.sparkSession.read.schema(rows.schema), path)
    return saved_df.select(*rows.columns) if partition_by else saved_df


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Guard against overwriting unrelated files when the output path is mistyped."""
    if files.exists(spark, files.join(path, "_SUCCESS")):
        return
    for name in files.list_names(spark, path):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(f"{path} is not a saved table: it holds {name}")
