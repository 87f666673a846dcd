"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources import files
from panelforge.sources.parquet import save_table


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session without that setting is given a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelforge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_dir = f"panelforge-{spark.sparkContext.applicationId}"
    return files.join(
        get_checkpoint_dir(spark), app_dir, f"{label}-{uuid.uuid4().hex[:12]}"
    )


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new scratch directory."""
    return files.join(output_dir or new_scratch_path(spark, "output"), name)


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Compute ``rows`` once by writing them to a temporary table and reading it back.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column pruning
    and gives the planner an accurate size. It is stored in its own directory, which is deleted when
    the application exits. Pass ``reader`` to read it back with a different session.
    """
    path = new_scratch_path(rows.sparkSession, label)
    saved_df = save_table(rows, path, partition_by)
    files.remove_at_exit(rows.sparkSession, path)
    return files.load(reader.read.schema(saved_df.schema), path) if reader else saved_df


@contextmanager
def working_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes tables for use only within the ``with`` block.

    The tables share one scratch directory, which is deleted when the block exits, so long-running
    jobs do not accumulate intermediate data.
    """
    scratch_dir = new_scratch_path(spark, label)
    try:
        yield lambda rows: save_table(
            rows, files.join(scratch_dir, uuid.uuid4().hex[:12])
        )
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)
