"""SparkSession creation and tuning. On a cluster, use the session from ``spark-submit``."""

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Config key for the maximum number of compressed bytes read per task.
TASK_BYTES_KEY = "spark.panelforge.taskBytes"
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_GROWTH_FACTOR = 4
_RESIZE_LOCK = Lock()

# Above this column count, Spark's default per-column overhead far exceeds the cost of the data.
_WIDE_TABLE_THRESHOLD = 1000
_CELLS_PER_BATCH = 1_000_000


def create_local_session(
    cores: int | None = None,
    memory: str = "4g",
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local session with tasks sized for megabyte-scale inputs."""
    cores = cores or os.cpu_count() or 1
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": cores,
        # With Spark's default minimum sizes, a file of a few megabytes would use only one core.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # A merged panel's plan has more generated classes than the default cache holds.
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("panelforge")
    return builder.config(map={**defaults, **(config or {})}).getOrCreate()


@contextmanager
def option_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def limit_task_size(spark: SparkSession, input_bytes: int) -> None:
    """Cap partition sizes so that larger inputs produce more tasks rather than larger ones.

    Panel rows take over twenty times their Parquet size in a sort or hash table, so Spark's default
    splits would use gigabytes of memory. The options stay set because plans read them only at
    execution time. Task sizes are never increased, and inputs that fit in one task are a no-op.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    task_bytes = parse_bytes(spark.conf.get(TASK_BYTES_KEY, "16m"))
    if input_bytes <= task_bytes:
        return
    for key in _TASK_SIZE_KEYS:
        if parse_bytes(spark.conf.get(key)) > task_bytes:
            spark.conf.set(key, task_bytes)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    key = (
        initial_partitions_key
        if spark.conf.get(initial_partitions_key, None)
        else "spark.sql.shuffle.partitions"
    )
    min_partitions = math.ceil(_SHUFFLE_GROWTH_FACTOR * input_bytes / task_bytes)
    with _RESIZE_LOCK:
        spark.conf.set(key, max(min_partitions, int(spark.conf.get(key))))


def session_for_width(spark: SparkSession, n_columns: int) -> SparkSession:
    """Return ``spark`` or, for very wide tables, a tuned session that inherits its config.

    By default, Spark generates code, buffers 4,096 values and keeps a Parquet dictionary for every
    column. Cutting that overhead in a separate session avoids slowing the caller's other queries.
    """
    if n_columns <= _WIDE_TABLE_THRESHOLD:
        return spark
    wide_session = spark.newSession()
    inherited_config = dict(
        spark.conf.getAll.items() - wide_session.conf.getAll.items()
    )
    overrides = {
        "spark.sql.codegen.wholeStage": False,
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.subexpressionElimination.enabled": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.parquet.columnarReaderBatchSize": max(
            1, _CELLS_PER_BATCH // n_columns
        ),
        "parquet.enable.dictionary": False,
    }
    for key, value in (inherited_config | overrides).items():
        wide_session.conf.set(key, value)
    return wide_session
