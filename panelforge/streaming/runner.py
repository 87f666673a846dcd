"""Helpers to read a raw table as a stream and run a query over all available data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelforge.plans.inputs import Inputs
from panelforge.session import limit_task_size
from panelforge.sources import files
from panelforge.sources.raw import is_parquet, read_raw, with_stored_order

# Target number of micro-batches for a backlog; more are used if they would exceed the file limit.
N_BATCHES = 3
MAX_FILES_PER_BATCH = 1000
_LANDED_FILES = 4 * N_BATCHES
_MAX_LANDED_ROWS_PER_FILE = 1_000_000


def read_feed(inputs: Inputs, table: str, stream_dir: str) -> DataFrame:
    """Read a raw table as a stream with an explicit schema and a limit on files per trigger.

    A Parquet directory is streamed in place. A single file cannot be a streaming source, and CSV
    needs the strict reader, so both are first staged as Parquet under ``stream_dir``, once per
    source file. Either way, each row gets the same ``ord`` as it would in a batch job.
    """
    spark = inputs.spark
    source_path = inputs.path(table)
    options = {}
    if not (is_parquet(source_path) and files.is_folder(spark, source_path)):
        source_path = _land_new_files(inputs, source_path, stream_dir)
        options = {"recursiveFileLookup": True}
    static_df = files.load(spark.read.options(**options), source_path)
    limit_task_size(spark, files.total_bytes(spark, source_path))
    files_per_batch = min(
        math.ceil(len(static_df.inputFiles()) / N_BATCHES), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(static_df.schema).options(**options)
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        files.escape_glob(source_path)
    )
    return with_stored_order(stream_df)


def run_available_now(writer: DataStreamWriter, stream_dir: str) -> None:
    """Process all available data, checkpointing under ``stream_dir``, then stop the query."""
    writer = writer.option("checkpointLocation", files.join(stream_dir, "checkpoint"))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _land_new_files(inputs: Inputs, source_path: str, stream_dir: str) -> str:
    """Stage source files not yet listed in a manifest, and return the landing directory."""
    spark = inputs.spark
    landing_dir = files.join(stream_dir, "landing")
    manifest_names = [
        name for name in files.list_names(spark, landing_dir) if name.endswith(".json")
    ]
    landed_fingerprints = {
        fingerprint
        for name in manifest_names
        for fingerprint in files.read_json(spark, files.join(landing_dir, name))
    }
    fingerprint_expr = "concat_ws(' ', path, length, unix_millis(modificationTime))"
    source_files = (
        files.list_files(spark, source_path)
        .selectExpr(fingerprint_expr, "path")
        .collect()
    )
    new_files = {
        fingerprint: path
        for fingerprint, path in source_files
        if fingerprint not in landed_fingerprints
    }
    if new_files or not manifest_names:
        load_id = f"{len(manifest_names):06d}"
        raw_df = read_raw(
            spark, source_path, list(new_files.values()), **inputs.settings.csv_options
        )
        rows_per_file = min(
            math.ceil(raw_df.count() / _LANDED_FILES), _MAX_LANDED_ROWS_PER_FILE
        )
        writer = raw_df.write.mode("overwrite").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(files.join(landing_dir, load_id))
        files.create_json(
            spark, files.join(landing_dir, f"_{load_id}.json"), list(new_files)
        )
    return landing_dir
