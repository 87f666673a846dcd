"""Path, JSON and fingerprint utilities built on the session's Hadoop file systems."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64


def join(directory: str, *names: str) -> str:
    """Append path components to ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def load(
    reader: DataFrameReader, *paths: str, file_format: str = "parquet"
) -> DataFrame:
    """Read exactly these paths; Spark would take ``[all]_[monthly].csv`` for a pattern.

    With patterns switched off Spark reads each of several such paths several times, so those are
    escaped instead. A single one is not, because its streaming log would then be overlooked.
    """
    if len(paths) == 1:
        return reader.option("__globPaths__", False).load(str(paths[0]), file_format)
    return reader.load([escape_glob(path) for path in paths], file_format)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the pattern matches only ``path``."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the small JSON document at ``path``, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, join(hadoop_path.getParent().toString(), f"_{uuid.uuid4().hex}.draft")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another run")


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return ``path``, ``length`` and ``modificationTime`` for every file under ``paths``."""
    files_df = load(
        spark.read.option("recursiveFileLookup", True), *paths, file_format="binaryFile"
    )
    return files_df.drop("content")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint of the names, sizes and modification times of files under ``paths``.

    Spark lists the files and aggregates their metadata without reading their contents.
    """
    n_files, n_bytes, digest = (
        list_files(spark, *paths)
        .agg(
            count("*"),
            F.sum("length"),
            bit_xor(xxhash64("path", "length", "modificationTime")),
        )
        .first()
    )
    return f"files{n_files}-bytes{n_bytes or 0}-{(digest or 0) % 2**64:016x}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
