"""A partitioned Parquet table that is written incrementally, with checkpoints for resuming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelforge.sources import files
from panelforge.sources.literals import literal_table
from panelforge.sources.parquet import validate_overwrite_path


class ResumableTable:
    """A resumable table at ``path``, partitioned by the integer column ``partition_col``.

    A checkpoint is saved in the table directory after each write. Checkpoints are valid only for
    the same ``origin``, a fingerprint of the inputs and settings. Otherwise the first write
    overwrites the whole table, including stale checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        origin: str,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition_col
        self._origin = origin
        self._folder = files.join(path, "_progress")
        file_names = [
            name
            for name in files.list_names(spark, self._folder)
            if name.endswith(".json")
        ]
        checkpoints = [
            files.read_json(spark, files.join(self._folder, name))
            for name in file_names
        ]
        existing_names = set(files.list_names(spark, path))
        can_resume = all(
            checkpoint["origin"] == origin
            and {f"{partition_col}={v}" for v in checkpoint["values"]} <= existing_names
            for checkpoint in checkpoints
        )
        self._notes = checkpoints if can_resume else []

    @property
    def finished(self) -> set[int]:
        """The partition values that have already been written and checkpointed."""
        return {value for checkpoint in self._notes for value in checkpoint["values"]}

    @property
    def is_complete(self) -> bool:
        return any(checkpoint["complete"] for checkpoint in self._notes)

    def add(self, df: DataFrame, partition_values: Sequence[int]) -> None:
        """Write the given partitions, overwriting any partial output from an interrupted run."""
        validate_overwrite_path(self._spark, self._path)
        writer = df.hint("rebalance", self._partition).write.partitionBy(
            self._partition
        )
        overwrite_mode = "dynamic" if self._notes else "static"
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self._path)
        self._note(partition_values, complete=False)

    def complete(self) -> None:
        """Record that all partitions have been written."""
        if not self._notes:
            self.add(literal_table(self._spark, [], self._schema), [])
        self._note([], complete=True)

    def read(self) -> DataFrame:
        return files.load(self._spark.read.schema(self._schema), self._path)

    def _note(self, partition_values: Sequence[int], complete: bool) -> None:
        checkpoint = {
            "origin": self._origin,
            "values": list(partition_values),
            "complete": complete,
        }
        path = files.join(self._folder, f"{len(self._notes):06d}.json")
        files.create_json(self._spark, path, checkpoint)
        self._notes.append(checkpoint)
