"""Versioned snapshots of plain Parquet directories with atomic commits, for merges and streams.

Overwriting a table that is also being read loses data if the job fails midway. Instead, each step
writes to new directories and then publishes a small manifest mapping every partition to its current
directory. Until then readers see the previous version. A single writer is assumed; a concurrent
writer fails when it publishes. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from panelforge.sources import files
from panelforge.sources.literals import literal_table

# String column that ``Snapshot.write`` partitions by, if present. It is not included on read.
PARTITION_COLUMN = "snapshot_part"
_DEFAULT_PARTITION = "all"
_VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables under ``root``, with writer-supplied metadata in ``notes``."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, Any] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Snapshot:
        """Load the latest published snapshot, or an empty version 0 if there is none."""
        versions_dir = files.join(root, _VERSIONS_DIR)
        manifest_names = [
            name
            for name in files.list_names(spark, versions_dir)
            if name.endswith(".json")
        ]
        manifest = (
            files.read_json(spark, files.join(versions_dir, manifest_names[-1]))
            if manifest_names
            else {}
        )
        return cls(spark, str(root), **manifest)

    def folders(self, table: str) -> Mapping[str, str]:
        """Map each partition of ``table`` to its directory, relative to the root."""
        return self.tables.get(table, {}).get("folders", {})

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the Parquet paths of ``table``, optionally limited to the given partitions."""
        return [
            files.join(self.root, directory)
            for partition, directory in self.folders(table).items()
            if partitions is None or partition in partitions
        ]

    def schema(self, table: str) -> StructType:
        if table not in self.tables:
            raise FileNotFoundError(
                f"No table {table!r} has been published in {self.root}"
            )
        return StructType.fromJson(self.tables[table]["schema"])

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        schema = self.schema(table)
        paths = self.paths(table, partitions)
        if not paths:
            return literal_table(self.spark, [], schema)
        return files.load(self.spark.read.schema(schema), *paths)

    def write(
        self, table: str, df: DataFrame, replacing: Collection[str] | None = None
    ) -> Snapshot:
        """Write ``df`` and return an unpublished snapshot that includes it.

        Replaces the partitions listed in ``replacing``, or the whole table if it is ``None``.
        """
        relative_dir = f"{table}/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = files.join(self.root, relative_dir)
        if PARTITION_COLUMN in df.columns:
            df.write.partitionBy(PARTITION_COLUMN).parquet(path)
            dir_names = [
                name
                for name in files.list_names(self.spark, path)
                if name.startswith(PARTITION_COLUMN)
            ]
            new_dirs = {
                name.removeprefix(f"{PARTITION_COLUMN}="): files.join(
                    relative_dir, name
                )
                for name in dir_names
            }
        else:
            df.write.parquet(path)
            new_dirs = {_DEFAULT_PARTITION: relative_dir}

        existing_dirs = self.folders(table) if replacing is not None else {}
        retained_dirs = {
            partition: directory
            for partition, directory in existing_dirs.items()
            if partition not in replacing
        }
        if conflicts := sorted(retained_dirs.keys() & new_dirs.keys()):
            raise ValueError(
                f"Rows were given for {conflicts}, which are not being replaced"
            )
        entry = {
            "schema": df.drop(PARTITION_COLUMN).schema.jsonValue(),
            "folders": retained_dirs | new_dirs,
        }
        return replace(self, tables={**self.tables, table: entry})

    def append(self, table: str, df: DataFrame) -> Snapshot:
        """Like :meth:`write`, but for an append-only table with one partition per version."""
        return self.write(
            table, df.withColumn(PARTITION_COLUMN, lit(str(self.version))), replacing=()
        )

    def side_by_side(self, *steps: Callable[[Snapshot], Snapshot]) -> Snapshot:
        """Run steps that write to different tables concurrently, and merge their changes.

        This keeps the cluster busy while a small auxiliary table is written. If a step fails, its
        exception is raised after the other steps finish.
        """
        with ThreadPoolExecutor(len(steps)) as pool:
            thread_targets = (
                inheritable_thread_target(self.spark)(step) for step in steps
            )
            futures = [pool.submit(step, self) for step in thread_targets]
        tables = dict(self.tables)
        notes = dict(self.notes)
        for future in futures:
            tables |= _changed_entries(self.tables, future.result().tables)
            notes |= _changed_entries(self.notes, future.result().notes)
        return replace(self, tables=tables, notes=notes)

    def noting(self, **notes: Any) -> Snapshot:
        """Return a copy with the given metadata entries added or replaced."""
        return replace(self, notes={**self.notes, **notes})

    def emptied(self) -> Snapshot:
        """Return a copy with no tables or metadata, so the next version starts empty."""
        return replace(self, tables={}, notes={})

    def publish(self) -> Snapshot:
        """Atomically commit all pending writes and metadata as the next version."""
        version = self.version + 1
        manifest_path = files.join(self.root, _VERSIONS_DIR, f"{version:012d}.json")
        manifest = {"version": version, "tables": self.tables, "notes": self.notes}
        files.create_json(self.spark, manifest_path, manifest)
        return replace(self, version=version)


def _changed_entries(
    before: Mapping[str, Any], after: Mapping[str, Any]
) -> dict[str, Any]:
    return {
        key: value for key, value in after.items() if (key, value) not in before.items()
    }
