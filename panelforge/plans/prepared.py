"""Definitions of the three prepared tables, with completion markers and staleness checks."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelforge.datasets import FACTORS, FUNDAMENTALS, STOCKS, Dataset
from panelforge.functions.quoting import quoted
from panelforge.settings import INPUT_SETTINGS, Settings
from panelforge.sources import files

# Stored in the table directory so that an overwrite removes it. Parquet readers ignore it.
COMPLETION_MARKER_FILE = "_finished.json"
# An empty partitioned table has no data files to infer the schema from.
SCHEMA_FILE = "_schema.json"
# Name of the clean table within a store, which also holds auxiliary tables.
CLEAN_TABLE = "clean"


@dataclass(frozen=True)
class PreparedTable:
    """A clean table's directory name, store directory name and dependencies."""

    name: str
    store: str
    dataset: Dataset
    depends_on: tuple[str, ...]

    def choices(self, settings: Settings) -> dict[str, Any]:
        """Return the settings the table depends on, normalized by a JSON round trip."""
        table_settings = {
            name: getattr(settings, name)
            for name in (*self.depends_on, *INPUT_SETTINGS)
        }
        return json.loads(json.dumps(table_settings))

    def origin(
        self, spark: SparkSession, source_path: str, settings: Settings
    ) -> dict[str, Any]:
        """Return the current lineage: relevant settings and a fingerprint of ``source_path``."""
        table_settings = self.choices(settings) | {
            "csv_options": dict(settings.csv_options)
        }
        return {**table_settings, "input": files.fingerprint(spark, source_path)}


STOCK_PANEL = PreparedTable(
    "stock_panel", "stock_panel_store", STOCKS, ("min_history",)
)
FUNDAMENTALS_TABLE = PreparedTable(
    "fundamentals", "fundamentals_store", FUNDAMENTALS, ("max_missing_share",)
)
REGIME_TABLE = PreparedTable(
    "regime_features", "regime_store", FACTORS, ("short_window", "long_window")
)
PREPARED_TABLES = (STOCK_PANEL, FUNDAMENTALS_TABLE, REGIME_TABLE)


def mark_finished(spark: SparkSession, path: str, lineage: dict[str, Any]) -> None:
    """Write the completion marker (lineage and output fingerprint) as the last step of a save."""
    files.create_json(
        spark,
        files.join(path, COMPLETION_MARKER_FILE),
        _build_completion_marker(spark, path, lineage),
    )


def is_current(spark: SparkSession, path: str, lineage: dict[str, Any]) -> bool:
    """Return whether the table was fully written with this lineage and is unmodified since."""
    marker = files.read_json(spark, files.join(path, COMPLETION_MARKER_FILE))
    return marker is not None and marker == _build_completion_marker(
        spark, path, lineage
    )


def load_or_build_table(
    spark: SparkSession,
    path: str,
    lineage: dict[str, Any],
    save: Callable[[], DataFrame],
) -> DataFrame:
    """Load the table at ``path``, first rebuilding it with ``save`` unless it is up to date."""
    lineage = json.loads(json.dumps(lineage, default=str))
    schema_path = files.join(path, SCHEMA_FILE)
    if not is_current(spark, path, lineage):
        files.create_json(spark, schema_path, save().schema.jsonValue())
        mark_finished(spark, path, lineage)
    schema = StructType.fromJson(files.read_json(spark, schema_path))
    return files.load(spark.read.schema(schema), path).select(
        *map(quoted, schema.names)
    )


def _build_completion_marker(
    spark: SparkSession, path: str, lineage: dict[str, Any]
) -> dict[str, Any]:
    return {**lineage, "output": files.fingerprint(spark, path)}
