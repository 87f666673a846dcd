"""Access to the datasets in an input directory at each cleaning stage."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelforge.datasets import DATASETS, FACTORS, FUNDAMENTALS, STOCKS, Dataset
from panelforge.operators import cleaning, recipes
from panelforge.operators.inference import collect_type_counts
from panelforge.operators.panel_dates import build_panel_calendar
from panelforge.operators.regimes import regime_features
from panelforge.plans import prepared
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.raw import find_table_path, read_raw
from panelforge.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


class Inputs:
    """Builds DataFrames from the raw tables in ``data_dir`` without writing any output."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings
        self._opened: dict[str, DataFrame] = {}

    def path(self, table_name: str) -> str:
        """Resolve a table's path, using the file name from the settings if one is configured."""
        if table_name in self.settings.files:
            return files.join(self.data_dir, self.settings.files[table_name])
        return find_table_path(self.spark, self.data_dir, table_name)

    def fingerprint(self, *datasets: Dataset) -> str:
        """Return a fingerprint of the datasets' raw files for change detection."""
        return files.fingerprint(
            self.spark, *(self.path(dataset.table) for dataset in datasets)
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a raw table, reusing the DataFrame on subsequent calls."""
        if table_name not in self._opened:
            options = self.settings.csv_options
            self._opened[table_name] = read_raw(
                self.spark, self.path(table_name), **options
            )
        return self._opened[table_name]

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's main raw table."""
        return self.table(dataset.table)

    def dataset(self, dataset: Dataset) -> Dataset:
        """Return the dataset definition with the input settings applied."""
        dataset = dataset.configured(self.settings)
        if not self.settings.infer_types or dataset.name != STOCKS.name:
            return dataset
        typed_df = cleaning.parse_rows(self.raw(dataset), dataset).drop(
            *self.settings.column_types
        )
        string_cols = [name for name, dtype in typed_df.dtypes if dtype == "string"]
        type_counts = collect_type_counts(typed_df, string_cols, dataset.missing_tokens)
        return dataset.typing(
            {name: counts.inferred_type for name, counts in type_counts.items()}
        )

    def typed(self, dataset: Dataset) -> DataFrame:
        """Return all rows with canonical column names and parsed values."""
        return cleaning.parse_rows(self.raw(dataset), self.dataset(dataset))

    def valid(self, dataset: Dataset) -> DataFrame:
        """Return the valid rows, including duplicates."""
        return cleaning.parse_valid_rows(self.raw(dataset), self.dataset(dataset))

    def unique(self, dataset: Dataset) -> DataFrame:
        """Deduplicate by entity and date, keeping the last valid row."""
        return cleaning.unique_rows(self.raw(dataset), self.dataset(dataset))

    def stock_panel(self, whole_rows: bool = False) -> DataFrame:
        """Return the clean stock panel; ``whole_rows`` optimizes for jobs that use all columns."""
        if (saved_df := self._saved(prepared.STOCK_PANEL)) is not None:
            return saved_df
        return recipes.stock_panel(
            self.raw(STOCKS),
            self.settings.min_history,
            self.dataset(STOCKS),
            whole_rows,
        )

    def fundamentals(self, only: Sequence[str] | None = None) -> DataFrame:
        """Return clean fundamentals; ``only`` selects features and skips profiling the rest."""
        if (saved_df := self._saved(prepared.FUNDAMENTALS_TABLE)) is not None:
            features = FUNDAMENTALS.features(saved_df.columns)
            selected_features = [
                name for name in features if only is None or name in only
            ]
            return recipes.select_known_fields_first(
                saved_df, FUNDAMENTALS, selected_features
            )
        raw_df = self.raw(FUNDAMENTALS)
        dataset = self.dataset(FUNDAMENTALS)
        return recipes.fundamentals(
            raw_df, self.settings.max_missing_share, only, dataset
        )

    def factor_returns(self) -> DataFrame:
        """Return the clean factor returns."""
        return recipes.factor_returns(self.raw(FACTORS), dataset=self.dataset(FACTORS))

    def factor_calendar(self) -> DataFrame:
        """Return the factor panel's indexed dates; the rows need not be deduplicated first."""
        return build_panel_calendar(self.valid(FACTORS))

    def regimes(self) -> DataFrame:
        """Return the regime features for each date."""
        if (saved_df := self._saved(prepared.REGIME_TABLE)) is not None:
            return saved_df
        return regime_features(self.factor_returns(), self.settings.windows)

    def origin(self, table: prepared.PreparedTable) -> dict[str, Any]:
        """Return a clean table's current lineage: its input fingerprint and relevant settings."""
        return table.origin(self.spark, self.path(table.dataset.table), self.settings)

    def _saved(self, table: prepared.PreparedTable) -> DataFrame | None:
        """Load from ``stores_dir``, or from ``prepared_dir`` if up to date; else return None."""
        if self.settings.stores_dir is not None:
            snapshot = Snapshot.latest(
                self.spark, files.join(self.settings.stores_dir, table.store)
            )
            if snapshot.tables:
                return snapshot.read(prepared.CLEAN_TABLE)
            log.warning(
                "%s holds no merged table, so the main file is used alone",
                snapshot.root,
            )
        if self.settings.prepared_dir is None:
            return None
        path = files.join(self.settings.prepared_dir, table.name)
        if prepared.is_current(self.spark, path, self.origin(table)):
            return files.load(self.spark.read, path)
        log.warning(
            "%s is absent or out of date, so the raw file is cleaned instead", path
        )
        return None


def union_dataset_reports(
    build_report: Callable[[Dataset], DataFrame], datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Union per-dataset reports, identifying each in a leading ``dataset`` column.

    Columns with conflicting types are cast to string. This applies to ``ord`` when only some of
    the files include row numbers.
    """
    reports = [
        build_report(dataset).select(lit(dataset.name).alias("dataset"), "*")
        for dataset in datasets
    ]
    n_types = Counter(
        name for name, _ in {pair for df in reports for pair in df.dtypes}
    )
    if string_casts := {
        name: col(name).cast("string") for name, n in n_types.items() if n > 1
    }:
        reports = [df.withColumns(string_casts) for df in reports]
    return reduce(DataFrame.unionByName, reports)
