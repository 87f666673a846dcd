"""Stores for the three clean tables that support incremental upserts.

Each store publishes the merged table as plain Parquet, partitioned by year, with one row per key
and only the retained columns. A merge rewrites the affected partitions. State needed by later
merges, such as pending rows, dropped features and sequence numbers, is kept in auxiliary tables.

Each merge commits atomically, so an interrupted merge leaves the previous version readable. Merges
are idempotent and commutative, so batch and streaming jobs can safely retry them.
"""

from abc import ABC, abstractmethod
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lit, year

from panelforge.datasets import ORDER
from panelforge.functions.quoting import quoted
from panelforge.operators.cleaning import unique_rows_by_entity, parse_valid_rows
from panelforge.operators.headers import add_missing_columns
from panelforge.operators.joins import broadcast_if_small
from panelforge.operators.panel_dates import join_calendar
from panelforge.operators.recipes import select_known_fields_first
from panelforge.operators.regimes import has_regime, regimes_on_all_dates
from panelforge.operators.sparsity import Coverage, measure_coverage
from panelforge.operators.upsert import (
    has_sequence_numbers,
    get_latest_records,
    filter_unseen_rows,
    upsert_rows,
    intersect_keys,
    exclude_keys,
)
from panelforge.plans import prepared
from panelforge.plans.prepared import CLEAN_TABLE
from panelforge.plans.updates.changes import ChangeSet, assign_partition_buckets
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.scratch import materialize
from panelforge.sources.snapshots import Snapshot

# Tracks the current sequence number of each upserted key.
VERSIONS_TABLE = "versions"


class StoreMismatchError(ValueError):
    """Raised when a store was built from a different base file or with different settings."""


class Store(ABC):
    """A clean table at ``path``, plus the state required for incremental merges."""

    table: prepared.PreparedTable

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        if settings.infer_types:
            raise ValueError(
                "Later deliveries may not fit inferred types; set column_types"
            )
        self.spark = spark
        self.path = str(path)
        self.settings = settings
        self.dataset = self.table.dataset.configured(settings)

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        return Snapshot.latest(self.spark, self.path)

    def paths(self) -> list[str]:
        """Return the clean table's directories, for use with any Parquet reader."""
        return self.snapshot().paths(CLEAN_TABLE)

    def read(self) -> DataFrame:
        return self.snapshot().read(CLEAN_TABLE)

    def load(self, raw_df: DataFrame, origin: str | None = None) -> None:
        """Initialize an empty store from the base file, whose version is identified by ``origin``.

        A populated store may hold updates that exist nowhere else. If its origin or settings
        differ, it is reset only when ``on_changed_base`` is ``rebuild``.
        """
        current = self.snapshot()
        policy = self.settings.on_changed_base
        metadata = {"origin": origin, "settings": self.table.choices(self.settings)}
        is_unchanged = metadata.items() <= current.notes.items()
        if not current.tables or (policy == "rebuild" and not is_unchanged):
            self._load(current.emptied(), raw_df).noting(**metadata).publish()
        elif not is_unchanged and policy == "stop":
            self._require_same_settings(current)
            raise StoreMismatchError(
                f"The main file was changed or moved since {self.path} was loaded. Set "
                "on_changed_base to keep, or to rebuild, which drops all merged deliveries"
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert raw rows. Updates override the initial load and are ordered by ``ord``."""
        current = self.snapshot()
        self._require_same_settings(current)
        valid_df = parse_valid_rows(updates_df, self.dataset)
        if "origin" in current.notes and not has_sequence_numbers(valid_df):
            raise ValueError(
                f"A delivery needs the sender's sequence number in a column {ORDER!r}"
            )
        self._merge(current, valid_df).noting(
            settings=self.table.choices(self.settings)
        ).publish()

    @abstractmethod
    def _apply(
        self, current: Snapshot, rows: DataFrame, is_clustered: bool = False
    ) -> Snapshot:
        """Upsert materialized rows with unique keys into the store, which may be empty.

        ``is_clustered`` indicates that the rows are already clustered by year.
        """

    def _load(self, empty_snapshot: Snapshot, raw_df: DataFrame) -> Snapshot:
        return self._apply(
            empty_snapshot,
            materialize(unique_rows_by_entity(raw_df, self.dataset), "loaded"),
        )

    def _merge(self, current: Snapshot, valid_df: DataFrame) -> Snapshot:
        """Merge validated rows. A large batch is shuffled only once, by year, before the write."""
        keys = self.dataset.keys
        incoming = self._by_year(valid_df)
        versions_df = None
        dates_df = valid_df.select("date")
        if partitions := incoming.parts & current.folders(VERSIONS_TABLE).keys():
            versions_df = current.read(VERSIONS_TABLE, partitions)
            dates_df = dates_df.union(versions_df.select("date"))
        bucket = (
            assign_partition_buckets(dates_df, self.dataset.entity, _year())
            if incoming.is_large
            else None
        )
        latest_df = get_latest_records(valid_df, self.dataset, versions_df, bucket)
        changes = self._by_year(materialize(latest_df, "delivery"), incoming.is_large)
        version_changes = replace(changes, rows=changes.rows.select(*keys, ORDER))
        return current.side_by_side(
            lambda snapshot: self._apply(
                snapshot, changes.rows.drop(ORDER), changes.is_gathered
            ),
            lambda snapshot: version_changes.applied(snapshot, VERSIONS_TABLE),
        )

    def _by_year(self, rows: DataFrame, is_clustered: bool = False) -> ChangeSet:
        return ChangeSet.of(rows, self.dataset.keys, _year(), is_clustered)

    def _require_same_settings(self, current: Snapshot) -> None:
        requested = self.table.choices(self.settings)
        stored = current.notes.get("settings", requested)
        if mismatched := [
            name for name in requested if stored.get(name) != requested[name]
        ]:
            raise StoreMismatchError(
                f"{self.path} was built with other values of {mismatched}"
            )


class StockPanelStore(Store):
    """Store for the stock panel. Stocks with insufficient history are staged separately."""

    table = prepared.STOCK_PANEL
    WAITING, ROSTER = "waiting", "roster"

    def _apply(
        self, current: Snapshot, rows: DataFrame, is_clustered: bool = False
    ) -> Snapshot:
        roster_df = rows.select("stock_id").limit(0)
        if CLEAN_TABLE in current.tables:
            # Rows are never deleted, so a stock on the roster stays eligible permanently.
            roster_df = current.read(self.ROSTER)
            rows = self._with_waiting(current.read(self.WAITING), rows, is_clustered)
        short_history_df = (
            rows.groupBy("stock_id")
            .count()
            .filter(col("count") < self.settings.min_history)
        )
        pending_ids_df = short_history_df.join(
            roster_df, "stock_id", "left_anti"
        ).selectExpr("stock_id AS _held")
        pending_ids_df = broadcast_if_small(materialize(pending_ids_df, "held-stocks"))
        eligible_df = rows.join(pending_ids_df, expr("stock_id = _held"), "left_anti")
        pending_df = rows.join(pending_ids_df, expr("stock_id = _held"), "left_semi")
        updated_roster_df = roster_df.union(eligible_df.select("stock_id")).distinct()
        return current.side_by_side(
            lambda snapshot: self._by_year(eligible_df, is_clustered).applied(
                snapshot, CLEAN_TABLE
            ),
            lambda snapshot: snapshot.write(self.WAITING, pending_df),
            lambda snapshot: snapshot.write(self.ROSTER, updated_roster_df),
        )

    def _with_waiting(
        self, pending_df: DataFrame, rows: DataFrame, is_clustered: bool
    ) -> DataFrame:
        """Union the incoming rows with the pending rows they do not supersede.

        Several steps read the result, so the overlapping keys are materialized once up front.
        """
        replaced_keys_df = materialize(
            intersect_keys(pending_df, rows, self.dataset.keys), "replaced-keys"
        )
        remaining_df = exclude_keys(pending_df, broadcast_if_small(replaced_keys_df))
        if is_clustered:
            remaining_df = (
                remaining_df.withColumn("_year", _year())
                .hint("rebalance", "_year")
                .drop("_year")
            )
        return remaining_df.unionByName(rows, allowMissingColumns=True)


class FundamentalsStore(Store):
    """Store for fundamentals, whose schema evolves with each feature's cumulative null rate.

    Dropped features are kept in an auxiliary table so they can be restored with their history.
    Processed sequence numbers are tracked to avoid double-counting rows.
    """

    table = prepared.FUNDAMENTALS_TABLE
    SPARSE, COUNTED = "sparse", "counted"

    def all_features(self) -> list[str]:
        """Return every feature ingested so far, including dropped ones."""
        return list(self._coverage(self.snapshot()).n_values)

    def _load(self, empty_snapshot: Snapshot, raw_df: DataFrame) -> Snapshot:
        return super()._load(
            self._counting(empty_snapshot, parse_valid_rows(raw_df, self.dataset)),
            raw_df,
        )

    def _merge(self, current: Snapshot, valid_df: DataFrame) -> Snapshot:
        processed_df = (
            current.read(self.COUNTED) if self.COUNTED in current.tables else None
        )
        unseen_df = materialize(filter_unseen_rows(valid_df, processed_df), "fresh")
        merged = super()._merge(self._counting(current, unseen_df), unseen_df)
        return merged.append(self.COUNTED, unseen_df.select(ORDER))

    def _apply(
        self, current: Snapshot, rows: DataFrame, is_clustered: bool = False
    ) -> Snapshot:
        keys = self.dataset.keys
        coverage = self._coverage(current)
        retained_cols = coverage.kept(self.settings.max_missing_share)
        dropped_cols = [name for name in coverage.n_values if name not in retained_cols]
        if CLEAN_TABLE in current.tables and retained_cols != current.notes["kept"]:
            rows = upsert_rows(
                current.read(CLEAN_TABLE).join(current.read(self.SPARSE), keys),
                rows,
                keys,
            )
            rows = materialize(rows, "reports")
            is_clustered = False
            auxiliary_tables = current.tables.keys() - {CLEAN_TABLE, self.SPARSE}
            current = replace(
                current,
                tables={name: current.tables[name] for name in auxiliary_tables},
            )

        rows = add_missing_columns(rows, [*retained_cols, *dropped_cols], "double")
        clean_changes = self._by_year(
            select_known_fields_first(rows, self.dataset, retained_cols), is_clustered
        )
        sparse_changes = replace(
            clean_changes, rows=rows.selectExpr(*keys, *map(quoted, dropped_cols))
        )
        return current.noting(kept=retained_cols).side_by_side(
            lambda snapshot: clean_changes.applied(snapshot, CLEAN_TABLE),
            lambda snapshot: sparse_changes.applied(snapshot, self.SPARSE),
        )

    def _counting(self, snapshot: Snapshot, valid_df: DataFrame) -> Snapshot:
        batch_coverage = measure_coverage(
            valid_df, self.dataset.features(valid_df.columns)
        )
        return snapshot.noting(
            coverage=asdict(self._coverage(snapshot) + batch_coverage)
        )

    @staticmethod
    def _coverage(snapshot: Snapshot) -> Coverage:
        return Coverage(**snapshot.notes.get("coverage", {"n_rows": 0, "n_values": {}}))


class RegimeStore(Store):
    """Store for regime features and their underlying clean factor returns, published atomically.

    An auxiliary table has a row for every panel date, complete or not, and serves as the panel's
    calendar. Only the rolling windows that contain a new or updated date are recomputed.
    """

    table = prepared.REGIME_TABLE
    RETURNS, ALL_DATES = "returns", "all_dates"

    def returns(self) -> DataFrame:
        """Read the clean factor returns."""
        return self.snapshot().read(self.RETURNS)

    def _apply(
        self, current: Snapshot, rows: DataFrame, is_clustered: bool = False
    ) -> Snapshot:
        rows = select_known_fields_first(rows, self.dataset)
        windows = self.settings.windows
        merged = self._by_year(rows, is_clustered).applied(current, self.RETURNS)
        if CLEAN_TABLE in current.tables:
            regimes_df = self._refreshed(merged, rows.select("date").distinct())
        else:
            regimes_df = regimes_on_all_dates(rows, windows)
        merged = merged.write(self.ALL_DATES, regimes_df)
        return merged.write(
            CLEAN_TABLE, merged.read(self.ALL_DATES).filter(has_regime(windows))
        )

    def _refreshed(self, merged: Snapshot, changed_dates_df: DataFrame) -> DataFrame:
        existing_df = merged.read(self.ALL_DATES)
        lookback = self.settings.long_window - 1

        def has_change_in_frame(start: int, end: int) -> Column:
            return (
                count("changed").over(Window.orderBy("date").rowsBetween(start, end))
                > 0
            )

        dates_df = existing_df.select("date").join(
            changed_dates_df.withColumn("changed", lit(1)), "date", "full"
        )
        flags = {
            "is_affected": has_change_in_frame(-lookback, 0),
            "is_needed": has_change_in_frame(-lookback, lookback),
        }
        required_dates_df = materialize(
            dates_df.withColumns(flags).filter("is_needed"), "dates"
        )
        affected_dates_df = required_dates_df.filter("is_affected").select("date")

        returns_df = merged.read(self.RETURNS, self._by_year(required_dates_df).parts)
        returns_df = join_calendar(returns_df, required_dates_df.select("date"))
        recomputed_df = regimes_on_all_dates(returns_df, self.settings.windows).join(
            affected_dates_df, "date"
        )
        return existing_df.join(affected_dates_df, "date", "left_anti").unionByName(
            recomputed_df
        )


def _year() -> Column:
    return year("date").cast("string")
