"""Immutable study configuration shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

from panelforge.functions.cells import MISSING_TOKENS, PARSERS_BY_TYPE

# Settings that control how values in raw files are parsed.
INPUT_SETTINGS = (
    "date_formats",
    "time_formats",
    "missing_tokens",
    "column_types",
    "infer_types",
)


@dataclass(frozen=True)
class Windows:
    """Short and long trailing window lengths, in periods. The lengths appear in column names."""

    short: int = 3
    long: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.short < self.long:
            raise ValueError(
                f"Windows need 1 <= short < long, not {self.short} and {self.long}"
            )


@dataclass(frozen=True)
class Settings:
    """Thresholds, periods and window lengths. The defaults match the standard study."""

    # Cleaning.
    min_history: int = 24
    max_missing_share: float = 0.80
    short_window: int = 3
    long_window: int = 12

    # The investable universe, and the lag between a report's period and its publication.
    sample_start: date = date(1970, 1, 1)
    sample_end: date = date(2024, 12, 31)
    min_price: float = 5.0
    min_market_cap: float | None = None
    publication_lag_months: int = 3

    # Training and evaluation.
    train_window_months: int = 120
    test_start: date = date(2000, 1, 31)
    long_short_cutoff: float = 0.20
    confidence_thresholds: tuple[float, ...] = (0.50, 0.55, 0.60, 0.65)
    transaction_costs: tuple[float, ...] = (0.0, 0.001, 0.0025, 0.005)
    seed: int = 42

    # File name overrides by table, for inputs not named ``<table>.parquet`` or ``<table>.csv``.
    files: Mapping[str, str] = field(default_factory=dict)
    # CSV reader options: ``sep``, ``encoding``, or ``malformed=skip`` to drop malformed records.
    csv_options: Mapping[str, str] = field(default_factory=dict)
    # Output directory of ``prepare_all_datasets``. Jobs read from it instead of cleaning again.
    prepared_dir: str | None = None
    # Output directory of the update jobs, from which other jobs read the merged tables.
    stores_dir: str | None = None
    # Update job policy when its store was loaded from a different base file: stop, keep or rebuild.
    on_changed_base: str = "stop"

    # Fallback date formats to try after the built-in ones, such as ``d-MMM-yyyy``.
    date_formats: tuple[str, ...] = ()
    # Time-of-day formats, such as ``HH:mm:ss``. If set, the time becomes part of the row key.
    time_formats: tuple[str, ...] = ()
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    # Types for stock columns that otherwise pass through as text: string, bigint, double or date.
    column_types: Mapping[str, str] = field(default_factory=dict)
    # Whether to infer a type that fits all values for pass-through columns with no declared type.
    infer_types: bool = False

    def __post_init__(self) -> None:
        Windows(self.short_window, self.long_window)
        rules = {
            "min_history must be at least 1": self.min_history >= 1,
            "max_missing_share must lie between 0 and 1": 0
            <= self.max_missing_share
            <= 1,
            "sample_start must not be after sample_end": self.sample_start
            <= self.sample_end,
            "publication_lag_months must not be negative": self.publication_lag_months
            >= 0,
            "train_window_months must be at least 1": self.train_window_months >= 1,
            "long_short_cutoff must be above 0 and at most 0.5": 0
            < self.long_short_cutoff
            <= 0.5,
            "on_changed_base must be stop, keep or rebuild": (
                self.on_changed_base in ("stop", "keep", "rebuild")
            ),
            f"column_types must be among {list(PARSERS_BY_TYPE)}": (
                set(self.column_types.values()) <= PARSERS_BY_TYPE.keys()
            ),
            "csv_options may give sep, encoding and malformed": (
                self.csv_options.keys() <= {"sep", "encoding", "malformed"}
            ),
        }
        if violations := [rule for rule, is_valid in rules.items() if not is_valid]:
            raise ValueError("; ".join(violations))

    @property
    def windows(self) -> Windows:
        return Windows(self.short_window, self.long_window)

    def for_modelling(self) -> Self:
        """Return a copy with the trading settings reset to defaults, as no model uses them."""
        trading_fields = (
            "long_short_cutoff",
            "confidence_thresholds",
            "transaction_costs",
        )
        return replace(
            self, **{name: getattr(DEFAULTS, name) for name in trading_fields}
        )


DEFAULTS = Settings()
