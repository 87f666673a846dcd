"""Normalise and validate source column names. These operations use only the schema, not the data."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelforge.datasets import METADATA_COLUMNS, Dataset
from panelforge.functions.cells import WHITE_SPACE


class HeaderError(ValueError):
    """Raised when a required column is missing or several headers map to the same column."""


def normalize_header(header: str) -> str:
    """Trim and lowercase a header, and remove its spaces and underscores."""
    return header.strip(WHITE_SPACE).lower().translate(str.maketrans("", "", " _"))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return df.toDF(*(name.strip(WHITE_SPACE) for name in df.columns))


def reduce_headers(df: DataFrame) -> DataFrame:
    """Normalise non-metadata column names, so ``Sale_Q`` and ``SALEQ`` map to the same name."""
    return df.toDF(
        *(
            name if name in METADATA_COLUMNS else normalize_header(name)
            for name in df.columns
        )
    )


def rename_by_alias(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename columns whose normalised name is in ``aliases``, leaving the others unchanged."""
    return df.toDF(*(aliases.get(normalize_header(name), name) for name in df.columns))


def require_columns(df: DataFrame, required: Sequence[str], context: str) -> DataFrame:
    """Return ``df`` if it has all ``required`` columns and no case-insensitive duplicate names."""
    names = df.columns
    name_counts = Counter(name.lower() for name in names)
    errors = []
    if missing := [name for name in required if name not in names]:
        errors.append(f"missing required columns {missing}")
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        errors.append(f"colliding columns {duplicates}")
    if errors:
        raise HeaderError(
            f"{context}: {' and '.join(errors)}; the available ones are {names}"
        )
    return df


def with_clean_headers(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename raw columns to their clean names, preserving order, or raise :class:`HeaderError`."""
    normalized_df = (
        reduce_headers(raw_df) if dataset.has_features else trim_headers(raw_df)
    )
    return require_columns(
        rename_by_alias(normalized_df, dataset.aliases), dataset.required, dataset.name
    )


def add_missing_columns(
    df: DataFrame, names: Sequence[str], data_type: str
) -> DataFrame:
    """Add an all-null column for each of ``names`` that is missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    return (
        df.withColumns(dict.fromkeys(missing, lit(None).cast(data_type)))
        if missing
        else df
    )
