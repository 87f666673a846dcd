"""End-to-end cleaning pipelines that transform each dataset's raw DataFrame.

Step order affects the result: drop invalid rows, measure sparsity, deduplicate, and finally
apply the minimum history filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelforge.datasets import FACTORS, FUNDAMENTALS, STOCKS, Dataset
from panelforge.functions.quoting import quoted
from panelforge.operators.cleaning import (
    keep_latest,
    filter_by_min_history,
    unique_rows,
    unique_rows_by_entity,
    parse_valid_rows,
)
from panelforge.operators.headers import require_columns
from panelforge.operators.sparsity import measure_coverage
from panelforge.settings import DEFAULTS


def stock_panel(
    raw: DataFrame,
    min_history: int = DEFAULTS.min_history,
    dataset: Dataset = STOCKS,
    whole_rows: bool = False,
) -> DataFrame:
    """Return one valid row per stock and date, for stocks with at least ``min_history`` such rows.

    Dates are not aligned to month end, and columns outside the dataset's schema pass through.
    Set ``whole_rows`` for jobs that keep all columns: the result is the same, but no task has to
    sort its entire input, which may be an arbitrarily large Parquet row group.
    """
    deduplicate = unique_rows_by_entity if whole_rows else unique_rows
    return filter_by_min_history(deduplicate(raw, dataset), dataset.entity, min_history)


def sorted_stock_panel(
    raw: DataFrame, min_history: int = DEFAULTS.min_history, dataset: Dataset = STOCKS
) -> DataFrame:
    """Return :func:`stock_panel` sorted by stock and date.

    The minimum history filter reuses the sort's shuffle.
    """
    deduplicated_df = unique_rows_by_entity(raw, dataset, ranged=True)
    panel_df = filter_by_min_history(deduplicated_df, dataset.entity, min_history)
    return panel_df.sortWithinPartitions(*dataset.keys)


def fundamentals(
    raw: DataFrame,
    max_missing_share: float = DEFAULTS.max_missing_share,
    only: Sequence[str] | None = None,
    dataset: Dataset = FUNDAMENTALS,
) -> DataFrame:
    """Return one valid row per firm and date, with identifiers first and sparse features dropped.

    The schema depends on the data, so this runs one profiling job over the features, or over those
    in ``only``. Dropped features are pruned from later scans and from the shuffle.
    """
    valid_df = parse_valid_rows(raw, dataset)
    candidates = [
        name
        for name in dataset.features(valid_df.columns)
        if only is None or name in only
    ]
    retained_features = (
        measure_coverage(valid_df, candidates).kept(max_missing_share)
        if candidates
        else []
    )
    return select_known_fields_first(
        keep_latest(valid_df, dataset.keys), dataset, retained_features
    )


def select_known_fields_first(
    df: DataFrame, dataset: Dataset, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the dataset's fields present in ``df`` in schema order, followed by ``extra_cols``."""
    known_cols = [name for name in dataset.field_names if name in df.columns]
    return df.selectExpr(*map(quoted, [*known_cols, *extra_cols]))


def factor_returns(
    raw: DataFrame, groups: Sequence[str] = (), dataset: Dataset = FACTORS
) -> DataFrame:
    """Return one valid row per factor and date; factor names are case- and whitespace-sensitive.

    For a file with multiple panels, ``groups`` lists the columns that identify a panel. They are
    added to the deduplication key, and rows with a null in any of them are dropped.
    """
    valid_df = require_columns(parse_valid_rows(raw, dataset), groups, dataset.name)
    if groups:
        valid_df = valid_df.dropna(subset=list(groups))
    return select_known_fields_first(
        keep_latest(valid_df, [*groups, *dataset.keys]), dataset, groups
    )
