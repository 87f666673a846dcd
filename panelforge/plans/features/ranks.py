"""Rank-normalise accounting features across each month's investable stocks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    struct,
)

from panelforge.datasets import FUNDAMENTALS
from panelforge.functions.quoting import quoted
from panelforge.operators.headers import add_missing_columns, with_clean_headers
from panelforge.operators.ranking import Ranker
from panelforge.operators.sparsity import feature_array
from panelforge.plans.features.merges import with_lagged_fundamentals
from panelforge.plans.inputs import Inputs
from panelforge.plans.stocks.monthly import by_month, is_investable
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import materialize, output_path

_KEYS = ["stock_id", "month_end"]
_CUSIP_COLUMNS = ["hdr_cusip", "cusip"]
# Months with more cells (rows x columns) than this are ranked across multiple tasks.
_MAX_CELLS_PER_TASK = 16_000_000


def ranked_accounting_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank and save the retained features from each investable stock-month's latest report.

    Ranks lie between -1 and 1, making models insensitive to units and outliers. Missing values are
    imputed with the midpoint, 0, and counted in ``n_filled``. Features that are too sparse are
    omitted from the saved table and returned as all-null columns.
    """
    inputs = Inputs(spark, data_dir, settings)
    reports = inputs.fundamentals()
    dense_cols = FUNDAMENTALS.features(reports.columns)
    panel = by_month(inputs.stock_panel()).filter(is_investable(settings))
    panel = add_missing_columns(panel, _CUSIP_COLUMNS, "string").select(
        *_KEYS, "date", *_CUSIP_COLUMNS
    )
    merged = with_lagged_fundamentals(panel, reports, settings.publication_lag_months)
    rows = materialize(
        merged.select(*_KEYS, "report_date", *map(quoted, dense_cols)), "reported"
    )

    ranker = Ranker.sized_for(
        rows, ["month_end"], _MAX_CELLS_PER_TASK // len(rows.columns)
    )
    ranked = centred_ranks(rows, dense_cols, ranker.sliced)
    saved = save_table(
        ranked, output_path(spark, output_dir, "ranked_accounting_features")
    )
    raw_reports = with_clean_headers(inputs.raw(FUNDAMENTALS), FUNDAMENTALS)
    all_features = FUNDAMENTALS.features(raw_reports.columns)
    padded = add_missing_columns(saved, all_features, "double")
    return padded.select(*_KEYS, "report_date", "n_filled", *map(quoted, all_features))


def centred_ranks(
    rows: DataFrame, features: Sequence[str], sliced: bool = False
) -> DataFrame:
    """Replace ``features`` with ``2 * rank / (n + 1) - 1`` over each month's ``n`` non-null values.

    ``rows`` must have one row per stock-month. Ties get their average rank. The number of shuffles
    is independent of the feature count. Set ``sliced`` if a month is too large for one task.
    """
    return (
        _ranks_in_slices(rows, features) if sliced else _ranks_by_month(rows, features)
    )


def _ranks_by_month(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Shuffle rows once by month, then rank each month column by column in a single task."""
    other_cols = [name for name in rows.columns if name not in features]

    def rank_month(table: pa.Table) -> pa.Table:
        n_filled = np.zeros(len(table), np.int32)
        for i in range(len(other_cols), table.num_columns):
            values = table[i].drop_null()
            is_present = table[i].is_valid().to_numpy()
            _, inverse, counts = np.unique(
                values.to_numpy(), return_inverse=True, return_counts=True
            )
            mean_ranks = np.cumsum(counts) - (counts - 1) / 2
            centred = np.zeros(len(table))
            centred[is_present] = 2 * mean_ranks[inverse] / (len(values) + 1) - 1
            n_filled += ~is_present
            table = table.set_column(i, table.column_names[i], pa.array(centred))
        return table.append_column("n_filled", pa.array(n_filled))

    # Use positional aliases because grouped UDFs do not support column names containing dots.
    aliases = [f"_{i}" for i in range(len(rows.columns))]
    valid = rows.filter("month_end IS NOT NULL").select(
        *map(quoted, [*other_cols, *features])
    )
    renamed = valid.toDF(*aliases)
    schema = renamed.withColumn("n_filled", lit(0)).schema
    ranked = renamed.groupBy(aliases[other_cols.index("month_end")]).applyInArrow(
        rank_month, schema
    )
    result = ranked.toDF(*other_cols, *features, "n_filled")
    return result.select(*map(quoted, [*other_cols, "n_filled", *features]))


def _ranks_in_slices(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot features to long format and rank them together. Scans ``rows`` multiple times."""
    unpivoted = rows.select(
        *_KEYS, posexplode(feature_array(features)).alias("place", "value")
    )
    # Adding zero normalises -0.0 to 0.0.
    unpivoted = unpivoted.filter("value IS NOT NULL").withColumn(
        "value", col("value") + 0.0
    )
    ranked = Ranker(("month_end", "place"), sliced=True).with_average_rank(
        unpivoted, "value", "rank"
    )
    ranks = ranked.groupBy(*_KEYS).agg(
        map_from_entries(collect_list(struct("place", "rank"))).alias("_ranks")
    )
    counts = array(*(count(quoted(name)) for name in features)).alias("_counts")
    monthly_counts = rows.groupBy("month_end").agg(counts)

    base = rows.drop(*features)
    joined = base.join(ranks, _KEYS, "left").join(
        broadcast(monthly_counts), "month_end"
    )
    return joined.selectExpr(
        *map(quoted, base.columns),
        f"{len(features)} - nvl2(_ranks, size(_ranks), 0) AS n_filled",
        *(
            f"nvl(2 * _ranks[{i}] / (_counts[{i}] + 1) - 1, 0D) AS {quoted(name)}"
            for i, name in enumerate(features)
        ),
    )
