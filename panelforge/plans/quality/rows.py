"""Row-level data quality reports: rejected rows, counts by stage and conflicting duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import IntegralType, StructType

from panelforge.datasets import DATASETS, FACTORS, ORDER, STOCKS, Dataset
from panelforge.functions.quoting import quoted
from panelforge.operators.cleaning import (
    with_pushdown_barrier,
    is_above_floor,
    is_complete,
    is_valid,
)
from panelforge.operators.headers import with_clean_headers
from panelforge.plans.inputs import Inputs, union_dataset_reports
from panelforge.plans.parallel import run_in_parallel
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import output_path

# Duplicates of a key are salted across this many buckets, in blocks of 2 ** _SALT_SHIFT_BITS rows.
_N_SALT_BUCKETS = 256
_SALT_SHIFT_BITS = 12


def rejected_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning and return their rejection reasons.

    Each dataset's rejected rows are written to a separate directory with their raw values.
    """
    inputs = Inputs(spark, data_dir, settings)
    quarantine_dir = output_path(spark, output_dir, "quarantine")

    def quarantine(dataset: Dataset) -> DataFrame:
        rejected_df = find_rejected_rows(
            inputs.raw(dataset),
            inputs.dataset(dataset),
            _min_history(dataset, settings),
        )
        return save_table(rejected_df, files.join(quarantine_dir, dataset.name)).drop(
            "cells"
        )

    return union_dataset_reports(run_in_parallel(spark, DATASETS, quarantine).get)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile raw and clean row counts by dataset, year and cleaning stage."""
    inputs = Inputs(spark, data_dir, settings)
    return union_dataset_reports(
        lambda dataset: count_rows_by_stage(
            inputs.typed(dataset), dataset, _min_history(dataset, settings)
        )
    )


def conflicting_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicate stock and factor keys with conflicting returns, and the retained value."""
    inputs = Inputs(spark, data_dir, settings)
    return union_dataset_reports(
        lambda dataset: find_conflicting_keys(inputs.valid(dataset), dataset),
        [STOCKS, FACTORS],
    )


def find_rejected_rows(
    raw_df: DataFrame, dataset: Dataset, min_history: int = 1
) -> DataFrame:
    """Return ``ord``, ``reason`` and ``cells`` for each raw row excluded from the clean table.

    For superseded rows, ``winner_ord`` identifies the key's last valid row. Deduplication outcomes
    are attached in a shuffle by entity and salt, so a hot key is not processed by a single task.
    Joining on the date as well would scatter an entity's rows and compress their cells poorly.
    """
    raw_headers = dict(zip(with_clean_headers(raw_df, dataset).columns, raw_df.columns))
    required_cols = [
        dataset.reader(name)(raw_headers[name]).alias(name) for name in dataset.required
    ]
    parsed_df = raw_df.select(
        ORDER,
        with_pushdown_barrier(required_cols),
        _salt(raw_df).alias("salt"),
        struct(*(quoted(name) for name in raw_df.columns if name != ORDER)).alias(
            "cells"
        ),
    )
    outcomes_df = _deduplication_outcomes(
        parsed_df.filter(is_valid(dataset)), dataset, min_history
    )

    reason = when(F.col(dataset.entity).isNull(), "no_identifier")
    reason = reason.when(F.col("date").isNull(), "no_date")
    reason = reason.when(~is_complete(dataset), "no_return")
    reason = reason.when(~is_above_floor(dataset), "return_floor")
    reason = reason.when(F.col(ORDER) < F.col("winner"), "superseded")
    reason = reason.when(F.col("too_short"), "short_history")

    combined_df = parsed_df.unionByName(
        outcomes_df, allowMissingColumns=True
    ).repartition(dataset.entity, "salt")
    salted_window = Window.partitionBy(*dataset.keys, "salt")
    enriched_df = combined_df.withColumns(
        {name: F.max(name).over(salted_window) for name in ("winner", "too_short")}
    )
    classified_df = enriched_df.filter("cells IS NOT NULL").withColumn("reason", reason)
    return classified_df.filter("reason IS NOT NULL").selectExpr(
        ORDER,
        "reason",
        "IF(reason = 'superseded', winner, NULL) AS winner_ord",
        "cells",
    )


def count_rows_by_stage(
    typed_df: DataFrame, dataset: Dataset, min_history: int = 1
) -> DataFrame:
    """Count raw, complete, valid, unique and retained rows per year, using -1 for null dates."""
    key_counts_df = typed_df.groupBy(*dataset.keys).agg(
        count("*").alias("n_raw"),
        count_if(is_complete(dataset)).alias("n_complete"),
        count_if(is_valid(dataset)).alias("n_valid"),
    )
    is_unique = is_kept = F.col("n_valid") > 0
    if min_history > 1:
        history_length = count_if(is_unique).over(Window.partitionBy(dataset.entity))
        is_kept = is_unique & (history_length >= min_history)
    data_year = coalesce(year("date"), lit(-1)).alias("data_year")
    return (
        key_counts_df.withColumn("is_kept", is_kept)
        .groupBy(data_year)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_raw", "n_complete", "n_valid")),
            count_if(is_unique).alias("n_unique"),
            count_if("is_kept").alias("n_kept"),
        )
    )


def find_conflicting_keys(valid_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the keys whose valid rows have at least two numerically distinct returns."""
    versions_df = valid_df.groupBy(
        *dataset.keys, F.col(dataset.return_column).alias("value")
    ).agg(
        count("*").alias("n_rows"),
        F.min(ORDER).alias("first_ord"),
        F.max(ORDER).alias("last_ord"),
    )
    key_stats_df = versions_df.groupBy(*dataset.keys).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_returns"),
        F.min("value").alias("min_return"),
        F.max("value").alias("max_return"),
        min_by("value", "first_ord").alias("first_return"),
        max_by("value", "last_ord").alias("kept_return"),
        F.max("last_ord").alias("kept_ord"),
    )
    conflicts_df = key_stats_df.filter("n_returns > 1").withColumnRenamed(
        dataset.entity, "entity"
    )
    return conflicts_df.withColumn("entity", F.col("entity").cast("string"))


def _salt(raw_df: DataFrame) -> Column:
    """Return a salt shared by adjacent rows. ``ord`` is a number or a (file, position) struct."""
    order_type = raw_df.schema[ORDER].dataType
    order_fields = [(F.col(ORDER), order_type)]
    if isinstance(order_type, StructType):
        order_fields = [
            (F.col(ORDER)[field.name], field.dataType) for field in order_type
        ]
    block_key = (
        shiftright(col, _SALT_SHIFT_BITS) if isinstance(dtype, IntegralType) else col
        for col, dtype in order_fields
    )
    return pmod(xxhash64(*block_key), _N_SALT_BUCKETS)


def _deduplication_outcomes(
    valid_df: DataFrame, dataset: Dataset, min_history: int
) -> DataFrame:
    """Return ``winner`` and ``too_short`` for each key and salt with at least one rejected row.

    Aggregation leaves each entity at most one row per date and salt, which bounds the window size.
    """
    salted_keys_df = valid_df.groupBy(*dataset.keys, "salt").agg(
        count("*").alias("n_rows"), F.max(ORDER).alias("latest")
    )
    winners_df = salted_keys_df.repartition(dataset.entity).withColumn(
        "winner", F.max("latest").over(Window.partitionBy(*dataset.keys))
    )
    history_length = count_if(expr("latest = winner")).over(
        Window.partitionBy(dataset.entity)
    )
    return (
        winners_df.withColumn("too_short", history_length < min_history)
        .filter("n_rows > 1 OR latest < winner OR too_short")
        .select(*dataset.keys, "salt", "winner", "too_short")
    )


def _min_history(dataset: Dataset, settings: Settings) -> int:
    """Return the dataset's minimum history length. The setting applies only to stocks."""
    return settings.min_history if dataset is STOCKS else 1
