"""Cardinality estimates for the raw files, using HyperLogLog to avoid shuffling every key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    xxhash64,
    year,
)

from panelforge.datasets import Dataset
from panelforge.plans.inputs import Inputs, union_dataset_reports
from panelforge.settings import DEFAULTS, Settings

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_panel_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct entity and key counts for valid rows, per year and overall.

    Row counts and date ranges are exact. Only a few kilobytes per task and year are shuffled, and
    the overall estimates are merged from the yearly sketches.
    """
    inputs = Inputs(spark, data_dir, settings)

    def hash_keys(dataset: Dataset) -> DataFrame:
        entity_hash = xxhash64(dataset.entity)
        key_hash = xxhash64(*dataset.keys)
        return inputs.valid(dataset).select(
            "date", entity_hash.alias("entities"), key_hash.alias("keys")
        )

    sketch_cols = ("entities", "keys")
    yearly_df = (
        union_dataset_reports(hash_keys)
        .groupBy("dataset", year("date").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *(
                hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
                for name in sketch_cols
            ),
        )
    )
    spans_df = yearly_df.selectExpr(
        "*", "explode(array(format_string('%04d', year), 'all')) AS span"
    )
    return spans_df.groupBy("dataset", "span").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(
            _estimate_distinct_count(hll_union_agg(name)).alias(f"approx_{name}")
            for name in sketch_cols
        ),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count independently of row order and partitioning.

    An unmerged sketch's estimate depends on its insertion history, which the self-union discards.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
