"""Ingest vendor files with non-standard formats or column types."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from panelforge.datasets import METADATA_COLUMNS, DATASETS, Dataset
from panelforge.functions import cells
from panelforge.functions.quoting import quoted
from panelforge.operators.inference import collect_type_counts
from panelforge.plans.inputs import Inputs
from panelforge.plans.parallel import run_in_parallel
from panelforge.plans.preparation.tables import clean_stock_panel
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.literals import literal_table
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import output_path

_TYPE_REPORT_SCHEMA = (
    "dataset string, column_name string, inferred_type string, "
    "n_present long, n_numbers long, n_integers long"
)


def clean_vendor_stock_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the stock panel from a file with European dates, times of day and "NA" as a ticker.

    Wraps ``clean_stock_panel``, applying a preset to input settings left at their defaults.
    Industry codes and market caps are parsed as doubles. The result has separate ``date`` and
    ``time_of_day`` columns.
    """
    preset = {
        "date_formats": ("d/M/yyyy", "d-MMM-yyyy"),
        "time_formats": ("HH:mm:ss",),
        "missing_tokens": tuple(
            token for token in cells.MISSING_TOKENS if token != "NA"
        ),
        "column_types": dict.fromkeys(("siccd", "naics", "mthcap"), "double"),
    }
    defaulted_fields = [
        name for name in preset if getattr(settings, name) == getattr(DEFAULTS, name)
    ]
    settings = replace(settings, **{name: preset[name] for name in defaulted_fields})
    panel = clean_stock_panel(spark, data_dir, output_dir, settings)
    columns = list(map(quoted, panel.columns))
    date_idx = panel.columns.index("date")
    columns[date_idx : date_idx + 1] = (
        "date(date) AS date",
        "right(string(date), 8) AS time_of_day",
    )
    return panel.selectExpr(*columns)


def infer_column_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Infer each raw column's type from all its values, and save the files with those types."""
    inputs = Inputs(spark, data_dir, settings)
    typed_dir = output_path(spark, output_dir, "typed_inputs")
    missing_tokens = settings.missing_tokens

    def save_typed_dataset(dataset: Dataset) -> list[tuple]:
        raw_df = inputs.raw(dataset)
        type_counts = collect_type_counts(
            raw_df,
            [name for name in raw_df.columns if name not in METADATA_COLUMNS],
            missing_tokens,
        )
        typed_cols = {
            name: when(
                cells.to_text(name, missing_tokens).isNotNull(),
                cells.PARSERS_BY_TYPE[counts.inferred_type](name),
            )
            for name, counts in type_counts.items()
        }
        save_table(
            raw_df.withColumns(typed_cols),
            files.join(typed_dir, f"{dataset.table}.parquet"),
        )
        return [
            (dataset.name, name, counts.inferred_type, *counts)
            for name, counts in type_counts.items()
        ]

    reports = run_in_parallel(spark, DATASETS, save_typed_dataset).values()
    return literal_table(
        spark, [row for report in reports for row in report], _TYPE_REPORT_SCHEMA
    )
