"""Validate overlapping extracts and load them into one table, keeping the latest row per key."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    when,
)

from panelforge.datasets import FACTORS, FUNDAMENTALS, ORDER, STOCKS, Dataset
from panelforge.functions.quoting import quoted
from panelforge.operators.cleaning import convert_cells, is_valid, keep_latest
from panelforge.operators.sparsity import measure_coverage, melt
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.downloads import (
    SOURCE_LINE,
    count_lines,
    resolve_file_layouts,
    read_cells,
    split_lines,
)
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import output_path

log = logging.getLogger(__name__)

FILES_TABLE = "extract_files"
LINES_TABLE = "extract_lines"

# Headers are broadcast within these limits to avoid shuffling the lines by file.
MAX_BROADCAST_FILES = 10_000
MAX_BROADCAST_HEADER_BYTES = 8 * 2**20


def check_extract_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each extract's resolved header, whether it is usable, and its malformed line count.

    An invalid file never aborts the check, and its lines are still counted.
    """
    inputs = Inputs(spark, data_dir, settings)
    layouts_df = resolve_file_layouts(inputs.table(FILES_TABLE))
    return count_lines(inputs.table(LINES_TABLE), layouts_df).selectExpr(
        "file_id",
        "dataset",
        "size(columns) AS n_columns",
        "array_join(columns, '|') AS resolved_columns",
        "array_join(missing, '|') AS missing_columns",
        "array_join(colliding, '|') AS colliding_columns",
        "usable",
        "n_lines",
        "n_malformed",
    )


def load_stock_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the stock extracts into one typed table, recording each row's source file and line.

    Extracts are partial, so the minimum history filter is not applied.
    """
    loader = ExtractLoader(Inputs(spark, data_dir, settings), STOCKS, output_dir)
    return loader.save(loader.valid_lines(STOCKS.field_names))


def load_factor_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the factor extracts into one returns table, recording each row's source file and line."""
    loader = ExtractLoader(Inputs(spark, data_dir, settings), FACTORS, output_dir)
    return loader.save(loader.valid_lines(FACTORS.field_names))


def load_fundamentals_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the fundamentals extracts into one table, dropping features that are too sparse.

    The saved table is in wide format. The returned DataFrame is in long format, with one row per
    report and retained feature, so that its schema does not depend on the extracts.
    """
    loader = ExtractLoader(Inputs(spark, data_dir, settings), FUNDAMENTALS, output_dir)
    id_cols = FUNDAMENTALS.field_names
    features = [name for name in loader.column_names() if name not in id_cols]
    valid_df = loader.valid_lines([*id_cols, *features])
    retained_features = measure_coverage(valid_df, features).kept(
        settings.max_missing_share
    )
    wide_df = loader.save(
        valid_df.selectExpr(SOURCE_LINE, *map(quoted, [*id_cols, *retained_features]))
    )
    return melt(wide_df, [*id_cols, "file_id"], retained_features).select(
        "cusip",
        "date",
        "feature",
        "feature_value",
        "ticker",
        "company_name",
        "gvkey",
        "file_id",
    )


class ExtractLoader:
    """Loads one dataset's extracts into an output directory with three tables.

    ``files`` records whether each extract was rejected and why, ``malformed_lines`` quarantines
    unparseable lines from usable files, and ``rows`` holds the loaded data.
    """

    def __init__(
        self, inputs: Inputs, dataset: Dataset, output_dir: str | None
    ) -> None:
        self._dataset = dataset.configured(inputs.settings)
        self._folder = output_path(inputs.spark, output_dir, f"{dataset.name}_extracts")
        self._lines = inputs.table(LINES_TABLE)
        self._layouts = self._admit(
            resolve_file_layouts(inputs.table(FILES_TABLE), [dataset])
        )

    def column_names(self) -> list[str]:
        """Collect the distinct column names of all usable files to the driver to build the schema."""
        names_df = self._layouts.select(explode("columns").alias("name"))
        return sorted(names_df.agg(collect_set("name")).first()[0])

    def valid_lines(self, columns: Sequence[str]) -> DataFrame:
        """Parse and cast ``columns``, returning all valid rows, including duplicates."""
        cells_df = read_cells(self._lines, self._layouts, columns)
        return convert_cells(cells_df, self._dataset, [SOURCE_LINE]).filter(
            is_valid(self._dataset)
        )

    def save(self, valid_df: DataFrame) -> DataFrame:
        """Quarantine malformed lines and save the latest row per key from ``valid_df``."""
        malformed_df = split_lines(self._lines, self._layouts).filter("malformed")
        self._save(
            malformed_df.select("file_id", ORDER, "line_text"), "malformed_lines"
        )
        data_cols = [quoted(name) for name in valid_df.columns if name != SOURCE_LINE]
        latest_df = keep_latest(valid_df, self._dataset.keys, [SOURCE_LINE])
        # Avoid a name collision when an extract has a feature called ``ord``.
        line_number_col = f"line_{ORDER}" if ORDER in valid_df.columns else ORDER
        lineage_cols = (
            f"{SOURCE_LINE}.file_id",
            f"{SOURCE_LINE}.{ORDER} AS {line_number_col}",
        )
        return self._save(latest_df.selectExpr(*data_cols, *lineage_cols), "rows")

    def _admit(self, layouts_df: DataFrame) -> DataFrame:
        """Save each file's validation result and return the layouts of the usable files."""
        reasons = [
            expr(
                f"IF(size({issue}) > 0, '{issue} columns: ' || array_join({issue}, ', '), NULL)"
            )
            for issue in ("missing", "colliding")
        ]
        rejection_reason = when(~col("usable"), concat_ws("; ", *reasons))
        validation_df = self._save(
            layouts_df.withColumn("refused_because", rejection_reason), "files"
        )
        n_rejected, n_files, n_bytes = validation_df.selectExpr(
            "count_if(NOT usable)",
            "count(*)",
            "nvl(sum(octet_length(to_json(columns))), 0)",
        ).first()
        if n_rejected:
            log.warning(
                "Refused %d downloads; %s/files says why", n_rejected, self._folder
            )
        usable_df = validation_df.filter("usable").select("file_id", "columns")
        is_small = (
            n_files <= MAX_BROADCAST_FILES and n_bytes <= MAX_BROADCAST_HEADER_BYTES
        )
        return broadcast(usable_df) if is_small else usable_df

    def _save(self, rows: DataFrame, name: str) -> DataFrame:
        return save_table(rows, files.join(self._folder, name))
