"""Report raw values that parse to null but are not recognized missing-value tokens."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, first, lit, row_number
from pyspark.sql.types import DoubleType, StringType

from panelforge.datasets import METADATA_COLUMNS, Dataset
from panelforge.functions.cells import to_number, to_text
from panelforge.functions.quoting import quoted
from panelforge.operators.cleaning import parse_rows
from panelforge.operators.sparsity import feature_name_at
from panelforge.plans.inputs import Inputs, union_dataset_reports
from panelforge.settings import DEFAULTS, Settings


def unparsed_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten most frequent unparseable values in each numeric or date column."""
    inputs = Inputs(spark, data_dir, settings)
    cells_df = union_dataset_reports(
        lambda dataset: find_unparseable_cells(
            inputs.raw(dataset), inputs.dataset(dataset)
        )
    )
    return most_common_texts(cells_df)


def find_unparseable_cells(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return ``column_name`` and ``cell_text`` for each non-missing value that parses to null.

    Columns are unpivoted first, so each parser appears once in the plan regardless of column count.
    """
    parsers = {
        header: (
            to_number
            if isinstance(field.dataType, DoubleType)
            else dataset.reader(field.name)
        )
        for header, field in zip(raw_df.columns, parse_rows(raw_df, dataset).schema)
        if field.name not in METADATA_COLUMNS
        and not isinstance(field.dataType, StringType)
    }
    casts_sql = ", ".join(f"CAST({quoted(header)} AS STRING)" for header in parsers)
    cells_df = raw_df.selectExpr(
        f"posexplode(array({casts_sql})) AS (place, cell_text)"
    )

    parse_failed = lit(False)
    for parser in dict.fromkeys(parsers.values()):
        positions = [
            pos
            for pos, col_parser in enumerate(parsers.values())
            if col_parser is parser
        ]
        parse_failed |= col("place").isin(positions) & parser("cell_text").isNull()
    return cells_df.filter(
        to_text("cell_text", dataset.missing_tokens).isNotNull() & parse_failed
    ).select(feature_name_at(list(parsers), "place").alias("column_name"), "cell_text")


def most_common_texts(cells_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most frequent values per dataset and column, breaking ties lexically.

    Each column's total is an extra grouping set with a null ``cell_text``. It sorts first, so it
    survives the window group limit that Spark applies before the shuffle. This avoids moving all
    of a column's distinct values into one partition.
    """
    group_keys = ["dataset", "column_name"]
    counts = cells_df.groupingSets(
        [group_keys, [*group_keys, "cell_text"]], *group_keys, "cell_text"
    ).agg(count("*").alias("n_cells"))
    frequency_window = Window.partitionBy(*group_keys).orderBy(
        desc("n_cells"), "cell_text"
    )
    top_values = counts.withColumn("rank", row_number().over(frequency_window)).filter(
        f"rank <= {limit + 1}"
    )
    return top_values.select(
        *group_keys,
        (col("rank") - 1).alias("place"),
        "cell_text",
        "n_cells",
        first("n_cells").over(frequency_window).alias("n_unparsed"),
    ).filter("place > 0")
