"""Parsing of CSV downloads stored as two tables: files with their headers, and data lines.

Headers are resolved in Spark, so parsing scales with both file count and file size: lines are
joined to their header, and a single scan handles all layouts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    size,
    when,
)

from panelforge.datasets import DATASETS, ORDER, Dataset
from panelforge.functions.cells import WHITE_SPACE
from panelforge.functions.csv_records import (
    clean_header_line,
    strip_carriage_return,
    split_record,
)
from panelforge.functions.quoting import literal
from panelforge.operators.cleaning import with_pushdown_barrier

SOURCE_LINE = "source_line"


def resolve_file_layouts(
    downloads_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Resolve the header of each file that belongs to one of the ``datasets``.

    ``columns`` lists the resolved names in file order, and is empty for a blank or badly quoted
    header. A file is ``usable`` if it has no ``missing`` required names and no ``colliding`` names.
    """
    headers = split_record(nullif(clean_header_line(col("header_text")), lit("")))
    matched_df = downloads_df.filter(
        col("dataset").isin([dataset.name for dataset in datasets])
    )
    headers_df = matched_df.select(
        "file_id", "dataset", coalesce(headers, array()).alias("headers")
    )
    resolved_df = headers_df.select(
        "file_id",
        "dataset",
        _case_by_dataset(
            {dataset.name: _resolve_headers_sql(dataset) for dataset in datasets}
        ).alias("columns"),
        _case_by_dataset(
            {dataset.name: _string_array_sql(dataset.required) for dataset in datasets}
        ).alias("required"),
    ).withColumn("folded", expr("transform(columns, name -> lower(name))"))
    duplicates_sql = (
        "filter(folded, (name, place) -> array_position(folded, name) <= place)"
    )
    return resolved_df.selectExpr(
        "file_id",
        "dataset",
        "columns",
        "sort_array(array_except(required, columns)) AS missing",
        f"sort_array(array_distinct({duplicates_sql})) AS colliding",
    ).withColumn("usable", expr("size(missing) + size(colliding) = 0"))


def count_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Add counts of non-blank (``n_lines``) and malformed (``n_malformed``) lines to each layout.

    Lines are pre-aggregated by field count, so a very large file shuffles no more data than a
    small one.
    """
    field_counts_df = (
        _drop_blank_lines(lines_df)
        .groupBy("file_id", array_size(_parse_fields()).alias("n_fields"))
        .count()
    )
    malformed_count = when(_is_malformed(col("n_fields")), col("count"))
    return (
        layouts_df.join(field_counts_df, "file_id", "left")
        .groupBy(*layouts_df.columns)
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("n_lines"),
            coalesce(F.sum(malformed_count), lit(0)).alias("n_malformed"),
        )
    )


def split_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse non-blank lines of files in ``layouts_df`` into ``fields`` and a ``malformed`` flag.

    Add a broadcast hint to ``layouts_df`` if it is known to be small. Otherwise the lines are
    shuffled by file, and Spark splits the skewed partitions of very large files.
    """
    joined_df = _drop_blank_lines(lines_df).join(layouts_df, "file_id")
    parsed_df = joined_df.select(
        "*", with_pushdown_barrier([_parse_fields().alias("fields")])
    )
    return parsed_df.withColumn("malformed", _is_malformed(array_size("fields")))


def read_cells(
    lines_df: DataFrame, layouts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extract ``columns`` as strings from each well-formed line, with nulls for missing fields.

    ``source_line`` is a struct of ``file_id`` and the line's ``ord``; later lines sort higher.
    """
    positions_sql = f"transform({_string_array_sql(columns)}, name -> int(array_position(columns, name)) - 1)"
    valid_df = split_lines(
        lines_df, layouts_df.withColumn("places", expr(positions_sql))
    ).filter("NOT malformed")
    field_exprs = [f"get(fields, places[{index}])" for index in range(len(columns))]
    return valid_df.selectExpr(f"struct(file_id, {ORDER})", *field_exprs).toDF(
        SOURCE_LINE, *columns
    )


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.select("file_id", ORDER, "line_text").filter(
        ~col("line_text").isin("", "\r")
    )


def _parse_fields() -> Column:
    return split_record(strip_carriage_return(col("line_text")))


def _is_malformed(n_fields: Column) -> Column:
    """Check whether a line has invalid quoting or more fields than its header."""
    return n_fields.isNull() | (n_fields > size("columns"))


def _resolve_headers_sql(dataset: Dataset) -> str:
    """Build SQL that normalizes the ``headers`` array as ``with_clean_headers`` does a schema."""
    trimmed = f"btrim(header, {literal(WHITE_SPACE)})"
    lookup_key = f"translate(lower({trimmed}), ' _', '')"
    aliases = ", ".join(
        literal(text) for pair in dataset.aliases.items() for text in pair
    )
    fallback = lookup_key if dataset.has_features else trimmed
    return f"transform(headers, header -> nvl(try_element_at(map({aliases}), {lookup_key}), {fallback}))"


def _string_array_sql(values: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def _case_by_dataset(expressions: Mapping[str, str]) -> Column:
    branches = " ".join(
        f"WHEN {literal(name)} THEN {sql}" for name, sql in expressions.items()
    )
    return expr(f"CASE dataset {branches} END")
