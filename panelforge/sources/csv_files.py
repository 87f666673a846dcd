"""Strict, splittable reader for CSV files with headers, including multiline quoted fields.

Spark's built-in CSV reader drops extra fields, and either splits a record at a quoted line break or
reads each file in a single task. This reader loads files as lines. A line with an odd number of
quotes opens or closes a multiline record, so a running count of those groups lines into records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    decode,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from panelforge.datasets import ORDER
from panelforge.functions.csv_records import (
    clean_header_line,
    strip_carriage_return,
    split_record,
)
from panelforge.operators.headers import HeaderError
from panelforge.sources import files
from panelforge.sources.scratch import materialize

# A quote spanning more lines than this is treated as unclosed, and those lines as malformed.
MAX_LINES_PER_RECORD = 10_000


@dataclass(frozen=True)
class CsvRecords:
    """Parsed ``headers`` and all non-blank records, with columns ``ord``, ``text`` and ``fields``.

    ``ord`` sorts records in file order. ``fields`` is null for malformed records: those with more
    fields than headers, or with an unclosed or misplaced quote.
    """

    headers: list[str]
    records: DataFrame

    def table(self, skip_malformed: bool = False) -> DataFrame:
        """Return one string column per header, with nulls for empty or missing trailing fields.

        Malformed records raise an error when read, unless ``skip_malformed`` is set. If the file
        has its own ``ord`` column, it is used instead of file order.
        """
        if skip_malformed:
            valid_df = self.records.filter("fields IS NOT NULL")
        else:
            error_message_sql = f"'Malformed CSV record in ' || {ORDER}.file_path || ': ' || left(text, 200)"
            valid_df = self.records.withColumn(
                "fields", expr(f"nvl(fields, raise_error({error_message_sql}))")
            )
        field_exprs = [
            f"nullif(get(fields, {index}), '')" for index in range(len(self.headers))
        ]
        if ORDER in self.headers:
            df = valid_df.selectExpr(*field_exprs).toDF(*self.headers)
            return df.withColumn(ORDER, col(ORDER).cast("long"))
        return valid_df.selectExpr(*field_exprs, ORDER).toDF(*self.headers, ORDER)


def read_records(
    spark: SparkSession, *paths: str, sep: str = ",", encoding: str | None = None
) -> CsvRecords:
    """Read files or directories that share a header. Runs an eager scan to check their quoting."""
    if len(sep) != 1:
        raise ValueError(f"The separator must be one character, not {sep!r}")
    # Splits are not numbered in file order, so the row ID only orders rows within a split.
    row_id = monotonically_increasing_id().alias("row")
    text = decode(col("value").cast("binary"), encoding) if encoding else col("value")
    records_df = files.load(
        spark.read.option("lineSep", "\n"), *paths, file_format="text"
    ).select(
        struct("_metadata.file_path", "_metadata.file_block_start", row_id).alias(
            ORDER
        ),
        text.alias("text"),
        lit(False).alias("is_unclosed"),
    )
    header_rows = _sample_distinct_headers(records_df, sep)
    if any(row.has_open_quotes for row in header_rows):
        records_df = materialize(
            _merge_multiline_records(materialize(records_df, "lines")), "records"
        )
        header_rows = _sample_distinct_headers(records_df, sep)
    if len(header_rows) > 1 or any(row.headers is None for row in header_rows):
        example_paths = [row.file_path for row in header_rows]
        raise HeaderError(
            f"A header does not conform to CSV or to the others: see {example_paths}"
        )

    headers = header_rows[0].headers if header_rows else []
    non_blank_df = records_df.withColumn(
        "text", strip_carriage_return(col("text"))
    ).filter("text <> ''")
    parsed_df = non_blank_df.select(
        "*", explode(array(split_record(col("text"), sep))).alias("all")
    )
    is_valid = ~col("is_unclosed") & (size("all") <= len(headers))
    data_df = parsed_df.filter(
        ~col("all").eqNullSafe(lit(headers).cast("array<string>"))
    )
    return CsvRecords(
        [header or f"unnamed{index}" for index, header in enumerate(headers)],
        data_df.select(ORDER, "text", when(is_valid, col("all")).alias("fields")),
    )


def _has_odd_quotes() -> Column:
    return (octet_length("text") - octet_length(replace("text", lit('"')))) % 2 == 1


def _sample_distinct_headers(records_df: DataFrame, sep: str) -> list:
    """Collect up to two distinct headers, each with an example file path."""
    by_file = records_df.filter(~col("text").isin("", "\r")).groupBy(
        f"{ORDER}.file_path"
    )
    first_lines_df = by_file.agg(
        min_by("text", ORDER).alias("text"), F.max(_has_odd_quotes()).alias("is_open")
    )
    headers = split_record(clean_header_line(col("text")), sep).alias("headers")
    distinct_headers_df = first_lines_df.groupBy(headers).agg(
        F.min("file_path").alias("file_path"), F.max("is_open").alias("has_open_quotes")
    )
    return distinct_headers_df.limit(2).collect()


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines from an opening quote through its closing quote into one record."""
    lines_df = lines_df.select(
        "*", f"{ORDER}.*", _has_odd_quotes().cast("int").alias("odd")
    )
    split_keys = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    splits_df = lines_df.groupBy(*split_keys).agg(F.sum("odd").alias("n"))
    splits_df = splits_df.select(
        *split_keys, (F.sum("n").over(file_window) - col("n")).alias("before")
    )
    running_count = col("before") + F.sum("odd").over(
        Window.partitionBy(*split_keys).orderBy("row")
    )
    counted_df = lines_df.join(splits_df, split_keys).withColumn(
        "so_far", running_count
    )
    is_multiline = expr("odd = 1 OR so_far % 2 = 1")

    record_keys = ["file_path", "record"]
    multiline_df = counted_df.filter(is_multiline).withColumn(
        "record", expr("(so_far + 1) div 2")
    )
    is_closed = (F.sum("odd") == 2) & (count("*") <= MAX_LINES_PER_RECORD)
    multiline_df = multiline_df.join(
        multiline_df.groupBy(*record_keys).agg(is_closed.alias("is_closed")),
        record_keys,
    )
    text = array_join(sort_array(collect_list(struct(ORDER, "text")))["text"], "\n")
    merged_df = (
        multiline_df.filter("is_closed")
        .groupBy(*record_keys)
        .agg(F.min(ORDER), text, lit(False))
    )
    unclosed_df = multiline_df.filter("NOT is_closed").select(ORDER, "text", lit(True))
    single_line_df = counted_df.filter(~is_multiline).select(
        ORDER, "text", "is_unclosed"
    )
    return single_line_df.union(merged_df.drop(*record_keys)).union(unclosed_df)
