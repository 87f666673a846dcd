"""Strict parsing of CSV records stored in a string column.

Spark's CSV parser silently repairs misplaced quotes and drops extra fields. Downloads must be
validated before use, so these expressions distinguish malformed records from valid ones.
All quantifiers are possessive, ensuring linear time and constant stack depth on very long records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'


def strip_carriage_return(line: Column) -> Column:
    """Remove a trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def clean_header_line(line: Column) -> Column:
    """Remove the byte-order mark and trailing carriage return from a header line."""
    return strip_carriage_return(regexp_replace(line, "^\ufeff", ""))


def split_record(record: Column, sep: str = ",") -> Column:
    """Split a record into unquoted fields; return null if a quote is unclosed or misplaced."""
    sep_pattern = rf"\u{ord(sep):04x}" if sep != "," else sep
    unquoted_content = rf'[^"{sep_pattern}]*+'
    field_pattern = rf'(?>"{_QUOTED_CONTENT}"|{unquoted_content})'
    extract_pattern = (
        rf'\G"?+((?<="){_QUOTED_CONTENT}|{unquoted_content})"?+{sep_pattern}'
    )
    fields = regexp_extract_all(concat(record, lit(sep)), lit(extract_pattern))
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~record.contains('"'), split(record, sep_pattern)).when(
        record.rlike(rf"^{field_pattern}(?:{sep_pattern}{field_pattern})*+\z"),
        unescaped,
    )
