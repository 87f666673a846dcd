"""Lenient parsers for raw string columns.

Every parser takes a column name and returns null for unparseable values, never an error, NaN or
infinity, regardless of ANSI mode. The expressions are built as SQL strings so that a file with
hundreds of columns needs only one JVM call per column.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lower, regexp_extract, when

from panelforge.functions.quoting import literal, quoted

# Strings treated as null in input files: the default NA tokens of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

ISO_FORMAT = "yyyy-M-d"
MONTH_FIRST_FORMATS = (ISO_FORMAT, "yyyy/M/d", "yyyyMMdd", "yyyy-MM", "M/d/yyyy")
DAY_FIRST_FORMATS = ("d/M/yyyy", ISO_FORMAT, "yyyy/M/d", "yyyyMMdd", "yyyy-MM")

_PADDING = r"\p{IsWhite_Space}*+"
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_INTEGER = r"[+-]?+(?=\d)0*+\d{0,19}+"
_DATE_PARTS = {
    "yyyy": r"((?!0000)\d{4})",
    "MM": r"(\d\d)",
    "M": r"(\d\d?)",
    "dd": r"(\d\d)",
    "d": r"(\d\d?)",
    "MMM": "([A-Za-z]{3})",
}
_TIME_PARTS = {"HH": r"(?:[01]\d|2[0-3])", "mm": r"[0-5]\d", "ss": r"[0-5]\d"}
_MONTH_NAMES = literal("jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec")

# Fast path: nearly all values match one of these patterns and can be cast directly.
_PLAIN_DECIMAL = literal(r"^-?+\d{1,99}+\.?+\d{0,99}+\z")
_PLAIN_INTEGER = literal(r"^\d{1,15}+\z")
_PLAIN_DATE = literal(r"^[12]\d{3}-\d\d-\d\d\z")


def to_text(name: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return the string unchanged, or null if it exactly matches a ``missing`` token."""
    return F.expr(_text_sql(name, missing))


def to_trimmed_text(name: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Like :func:`to_text`, but trimmed; whitespace-only values become empty strings."""
    return F.expr(_trimmed_sql(_text_sql(name, missing)))


def to_identifier(name: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return a trimmed string key, or null if it is empty or ``nan`` (case-insensitive)."""
    text = to_trimmed_text(name, missing)
    return when(~lower(text).isin("", "nan"), text)


# Parsers whose result depends on the missing-value tokens.
TEXT_PARSERS = (to_text, to_trimmed_text, to_identifier)


def trim_to_null(name: str) -> Column:
    """Trim surrounding whitespace and convert empty strings to null."""
    return F.expr(f"nullif({_trimmed_sql(_cast_string_sql(name))}, '')")


def to_number(name: str) -> Column:
    """Parse a finite double, allowing surrounding whitespace, a sign, decimal point and exponent.

    A plain cast would also accept ``1d``, ``0x1p3``, ``NaN`` and ``inf``.
    """
    return F.expr(_number_sql(name))


def to_unsigned_number(name: str) -> Column:
    """Parse the absolute value, for prices where a minus sign only flags a quote with no trade."""
    return F.expr(f"abs({_number_sql(name)})")


def to_integer(name: str) -> Column:
    """Parse a number and truncate it toward zero; return null on 64-bit overflow."""
    cell = _cast_string_sql(name)
    # The cast clamps 2 ** 63 to the maximum long, which no in-range double truncates to.
    truncated = f"nullif(try_cast({_decimal_sql(name)} AS BIGINT), {2**63 - 1})"
    return F.expr(
        f"IF({cell} RLIKE {_PLAIN_INTEGER}, try_cast({cell} AS BIGINT), {truncated})"
    )


def to_whole_number(name: str) -> Column:
    """Parse an exact integer with optional padding and sign; return null on 64-bit overflow."""
    cell = _cast_string_sql(name)
    # A failed cast throws and catches an exception internally, so filter out non-integers first.
    integer_pattern = literal(rf"^{_PADDING}{_INTEGER}{_PADDING}\z")
    return F.expr(f"""try_cast(CASE WHEN {cell} RLIKE {_PLAIN_INTEGER} THEN {cell}
        WHEN {cell} RLIKE {integer_pattern} THEN {_trimmed_sql(cell)} END AS BIGINT)""")


def to_date(name: str, formats: Sequence[str] = MONTH_FIRST_FORMATS) -> Column:
    """Parse a valid date using the first match in ``formats``, ignoring any time component.

    Formats consist of ``yyyy``, ``MMM`` (English month name), ``MM``, ``M``, ``dd``, ``d`` and
    separators. The day defaults to the first of the month. A column may mix formats.
    """
    return F.expr(_date_sql(name, formats))


def to_day_first_date(name: str) -> Column:
    """Like :func:`to_date`, but parses ``03/04/2020`` as 3 April."""
    return to_date(name, DAY_FIRST_FORMATS)


def to_timestamp(name: str, formats: Sequence[str] = MONTH_FIRST_FORMATS) -> Column:
    """Like :func:`to_date`, but keeps the time of day, without a time zone."""
    time_sql = f"regexp_extract({_trimmed_sql(_cast_string_sql(name))}, '[ T].*', 0)"
    date_sql = f"CAST({_date_sql(name, formats)} AS STRING)"
    return F.expr(f"try_cast({date_sql} || {time_sql} AS TIMESTAMP_NTZ)")


def to_custom_date(
    name: str,
    usual: Callable[[str], Column],
    formats: Sequence[str],
    times: Sequence[str],
) -> Column:
    """Parse a date with the default parser ``usual``, falling back to each of ``formats``.

    If ``times`` is given (formats made of ``HH``, ``mm``, ``ss`` and colons), return a timestamp
    without a time zone. Any suffix after the date must then be a space or T plus a matching time.
    """
    parsed_date = coalesce(usual(name), *(to_date(name, [fmt]) for fmt in formats))
    if not times:
        return parsed_date
    if not {part for fmt in times for part in fmt.split(":")} <= _TIME_PARTS.keys():
        raise ValueError(f"A time format is made of HH, mm, ss and colons: {times}")
    time_pattern = "|".join(
        ":".join(map(_TIME_PARTS.get, fmt.split(":"))) for fmt in times
    )
    suffix = regexp_extract(
        F.expr(_trimmed_sql(_cast_string_sql(name))), r"(?s)(?<=\d)[ T].*", 0
    )
    timestamp = concat(parsed_date.cast("string"), suffix).try_cast("timestamp_ntz")
    return when(suffix.rlike(rf"^(?:[ T](?:{time_pattern}))?\z"), timestamp)


# Parsers for declared and inferred types. The caller handles missing-value tokens.
PARSERS_BY_TYPE = {
    "string": partial(to_text, missing=()),
    "bigint": to_whole_number,
    "double": to_number,
    "date": to_date,
}


def _cast_string_sql(name: str) -> str:
    return f"CAST({quoted(name)} AS STRING)"


def _trimmed_sql(expr: str) -> str:
    return f"btrim({expr}, {literal(WHITE_SPACE)})"


def _text_sql(name: str, missing: Sequence[str]) -> str:
    cell = _cast_string_sql(name)
    if not missing:
        return cell
    return f"IF({cell} IN ({', '.join(map(literal, missing))}), NULL, {cell})"


def _decimal_sql(name: str) -> str:
    """Build SQL that casts a decimal string to a double; overflow yields infinity."""
    cell = _cast_string_sql(name)
    decimal_pattern = literal(rf"^{_PADDING}{_DECIMAL}{_PADDING}\z")
    return f"""try_cast(CASE WHEN {cell} RLIKE {_PLAIN_DECIMAL} THEN {cell}
        WHEN {cell} RLIKE {decimal_pattern} THEN {_trimmed_sql(cell)} END AS DOUBLE)"""


def _number_sql(name: str) -> str:
    # Infinity times zero is NaN. Unlike a CASE, this lets Spark evaluate the value once in a
    # separate method, keeping the generated code for wide files small enough to JIT-compile.
    value = _decimal_sql(name)
    return f"nanvl({value} + {value} * 0, NULL)"


def _date_sql(name: str, formats: Sequence[str]) -> str:
    cell = _cast_string_sql(name)
    pattern, replacement = _iso_rewrite(formats)
    rewritten = f"regexp_replace({cell}, {literal(pattern)}, {literal(replacement)})"
    iso_text = f"trim(TRAILING '-' FROM {rewritten})"
    if any("MMM" in date_format for date_format in formats):
        month = f"find_in_set(lower(regexp_extract({iso_text}, '[A-Za-z]+', 0)), {_MONTH_NAMES})"
        iso_text = f"regexp_replace({iso_text}, '[A-Za-z]+', string({month}))"
    if ISO_FORMAT in formats:
        iso_text = f"IF({cell} RLIKE {_PLAIN_DATE}, {cell}, {iso_text})"
    return f"try_cast({iso_text} AS DATE)"


def _iso_rewrite(formats: Sequence[str]) -> tuple[str, str]:
    """Build one regex and replacement that normalize any of ``formats`` to year-month-day.

    Capture groups of unmatched formats are empty, so each date part in the replacement can
    reference its group from every format. Input that matches no format is reduced to dashes.
    """
    group_refs = {"y": "", "M": "", "d": ""}
    format_patterns = []
    n_groups = 0
    for date_format in formats:
        tokens = re.split("(yyyy|M{1,3}|dd?)", date_format)
        parts = tokens[1::2]
        if sorted(part[0] for part in parts) not in (["M", "y"], ["M", "d", "y"]):
            raise ValueError(
                f"A date format needs yyyy, M and at most one d: {date_format!r}"
            )
        for part in parts:
            n_groups += 1
            group_refs[part[0]] += f"${n_groups}"
        format_patterns.append(
            "".join(_DATE_PARTS.get(tok, re.escape(tok)) for tok in tokens)
        )
    pattern = (
        rf"(?s)^{_PADDING}(?:{'|'.join(format_patterns)})(?:[ T].*|{_PADDING})\z|^.+"
    )
    return pattern, "-".join(group_refs.values())
