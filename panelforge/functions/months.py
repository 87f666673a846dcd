"""Calendar months as consecutive integers, for window range frames and gap calculations.

Cleaned dates have four-digit years, so a table with one row per month has at most 120,000 rows and
a table with one row per date has at most 3.7 million, regardless of input size. The library calls
such tables *calendar-bounded*. They are the tables that are safe to broadcast, sort in a single
partition or collect to the driver.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, last_day, lit

from panelforge.functions.quoting import quoted


def month_number(name: str) -> Column:
    """Convert a date column to the number of months since January of year 0."""
    return expr(f"year({quoted(name)}) * 12 + month({quoted(name)}) - 1")


def month_number_of(day: date) -> int:
    """Compute :func:`month_number` for a Python date."""
    return day.year * 12 + day.month - 1


def month_end(month_num: Column) -> Column:
    """Return the month-end date for a month number."""
    epoch = date(1970, 1, 1)
    return last_day(add_months(lit(epoch), month_num - month_number_of(epoch)))
