"""Extract the URL components used to group pages into sites."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract

_URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"
)


def host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    return lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def top_folder(url: Column) -> Column:
    """Return the first directory in the path, or an empty string for a root-level page."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)
