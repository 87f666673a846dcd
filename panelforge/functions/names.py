"""Sanitize free text for use in column and directory names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lower,
    regexp_replace,
    sha2,
    substring,
    when,
)

_SAFE_NAME_PATTERN = r"^(?!date\z)(?!.*__)[a-z][a-z0-9_]{0,59}\z"


def safe_name(text: Column) -> Column:
    """Convert text to a short, deterministic, collision-resistant lowercase ASCII name.

    Safe names are unchanged. Anything else becomes a readable slug plus a hash of the full text, so
    ``Value``, ``value`` and ``value `` stay distinct even where case or padding is ignored.
    """
    slug = substring(regexp_replace(lower(text), "[^a-z0-9]+", "_"), 1, 40)
    digest = substring(sha2(text, 256), 1, 16)
    return when(text.rlike(_SAFE_NAME_PATTERN), text).otherwise(
        concat_ws("__", slug, digest)
    )
