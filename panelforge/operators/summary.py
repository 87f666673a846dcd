"""Summary statistics for sanity-checking a cleaned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

SUMMARY_SCHEMA = (
    "n_rows long, n_entities long, first_date date, last_date date, n_features int"
)


def summarize(
    df: DataFrame, entity_col: str | None = None, n_features: int | None = None
) -> DataFrame:
    """Return one row with the row count, exact entity count, date range and feature count.

    Fields that do not apply are null. An empty table has zero counts and null dates.
    """
    n_entities = count_distinct(entity_col) if entity_col else lit(None).cast("long")
    return df.agg(
        count("*").alias("n_rows"),
        n_entities.alias("n_entities"),
        F.min("date").cast("date").alias("first_date"),
        F.max("date").cast("date").alias("last_date"),
        lit(n_features).cast("int").alias("n_features"),
    )
