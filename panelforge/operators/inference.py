"""Inferring the types of text columns from all of their cells."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from panelforge.functions import cells
from panelforge.functions.quoting import quoted


class TypeCounts(NamedTuple):
    n_present: int = 0
    n_numbers: int = 0
    n_integers: int = 0

    @property
    def inferred_type(self) -> str:
        """One unreadable cell makes a column text. Missing cells have no say."""
        if self.n_numbers < self.n_present:
            return "string"
        return "bigint" if 0 < self.n_integers == self.n_present else "double"


def collect_type_counts(
    raw: DataFrame, names: Sequence[str], missing: Sequence[str] = cells.MISSING_TOKENS
) -> dict[str, TypeCounts]:
    """Count the cells of these columns in one pass, stacked so that the plan stays small."""
    texts = ", ".join(f"string({quoted(name)})" for name in names)
    stacked = raw.selectExpr(
        f"posexplode(CAST(array({texts}) AS ARRAY<STRING>)) AS (place, cell)"
    )
    present = stacked.filter(cells.to_text("cell", missing).isNotNull())
    counts = present.groupBy("place").agg(
        count("*"), count(cells.to_number("cell")), count(cells.to_whole_number("cell"))
    )
    found = {place: TypeCounts(*numbers) for place, *numbers in counts.collect()}
    return {name: found.get(place, TypeCounts()) for place, name in enumerate(names)}
