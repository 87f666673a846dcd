"""Vector operations on arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_prepend,
    array_repeat,
    concat,
    flatten,
    lit,
    sqrt,
    zip_with,
)


def densify(
    indices: Column, values: Column, size: Column, fill: float | None
) -> Column:
    """Convert a sparse vector to a dense array of length ``size``, filling gaps with ``fill``.

    ``indices`` are the ascending, one-based positions of ``values``. Gaps are filled run by run
    because looking up every index would take quadratic time.
    """
    prev_indices = F.slice(array_prepend(indices, 0), 1, F.size(indices))
    gaps = zip_with(
        indices, prev_indices, lambda index, prev_index: index - prev_index - 1
    )
    filler = lit(fill).cast("double")
    runs = zip_with(
        gaps, values, lambda gap, v: array_append(array_repeat(filler, gap), v)
    )
    return concat(flatten(runs), array_repeat(filler, size - array_max(indices)))


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
