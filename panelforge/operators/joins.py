"""Join helpers that handle growing tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_GROUPS = 1_000


def broadcast_if_small(
    df: DataFrame, n_rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    Triggers a count unless ``n_rows`` provides an upper bound on the row count.
    """
    is_small = (df.count() if n_rows is None else n_rows) <= max_rows
    return broadcast(df) if is_small else df


def join_skewed_groups(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    size_col: str,
    max_hot_groups: int = MAX_HOT_GROUPS,
) -> DataFrame:
    """Inner-join a skewed DataFrame to ``groups_df``, which has one row per join key.

    The ``max_hot_groups`` largest groups by ``size_col`` use a broadcast join to avoid shuffling
    their rows. Each remaining group then holds at most ``1 / max_hot_groups`` of all rows. Both
    inputs are scanned twice, so they should be cheap to read.
    """
    join_keys = list(join_keys)
    hot_groups_df = groups_df.orderBy(desc(size_col), *join_keys).limit(max_hot_groups)
    remaining_df = df.join(
        broadcast(hot_groups_df.select(*join_keys)), join_keys, "left_anti"
    )
    return df.join(broadcast(hot_groups_df), join_keys).unionByName(
        remaining_df.join(groups_df, join_keys)
    )
