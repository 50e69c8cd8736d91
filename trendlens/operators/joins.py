"""Dimension joins.

The category dimension is tiny, but nothing is broadcast on faith: the side is
counted up to a row bound first and only hinted for broadcast when it is under
that bound.  A larger dimension falls back to a shuffled join, which adaptive
execution can still turn into a broadcast at run time from measured sizes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is hinted for broadcast.  A two-column text
# dimension of this many rows stays in the low megabytes.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the
    side turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_category(df: DataFrame, categories: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join on exact ``category_id`` text; unknown or NULL ids get a NULL ``category``.

    Category ids are unique in the dimension, so the join never multiplies rows.
    """
    dim = categories.select(F.col("category_id"), F.col("category"))
    return df.join(broadcast_if_bounded(dim, max_rows), on="category_id", how="left")
