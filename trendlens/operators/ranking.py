"""Global top-k and per-group rank.

``top_k``/``bottom_k`` sort with NULLs last and cut at k.  Catalyst plans the
sort-and-limit as ``TakeOrderedAndProject``: each task keeps its own k best rows
and only those are merged, so the cut never gathers the input in one place.
Rows that tie at the cut are resolved by a total order over the remaining
columns, which makes a rerun on the same input choose the same rows.

``top_per_group`` filters ``rank() <= k`` over a window.  Spark turns the filter
into a ``WindowGroupLimit`` on both sides of the shuffle, so a very large group
(a dominant category) is cut to its top rows inside every map task before
anything is exchanged.  SQL RANK keeps ties, so a group may return more than k rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordering(column, descending: bool) -> Column:
    """Sort expression with NULLs after every value in either direction."""
    c = F.col(column) if isinstance(column, str) else column
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def _tiebreak(df: DataFrame, used: list) -> list:
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in used]


def _ranked_cut(df: DataFrame, order: list, used: list, k: int, position_col: str) -> DataFrame:
    full = order + _tiebreak(df, used)
    cut = df.orderBy(*full).limit(k)
    # Numbering happens after the limit, on at most k rows.
    return cut.withColumn(position_col, F.row_number().over(Window.orderBy(*full)))


def top_k(df: DataFrame, metric: str, k: int = 3, position_col: str = "position") -> DataFrame:
    """At most ``k`` rows, highest ``metric`` first, numbered 1..k in ``position_col``."""
    return _ranked_cut(df, [ordering(metric, True)], [metric], k, position_col)


def bottom_k(df: DataFrame, metric: str, k: int = 3, position_col: str = "position") -> DataFrame:
    """At most ``k`` rows, lowest ``metric`` first; NULL metrics come after every value."""
    return _ranked_cut(df, [ordering(metric, False)], [metric], k, position_col)


def top_per_group(df: DataFrame, keys: list, order: list, k: int = 3, rank_col: str = "rank") -> DataFrame:
    """Rows with SQL ``rank() <= k`` within each group of ``keys``.

    ``order`` is a list of ``(column, descending)`` pairs.  A NULL key is a group
    of its own; NULL sort values come last and tie with each other.
    """
    spec = [ordering(c, d) for c, d in order]
    w = Window.partitionBy(*keys).orderBy(*spec) if keys else Window.orderBy(*spec)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
