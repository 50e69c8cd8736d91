"""Totals per channel and per category over the latest video rows.

Both are plain ``groupBy().agg()`` with partial aggregation, so a channel holding
a large share of all rows is combined inside every map task before the shuffle.
The ratio is a ratio of sums, computed after aggregation.  Categories are named
after aggregation, joining a handful of totals rows to the dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.metrics import like_dislike_ratio
from trendlens.operators.joins import MAX_BROADCAST_ROWS, with_category
from trendlens.schema import TOTAL_COLUMNS


def totals(latest_rows: DataFrame, keys: list, mode: str = "documented") -> DataFrame:
    """Row count, 64-bit sums and the like-dislike ratio of the sums per group."""
    agg = latest_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_videos"),
        F.try_sum("views").alias("total_views"),
        F.try_sum("likes").alias("total_likes"),
        F.try_sum("dislikes").alias("total_dislikes"),
        F.try_sum("comment_count").alias("total_comment_count"),
    )
    return agg.withColumn("like_dislike_ratio", like_dislike_ratio("total_likes", "total_dislikes", mode))


def channel_totals(latest_rows: DataFrame, mode: str = "documented") -> DataFrame:
    """One row per exact ``channel_title`` text (NULL is one group)."""
    return totals(latest_rows, ["channel_title"], mode).select("channel_title", *TOTAL_COLUMNS)


def category_totals(
    latest_rows: DataFrame,
    categories: DataFrame,
    mode: str = "documented",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One row per exact ``category_id`` text, named from the dimension afterwards.

    Two ids sharing a name stay separate rows.
    """
    t = totals(latest_rows, ["category_id"], mode)
    return with_category(t, categories, max_broadcast_rows).select("category_id", "category", *TOTAL_COLUMNS)
