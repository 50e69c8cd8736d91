"""A document for each channel: its totals, categories, months and best videos, in a store by name.

Everything is summed per channel first, so a document's lists are as long as its categories, its
months and its best videos are many, however many videos the channel has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.joins import with_category
from trendlens.operators.ranking import top_per_group
from trendlens.plans import merge
from trendlens.plans.insights import DEFAULT_K, InsightInputs
from trendlens.schema import TOTAL_COLUMNS

NAME = "channel_title"
DOCUMENT_SCHEMA = (
    f"{NAME} string, total_videos bigint, total_views bigint, total_likes bigint, total_dislikes bigint, "
    "total_comment_count bigint, like_dislike_ratio double, "
    "categories array<struct<category_id:string,category:string,total_videos:bigint,total_views:bigint>>, "
    "months array<struct<year:int,month:int,total_videos:bigint,total_views:bigint>>, "
    "top_videos array<struct<rank:int,video_id:string,title:string,views:bigint>>"
)


def _counted(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(NAME, *keys).agg(F.count("*").alias("total_videos"), F.try_sum("views").alias("total_views"))


def _listed(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """One sorted list for each channel; nulls come first."""
    entries: Column = F.sort_array(F.collect_list(F.struct(*columns)))
    return rows.groupBy(NAME).agg(entries.alias(name))


def build_channel_documents(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """The document of every named channel; names that differ in case or blanks are different channels.

    ``top_videos`` has all latest rows of rank ``k`` or better by views, ties and repeated rows included.
    """
    named = F.col(NAME).isNotNull()
    overall, sums = inputs.overall.where(named), ("total_videos", "total_views")
    categories = with_category(_counted(overall, "category_id"), inputs.categories)
    months = _counted(inputs.monthly.where(named), "year", "month")
    best = top_per_group(overall.select(NAME, "video_id", "title", "views"), [NAME], [("views", True)], k)
    return (
        inputs.channels.where(named)
        .select(NAME, *TOTAL_COLUMNS)
        .join(_listed(categories, "categories", "category_id", "category", *sums), NAME)
        .join(_listed(months, "months", "year", "month", *sums), NAME)
        .join(_listed(best, "top_videos", "rank", "video_id", "title", "views"), NAME)
    )


def publish_channels(spark: SparkSession, store_path: str, documents: DataFrame, buckets: int | None = None) -> int:
    """Put documents into the store as its next version: each replaces the one of its channel, all others stay."""

    def replace(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.join(new.select(NAME), NAME, "left_anti").unionByName(new)

    return merge.upsert(spark, store_path, documents, NAME, replace, DOCUMENT_SCHEMA, buckets)


def read_channels(spark: SparkSession, store_path: str, channel: str | None = None) -> DataFrame:
    """All stored documents, or the one of a channel, which is looked for in its bucket alone."""
    found = merge.read_table(spark, store_path, DOCUMENT_SCHEMA, NAME, channel)
    return found if channel is None else found.where(F.col(NAME) == channel)
