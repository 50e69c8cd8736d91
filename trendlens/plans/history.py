"""A clean history of the lake: one row for each video and trending day.

The lake holds repeated rows, days that were scraped again, and ids that a
spreadsheet mangled.  The history repairs the ids, merges what belongs together by a rule
for each column that gives the same result in any order, and sets aside what has no
id or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.joins import with_category
from trendlens.operators.prepare import normalize
from trendlens.schema import COUNTER_COLUMNS, RAW_COLUMNS, TYPED_COLUMNS
from trendlens.session import run_together

MANGLED_ID = "#NAME?"
HISTORY_COLUMNS = [*TYPED_COLUMNS, "rows"]
_KEY = ["video_id", "trending_date"]


def repaired_id():
    """The video id; a mangled one is taken from the thumbnail's address, and is empty if that has none."""
    from_link = F.coalesce(F.regexp_extract("thumbnail_link", r"/vi/([^/]*)/", 1), F.lit(""))
    return F.when(F.col("video_id") == MANGLED_ID, from_link).otherwise(F.col("video_id"))


def _usable():
    return F.coalesce((F.trim("video_id") != "") & (F.col("video_id") != MANGLED_ID), F.lit(False)) & F.col("trending_date").isNotNull()


def merge_days(typed: DataFrame) -> DataFrame:
    """Typed rows as one row per video and day, with ``rows``, the number merged.

    Counters are running totals, so the greatest counts.  Other columns come from the
    row with most views that has a value there, which is the latest scrape.
    """
    others = [c for c in TYPED_COLUMNS if c not in (*_KEY, *COUNTER_COLUMNS, "category")]
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("views", c)))[c].alias(c) for c in others]
    return typed.groupBy(*_KEY).agg(F.count("*").alias("rows"), *[F.max(c).alias(c) for c in COUNTER_COLUMNS], *newest)


def write_history(raw: DataFrame, categories: DataFrame, path: str) -> None:
    """Write the day history of ``raw`` (text columns) to ``path/days``, and what has no id or day to ``path/set_aside``.

    The rows merged and those set aside add up to the rows of ``raw``.
    """
    named = raw.select(*RAW_COLUMNS).withColumns({"text_date": F.col("trending_date"), "text_id": F.col("video_id"), "video_id": repaired_id()})
    typed = normalize(named)
    days = with_category(merge_days(typed.where(_usable())), categories).select(*HISTORY_COLUMNS)
    aside = typed.where(~_usable()).select(F.col("text_id").alias("video_id"), F.col("text_date").alias("trending_date"), "thumbnail_link", "title", "channel_title")
    run_together([lambda: days.write.mode("errorifexists").parquet(f"{path}/days"), lambda: aside.write.mode("errorifexists").parquet(f"{path}/set_aside")])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/days").select(*HISTORY_COLUMNS)


def read_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """Rows that the history has no place for, with their text as it was."""
    return spark.read.parquet(f"{path}/set_aside")
