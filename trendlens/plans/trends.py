"""Trend measures beyond the report's rankings.

* Trending streaks: runs of consecutive trending days per video.  Rows are first
  reduced to distinct (video, day) pairs with a map-side combined aggregate, so
  the per-video window that numbers the days holds at most one row per calendar
  day, however many snapshot rows a video (or a mangled shared id) has.
* Monthly category share: each category's part of a month's views, over the
  videos' latest snapshots of that month.  The window runs over per-category
  totals, a handful of rows per month.
* Channel daily gain: views a channel's videos gained since their previous
  trending day, per day, with the same one-row-per-day reduction before the
  per-video window; and the channels with the most views gained in each month.
* Staying on the list: per category, the share of videos still listed after each
  number of days.  Videos that are listed to the end count as long as they were seen.
* Rising tags: per month, the tags whose share of the videos grew most.
* Top tags per category: the pipe-separated tag text split into items, counted
  with a map-side combined aggregate and ranked per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.joins import with_category
from trendlens.operators.ranking import top_per_group


def trending_streaks(typed: DataFrame) -> DataFrame:
    """Per video, each run of consecutive trending days: start, end, length and its number."""
    days = typed.where(F.col("trending_date").isNotNull()).select("video_id", "trending_date").distinct()
    by_day = Window.partitionBy("video_id").orderBy("trending_date")
    islands = days.withColumn("_island", F.unix_date("trending_date") - F.row_number().over(by_day))
    runs = islands.groupBy("video_id", "_island").agg(
        F.min("trending_date").alias("streak_start"),
        F.max("trending_date").alias("streak_end"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
    )
    by_start = Window.partitionBy("video_id").orderBy("streak_start")
    return runs.select(
        "video_id",
        F.row_number().over(by_start).alias("streak"),
        "streak_start",
        "streak_end",
        "days",
    )


def category_monthly_share(monthly_latest: DataFrame, categories: DataFrame) -> DataFrame:
    """Per month and category: videos, summed latest views and the share of the month's views."""
    totals = monthly_latest.groupBy("year", "month", "category_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("videos"),
        F.try_sum("views").alias("views"),
    )
    month = Window.partitionBy("year", "month")
    shared = totals.withColumn(
        "share", F.try_divide(F.col("views").cast("double"), F.sum("views").over(month).cast("double"))
    )
    named = with_category(shared, categories)
    return named.select("year", "month", "category_id", "category", "videos", "views", "share")


def channel_daily_gain(typed: DataFrame) -> DataFrame:
    """Per channel and trending day: videos on the list, new videos, and views gained.

    A video's gain on a day is its views that day minus its last known views of an
    earlier trending day (counters are running totals), and goes to the channel
    it is listed under that day, so a renamed channel keeps it.  A video's first
    day counts as new and adds no gain.  Several rows of a day count as the one
    with the most views (ties: the greatest channel title); different videos that
    share a mangled id are told apart by nothing and count as one.
    """
    daily = (
        typed.where(F.col("trending_date").isNotNull())
        .groupBy("video_id", "trending_date")
        .agg(F.max(F.struct("views", "channel_title")).alias("_row"))
        .select("video_id", "trending_date", "_row.*")
    )
    by_day = Window.partitionBy("video_id").orderBy("trending_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    with_prev = daily.withColumn("_previous", F.last("views", ignorenulls=True).over(earlier)).withColumn(
        "_first", F.row_number().over(by_day) == 1
    )
    return with_prev.groupBy("channel_title", "trending_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("videos"),
        F.count(F.when(F.col("_first"), 1)).cast("bigint").alias("new_videos"),
        F.try_sum(F.try_subtract(F.col("views"), F.col("_previous"))).alias("views_gained"),
    )


def channel_monthly_momentum(daily_gain: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` channels of each month by views gained that month (SQL RANK, ties kept)."""
    monthly = (
        daily_gain.withColumn("year", F.year("trending_date"))
        .withColumn("month", F.month("trending_date"))
        .groupBy("year", "month", "channel_title")
        .agg(
            F.try_sum("views_gained").alias("views_gained"),
            F.sum("new_videos").cast("bigint").alias("new_videos"),
        )
    )
    return top_per_group(monthly, ["year", "month"], [("views_gained", True)], k)


# Marker the exports use for a video without tags.
NO_TAGS = "[none]"


def tag_items(tags_col: str = "tags"):
    """The tag list split on ``|``, each item without its surrounding double quotes."""

    def unquote(x):
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        return F.when(quoted, x.substr(F.lit(2), F.length(x) - 2)).otherwise(x)

    items = F.transform(F.split(F.col(tags_col), r"\|"), unquote)
    return F.filter(items, lambda t: (t != "") & (t != NO_TAGS))


def category_top_tags(latest_rows: DataFrame, categories: DataFrame, k: int = 3) -> DataFrame:
    """Per category, the ``k`` tags used most often among its latest video rows (ties kept)."""
    uses = (
        latest_rows.select("category_id", F.explode(tag_items()).alias("tag"))
        .groupBy("category_id", "tag")
        .agg(F.count(F.lit(1)).cast("bigint").alias("uses"))
    )
    ranked = top_per_group(uses, ["category_id"], [("uses", True)], k)
    return with_category(ranked, categories).select("category_id", "category", "tag", "uses", "rank")


def video_tags(latest_rows: DataFrame, *period: str) -> DataFrame:
    """``video_id, tag`` for each distinct tag of a video (in each ``period``), in lower case, without quotes and the spaces around them."""
    quoted = lambda t: t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    bare = lambda t: F.when(quoted(t), F.trim(t.substr(F.lit(2), F.length(t) - 2))).otherwise(t)
    items = F.transform(F.split(F.lower("tags"), r"\|"), lambda t: bare(F.trim(t)))
    return latest_rows.select(*period, "video_id", F.explode(items).alias("tag")).where((F.col("tag") != "") & (F.col("tag") != NO_TAGS)).distinct()


def tag_associations(latest_rows: DataFrame, percent: int = 1) -> DataFrame:
    """Ordered pairs of tags that at least ``percent`` of the tagged videos share.

    ``videos`` have both; ``confidence`` is their part of those with ``tag``, and ``lift`` how
    many times more that is than among all.  A pair can't be more frequent than its rarer tag, so
    rare tags go before any pair is made, and few are left of each video.
    """
    tags = video_tags(latest_rows)
    n = tags.agg(F.count_distinct("video_id")).first()[0]
    frequent = tags.groupBy("tag").agg(F.count("*").alias("uses")).where(F.col("uses") * 100 >= n * percent)
    kept = tags.join(frequent, "tag").groupBy("video_id").agg(F.collect_list(F.struct("tag", "uses")).alias("tags"))
    pairs = kept.select(F.explode("tags").alias("a"), "tags").select("a", F.explode("tags").alias("b")).where("a.tag <> b.tag")
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("videos")).where(F.col("videos") * 100 >= n * percent)
    confidence = F.col("videos") / F.col("a.uses")
    return counted.select(
        F.col("a.tag").alias("tag"), F.col("b.tag").alias("with_tag"), "videos", confidence.alias("confidence"), (confidence / (F.col("b.uses") / n)).alias("lift")
    )


def grouped_median(df: DataFrame, keys: list, value: str) -> DataFrame:
    """``keys`` and the exact median of ``value`` in each group, nulls ignored.

    Equal values are counted first, and running sums of the counts find the middle,
    so no group is held in memory.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.withColumn("_upto", F.sum("_n").over(so_far)).withColumn("_all", F.sum("_n").over(group))
    middle = [F.min(F.when(2 * F.col("_upto") >= F.col("_all") + more, F.col(value))) for more in (0, 1)]
    return placed.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias(value))


def publication_slots(typed: DataFrame) -> DataFrame:
    """Per weekday (1 Monday) and hour of publication: ``videos``, and the medians of days until trending and of peak views.

    A video counts by its earliest publication and first trending day, and by its greatest views.
    """
    videos = typed.groupBy("video_id").agg(F.min("publish_time").alias("published"), F.min("trending_date").alias("first_day"), F.max("views").alias("median_views"))
    slots = videos.where("published is not null and first_day is not null").select(
        (F.weekday("published") + 1).alias("weekday"),
        F.hour("published").alias("hour"),
        F.date_diff("first_day", F.to_date("published")).alias("median_days"),
        "median_views",
    )
    keys = ["weekday", "hour"]
    counts = slots.groupBy(*keys).agg(F.count("*").alias("videos"))
    return counts.join(grouped_median(slots, keys, "median_days"), keys).join(grouped_median(slots, keys, "median_views"), keys, "left")


def rising_tags(monthly_latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tags of each month whose share of the tagged videos grew most since the month before (ties kept).

    Only growing tags count.  Months after one without tagged videos have no rows.  Gains are
    compared as whole numbers over the common denominator of a month's shares, so rounding makes no ties.
    """
    month = (F.col("year") * 12 + F.col("month")).alias("_month")
    tags = video_tags(monthly_latest.where("video_id is not null"), "year", "month").select(month, "video_id", "tag")
    uses = tags.groupBy("_month", "tag").agg(F.count("*").alias("videos"))
    tagged = tags.select("_month", "video_id").distinct().groupBy("_month").agg(F.count("*").alias("_n"))
    later = (F.col("_month") + 1).alias("_month")
    before = tagged.select(later, F.col("_n").alias("_n_before"))
    uses_before = uses.select(later, "tag", F.col("videos").alias("_videos_before"))
    both = uses.join(tagged.join(before, "_month"), "_month").join(uses_before, ["_month", "tag"], "left").fillna(0, ["_videos_before"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    gain = both.withColumn("_gain", wide("videos") * wide("_n_before") - wide("_videos_before") * wide("_n"))
    top = top_per_group(gain.where("_gain > 0"), ["_month"], [("_gain", True)], k)
    return top.select(
        F.floor((F.col("_month") - 1) / 12).cast("int").alias("year"),
        ((F.col("_month") - 1) % 12 + 1).alias("month"),
        "tag",
        "videos",
        (F.col("videos") / F.col("_n")).alias("share"),
        (F.col("_videos_before") / F.col("_n_before")).alias("share_before"),
        "rank",
    )


def trending_survival(typed: DataFrame) -> DataFrame:
    """Per category and number of days after which videos left the list: the estimated share that stays longer.

    A video stays from its first to its last trending day.  One that is listed on the table's last day may stay on,
    so it is ``at_risk`` up to then and never counts as having left (the Kaplan-Meier estimate).  A video counts in
    every category of its latest rows.  Rows are first reduced to one per video and category.
    """
    dated = typed.where("trending_date is not null")
    end = dated.agg(F.max("trending_date")).first()[0]
    own = dated.groupBy("video_id", "category_id").agg(F.min("trending_date").alias("_first"), F.max("trending_date").alias("_last"))
    video = Window.partitionBy("video_id")
    stays = own.select("category_id", "_last", F.min("_first").over(video).alias("_since"), F.max("_last").over(video).alias("_until"))
    counts = (
        stays.where("_last = _until")
        .groupBy("category_id", (F.date_diff("_until", "_since") + 1).alias("days"))
        .agg(F.count("*").alias("_n"), F.count_if(F.col("_until") < F.lit(end)).alias("left_list"))
    )
    by_days = Window.partitionBy("category_id").orderBy("days")
    at_risk = F.sum("_n").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    risky = counts.withColumn("at_risk", at_risk).where("left_list > 0")
    staying = F.product(1 - F.col("left_list") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return risky.select("category_id", "days", "at_risk", "left_list", staying.alias("share_staying"))
