"""The twenty-two rankings of the trending-video report.

Every ranking reads one of the shared views in :class:`InsightInputs`: the latest
row per video (overall, per year, per month) or the channel and category totals.

``mode="documented"`` follows the written specification of the report.
``mode="as_coded"`` is the legacy reading behind results published earlier. It
differs in three ways: per-period category rankings group by category only (all
years or months compete in one group), monthly rows come from the yearly latest
rows, and ratio numerators are rounded to a 32-bit float before dividing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.metrics import (
    MODES,
    avg_daily_views,
    comment_view_ratio,
    like_dislike_ratio,
    like_view_ratio,
    user_interaction,
)
from trendlens.operators.latest import latest
from trendlens.operators.prepare import at_least, comments_enabled, ratings_enabled
from trendlens.operators.ranking import bottom_k, top_k, top_per_group
from trendlens.operators.rollups import category_totals, channel_totals
from trendlens.schema import TOTAL_COLUMNS, TYPED_COLUMNS

# Thresholds of the engagement-rate rankings: 5 comments per 1000 views and
# 4 likes per 100 views, both inclusive.
MIN_COMMENT_VIEW_RATIO = 0.005
MIN_LIKE_VIEW_RATIO = 0.04

DEFAULT_K = 3


class InsightInputs:
    """Shared views over typed snapshots, built lazily and reusable across rankings.

    ``persist()`` keeps the latest views and totals for a run that computes many
    rankings from them (the report); single rankings leave them lazy so Catalyst
    plans each one end to end.  With ``keep_ties`` the whole-table rankings hold
    every row of rank k or better, as the per-group ones always do.  A subclass whose
    views hold several states names the columns that tell them apart in ``within``; each
    state then has whole-table rankings of its own, with ties kept.
    """

    within: tuple = ()

    def __init__(self, typed: DataFrame, categories: DataFrame, mode: str = "documented", keep_ties: bool = False):
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
        self.typed = typed
        self.categories = categories
        self.mode = mode
        self.keep_ties = keep_ties
        self._persisted: list = []

    @cached_property
    def overall(self) -> DataFrame:
        return latest(self.typed, "overall")

    @cached_property
    def yearly(self) -> DataFrame:
        return latest(self.typed, "year")

    @cached_property
    def monthly(self) -> DataFrame:
        if self.mode == "as_coded":
            return self.yearly.withColumn("month", F.month("trending_date"))
        return latest(self.typed, "month")

    @cached_property
    def channels(self) -> DataFrame:
        return channel_totals(self.overall, self.mode)

    @cached_property
    def category_totals(self) -> DataFrame:
        return category_totals(self.overall, self.categories, self.mode)

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK, materialize: bool = False) -> "InsightInputs":
        """Persist the shared views; with ``materialize`` compute them now, once each.

        Materializing first matters when several rankings then run at the same
        time: each view is built by one job instead of by every ranking that
        reaches it first.
        """
        for name in ("overall", "yearly", "monthly", "channels", "category_totals"):
            df = getattr(self, name).persist(level)
            self.__dict__[name] = df
            self._persisted.append(df)
        if materialize:
            for df in self._persisted:
                df.count()
        return self

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


# --- whole-table video rankings -------------------------------------------------


def _best(inputs: InsightInputs, scored: DataFrame, measure: str, k: int, descending: bool) -> DataFrame:
    if inputs.keep_ties:
        return top_per_group(scored, [*inputs.within], [(measure, descending)], k, "position")
    return top_k(scored, measure, k) if descending else bottom_k(scored, measure, k)


def _video_top(inputs: InsightInputs, rows: DataFrame, measure: str, expr, k: int, descending: bool = True) -> DataFrame:
    return _best(inputs, rows.select(*inputs.within, *TYPED_COLUMNS, expr.alias(measure)), measure, k, descending)


def top_videos_interaction(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Highest views + likes + dislikes + comments at the latest snapshot."""
    return _video_top(inputs, inputs.overall, "user_interaction", user_interaction(), k)


def bottom_videos_interaction(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Lowest user interaction at the latest snapshot; NULL interaction comes last."""
    return _video_top(inputs, inputs.overall, "user_interaction", user_interaction(), k, descending=False)


def top_videos_daily_views(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Most views per day between publication and the latest trending date."""
    return _video_top(inputs, inputs.overall, "avg_daily_views", avg_daily_views(), k)


def top_videos_comment_rate(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Highest comments per view among videos with comments enabled and at least 5 per 1000 views."""
    rate = comment_view_ratio(mode=inputs.mode)
    rows = at_least(comments_enabled(inputs.overall), rate, MIN_COMMENT_VIEW_RATIO)
    return _video_top(inputs, rows, "comment_view_ratio", rate, k)


def top_videos_like_rate(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Highest likes per view among videos with ratings enabled and at least 4 likes per 100 views."""
    rate = like_view_ratio(mode=inputs.mode)
    rows = at_least(ratings_enabled(inputs.overall), rate, MIN_LIKE_VIEW_RATIO)
    return _video_top(inputs, rows, "like_view_ratio", rate, k)


# --- per-category, per-period rankings ------------------------------------------


def _category_groups(inputs: InsightInputs, period: list) -> list:
    return ["category_id"] if inputs.mode == "as_coded" else ["category_id", *period]


def _category_year(inputs: InsightInputs, metric: str, rows: DataFrame, k: int) -> DataFrame:
    scored = rows.select(*TYPED_COLUMNS, "year", user_interaction().alias("user_interaction"))
    return top_per_group(scored, _category_groups(inputs, ["year"]), [(metric, True)], k)


def category_year_views(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each category in each year by views."""
    return _category_year(inputs, "views", inputs.yearly, k)


def category_year_comments(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each category in each year by comments, comments enabled."""
    return _category_year(inputs, "comment_count", comments_enabled(inputs.yearly), k)


def category_year_likes(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each category in each year by likes, ratings enabled."""
    return _category_year(inputs, "likes", ratings_enabled(inputs.yearly), k)


def category_year_interaction(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each category in each year by user interaction."""
    return _category_year(inputs, "user_interaction", inputs.yearly, k)


def _category_month(inputs: InsightInputs, metric: str, rows: DataFrame, k: int) -> DataFrame:
    scored = rows.select(*TYPED_COLUMNS, "year", "month")
    return top_per_group(scored, _category_groups(inputs, ["year", "month"]), [(metric, True)], k)


def category_month_views(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each category in each month by views."""
    return _category_month(inputs, "views", inputs.monthly, k)


def category_month_likes(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each category in each month by likes, ratings enabled."""
    return _category_month(inputs, "likes", ratings_enabled(inputs.monthly), k)


def category_month_dislikes(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each category in each month by dislikes, ratings enabled."""
    return _category_month(inputs, "dislikes", ratings_enabled(inputs.monthly), k)


# --- per-month ratio rankings ----------------------------------------------------


def _month_ratio(inputs: InsightInputs, descending: bool, second: str, k: int) -> DataFrame:
    rows = ratings_enabled(inputs.monthly).select(
        *TYPED_COLUMNS, "year", "month", like_dislike_ratio(mode=inputs.mode).alias("like_dislike_ratio")
    )
    return top_per_group(rows, ["year", "month"], [("like_dislike_ratio", descending), (second, True)], k)


def month_most_liked(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each month by like-dislike ratio, more likes first on equal ratio."""
    return _month_ratio(inputs, True, "likes", k)


def month_most_disliked(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Top videos of each month by lowest like-dislike ratio, more dislikes first on equal ratio."""
    return _month_ratio(inputs, False, "dislikes", k)


# --- channel and category rankings -----------------------------------------------


def _totals_top(inputs: InsightInputs, rows: DataFrame, keys: list, metric: str, k: int, descending: bool = True) -> DataFrame:
    return _best(inputs, rows.select(*inputs.within, *keys, *TOTAL_COLUMNS), metric, k, descending)


def top_channels_views(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Channels with the most total views."""
    return _totals_top(inputs, inputs.channels, ["channel_title"], "total_views", k)


def top_channels_liked(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Channels with the highest like-dislike ratio of summed likes and dislikes."""
    return _totals_top(inputs, inputs.channels, ["channel_title"], "like_dislike_ratio", k)


def top_channels_disliked(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Channels with the lowest like-dislike ratio of summed likes and dislikes."""
    return _totals_top(inputs, inputs.channels, ["channel_title"], "like_dislike_ratio", k, descending=False)


def top_channels_comments(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Channels with the most total comments."""
    return _totals_top(inputs, inputs.channels, ["channel_title"], "total_comment_count", k)


_CATEGORY_KEYS = ["category_id", "category"]


def top_categories_views(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Categories with the most total views."""
    return _totals_top(inputs, inputs.category_totals, _CATEGORY_KEYS, "total_views", k)


def top_categories_liked(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Categories with the highest like-dislike ratio of summed likes and dislikes."""
    return _totals_top(inputs, inputs.category_totals, _CATEGORY_KEYS, "like_dislike_ratio", k)


def top_categories_disliked(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Categories with the lowest like-dislike ratio of summed likes and dislikes."""
    return _totals_top(inputs, inputs.category_totals, _CATEGORY_KEYS, "like_dislike_ratio", k, descending=False)


def top_categories_comments(inputs: InsightInputs, k: int = DEFAULT_K) -> DataFrame:
    """Categories with the most total comments."""
    return _totals_top(inputs, inputs.category_totals, _CATEGORY_KEYS, "total_comment_count", k)


RANKINGS = {
    f.__name__: f
    for f in (
        top_videos_interaction,
        bottom_videos_interaction,
        category_year_views,
        category_year_comments,
        category_year_likes,
        category_year_interaction,
        month_most_liked,
        month_most_disliked,
        category_month_views,
        category_month_likes,
        category_month_dislikes,
        top_channels_views,
        top_channels_liked,
        top_channels_disliked,
        top_channels_comments,
        top_categories_views,
        top_categories_liked,
        top_categories_disliked,
        top_categories_comments,
        top_videos_daily_views,
        top_videos_comment_rate,
        top_videos_like_rate,
    )
}

# Rankings whose result differs between the documented and the as-coded reading.
MODE_SENSITIVE = (
    "category_year_views",
    "category_year_comments",
    "category_year_likes",
    "category_year_interaction",
    "month_most_liked",
    "month_most_disliked",
    "category_month_views",
    "category_month_likes",
    "category_month_dislikes",
)


def group_keys(ranking: str, mode: str) -> list:
    """Grouping keys a per-group ranking uses in a mode ([] for whole-table rankings)."""
    if ranking.startswith("category_year_"):
        return ["category_id"] if mode == "as_coded" else ["category_id", "year"]
    if ranking.startswith("category_month_"):
        return ["category_id"] if mode == "as_coded" else ["category_id", "year", "month"]
    if ranking.startswith("month_most_"):
        return ["year", "month"]
    return []
