"""The overall rankings as they stood at the end of every month.

A video's latest row of a month stays its latest one until the video's next month on the
list.  So one pass over the monthly latest rows, each counted at all month ends of its
span, gives every month's state, and no month reads the snapshots again.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.joins import with_category
from trendlens.operators.latest import latest
from trendlens.operators.rollups import totals
from trendlens.plans.changes import ranked_entry
from trendlens.plans.documents import DOCUMENTS
from trendlens.plans.insights import DEFAULT_K, RANKINGS, InsightInputs, group_keys
from trendlens.session import run_dir

PERIOD = ["year", "month"]
#: Sections that aren't named for the value they rank by.
MEASURES = {"likes_ratio": "like_dislike_ratio", "dislikes_ratio": "like_dislike_ratio"}


def latest_at_month_ends(typed: DataFrame) -> DataFrame:
    """The latest rows of each video at the end of each month that has snapshots, with its ``year`` and ``month``."""
    monthly = latest(typed, "month").withColumn("_from", F.col("year") * 12 + F.col("month") - 1).drop(*PERIOD)
    spans = monthly.select("video_id", "_from").distinct()
    spans = spans.withColumn("_until", F.lead("_from").over(Window.partitionBy("video_id").orderBy("_from")))
    spans = spans.select(F.col("video_id").alias("_video"), F.col("_from").alias("_since"), "_until")
    rows = monthly.join(spans, monthly.video_id.eqNullSafe(spans["_video"]) & (monthly["_from"] == spans["_since"]))
    path = f"{run_dir(typed.sparkSession, 'month-ends')}/spans"
    rows.drop("_video", "_since").write.parquet(path)
    spans = typed.sparkSession.read.parquet(path)
    # At most twelve a year, however many snapshots there are.
    months = sorted(r[0] for r in spans.select("_from").distinct().collect())
    ends = F.filter(
        F.array(*map(F.lit, months)).cast("array<int>"),
        lambda m: (m >= F.col("_from")) & (F.col("_until").isNull() | (m < F.col("_until"))),
    )
    at_ends = spans.withColumn("_month", F.explode(ends)).drop("_from", "_until")
    return at_ends.withColumn("year", F.floor(F.col("_month") / 12).cast("int")).withColumn("month", F.col("_month") % 12 + 1).drop("_month")


class MonthEndInputs(InsightInputs):
    """Views for the overall rankings, with one state for each month; ties are kept."""

    within = tuple(PERIOD)

    def __init__(self, typed: DataFrame, categories: DataFrame):
        super().__init__(typed, categories, keep_ties=True)

    @cached_property
    def overall(self) -> DataFrame:
        return latest_at_month_ends(self.typed)

    @cached_property
    def channels(self) -> DataFrame:
        return totals(self.overall, [*PERIOD, "channel_title"])

    @cached_property
    def category_totals(self) -> DataFrame:
        return with_category(totals(self.overall, [*PERIOD, "category_id"]), self.categories)


def ranking_history(typed: DataFrame, categories: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Who stood in each overall ranking at each month's end, once, with the best ``place`` and its ``measure``.

    Null names and ids are entries, too.  Later snapshots never change earlier months.
    """
    inputs, found = MonthEndInputs(typed, categories), []
    for document in DOCUMENTS:
        for section, ranking in document.sections:
            if group_keys(ranking, inputs.mode):
                continue
            found.append(
                RANKINGS[ranking](inputs, k).select(
                    *PERIOD,
                    F.lit(document.id).alias("document_id"),
                    F.lit(section).alias("section"),
                    F.col(ranked_entry(ranking)).alias("entry"),
                    F.col("position").alias("place"),
                    F.col(MEASURES.get(section, section)).cast("double").alias("measure"),
                )
            )
    rows = reduce(DataFrame.unionByName, found)
    best = rows.groupBy(*PERIOD, "document_id", "section", "entry").agg(F.min(F.struct("place", "measure")).alias("best"))
    return best.select(*PERIOD, "document_id", "section", "entry", "best.place", "best.measure")
