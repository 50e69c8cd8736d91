"""Reduce each video to its latest observation.

Counters are running totals, so a video's standing is read from its last
snapshot, not summed over days.  The reduction keeps *every* row on the greatest
trending date of its (video, period) group: ties and exact repeats all survive.

Plan shape: the greatest date per group is a partial (map-side combined)
aggregate, and the rows are then kept by a left-semi join on
``(video_id, trending_date)``.  Hashing on the pair spreads a video with very many
rows across tasks by day, so a hot id (such as a mangled id shared by unrelated
rows) only concentrates the rows on its last day, which are output anyway.  A
window partitioned by ``video_id`` alone would put all of a hot id's rows in one
task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.metrics import MODES

GRAINS = ("overall", "year", "month")


def with_period(df: DataFrame, grain: str) -> DataFrame:
    """Add ``year`` (and ``month``) of the trending date for a grain."""
    if grain == "overall":
        return df
    out = df.withColumn("year", F.year("trending_date"))
    if grain == "month":
        out = out.withColumn("month", F.month("trending_date"))
    return out


def _latest_rows(df: DataFrame, keys: list) -> DataFrame:
    dated = df.where(F.col("trending_date").isNotNull())
    present = dated.where(F.col("video_id").isNotNull())
    last = present.groupBy(*keys).agg(F.max("trending_date").alias("_last_date")).select(
        F.col("video_id").alias("_video_id"), "_last_date"
    )
    cond = (present["video_id"] == last["_video_id"]) & (present["trending_date"] == last["_last_date"])
    kept = present.join(last, on=cond, how="left_semi")
    # A NULL id is a group of its own.  Those rows take a separate branch so the
    # main join keeps plain equality keys (and any bucketing on them); the
    # IS NULL filter reaches the scan, where row groups without NULLs are skipped.
    missing = dated.where(F.col("video_id").isNull())
    period = [k for k in keys if k != "video_id"]
    missing_last = missing.groupBy(*period).agg(F.max("trending_date").alias("_last_date"))
    mcond = missing["trending_date"] == missing_last["_last_date"]
    for k in period:
        mcond = mcond & (missing[k] == missing_last[k])
    return kept.unionByName(missing.join(missing_last, on=mcond, how="left_semi"))


def latest(df: DataFrame, grain: str = "overall", mode: str = "documented") -> DataFrame:
    """Rows on the greatest trending date per video (and per year or month).

    ``grain="year"`` adds ``year``; ``grain="month"`` adds ``year`` and ``month``.
    With ``mode="as_coded"`` the monthly rows are the yearly latest rows with a
    month added, so a video counts only in its last trending month of each year
    (the legacy reading).  Rows with a NULL trending date never count.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if grain == "month" and mode == "as_coded":
        return latest(df, "year").withColumn("month", F.month("trending_date"))
    periodic = with_period(df, grain)
    keys = ["video_id"] + (["year"] if grain != "overall" else []) + (["month"] if grain == "month" else [])
    return _latest_rows(periodic, keys)


def latest_date_ties(latest_rows: DataFrame, columns: list | None = None) -> DataFrame:
    """Videos with two or more rows on their latest date.

    ``rows`` counts the latest rows; ``distinct_rows`` counts distinct rows over
    ``columns`` (all columns by default) with NULLs equal, so exact repeats give 1.
    Distinct rows are counted with a two-level aggregate (group by the row, then by
    the video), which stays exact and map-side combined for a hot video.
    """
    cols = columns or latest_rows.columns
    per_row = latest_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("video_id")
        .agg(
            F.max("trending_date").alias("trending_date"),
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        .where(F.col("rows") >= 2)
    )
