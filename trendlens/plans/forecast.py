"""Forecast of the views a video will have on its last trending day, from its first.

Views multiply while a video trends, and by how much varies widely, so the forecast
is the median growth of similar earlier videos: those that were about as old and had about as many
views on their first day.  Medians make the absolute error of the logarithm least.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.plans.trends import grouped_median

#: Similar videos that a median needs; with fewer, that of all videos is taken.
LEAST_SIMILAR = 200
_GROUP = ["size", "age"]


def first_and_last(history: DataFrame) -> DataFrame:
    """Per video of a day history: its first day with views, the views then and on its last, and its ``size`` and ``age``."""
    seen = history.where("views is not null").groupBy("video_id").agg(
        F.min(F.struct("trending_date", "views", "publish_time")).alias("first"), F.max(F.struct("trending_date", "views")).alias("last")
    )
    age = F.date_diff("first.trending_date", F.to_date("first.publish_time"))
    return seen.select(
        "video_id", F.col("first.trending_date").alias("first_day"), F.col("first.views").alias("first_views"), F.col("last.views").alias("actual_views"),
        F.floor(F.log10(1 + F.greatest("first.views", F.lit(0)))).alias("size"), F.coalesce(F.least(F.greatest(age, F.lit(0)), F.lit(7)), F.lit(-1)).alias("age"),
    )


def forecast_final_views(history: DataFrame, start: datetime.date) -> DataFrame:
    """``video_id, first_day, first_views, actual_views, predicted_views`` of videos that first trended from ``start`` on.

    Only days before ``start`` are learned from, and of each forecast video only its first day is
    used.  Without any earlier video the forecast is that views stay as they are.
    """
    growth = F.log1p(F.greatest("actual_views", F.lit(0)).cast("double")) - F.log1p(F.greatest("first_views", F.lit(0)).cast("double"))
    learned = first_and_last(history.where(F.col("trending_date") < F.lit(start))).withColumn("growth", growth).persist()
    overall = grouped_median(learned.withColumn("all", F.lit(1)), ["all"], "growth").first()
    usual = overall["growth"] if overall else 0.0
    enough = learned.groupBy(*_GROUP).count().where(F.col("count") >= LEAST_SIMILAR).drop("count")
    # At most a row for each size and age.
    medians = grouped_median(learned.join(enough, _GROUP, "left_semi"), _GROUP, "growth")
    similar = history.sparkSession.createDataFrame(medians.collect(), medians.schema)
    learned.unpersist()
    asked = first_and_last(history).where(F.col("first_day") >= F.lit(start))
    predicted = (1 + F.greatest("first_views", F.lit(0))) * F.exp(F.coalesce("growth", F.lit(usual))) - 1
    return asked.join(similar, _GROUP, "left").select("video_id", "first_day", "first_views", "actual_views", F.greatest(predicted, F.lit(0.0)).alias("predicted_views"))
