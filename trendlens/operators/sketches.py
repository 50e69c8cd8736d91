"""Approximate aggregates with bounded memory per group.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which are built per map task and merged after the shuffle, so
a dominant group never needs its rows in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.  At 1% the 5% error
# budget is five standard deviations; small counts use linear counting and are
# near exact.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_videos(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct videos and exact row count per channel, over all snapshots."""
    return typed.groupBy("channel_title").agg(
        F.approx_count_distinct("video_id", rsd).cast("bigint").alias("videos"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def approx_views_quantiles(latest_rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of latest views per category (values present in the data)."""
    q = F.percentile_approx("views", QUANTILES, accuracy)
    return (
        latest_rows.where(F.col("views").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            "category_id",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )
