"""Approximate aggregates stay within their error budgets against exact answers."""

import math

from pyspark.sql import functions as F

from trendlens.plans import jobs


def test_distinct_videos_within_budget(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    typed = jobs.typed_snapshots(spark, data_dir)
    exact = typed.groupBy("channel_title").agg(F.countDistinct("video_id").alias("exact"), F.count("*").alias("n"))
    got = jobs.approx_distinct_videos_per_channel(spark, data_dir)
    joined = got.join(exact, got.channel_title.eqNullSafe(exact.channel_title)).collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert r.rows == r.n
        assert abs(r.videos - r.exact) <= (2 if r.exact < 40 else 0.05 * r.exact)


def test_quantiles_within_rank_budget(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = jobs.latest_overall(spark, data_dir).where(F.col("views").isNotNull())
    values = {}
    for r in rows.select("category_id", "views").collect():
        values.setdefault(r.category_id, []).append(r.views)
    for r in jobs.approx_views_quantiles_per_category(spark, data_dir).collect():
        vs = sorted(values[r.category_id])
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vs))
