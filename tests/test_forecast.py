"""The views forecast: better than no growth, blind to what comes later, and defined without any history."""

import datetime
import math

from trendlens.plans import jobs
from trendlens.plans.forecast import forecast_final_views
from trendlens.plans.history import read_history, write_history

START = datetime.date(2019, 1, 1)


def _error(rows, predicted):
    return sum(abs(math.log1p(predicted(r)) - math.log1p(r.actual_views)) for r in rows) / len(rows)


def test_forecast_beats_the_first_views_and_looks_at_nothing_later(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.01"
    write_history(jobs.read_snapshots(spark, data_dir), jobs.read_categories(spark, data_dir), scratch_dir)
    history = read_history(spark, scratch_dir)
    rows = forecast_final_views(history, START).collect()
    assert len(rows) >= 400 and min(r.first_day for r in rows) >= START
    assert _error(rows, lambda r: r.predicted_views) <= 0.8 * _error(rows, lambda r: r.first_views)
    # Made-up later days: each video's views after its first day are multiplied.
    firsts = history.groupBy("video_id").agg({"trending_date": "min"}).withColumnRenamed("min(trending_date)", "first_seen")
    changed = history.join(firsts, "video_id").selectExpr(
        "* except (views, first_seen)", "if(trending_date >= date'2019-01-01' and trending_date > first_seen, views * 50, views) as views"
    )
    same = {r.video_id: r.predicted_views for r in forecast_final_views(changed, START).collect()}
    usable = [r for r in rows if r.video_id in same]
    assert len(usable) == len(rows) and sum(abs(same[r.video_id] - r.predicted_views) < 1e-6 for r in rows) >= 0.98 * len(rows)


def test_forecast_without_history(spark):
    rows = [("a", START, 5, None), ("a", START + datetime.timedelta(3), 9, None), ("b", START, None, None), ("c", START, 0, None)]
    df = spark.createDataFrame(rows, "video_id string, trending_date date, views bigint, publish_time timestamp")
    got = sorted((r.video_id, r.first_views, r.actual_views, round(r.predicted_views, 6)) for r in forecast_final_views(df, START).collect())
    assert got == [("a", 5, 9, 5.0), ("c", 0, 0, 0.0)]


def test_what_was_learned_is_not_computed_again(spark, data_root, scratch_dir):
    """The forecast reads the history for the videos asked for, and no more for the medians."""
    data_dir = f"{data_root}/sf0.001"
    write_history(jobs.read_snapshots(spark, data_dir), jobs.read_categories(spark, data_dir), scratch_dir)
    plan = forecast_final_views(read_history(spark, scratch_dir), START)._jdf.queryExecution().optimizedPlan().toString()
    scans = plan.count("Relation [")
    assert scans == 1
