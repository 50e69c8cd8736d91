"""Physical plan shape: broadcast dimension, per-group limits, top-k, no Python in rankings."""

from trendlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_join_is_broadcast(spark, data_root):
    plan = _plan(jobs.typed_snapshots(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan


def test_per_group_rank_limits_before_shuffle(spark, data_root):
    plan = _plan(jobs.category_month_views(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_take_ordered(spark, data_root):
    df = jobs.top_channels_views(spark, f"{data_root}/sf0.01")
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_rankings_stay_in_the_jvm(spark, data_root):
    for name in ("top_videos_interaction", "category_year_likes", "month_most_disliked_as_coded", "top_categories_liked"):
        plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scan_prunes_columns(spark, data_root):
    df = jobs.channel_totals(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "description" not in plan and "thumbnail_link" not in plan
