"""Rankings on the hand-worked ten-row table."""

import pytest

from tests.edge_table import edge_tables
from trendlens.plans import insights
from trendlens.plans.insights import InsightInputs


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def _inputs(tables, mode="documented"):
    typed, cats = tables
    return InsightInputs(typed, cats, mode)


def _pairs(df, key, measure):
    return [(r[key], r[measure]) for r in df.orderBy("position").collect()]


def test_latest_views_row_counts(tables):
    inp = _inputs(tables)
    assert (inp.overall.count(), inp.yearly.count(), inp.monthly.count()) == (8, 9, 10)


def test_interaction_top_and_bottom(tables):
    inp = _inputs(tables)
    assert _pairs(insights.top_videos_interaction(inp), "video_id", "user_interaction") == [
        ("f", 2147484000), ("b", 2032), ("a", 1055)
    ]
    assert _pairs(insights.bottom_videos_interaction(inp), "video_id", "user_interaction") == [
        ("e", 300), ("e", 300), ("c", 808)
    ]


def test_category_year_views_both_readings(tables):
    documented = insights.category_year_views(_inputs(tables)).collect()
    assert len(documented) == 9
    cat1_2018 = sorted((r.rank, r.video_id) for r in documented if r.category_id == "1" and r.year == 2018)
    assert cat1_2018 == [(1, "b"), (2, "a"), (3, "c"), (3, "d")]
    assert [r.video_id for r in documented if r.category_id == "1" and r.year == 2017] == ["a"]
    as_coded = insights.category_year_views(_inputs(tables, "as_coded")).collect()
    assert len(as_coded) == 8
    assert not [r for r in as_coded if r.video_id == "a" and r.year == 2017]


def test_month_most_liked_both_readings(tables):
    documented = insights.month_most_liked(_inputs(tables)).collect()
    assert len(documented) == 8
    assert any(r.video_id == "a" and (r.year, r.month) == (2017, 11) for r in documented)
    as_coded = insights.month_most_liked(_inputs(tables, "as_coded")).collect()
    assert len(as_coded) == 7
    assert not any((r.year, r.month) == (2017, 11) for r in as_coded)


def test_channel_and_category_rankings(tables):
    inp = _inputs(tables)
    assert _pairs(insights.top_channels_views(inp), "channel_title", "total_views") == [
        ("c4", 2147483000), ("c1", 3000), ("c2", 1600)
    ]
    assert _pairs(insights.top_channels_disliked(inp), "channel_title", "like_dislike_ratio") == [
        ("c2", -0.5), ("c3", 0.0), ("c1", 0.75)
    ]
    assert _pairs(insights.top_categories_views(inp), "category_id", "total_views") == [
        ("99", 2147483000), ("1", 4600), ("2", 600)
    ]


def test_video_rate_rankings(tables):
    inp = _inputs(tables)
    assert _pairs(insights.top_videos_daily_views(inp), "video_id", "avg_daily_views") == [
        ("f", 2147483000.0), ("d", 400.0), ("c", 200.0)
    ]
    assert _pairs(insights.top_videos_comment_rate(inp), "video_id", "comment_view_ratio") == [("c", 0.01), ("a", 0.005)]
    assert _pairs(insights.top_videos_like_rate(inp), "video_id", "like_view_ratio") == [("a", 0.04)]


def test_results_ignore_input_order_and_partitioning(tables):
    typed, cats = tables
    shuffled = typed.repartition(7).sortWithinPartitions("views")
    a = insights.category_month_likes(InsightInputs(typed, cats)).collect()
    b = insights.category_month_likes(InsightInputs(shuffled, cats)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_latest_is_idempotent(tables):
    from trendlens.operators.latest import latest

    once = latest(tables[0])
    twice = latest(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
