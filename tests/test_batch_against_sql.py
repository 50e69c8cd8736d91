"""Every batch job equals its plain-SQL definition, on clean and on dirty tables."""

import pytest

from tests.compare import assert_same_rows
from trendlens.plans import definitions_sql as sql
from trendlens.plans import jobs

CASES = [
    "typed_snapshots",
    "snapshot_rejects",
    "snapshot_row_counts",
    "latest_overall",
    "latest_yearly",
    "latest_monthly",
    "latest_monthly_as_coded",
    "latest_date_ties",
    "video_metrics",
    "channel_totals",
    "category_totals",
    "top_videos_interaction",
    "bottom_videos_interaction",
    "top_videos_daily_views",
    "top_videos_comment_rate",
    "top_videos_like_rate",
    "category_year_views",
    "category_year_comments",
    "category_year_likes",
    "category_year_interaction",
    "category_year_views_as_coded",
    "category_year_comments_as_coded",
    "category_year_likes_as_coded",
    "category_year_interaction_as_coded",
    "month_most_liked",
    "month_most_disliked",
    "month_most_liked_as_coded",
    "month_most_disliked_as_coded",
    "category_month_views",
    "category_month_likes",
    "category_month_dislikes",
    "category_month_views_as_coded",
    "category_month_likes_as_coded",
    "category_month_dislikes_as_coded",
    "top_channels_views",
    "top_channels_liked",
    "top_channels_disliked",
    "top_channels_comments",
    "top_categories_views",
    "top_categories_liked",
    "top_categories_disliked",
    "top_categories_comments",
    "video_trending_streaks",
    "category_monthly_share",
    "channel_daily_gain",
    "channel_monthly_momentum",
    "category_top_tags",
    "tag_associations",
    "publish_slot_insights",
    "rising_tags",
    "trending_survival",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, getattr(sql, name.upper()))


TOPIC_CASES = ["topic_to_lake", "topic_rejects", "category_topic_to_lake", "stream_landed_counts"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", TOPIC_CASES)
def test_topic_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, getattr(sql, name.upper()))
