"""Column expressions: parsing of landed text and engagement metrics."""

from trendlens.functions.metrics import (
    age_days,
    avg_daily_views,
    comment_view_ratio,
    like_dislike_ratio,
    like_view_ratio,
    user_interaction,
    with_metrics,
)
from trendlens.functions.parsing import (
    parse_count,
    parse_flag,
    parse_publish_time,
    parse_trending_date,
)

__all__ = [
    "age_days",
    "avg_daily_views",
    "comment_view_ratio",
    "like_dislike_ratio",
    "like_view_ratio",
    "user_interaction",
    "with_metrics",
    "parse_count",
    "parse_flag",
    "parse_publish_time",
    "parse_trending_date",
]
