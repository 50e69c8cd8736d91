"""DataFrame-to-DataFrame building blocks."""

from trendlens.operators.joins import broadcast_if_bounded, with_category
from trendlens.operators.latest import latest, latest_date_ties
from trendlens.operators.prepare import (
    comments_enabled,
    ratings_enabled,
    row_counts,
    snapshot_rejects,
    type_snapshots,
)
from trendlens.operators.ranking import bottom_k, top_k, top_per_group
from trendlens.operators.rollups import category_totals, channel_totals
from trendlens.operators.sketches import approx_distinct_videos, approx_views_quantiles

__all__ = [
    "broadcast_if_bounded",
    "with_category",
    "latest",
    "latest_date_ties",
    "comments_enabled",
    "ratings_enabled",
    "row_counts",
    "snapshot_rejects",
    "type_snapshots",
    "bottom_k",
    "top_k",
    "top_per_group",
    "category_totals",
    "channel_totals",
    "approx_distinct_videos",
    "approx_views_quantiles",
]
