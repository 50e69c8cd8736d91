"""The eight insight documents.

A document is one row: ``id``, ``name`` and one ``array<struct>`` per section,
each section holding the rows of one ranking.  Sections are gathered with one
global aggregate over a tagged union of the rankings (no cross join of one-row
results), and sorted explicitly because ``collect_list`` has no order.  A
section's size is bounded by its ranking's output (k rows per group, plus
ties), not by the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.plans import insights
from trendlens.plans.insights import InsightInputs, group_keys


@dataclass(frozen=True)
class Document:
    id: str
    name: str
    directory: str
    sections: tuple  # (section name, ranking name) pairs, in document order


DOCUMENTS = (
    Document(
        "top3UserInteraction",
        "Top 3 videos by user interaction",
        "top_3_user_interaction",
        (("user_interaction", "top_videos_interaction"),),
    ),
    Document(
        "bottom3UserInteraction",
        "Bottom 3 videos by user interaction",
        "bottom_3_user_interaction",
        (("user_interaction", "bottom_videos_interaction"),),
    ),
    Document(
        "top3ByCategoryYearly",
        "Top 3 videos of each category in each year",
        "top_3_by_category_yearly",
        (
            ("views", "category_year_views"),
            ("comment_count", "category_year_comments"),
            ("likes", "category_year_likes"),
            ("user_interaction", "category_year_interaction"),
        ),
    ),
    Document(
        "top3LikesDislikesRatioMonthly",
        "Top 3 videos of each month by their likes and dislikes ratio",
        "top_3_likes_dislikes_ratio_monthly",
        (("likes_ratio", "month_most_liked"), ("dislikes_ratio", "month_most_disliked")),
    ),
    Document(
        "top3ByCategoryMonthly",
        "Top 3 videos of each category in each month",
        "top_3_by_category_monthly",
        (
            ("views", "category_month_views"),
            ("likes", "category_month_likes"),
            ("dislikes", "category_month_dislikes"),
        ),
    ),
    Document(
        "top3Channels",
        "Top 3 channels",
        "top_3_channels",
        (
            ("total_views", "top_channels_views"),
            ("likes_ratio", "top_channels_liked"),
            ("dislikes_ratio", "top_channels_disliked"),
            ("total_comment_count", "top_channels_comments"),
        ),
    ),
    Document(
        "top3Categories",
        "Top 3 categories",
        "top_3_categories",
        (
            ("total_views", "top_categories_views"),
            ("likes_ratio", "top_categories_liked"),
            ("dislikes_ratio", "top_categories_disliked"),
            ("total_comment_count", "top_categories_comments"),
        ),
    ),
    Document(
        "top3Videos",
        "Top 3 videos",
        "top_3_videos",
        (
            ("avg_daily_views", "top_videos_daily_views"),
            ("comment_view_ratio", "top_videos_comment_rate"),
            ("like_view_ratio", "top_videos_like_rate"),
        ),
    ),
)

DOCUMENTS_BY_ID = {d.id: d for d in DOCUMENTS}

_ORDER_COLUMNS = ("position", "rank")


def section_entries(ranking_rows: DataFrame, ranking: str, mode: str, column: str) -> DataFrame:
    """One struct per ranking row: sort keys first, then the element itself.

    Flat rankings sort by ``position``; per-group rankings by their group keys,
    then rank, then the element's own fields, so equal ranks always come out in
    the same order.
    """
    element_cols = [c for c in ranking_rows.columns if c not in _ORDER_COLUMNS]
    if "position" in ranking_rows.columns:
        keys = ["position"]
    else:
        keys = [*group_keys(ranking, mode), "rank"]
    key_fields = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    entry = F.struct(*key_fields, F.struct(*element_cols).alias("element"))
    return ranking_rows.select(entry.alias(column))


def build_document(doc: Document, inputs: InsightInputs, k: int = insights.DEFAULT_K) -> DataFrame:
    """The one-row document DataFrame: ``id``, ``name`` and its sections."""
    parts = []
    for i, (_, ranking) in enumerate(doc.sections):
        rows = insights.RANKINGS[ranking](inputs, k)
        parts.append(section_entries(rows, ranking, inputs.mode, f"_s{i}"))
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    gathered = tagged.agg(
        *[
            F.transform(F.sort_array(F.collect_list(f"_s{i}")), lambda e: e["element"]).alias(section)
            for i, (section, _) in enumerate(doc.sections)
        ]
    )
    return gathered.select(F.lit(doc.id).alias("id"), F.lit(doc.name).alias("name"), *[s for s, _ in doc.sections])


def document_body(doc_df: DataFrame) -> DataFrame:
    """``id``, ``name`` and the whole document as JSON text (NULL fields omitted)."""
    return doc_df.select("id", "name", F.to_json(F.struct(*doc_df.columns)).alias("body"))
