"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as Parquet files (``trend_snapshots``,
``trend_categories``, ...).  Every job reads the whole tables and leaves the
physical plan to Catalyst; results are lazy DataFrames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.metrics import with_metrics
from trendlens.operators import prepare, sketches
from trendlens.operators.latest import latest_date_ties as find_latest_date_ties
from trendlens.plans import channel_documents as channel_store
from trendlens.plans import documents, insights, merge, month_ends, report, store, trends
from trendlens.plans.insights import InsightInputs
from trendlens.plans.sizing import estimated_buckets
from trendlens.schema import CATEGORY_SCHEMA, RAW_COLUMNS, SNAPSHOT_TOPIC, TYPED_COLUMNS
from trendlens.session import run_dir
from trendlens.sources import csv_exports, lake, topics
from trendlens.sources.tables import read_categories, read_snapshots, read_table
from trendlens.streaming import latest_state
from trendlens.streaming import topic as topic_stream


def load_typed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed snapshots with category names, and the category dimension."""
    categories = read_categories(spark, data_dir)
    return prepare.type_snapshots(read_snapshots(spark, data_dir), categories), categories


def load_inputs(spark: SparkSession, data_dir: str, mode: str = "documented") -> InsightInputs:
    typed, categories = load_typed(spark, data_dir)
    return InsightInputs(typed, categories, mode)


# --- typing ---------------------------------------------------------------------


def typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row typed and named from the category dimension."""
    return load_typed(spark, data_dir)[0]


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows holding a present value that cannot be typed.

    Runs the typing step, which writes the typed table and the rejects side by
    side, and returns the written rejects.
    """
    work = f"{run_dir(spark, 'typing')}/work"
    table = f"typed_snapshots_{uuid.uuid4().hex[:12]}"
    report.prepare_snapshots(read_snapshots(spark, data_dir), read_categories(spark, data_dir), work, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return report.read_rejects(spark, work)


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rows and snapshot rows after the category join."""
    return prepare.row_counts(read_snapshots(spark, data_dir), read_categories(spark, data_dir))


# --- latest rows ----------------------------------------------------------------


def latest_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed row on its video's greatest trending date."""
    return load_inputs(spark, data_dir).overall


def latest_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed row on its video's greatest trending date of each year."""
    return load_inputs(spark, data_dir).yearly


def latest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed row on its video's greatest trending date of each month."""
    return load_inputs(spark, data_dir).monthly


def latest_monthly_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly latest rows with their month: each video only in its last month per year."""
    return load_inputs(spark, data_dir, "as_coded").monthly


def latest_date_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos with more than one row on their latest date."""
    return find_latest_date_ties(load_inputs(spark, data_dir).overall, TYPED_COLUMNS)


def video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement measures of every latest video row."""
    return with_metrics(load_inputs(spark, data_dir).overall.select(*TYPED_COLUMNS))


# --- totals and sketches --------------------------------------------------------


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per channel over the latest video rows."""
    return load_inputs(spark, data_dir).channels


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per category over the latest video rows."""
    return load_inputs(spark, data_dir).category_totals


def approx_distinct_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos per channel over all snapshots."""
    return sketches.approx_distinct_videos(load_typed(spark, data_dir)[0])


def approx_views_quantiles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of latest views per category."""
    return sketches.approx_views_quantiles(load_inputs(spark, data_dir).overall)


# --- rankings, documented reading -------------------------------------------------


def top_videos_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest views + likes + dislikes + comments at the latest snapshot."""
    return insights.top_videos_interaction(load_inputs(spark, data_dir))


def bottom_videos_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest user interaction at the latest snapshot; NULL interaction comes last."""
    return insights.bottom_videos_interaction(load_inputs(spark, data_dir))


def top_videos_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most views per day between publication and the latest trending date."""
    return insights.top_videos_daily_views(load_inputs(spark, data_dir))


def top_videos_comment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest comments per view among videos with comments enabled and at least 5 per 1000 views."""
    return insights.top_videos_comment_rate(load_inputs(spark, data_dir))


def top_videos_like_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest likes per view among videos with ratings enabled and at least 4 likes per 100 views."""
    return insights.top_videos_like_rate(load_inputs(spark, data_dir))


def category_year_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each year by views."""
    return insights.category_year_views(load_inputs(spark, data_dir))


def category_year_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each year by comments, comments enabled."""
    return insights.category_year_comments(load_inputs(spark, data_dir))


def category_year_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each year by likes, ratings enabled."""
    return insights.category_year_likes(load_inputs(spark, data_dir))


def category_year_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each year by user interaction."""
    return insights.category_year_interaction(load_inputs(spark, data_dir))


def month_most_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each month by like-dislike ratio, more likes first on equal ratio."""
    return insights.month_most_liked(load_inputs(spark, data_dir))


def month_most_disliked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each month by lowest like-dislike ratio, more dislikes first on equal ratio."""
    return insights.month_most_disliked(load_inputs(spark, data_dir))


def category_month_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each month by views."""
    return insights.category_month_views(load_inputs(spark, data_dir))


def category_month_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each month by likes, ratings enabled."""
    return insights.category_month_likes(load_inputs(spark, data_dir))


def category_month_dislikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each month by dislikes, ratings enabled."""
    return insights.category_month_dislikes(load_inputs(spark, data_dir))


def top_channels_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with the most total views."""
    return insights.top_channels_views(load_inputs(spark, data_dir))


def top_channels_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with the highest like-dislike ratio of summed likes and dislikes."""
    return insights.top_channels_liked(load_inputs(spark, data_dir))


def top_channels_disliked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with the lowest like-dislike ratio of summed likes and dislikes."""
    return insights.top_channels_disliked(load_inputs(spark, data_dir))


def top_channels_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with the most total comments."""
    return insights.top_channels_comments(load_inputs(spark, data_dir))


def top_categories_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with the most total views."""
    return insights.top_categories_views(load_inputs(spark, data_dir))


def top_categories_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with the highest like-dislike ratio of summed likes and dislikes."""
    return insights.top_categories_liked(load_inputs(spark, data_dir))


def top_categories_disliked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with the lowest like-dislike ratio of summed likes and dislikes."""
    return insights.top_categories_disliked(load_inputs(spark, data_dir))


def top_categories_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with the most total comments."""
    return insights.top_categories_comments(load_inputs(spark, data_dir))


# --- rankings, the legacy reading ---------------------------------------------------


def category_year_views_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each year by views, in the legacy reading."""
    return insights.category_year_views(load_inputs(spark, data_dir, "as_coded"))


def category_year_comments_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each year by comments, comments enabled, in the legacy reading."""
    return insights.category_year_comments(load_inputs(spark, data_dir, "as_coded"))


def category_year_likes_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each year by likes, ratings enabled, in the legacy reading."""
    return insights.category_year_likes(load_inputs(spark, data_dir, "as_coded"))


def category_year_interaction_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each year by user interaction, in the legacy reading."""
    return insights.category_year_interaction(load_inputs(spark, data_dir, "as_coded"))


def month_most_liked_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each month by like-dislike ratio, more likes first on equal ratio, in the legacy reading."""
    return insights.month_most_liked(load_inputs(spark, data_dir, "as_coded"))


def month_most_disliked_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each month by lowest like-dislike ratio, more dislikes first on equal ratio, in the legacy reading."""
    return insights.month_most_disliked(load_inputs(spark, data_dir, "as_coded"))


def category_month_views_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each month by views, in the legacy reading."""
    return insights.category_month_views(load_inputs(spark, data_dir, "as_coded"))


def category_month_likes_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each month by likes, ratings enabled, in the legacy reading."""
    return insights.category_month_likes(load_inputs(spark, data_dir, "as_coded"))


def category_month_dislikes_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of each category in each month by dislikes, ratings enabled, in the legacy reading."""
    return insights.category_month_dislikes(load_inputs(spark, data_dir, "as_coded"))


# --- documents, report and store ---------------------------------------------------


def _document_job(spark: SparkSession, data_dir: str, doc_id: str) -> DataFrame:
    doc = documents.DOCUMENTS_BY_ID[doc_id]
    built = documents.build_document(doc, load_inputs(spark, data_dir))
    path = f"{run_dir(spark, 'document')}/{doc.directory}"
    built.coalesce(1).write.mode("errorifexists").json(path)
    return spark.read.schema(built.schema).json(path)


def doc_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-channels document, written as JSON and read back."""
    return _document_job(spark, data_dir, "top3Channels")


def doc_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-categories document, written as JSON and read back."""
    return _document_job(spark, data_dir, "top3Categories")


def _report_job(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    base = run_dir(spark, f"report-{mode}")
    return report.run_report(
        read_snapshots(spark, data_dir),
        read_categories(spark, data_dir),
        out_root=f"{base}/insights",
        work_dir=f"{base}/work",
        mode=mode,
    )


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report in the documented reading: eight documents as JSON rows."""
    return _report_job(spark, data_dir, "documented")


def insight_report_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report in the legacy reading."""
    return _report_job(spark, data_dir, "as_coded")


def publish_insight_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report into an empty store twice; the store holds one row per id."""
    store_path = f"{run_dir(spark, 'store')}/documents"
    docs = insight_report(spark, data_dir).select("id", "name", "body")
    store.publish(docs, store_path)
    store.publish(docs, store_path)
    return store.read_store(spark, store_path)


def get_insight_section(
    spark: SparkSession, data_dir: str, doc_id: str = "top3Channels", section: str = "total_views"
) -> DataFrame:
    """One section of a published document as rows, read through the SQL view."""
    store_path = f"{run_dir(spark, 'store')}/documents"
    store.publish(insight_report(spark, data_dir).select("id", "name", "body"), store_path)
    view = store.register_sections_view(spark, store_path)
    return spark.sql(
        f"SELECT doc_id, section, position, element FROM {view} WHERE doc_id = :doc_id AND section = :section",
        args={"doc_id": doc_id, "section": section},
    )


# --- ingestion --------------------------------------------------------------------


def snapshot_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header column names of every export file, in their own order."""
    files = read_table(spark, data_dir, "spool_files").where(F.col("file_name").rlike(r"^trending_.*\.csv$"))
    return csv_exports.header_columns(csv_exports.describe(files.withColumn("path", F.col("file_name"))))


def land_topic_records(spark: SparkSession, data_dir: str, restarts: int = 1) -> str:
    """Stream the stored topic messages into a fresh lake; returns the lake root.

    The query runs to completion and is then started again from its checkpoint
    ``restarts`` times, which must add nothing.
    """
    base = run_dir(spark, "topic-landing")
    messages = topics.stream_topic_table(spark, data_dir, "topic_records.parquet")
    for _ in range(1 + restarts):
        topic_stream.start_topic_ingest(messages, f"{base}/lake", f"{base}/checkpoint").awaitTermination()
    return f"{base}/lake"


def topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot messages landed once per offset, as text columns with their offset."""
    root = land_topic_records(spark, data_dir)
    rows = lake.read_dataset(spark, root, lake.SNAPSHOTS, lake.LAKE_SNAPSHOT_SCHEMA)
    return rows.select("kafka_partition", "record_offset", *RAW_COLUMNS)


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot messages whose value is not a JSON object, once per offset."""
    root = land_topic_records(spark, data_dir)
    bad = lake.read_dataset(spark, root, lake.MESSAGE_REJECTS, topics.REJECT_SCHEMA)
    return bad.where(F.col("topic") == SNAPSHOT_TOPIC).drop("topic")


def category_topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category messages landed once per offset into the lake category dataset."""
    root = land_topic_records(spark, data_dir)
    return lake.read_dataset(spark, root, lake.CATEGORIES, CATEGORY_SCHEMA)


def stream_landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: landed, tombstone and rejected offsets and the greatest offset."""
    root = land_topic_records(spark, data_dir)
    return topic_stream.landed_counts(lake.read_dataset(spark, root, lake.MESSAGE_LEDGER, topic_stream.LEDGER_SCHEMA))


def topic_offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of received offsets per topic partition; what is missing between them was lost."""
    return topic_stream.offset_ledger(spark, land_topic_records(spark, data_dir))


def run_latest_state(spark: SparkSession, data_dir: str, restarts: int = 1) -> str:
    """Run the streaming latest-state job over the stored messages; returns its output root."""
    base = run_dir(spark, "latest-state")
    messages = topics.stream_topic_table(spark, data_dir, "topic_records.parquet")
    categories = read_categories(spark, data_dir)
    for _ in range(1 + restarts):
        latest_state.start_latest_state(messages, categories, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return f"{base}/out"


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's latest snapshot after the whole message stream."""
    return latest_state.current_latest(spark, run_latest_state(spark, data_dir))


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel totals over the streamed latest state after the whole message stream."""
    return latest_state.current_channel_totals(spark, run_latest_state(spark, data_dir))


# --- trend measures -----------------------------------------------------------------


def video_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive trending days of every video."""
    return trends.trending_streaks(load_typed(spark, data_dir)[0])


def category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of the month's latest views."""
    inputs = load_inputs(spark, data_dir)
    return trends.category_monthly_share(inputs.monthly, inputs.categories)


def channel_daily_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and trending day, views its videos gained since their previous snapshot."""
    return trends.channel_daily_gain(load_typed(spark, data_dir)[0])


def channel_monthly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three channels with the most views gained in each month."""
    return trends.channel_monthly_momentum(trends.channel_daily_gain(load_typed(spark, data_dir)[0]))


def category_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most used tags of each category among the latest video rows."""
    inputs = load_inputs(spark, data_dir)
    return trends.category_top_tags(inputs.overall, inputs.categories)


def tag_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tags that at least 1% of the tagged videos share."""
    return trends.tag_associations(load_inputs(spark, data_dir).overall)


def publish_slot_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """When to publish: by weekday and hour, how many videos trended, how soon, and how far they got."""
    return trends.publication_slots(load_typed(spark, data_dir)[0])


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags whose share of the videos grew most, month by month."""
    return trends.rising_tags(load_inputs(spark, data_dir).monthly)


def trending_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the videos of each category stay on the list."""
    return trends.trending_survival(load_typed(spark, data_dir)[0])


def insight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who stood in each overall ranking at every month's end."""
    return month_ends.ranking_history(*load_typed(spark, data_dir))


def channel_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored document of every channel, after publishing them."""
    store_path = f"{run_dir(spark, 'channels')}/store"
    inputs = load_inputs(spark, data_dir)
    # The planner multiplies the sizes of joined tables, so the documents' own estimate would be far too large.
    buckets = estimated_buckets(inputs.channels, merge.BUCKET_BYTES)
    channel_store.publish_channels(spark, store_path, channel_store.build_channel_documents(inputs), buckets)
    return channel_store.read_channels(spark, store_path)
