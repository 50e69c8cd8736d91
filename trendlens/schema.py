"""Column names and schemas shared by every module."""

from pyspark.sql import types as T

# The sixteen text columns of a landed snapshot record, in export order.
RAW_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

CATEGORY_COLUMNS = ["category_id", "category"]
CATEGORY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CATEGORY_COLUMNS])

COUNTER_COLUMNS = ["views", "likes", "dislikes", "comment_count"]
FLAG_COLUMNS = ["comments_disabled", "ratings_disabled"]

# The typed row every ranking starts from.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("trending_date", T.DateType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("channel_title", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("tags", T.StringType(), True),
        T.StructField("views", T.LongType(), True),
        T.StructField("likes", T.LongType(), True),
        T.StructField("dislikes", T.LongType(), True),
        T.StructField("comment_count", T.LongType(), True),
        T.StructField("comments_disabled", T.BooleanType(), True),
        T.StructField("ratings_disabled", T.BooleanType(), True),
    ]
)
TYPED_COLUMNS = [f.name for f in TYPED_SCHEMA.fields]

# Columns checked when setting rows aside as rejects, in reporting order.
CHECKED_COLUMNS = [
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "trending_date",
    "publish_time",
    "comments_disabled",
    "ratings_disabled",
]

TOTAL_COLUMNS = [
    "total_videos",
    "total_views",
    "total_likes",
    "total_dislikes",
    "total_comment_count",
    "like_dislike_ratio",
]

# Messages as a topic consumer sees them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("record_offset", T.LongType(), True),
        T.StructField("record_time", T.TimestampNTZType(), True),
        T.StructField("record_key", T.StringType(), True),
        T.StructField("record_value", T.StringType(), True),
    ]
)

SNAPSHOT_TOPIC = "trending_snapshots"
CATEGORY_TOPIC = "category_title"
