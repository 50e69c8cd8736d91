"""Streaming state: each video's latest snapshot, and channel totals over it.

A stateful operator keyed by ``video_id`` keeps, per video, its greatest trending
date and the rows on that date (identified by topic partition and offset, so a
redelivered copy is recognised).  When a batch brings a newer date the stored
rows are replaced; rows on an equal date are added; older rows change nothing.
For every change the operator emits the video's previous rows with sign -1 and
its current rows with sign +1.  State lives in the checkpoint and survives a
restart.

The per-group function only compares dates and offsets; the typed row travels
through it as JSON text, so values are never converted by pandas.  Before the
shuffle, each input partition keeps only every video's rows on its greatest day
there (a map-side reduction), and the per-group function folds its input chunk
by chunk, so a video with very many rows neither floods one task nor its memory.

Each micro-batch's output is written by batch id: the current rows of changed
videos go to an update log (the current table is the rows of each video's most
recent update), and signed row deltas are folded into a new version of the
channel totals.  Replaying a batch rewrites its own folders from the previous
version, so the results are exactly-once.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trendlens.functions.metrics import like_dislike_ratio
from trendlens.operators.joins import with_category
from trendlens.operators.prepare import normalize
from trendlens.schema import SNAPSHOT_TOPIC, TYPED_COLUMNS, TYPED_SCHEMA
from trendlens.sources import files, topics

# The per-video function runs inside Python tasks; ship it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType(), True),
        T.StructField("trending_day", T.IntegerType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("record_offset", T.LongType(), True),
        T.StructField("payload", T.StringType(), True),
        T.StructField("sign", T.IntegerType(), True),
    ]
)
DATED_SCHEMA = T.StructType([f for f in CHANGE_SCHEMA.fields if f.name != "sign"])
STATE_SCHEMA = T.StructType(
    [T.StructField("day", T.IntegerType(), True), T.StructField("entries", T.StringType(), True)]
)

UPDATES = "latest_updates"
COMPACTED = "latest_compacted"
CHANNEL_TOTALS = "channel_totals_versions"

# Every this many batches the current rows are written out whole, so reading the
# current table touches one compacted copy plus the updates after it.
COMPACT_EVERY = 20

_MEASURES = ["views", "likes", "dislikes", "comment_count"]


def _unique(entries: list) -> list:
    seen = set()
    out = []
    for e in entries:
        k = (e[0], e[1])
        if k not in seen:
            seen.add(k)
            out.append(e)
    return out


def _changes(video_id, old_day, old, new_day, new) -> pd.DataFrame:
    rows = [(video_id, old_day, p, o, v, -1) for p, o, v in old] + [(video_id, new_day, p, o, v, 1) for p, o, v in new]
    return pd.DataFrame(rows, columns=[f.name for f in CHANGE_SCHEMA.fields])


def advance_latest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one micro-batch of a video's rows into its latest-date state.

    The rows arrive in chunks and only those on the best day seen so far are
    kept, so memory is bounded by the rows that can still be output.
    """
    best = None
    arrived: dict = {}
    for chunk in batches:
        if chunk.empty:
            continue
        top_day = int(chunk["trending_day"].max())
        if best is None or top_day > best:
            best, arrived = top_day, {}
        top = chunk[chunk["trending_day"] == best]
        for p, o, v in zip(top["kafka_partition"], top["record_offset"], top["payload"]):
            arrived.setdefault((int(p), int(o)), v)
    if best is None:
        return
    day, entries = (state.get[0], json.loads(state.get[1])) if state.exists else (None, [])
    if day is not None and best < day:
        return
    fresh = [[p, o, v] for (p, o), v in arrived.items()]
    if day is None or best > day:
        current = fresh
    else:
        known = {(e[0], e[1]) for e in entries}
        added = [e for e in fresh if (e[0], e[1]) not in known]
        if not added:
            return
        current = entries + added
    state.update((best, json.dumps(current)))
    yield _changes(key[0], day, entries, best, current)


def keep_local_latest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one input partition, keep each video's rows on its greatest day there.

    A row older than another row of the same video can never be that video's
    latest, so dropping it before the shuffle is safe; a video with very many
    rows reaches the stateful operator with only its rows on one day per partition.
    """
    kept: dict = {}
    for pdf in batches:
        for vid, day, p, o, v in zip(
            pdf["video_id"], pdf["trending_day"], pdf["kafka_partition"], pdf["record_offset"], pdf["payload"]
        ):
            best = kept.get(vid)
            if best is None or day > best[0]:
                kept[vid] = (day, [(p, o, v)])
            elif day == best[0]:
                best[1].append((p, o, v))
    rows = [(vid, day, p, o, v) for vid, (day, items) in kept.items() for p, o, v in items]
    yield pd.DataFrame(rows, columns=["video_id", "trending_day", "kafka_partition", "record_offset", "payload"])


def typed_messages(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Landed snapshot messages, typed and named, with their offsets."""
    landed = topics.snapshot_records(topics.classify(messages.where(F.col("topic") == SNAPSHOT_TOPIC)))
    typed = with_category(normalize(landed), categories)
    return typed.select(*TYPED_COLUMNS, "kafka_partition", "record_offset")


def latest_changes(typed: DataFrame) -> DataFrame:
    """Signed row changes of each video's latest-date rows, from a typed stream."""
    dated = typed.where(F.col("trending_date").isNotNull()).select(
        "video_id",
        F.unix_date("trending_date").alias("trending_day"),
        "kafka_partition",
        "record_offset",
        F.to_json(F.struct(*TYPED_COLUMNS)).alias("payload"),
    )
    reduced = dated.mapInPandas(keep_local_latest, DATED_SCHEMA)
    return reduced.groupBy("video_id").applyInPandasWithState(
        advance_latest, CHANGE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def _decoded(changes: DataFrame) -> DataFrame:
    row = F.from_json("payload", TYPED_SCHEMA)
    return changes.select("sign", "trending_day", "kafka_partition", "record_offset", row.alias("_r")).select(
        "sign", "kafka_partition", "record_offset", "_r.*"
    )


def channel_deltas(changes: DataFrame) -> DataFrame:
    """Per channel: signed row counts, sums and non-NULL counts of the four measures."""
    rows = _decoded(changes)
    aggs = [F.sum("sign").cast("bigint").alias("videos")]
    for m in _MEASURES:
        aggs.append(F.sum(F.col("sign") * F.col(m)).cast("bigint").alias(f"sum_{m}"))
        aggs.append(F.sum(F.when(F.col(m).isNotNull(), F.col("sign")).otherwise(0)).cast("bigint").alias(f"n_{m}"))
    return rows.groupBy("channel_title").agg(*aggs)


def fold_totals(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add per-channel deltas to the previous totals; channels left with no rows drop out."""
    if previous is None:
        merged = deltas
    else:
        cols = [c for c in deltas.columns if c != "channel_title"]
        joined = previous.alias("p").join(
            deltas.alias("d"), F.col("p.channel_title").eqNullSafe(F.col("d.channel_title")), "full_outer"
        )
        merged = joined.select(
            F.coalesce(F.col("p.channel_title"), F.col("d.channel_title")).alias("channel_title"),
            *[(F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c) for c in cols],
        )
    return merged.where(F.col("videos") > 0)


def write_state_batch(changes: DataFrame, batch_id: int, root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Write one batch: current rows of changed videos, and the next totals version."""
    spark = changes.sparkSession
    changes.persist()
    try:
        current = changes.where(F.col("sign") == 1).drop("sign")
        current.write.mode("overwrite").parquet(f"{root}/{UPDATES}/batch={batch_id}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_latest(spark, root, batch_id)
        earlier = [v for v in files.batch_ids(spark, f"{root}/{CHANNEL_TOTALS}") if v < batch_id]
        previous = spark.read.parquet(f"{root}/{CHANNEL_TOTALS}/batch={earlier[-1]}") if earlier else None
        fold_totals(previous, channel_deltas(changes)).write.mode("overwrite").parquet(
            f"{root}/{CHANNEL_TOTALS}/batch={batch_id}"
        )
    finally:
        changes.unpersist()


def start_latest_state(
    messages: DataFrame,
    categories: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the latest-state query over a stream of topic messages; returns it running."""
    changes = latest_changes(typed_messages(messages, categories))
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_state_batch(batch, batch_id, root, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _current_rows(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame | None:
    """Current rows in update-log form, from the newest compacted copy and the updates after it."""
    log_path = f"{root}/{UPDATES}"
    updates = [v for v in files.batch_ids(spark, log_path) if upto is None or v <= upto]
    compacted = [v for v in files.batch_ids(spark, f"{root}/{COMPACTED}") if upto is None or v <= upto]
    parts = []
    since = compacted[-1] if compacted else -1
    if compacted:
        parts.append(spark.read.parquet(f"{root}/{COMPACTED}/batch={since}").withColumn("batch", F.lit(since)))
    newer = [v for v in updates if v > since]
    if newer:
        log = spark.read.option("basePath", log_path).parquet(log_path)
        parts.append(log.where(F.col("batch").between(newer[0], newer[-1])))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    last = rows.groupBy("video_id").agg(F.max("batch").alias("_batch")).withColumnRenamed("video_id", "_video_id")
    cond = rows["video_id"].eqNullSafe(last["_video_id"]) & (rows["batch"] == last["_batch"])
    return rows.join(last, cond, "left_semi").drop("batch")


def compact_latest(spark: SparkSession, root: str, upto: int) -> None:
    """Write the current rows as of batch ``upto`` whole, as a compacted copy."""
    rows = _current_rows(spark, root, upto)
    if rows is not None:
        rows.write.mode("overwrite").parquet(f"{root}/{COMPACTED}/batch={upto}")


def current_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest-state table: every video's rows from its most recent update."""
    rows = _current_rows(spark, root)
    if rows is None:
        return spark.createDataFrame([], TYPED_SCHEMA)
    return _decoded(rows.withColumn("sign", F.lit(1))).select(*TYPED_COLUMNS)


def current_channel_totals(spark: SparkSession, root: str, mode: str = "documented") -> DataFrame:
    """The newest channel totals version, in the report's totals columns."""
    versions = files.batch_ids(spark, f"{root}/{CHANNEL_TOTALS}")
    schema = "channel_title string, total_videos bigint, total_views bigint, total_likes bigint, " \
        "total_dislikes bigint, total_comment_count bigint, like_dislike_ratio double"
    if not versions:
        return spark.createDataFrame([], schema)
    t = spark.read.parquet(f"{root}/{CHANNEL_TOTALS}/batch={versions[-1]}")
    sums = {m: F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}")) for m in _MEASURES}
    out = t.select(
        "channel_title",
        F.col("videos").alias("total_videos"),
        sums["views"].alias("total_views"),
        sums["likes"].alias("total_likes"),
        sums["dislikes"].alias("total_dislikes"),
        sums["comment_count"].alias("total_comment_count"),
    )
    return out.withColumn("like_dislike_ratio", like_dislike_ratio("total_likes", "total_dislikes", mode))
