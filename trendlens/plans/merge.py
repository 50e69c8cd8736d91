"""A table of each video's latest snapshot, kept up to date by upserts, in versions.

Rows lie in hash buckets of ``video_id``.  An upsert reduces the new rows to their
latest per video, reads only the buckets those videos fall in, and writes these
anew, into a folder of its own.  Then one small file makes the new version: it names the
folder of every bucket and how far each lake source has been merged.  Rows and
progress thus appear together: a merge that stops before leaves the version
before as it was, and the next merge does its work again.  Nothing is replaced, so
earlier versions stay readable.

Merge semantics per video: a newer date replaces all stored rows; an equal date
adds the rows; an older date changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.latest import latest
from trendlens.operators.prepare import type_snapshots
from trendlens.plans.sizing import estimated_buckets
from trendlens.schema import RAW_COLUMNS, TYPED_COLUMNS, TYPED_SCHEMA
from trendlens.sources import files, lake

# Target size of one bucket when the table is first created.
BUCKET_BYTES = 256 * 1024 * 1024


@dataclass
class Version:
    """What a version file says: the folder of each bucket, and the last merged batch of each lake source."""

    number: int = -1
    buckets: int = 0
    folders: dict = field(default_factory=dict)
    merged: dict = field(default_factory=dict)


def _bucket(key: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def versions(spark: SparkSession, table_path: str) -> list:
    """Numbers of the table's versions, in order."""
    names = files.names(spark, f"{table_path}/versions")
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def read_version(spark: SparkSession, table_path: str, number: int | None = None) -> Version:
    """A version's file, by default the newest one's; an empty version if there is none."""
    known = versions(spark, table_path)
    if number is None and not known:
        return Version()
    return Version(**json.loads(files.read_text(spark, f"{table_path}/versions/{known[-1] if number is None else number}.json")))


def _rows(spark: SparkSession, table_path: str, version: Version, schema, buckets=None) -> DataFrame:
    paths = [f"{table_path}/{folder}/bucket={b}" for b, folder in version.folders.items() if buckets is None or int(b) in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, table_path: str, schema, key: str, value: str | None = None) -> DataFrame:
    """The newest version of a table, or only the bucket that holds the rows with ``value`` as their ``key``."""
    version, wanted = read_version(spark, table_path), None
    if value is not None and version.buckets:
        wanted = {spark.range(1).select(_bucket(F.lit(value), version.buckets)).first()[0]}
    return _rows(spark, table_path, version, schema, wanted)


def read_latest_table(spark: SparkSession, table_path: str, number: int | None = None) -> DataFrame:
    """The latest rows in the typed columns, as of a version."""
    return _rows(spark, table_path, read_version(spark, table_path, number), TYPED_SCHEMA)


def upsert(
    spark: SparkSession, table_path: str, incoming: DataFrame, key: str, combine: Callable, schema, buckets: int | None = None, merged: dict | None = None
) -> int:
    """Write a new version, in which the buckets of the ``incoming`` keys hold ``combine(stored, incoming)``; returns its number."""
    version = read_version(spark, table_path)
    n = version.buckets or buckets
    folder = f"rows/{version.number + 1}-{uuid.uuid4().hex[:12]}"
    incoming = incoming.persist()
    try:
        if not n:
            # Only once they are held is the rows' size known; before, joins are taken to multiply it.
            incoming.count()
            n = estimated_buckets(incoming.select("*"), BUCKET_BYTES)
        touched = {r[0] for r in incoming.select(_bucket(key, n)).distinct().collect()}
        if touched:
            combined = combine(_rows(spark, table_path, version, schema, touched), incoming).withColumn("bucket", _bucket(key, n))
            combined.repartition(len(touched), "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{table_path}/{folder}")
    finally:
        incoming.unpersist()
    folders = version.folders | {str(b): folder for b in sorted(touched)}
    new = Version(version.number + 1, n, folders, version.merged | (merged or {}))
    files.write_new(spark, f"{table_path}/versions/{new.number}.json", json.dumps(asdict(new)))
    return new.number


def upsert_latest(
    spark: SparkSession, table_path: str, new_typed: DataFrame, buckets: int | None = None, merged: dict | None = None
) -> int:
    """Merge typed rows into the table as a new version, and note ``merged`` with it; returns its number."""
    combine = lambda stored, incoming: latest(stored.unionByName(incoming))
    incoming = latest(new_typed.select(*TYPED_COLUMNS))
    return upsert(spark, table_path, incoming, "video_id", combine, TYPED_SCHEMA, buckets, merged)


def _pending(spark: SparkSession, lake_root: str, merged: dict) -> dict:
    """By lake source, the ids of its complete batches after the last merged one."""
    base = lake.dataset_path(lake_root, lake.SNAPSHOTS)
    found = {}
    for source in files.subfolders(spark, base):
        new = [b for b in files.batch_ids(spark, f"{base}/{source}") if b > merged.get(source, -1)]
        complete = [b for b in new if files.exists(spark, f"{base}/{source}/batch={b}/_SUCCESS")]
        if complete:
            found[source] = complete
    return found


def merge_landed(spark: SparkSession, table_path: str, lake_root: str, categories: DataFrame, buckets: int | None = None) -> list:
    """Upsert every lake snapshot batch not merged before; returns the batches merged now."""
    pending = _pending(spark, lake_root, read_version(spark, table_path).merged)
    batches = [f"{source}/batch={b}" for source, ids in pending.items() for b in ids]
    if batches:
        base = lake.dataset_path(lake_root, lake.SNAPSHOTS)
        raw = spark.read.option("basePath", base).parquet(*[f"{base}/{b}" for b in batches]).select(*RAW_COLUMNS)
        upsert_latest(spark, table_path, type_snapshots(raw, categories), buckets, {s: max(ids) for s, ids in pending.items()})
    return batches
