"""The snapshot lake and document files.

Layout: ``<lake_root>/<dataset>/source=<source>/batch=<id>/``.  A batch is
written with overwrite into its own folder, so replaying a streaming batch after
a failure rewrites the same files instead of adding copies.  Datasets are read
by name with the partition columns dropped.

The lake format defaults to Parquet (columnar, with predicate pushdown for the
analysis); Snappy Avro, as row-oriented connectors land it, is available through
the ``avro`` format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.schema import CATEGORY_SCHEMA, RAW_SCHEMA
from trendlens.sources import files

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

SNAPSHOTS = "trend_snapshots"
CATEGORIES = "trend_categories"
SNAPSHOT_REJECTS = "snapshot_rejects"
MESSAGE_REJECTS = "message_rejects"
MESSAGE_LEDGER = "message_ledger"
OFFSET_RUNS = "offset_runs"
SPOOL_REJECTS = "spool_rejects"
CATEGORY_REJECTS = "category_rejects"
DELIVERIES = "deliveries"

# Landed snapshot records: the text columns plus where each record came from.
LAKE_SNAPSHOT_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("record_offset", T.LongType(), True),
    ]
)

REJECT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ("source_file", "record_text")])

# Consumed files: the stream that took them, their name, and a digest of their content.
DELIVERY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ("feed", "file_name", "fingerprint")])


def resolve_format(spark: SparkSession, fmt: str) -> str:
    """Map ``avro`` to a usable data source name (the short name needs the avro module registered)."""
    if fmt != "avro":
        return fmt
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
    except Exception as err:
        raise RuntimeError("Avro support is not on the classpath") from err
    return AVRO


def dataset_path(lake_root: str, dataset: str) -> str:
    return f"{lake_root.rstrip('/')}/{dataset}"


def batch_path(lake_root: str, dataset: str, source: str, batch_id: int) -> str:
    return f"{dataset_path(lake_root, dataset)}/source={source}/batch={batch_id}"


def write_batch(
    df: DataFrame,
    lake_root: str,
    dataset: str,
    source: str,
    batch_id: int,
    fmt: str = "parquet",
    records_per_file: int | None = None,
) -> None:
    """Write one batch into its own folder, replacing any earlier attempt at the same batch.

    The folder is named by the batch id, so the only output ever replaced is what
    an earlier attempt of this very batch wrote.
    """
    writer = df.write.mode("overwrite").format(resolve_format(df.sparkSession, fmt))
    if fmt == "avro":
        writer = writer.option("compression", "snappy")
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.save(batch_path(lake_root, dataset, source, batch_id))


def read_dataset(
    spark: SparkSession, lake_root: str, dataset: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """All batches of a dataset, in ``schema``'s columns; empty when nothing has landed."""
    path = dataset_path(lake_root, dataset)
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.format(resolve_format(spark, fmt)).option("basePath", path).load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lake_snapshots(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> DataFrame:
    """All landed snapshot records, from files and topics, in their text columns."""
    return read_dataset(spark, lake_root, SNAPSHOTS, RAW_SCHEMA, fmt)


def read_lake_categories(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> DataFrame:
    """The landed categories, each id once; of several names the first by code points counts."""
    landed = read_dataset(spark, lake_root, CATEGORIES, CATEGORY_SCHEMA, fmt)
    return landed.groupBy("category_id").agg(F.min("category").alias("category"))
