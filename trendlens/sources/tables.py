"""Loading the raw tables of the workload from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.schema import CATEGORY_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with a known schema when given (no footer inference)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshot records, every column text."""
    return read_table(spark, data_dir, "trend_snapshots", RAW_SCHEMA)


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dimension (``category_id``, ``category``)."""
    return read_table(spark, data_dir, "trend_categories", CATEGORY_SCHEMA)
