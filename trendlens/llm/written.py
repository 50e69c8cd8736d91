"""Intermediate tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendlens.session import run_dir

#: Rows that a Python worker gets at a time while a table is written: some megabytes of text.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the cluster's shared folder and read back.

    The result no longer depends on how it was made: losing executors costs no
    work that was done before, and random choices stay as they were.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)
