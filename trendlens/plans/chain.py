"""From raw files to published insights in one call.

Everything lies under one folder: the lake that the files land in, the streams'
checkpoints, consumed files, the written documents of each version of the lake, and
the store that readers ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans import report, store
from trendlens.session import run_dir, run_together
from trendlens.sources import files, lake
from trendlens.sources.csv_exports import CATEGORIES, EXPORTS
from trendlens.streaming.spool import ingest_spool


def _lake_version(spark: SparkSession, lake_root: str) -> str:
    """A name for what the lake holds: its landed batches, which never change once they are complete."""
    batches = [
        f"{dataset}/{source}/{batch}"
        for dataset in (lake.SNAPSHOTS, lake.CATEGORIES)
        for source in files.subfolders(spark, lake.dataset_path(lake_root, dataset))
        for batch in files.batch_ids(spark, f"{lake.dataset_path(lake_root, dataset)}/{source}")
    ]
    return f"{len(batches)}-{spark.range(1).select(F.sha2(F.lit(' '.join(sorted(batches))), 256)).first()[0][:12]}"


def refresh_insights(spark: SparkSession, spool_dir: str, root: str, mode: str = "documented") -> DataFrame:
    """Land new export and category files, rerun the report on the lake alone, and publish its documents.

    Returns the store: ``id, name, body``.  After a stop at any point the next call
    carries on: a batch that had landed but wasn't noted as done lands again in
    its own place, and the report is written anew, into a folder of its own.  Without new
    files the documents that are published already stay as they are.
    """
    lake_root, store_path = f"{root}/lake", f"{root}/store"
    run_together(
        [
            lambda feed=feed: ingest_spool(spark, spool_dir, lake_root, f"{root}/streams/{feed.dataset}", feed, f"{root}/archive")
            for feed in (EXPORTS, CATEGORIES)
        ]
    )
    published = f"{root}/published/{_lake_version(spark, lake_root)}"
    if not files.exists(spark, published):
        work = run_dir(spark, "insights")
        documents = report.run_report(
            lake.read_lake_snapshots(spark, lake_root), lake.read_lake_categories(spark, lake_root), f"{work}/documents", work, mode
        )
        store.publish(documents, store_path)
        documents.select("id", "directory").write.mode("overwrite").json(published)
    return store.read_store(spark, store_path)
