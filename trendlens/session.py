"""Session helpers: building a session and locating the shared work folder.

Jobs that land files, keep streaming checkpoints or cut lineage write under the
folder the cluster names in ``spark.checkpoint.dir``: a location every executor
and the driver can reach (HDFS, object storage, or a local folder in local mode).
Each run takes a fresh sub-folder so reruns never collide.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession


def build_session(app_name: str = "trendlens", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume: UTC and adaptive execution."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder from ``spark.checkpoint.dir``.

    When none is set and the session runs in local mode (one machine, so a local
    folder is shared by every executor thread), a fresh temporary folder is set
    as the checkpoint folder.  On a cluster a missing setting is an error: a
    machine-local folder would not be visible to other executors and would not
    survive losing the machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach."
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/trendlens/{label}-{uuid.uuid4().hex[:12]}"


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing = Lock()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, files that are given by name are looked up in a few tasks for each core, not in one task for each file."""
    with _listing:
        before = spark.conf.get(_LISTING_TASKS)
        spark.conf.set(_LISTING_TASKS, _few_tasks(spark))
        try:
            yield
        finally:
            spark.conf.set(_LISTING_TASKS, before)


def file_stream_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` for streams of many small files.

    Files are looked up in few tasks, too, and hundreds of small ones are read by one.  A stream
    takes the settings that its session has at each batch, so it needs a session of its own.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set(_LISTING_TASKS, _few_tasks(spark))
    own.conf.set("spark.sql.files.openCostInBytes", "512k")
    return own


def _few_tasks(spark: SparkSession) -> str:
    return str(4 * spark.sparkContext.defaultParallelism)


def run_together(actions: list, parallelism: int = 4) -> list:
    """Run independent Spark actions from a thread pool; Spark schedules their tasks side by side."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(actions)))) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]
