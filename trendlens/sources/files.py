"""Small filesystem helpers over the Hadoop FileSystem of the session.

Paths may be on any Hadoop-compatible store (HDFS, object stores, local disk).
They deal with names and with small files that a job keeps for itself; tables are read by Spark.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


# Files that one call of the Hadoop shell moves.
MOVED_AT_ONCE = 500


def as_glob(path: str) -> str:
    """A path for readers that take some characters for wildcards."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _fs_and_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a folder; False for a file, a glob pattern or a path that does not exist."""
    if any(c in path for c in "*?[{"):
        return False
    fs, jpath = _fs_and_path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def batch_ids(spark: SparkSession, path: str) -> list:
    """Sorted ids of the ``batch=<id>`` folders under ``path``."""
    return sorted(int(n.split("=", 1)[1]) for n in subfolders(spark, path) if n.startswith("batch="))


def move(spark: SparkSession, names: list, folder: str, target: str) -> None:
    """Move the files ``names`` to another folder of their filesystem.

    Names without a file are passed over.  An existing file is never replaced.
    """
    if not names:
        return
    fs, goal = _fs_and_path(spark, target)
    fs.mkdirs(goal)
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path

    def move_one(name: str) -> None:
        old, new = path(f"{folder}/{name}"), path(f"{target}/{name}")
        if fs.exists(old) and (fs.exists(new) or not fs.rename(old, new)):
            raise OSError(f"{folder}/{name} can't be moved to {target}")

    def move_some(some: list) -> None:
        # A call for each file takes far longer than moving it, so Hadoop's shell gets many at once; it replaces none.
        words = ["-mv", *[as_glob(f"{folder}/{name}") for name in some], target]
        if jvm.org.apache.hadoop.fs.FsShell(conf).run(jvm.java.util.regex.Pattern.compile("\0").split("\0".join(words))):
            # Some were missing or in the way; it moved the others.
            for name in some:
                move_one(name)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move_some, [names[k : k + MOVED_AT_ONCE] for k in range(0, len(names), MOVED_AT_ONCE)]))


def names(spark: SparkSession, path: str) -> list:
    """Names of what lies directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file at once: it appears whole or not at all, and never replaces another."""
    fs, goal = _fs_and_path(spark, path)
    _, made = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex[:12]}")
    out = fs.create(made, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if fs.exists(goal) or not fs.rename(made, goal):
        raise OSError(f"{path} exists")
