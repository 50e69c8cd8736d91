"""Labelled documents for the classifiers, and the split that keeps a held-out part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_ONE_IN = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, *columns: str) -> DataFrame:
    """At most ``limit`` labelled rows outside the held-out part, chosen by a hash of their id.

    Rows with a null id or a null label are left out; an id with several labels
    takes the smallest, so repeated label rows don't repeat documents.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("target"))
    )
    order = F.xxhash64("doc_id")
    return (
        docs.where(~held_out())
        .select("doc_id", *columns)
        .join(known.orderBy(order, "doc_id").limit(limit), "doc_id")
        .orderBy(order, "doc_id")
        .limit(limit)
        .select("target", *columns)
    )
