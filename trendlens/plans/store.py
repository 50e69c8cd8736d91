"""A document store keyed by document id, and retrieval of one section as rows.

The store is a Parquet table ``(name, body)`` partitioned by ``id``.  Publishing
overwrites only the partitions of the ids being published (dynamic partition
overwrite), so republishing a document replaces it and leaves the others alone.
Reading one document prunes to its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECTIONS_VIEW = "insight_sections"


def publish(documents: DataFrame, store_path: str) -> None:
    """Upsert documents (``id``, ``name``, ``body``) into the store by id."""
    (
        documents.select("id", "name", "body")
        .repartition("id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("id")
        .parquet(store_path)
    )


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored documents: ``id``, ``name``, ``body``."""
    return spark.read.option("basePath", store_path).parquet(store_path).select(
        F.col("id").cast("string").alias("id"), "name", "body"
    )


def sections(store: DataFrame) -> DataFrame:
    """Every section element of every stored document, as JSON text.

    Columns: ``doc_id``, ``section``, ``position`` (from 1, in array order) and
    ``element``.  Top-level fields that are not arrays (``id``, ``name``) are no
    sections.
    """
    fields = store.select(
        F.col("id").alias("doc_id"),
        F.explode(F.from_json("body", "map<string,string>")).alias("section", "_array"),
    )
    return fields.select(
        "doc_id",
        "section",
        F.posexplode(F.from_json("_array", "array<string>")).alias("_pos", "element"),
    ).select("doc_id", "section", (F.col("_pos") + 1).cast("int").alias("position"), "element")


def get_section(store: DataFrame, doc_id: str, section: str) -> DataFrame:
    """Rows of one section of one document; no rows for an unknown id or section."""
    one = store.where(F.col("id") == F.lit(doc_id))
    return sections(one).where(F.col("section") == F.lit(section))


def register_sections_view(spark: SparkSession, store_path: str, view: str = SECTIONS_VIEW) -> str:
    """Expose all sections as a temporary view for ``spark.sql``; returns its name."""
    sections(read_store(spark, store_path)).createOrReplaceTempView(view)
    return view
