"""The training-data pipeline: from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns a DataFrame.  All but the last return the
columns of the documents.  ``run`` writes each result before the next stage
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import quality_gam, repeated_sentences, sequence_packing, shingle_join, toxic_spans, trie_bpe
from trendlens.llm.jobs import tokenizer_file
from trendlens.llm.written import written
from trendlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    model = toxic_spans.fit_from_labels(docs, read_table(spark, data_dir, "labels"))
    return toxic_spans.tag_toxic(docs, model).where("toxic_score < 0.5").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.3."""
    model = quality_gam.fit_from_labels(docs, read_table(spark, data_dir, "labels"))
    return quality_gam.score_quality(docs, model).where("quality_score >= 0.3").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents are told apart by id and text, so different texts that share an id, or have none, all stay.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = shingle_join.group_near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that others have; those with nothing left go."""
    cut = repeated_sentences.remove_repeated(docs).where("removed_sentences = 0 or trim(text) <> ''")
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", F.when(F.col("removed_sentences") > 0, size).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens: the token ids of each piece of a document, and its place."""
    return sequence_packing.pack_documents(docs, trie_bpe.read_vocabulary(tokenizer_file()), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
