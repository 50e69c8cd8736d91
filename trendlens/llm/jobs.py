"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``conversations``
as Parquet.  The tokenizer's vocabulary file lies in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm import (
    hamming_search,
    license_scan,
    quality_gam,
    repeated_sentences,
    sequence_packing,
    shingle_join,
    source_mixing,
    spelling_variants,
    toxic_spans,
    trie_bpe,
    vector_graph,
    whitening,
)
from trendlens.llm.labelled import held_out
from trendlens.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _judged(scored: DataFrame, score: str, threshold: float, *more: str) -> DataFrame:
    predicted = (F.col(score) >= threshold).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), F.col(score).alias("score"), predicted.alias("predicted"), *more)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; from 0.3 it counts as good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_gam.fit_from_labels(docs, read_table(spark, data_dir, "labels"))
    return _judged(quality_gam.score_quality(docs, model), "quality_score", 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score and toxic spans; from 0.5 it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxic_spans.fit_from_labels(docs, read_table(spark, data_dir, "labels"))
    return _judged(toxic_spans.tag_toxic(docs, model), "toxic_score", 0.5, "toxic_spans")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return sequence_packing.pack_documents(docs, trie_bpe.read_vocabulary(tokenizer_file()), keep_ids=False)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = trie_bpe.encode_documents(docs, trie_bpe.read_vocabulary(tokenizer_file()), keep_ids=False)
    return encoded.drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return shingle_join.group_near_duplicates(read_table(spark, data_dir, "documents"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate links and groups of all embeddings."""
    return vector_graph.link_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, the ten others whose sign codes differ least."""
    codes = hamming_search.sign_codes(read_table(spark, data_dir, "embeddings"))
    return hamming_search.nearest(codes.where("vec_id % 100 = 0"), codes, 10)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the sentences that an earlier document has in the same surroundings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_sentences.remove_repeated(docs)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mixture takes each document; the sources by name, null last, weigh 1, 2, 3, 1 and so on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)
    mixed = source_mixing.mix_sources(docs, weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def usual_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual spelling of every word in the documents."""
    return spelling_variants.group_spellings(spelling_variants.document_words(read_table(spark, data_dir, "documents")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings by their first 32 whitened components."""
    return whitening.whiten(whitening.fixed_point(read_table(spark, data_dir, "embeddings")))
