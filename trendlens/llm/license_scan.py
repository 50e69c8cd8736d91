"""License notices in documents: exact phrases, and places that hold most of a known notice.

Each line of a document is a set of words, and so is each notice.  A line
matches a notice when it contains at least a given share of its words.  Notices
are often wrapped, so windows of a notice's length that run across line breaks
are compared like lines; one starts at each word of the notice.  The join
is exact and skips most lines: the words of a notice are ordered by how rare they
are in the corpus, and a matching line must hold one of the first few (prefix
filter), have enough words (length filter) and, from its first shared word on,
enough of the notice left to share (positional filter).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose words in a row name a license.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Common license notices, by the license they name.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

CONTAINMENT = 0.8


def plain_words(text: Column) -> Column:
    """Lower-case words joined by single spaces; ASCII other than letters and digits parts them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def word_frequencies(docs: DataFrame, words: list) -> dict:
    """How often each of ``words`` occurs in all texts."""
    found = docs.select(F.explode(F.split(plain_words(F.col("text")), " ")).alias("word")).where(F.col("word").isin(words))
    counted = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return {word: counted.get(word, 0) for word in words}


def notice_prefixes(frequencies: dict, threshold: float) -> list:
    """For each notice: its label, its words from rare to common, how many a line must hold, the prefix, and its length."""
    out = []
    for label, notice in NOTICES:
        words = sorted(set(notice.split()), key=lambda w: (frequencies[w], w))
        needed = math.ceil(threshold * len(words) - 1e-9)
        out.append((label, words, needed, words[: len(words) - needed + 1], len(notice.split())))
    return out


def _phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand in a row."""
    parts = phrase.split()
    wanted = F.array(*map(F.lit, parts))
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    return F.filter(starts, lambda k: F.slice(words, k + 1, F.lit(len(parts))) == wanted)


def _line_match(line: Column, words: list, needed: int, prefix: list) -> Column:
    """The share of a notice's words that a line (its distinct words) holds, if that is enough; else null."""
    notice = F.array(*map(F.lit, words))
    enough = F.size(line) >= needed
    # The first shared word in the notice's order leaves only the words after it to share.
    first = F.coalesce(*(F.when(F.array_contains(line, w), F.lit(k)) for k, w in enumerate(prefix)))
    reachable = len(words) - first >= needed
    shared = F.size(F.array_intersect(line, notice))
    return F.when(enough & reachable, F.when(shared >= needed, shared / len(words)))


def _window_match(text: Column, known: Column, words: list, needed: int, prefix: list, length: int) -> Column:
    """The largest share of a notice's words in ``length`` words of a text in a row, if that is enough; else null.

    ``known`` has the distinct words of the text that are in any notice.
    """
    notice = F.array(*map(F.lit, words))
    starts = F.filter(F.sequence(F.lit(0), F.size(text) - 1), lambda k: F.array_contains(notice, F.get(text, k)))
    windows = F.transform(starts, lambda k: F.array_distinct(F.slice(text, k + 1, F.lit(length))))
    best = F.array_max(F.transform(windows, lambda window: _line_match(window, words, needed, prefix)))
    return F.when(F.size(F.array_intersect(known, notice)) >= needed, best)


def scan_licenses(docs: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """Every row of ``docs`` with the licenses its text names.

    Adds ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and
    ``last_word`` (the smallest and largest start of one, else null),
    ``base_labels`` (by phrases) and ``labels`` (by phrases or notices), both
    distinct, sorted and comma-joined, and ``score``: 1 with a phrase, else the
    largest share of a notice found, else 0.  Columns of these names are
    replaced.  A null text counts as empty.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    docs = docs.drop(*added)
    vocabulary = sorted({w for _, notice in NOTICES for w in notice.split()})
    notices = notice_prefixes(word_frequencies(docs, vocabulary), threshold)

    words, padded = F.col("words"), F.concat(F.lit(" "), F.col("plain"), F.lit(" "))
    named = {p: F.contains(padded, F.lit(f" {p} ")) for p in PHRASES}
    none = F.array().cast("array<int>")
    places = F.concat(*(F.when(named[p], _phrase_places(words, p)).otherwise(none) for p in PHRASES))
    base_labels = F.array_compact(F.array(*(F.when(named[p], F.lit(label)) for p, label in PHRASES.items())))

    # Only texts with a phrase, or a word of some notice's prefix, can name a license; most have none.
    rare = sorted({w for *_, prefix, _ in notices for w in prefix})
    likely_text = F.rlike(padded, F.lit(f" (?:{'|'.join([*PHRASES, *rare])}) "))
    lines = F.transform(F.split("text", "\n"), lambda line: F.array_distinct(F.split(plain_words(line), " ")))
    likely = F.filter(lines, lambda line: F.arrays_overlap(line, F.array(*map(F.lit, rare))))

    def best_share(notice: list, needed: int, prefix: list, length: int) -> Column:
        in_line = F.array_max(F.transform("lines", lambda line: _line_match(line, notice, needed, prefix)))
        return F.greatest(in_line, _window_match(words, F.col("known"), notice, needed, prefix, length))

    shares = F.array(*(F.struct(best_share(*rest).alias("share"), F.lit(label).alias("label")) for label, *rest in notices))
    labels = F.array_union("base_labels", F.transform("matched", lambda m: m.label))
    n_words = F.when(F.col("plain") == "", 0).otherwise(F.regexp_count("plain", F.lit(" ")) + 1).cast("bigint")
    rows = docs.select(F.struct(*docs.columns).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("source", "text", plain_words(F.col("text")).alias("plain"))
    nothing = {"n_base": F.lit(0).cast("bigint"), "first_word": F.lit(None).cast("bigint"), "last_word": F.lit(None).cast("bigint")}
    nothing |= {"base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    plain_texts = rows.where(~likely_text).select("source.*", n_words.alias("n_words"), *(v.alias(k) for k, v in nothing.items()))
    return plain_texts.unionByName(
        rows.where(likely_text)
        .withColumn("words", F.split("plain", " "))
        .withColumn("known", F.array_intersect("words", F.array(*map(F.lit, vocabulary))))
        .select("source", "words", "known", n_words.alias("n_words"), places.alias("places"), base_labels.alias("base_labels"), likely.alias("lines"))
        .withColumn("matched", F.filter(shares, lambda m: m.share.isNotNull()))
        .select(
            "source.*",
            "n_words",
            F.size("places").cast("bigint").alias("n_base"),
            F.array_min("places").cast("bigint").alias("first_word"),
            F.array_max("places").cast("bigint").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("base_labels")), ",").alias("base_labels"),
            F.array_join(F.array_sort(labels), ",").alias("labels"),
            F.when(F.size("places") > 0, 1.0)
            .otherwise(F.coalesce(F.array_max(F.transform("matched", lambda m: m.share)), F.lit(0.0)))
            .alias("score"),
        )
    )
