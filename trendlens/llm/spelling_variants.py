"""Groups of words that are spelled nearly alike.

Letters are hashed to a few symbols.  Words that differ in one letter then have
reduced forms that are equal or differ in one symbol, too.  Each word looks up the
neighbours of its reduced form among the reduced forms of all words, and what it
finds is compared letter by letter.  A neighbourhood has far fewer members over
eight symbols than over ninety letters, and unlike words rarely meet in it.

Each pair is looked up from one side: the longer word drops a symbol, which is the
shorter one's added symbol; the word with the smaller symbol raises it.  Forms are
compared by 64-bit hashes that follow from the form by sums, so a neighbour costs
a few additions however long the word is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.written import written

LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: An odd number of 64 bits; a form's hash is the sum of symbol times BASE to the power of its place.
BASE = 0x9E3779B97F4A7C15
#: Cells of a table of neighbours that are made at a time.
CELLS = 1 << 20


def document_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id, word`` for each run of at least ``shortest`` letters in ``text``; A to Z become lower case."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"({LETTERS}{{{shortest},}})"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def neighbour_hashes(letters: np.ndarray, symbols: int):
    """For words of equal length (a row of code points each): rows and hashes of half the reduced neighbourhood.

    Yields ``(row, hash, own)``; ``own`` marks the hashes of the forms themselves.
    """
    n, length = letters.shape
    form = (letters % symbols + 1).astype(np.uint64)
    power = np.cumprod(np.array([1] + [BASE] * (length - 1), np.uint64), dtype=np.uint64)
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    terms = form * power
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    total = before[:, -1]
    rows = np.arange(n)
    yield rows, total, True
    # Without one symbol: what follows moves down a place.  Of equal neighbours in a row, only the last goes.
    gone = before - terms + (total[:, None] - before) * inverse
    at = np.nonzero(np.concatenate([form[:, 1:] != form[:, :-1], np.ones((n, 1), bool)], axis=1))
    yield at[0], gone[at], False
    for more in range(1, symbols):
        at = np.nonzero(form + np.uint64(more) <= symbols)
        yield at[0], total[at[0]] + np.uint64(more) * power[at[1]], False


def _look_up(symbols: int, neighbours: bool):
    """Map ``id, word`` to ``id, form, own``, with or without the neighbours of the reduced form."""

    def look(batches):
        for batch in batches:
            ids, words = np.asarray(batch.column(0)), np.array(batch.column(1).to_pylist(), object)
            lengths = np.fromiter(map(len, words), int, len(words))
            for length in np.unique(lengths):
                same = np.nonzero(lengths == length)[0]
                step = max(1, CELLS // int(length))
                for at in range(0, len(same), step):
                    part = same[at : at + step]
                    letters = np.frombuffer("".join(words[part]).encode("utf-32-le"), np.uint32).reshape(-1, length)
                    for rows, hashes, own in neighbour_hashes(letters, symbols):
                        if not (neighbours or own):
                            break
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[part][rows]), pa.array(hashes.view(np.int64)), pa.array(np.full(len(rows), own))], ["id", "form", "own"]
                        )

    return look


def near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """All pairs of ``vocabulary`` (``id, word, n``) that one letter makes equal: ``a, a_n, b, b_n``, each once."""
    # As many symbols as give the shortest words about as many forms as there are words.
    symbols = max(4, math.ceil(vocabulary.count() ** (1 / max(shortest, 1))))
    kinds = "id bigint, form bigint, own boolean"
    words = vocabulary.select("id", "word")
    forms = words.mapInArrow(_look_up(symbols, False), kinds).select(F.col("id").alias("b_id"), "form")
    looked_up = words.mapInArrow(_look_up(symbols, True), kinds).withColumnRenamed("id", "a_id")
    met = looked_up.join(forms, "form").where("not own or a_id < b_id").select("a_id", "b_id")
    sides = [vocabulary.select(F.col("id").alias(f"{s}_id"), F.col("word").alias(s), F.col("n").alias(f"{s}_n")) for s in "ab"]
    pairs = met.join(sides[0], "a_id").join(sides[1], "b_id")
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of ``forms`` (``word, form``) lead to.  Each pass doubles the steps taken."""
    roots, state = forms.select("word", F.col("form").alias("root")), None
    while True:
        roots = written(roots, "roots")
        now = roots.agg(F.count("*"), F.sum(F.xxhash64("word", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return roots
        state = now
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))


def group_spellings(words: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The usual spelling of each word in ``words``, which has a row ``word`` for each use.

    Counted are words of at least ``shortest`` letters with ``least`` uses.  Two
    are near if one letter (code point) was added, dropped or replaced.  Returns a row
    per word: ``word, n`` (uses), ``n_near`` (near words), ``form``, the near word of
    most uses (of equals, the first by code points) if it has at least ``times`` as
    many as the word, ``form_n``, and ``root``, the last form that forms lead to, or the
    word itself.  Null words don't count; without words there are no rows.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = written(counted.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    pairs = written(near_words(vocabulary, shortest), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    around = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= times * F.col("n")
    found = vocabulary.join(around, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    found = written(found, "forms")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
