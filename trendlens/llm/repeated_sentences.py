"""Removal of passages that documents share, found by runs of consecutive sentences and of words.

From every sentence of every document runs a span to the first sentence end
where it is long enough: several sentences and a few lines of text, or fewer but
long ones.  Another runs back from every sentence end to the last start that is
far enough, so that a passage's last sentences are under a span, too.  Spans are
compared by hash over the whole corpus.  Of equal spans, the
document with the smallest id keeps its own; in all others the words under it
go.  Overlapping spans together cover a shared passage from end to end.

A passage that starts or ends inside a sentence shares only a part of its outer
sentences.  So every run of 50 words is a span, too, wherever it starts.  Few of
them need comparing: a run's key is the smallest hash of the shorter runs in it,
which equal runs have in common and neighbours mostly, too.  Neighbours of one
key make up a stretch.  A first pass finds the keys that occur several times.
Where all stretches of such a key are equal, the stretch is one span; else, as at
the ends of a passage, each of its runs is a span, too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.shingle_join import MAP_BITS, _bit_map
from trendlens.llm.text_arrays import _BASE, _INVERSE, BLANKS, Slice, Words, _power, mix, slices
from trendlens.llm.written import written

#: A span ends once it has this many sentences and words ...
SENTENCES, WORDS = 3, 20
#: ... or this many words in any number of sentences.
LONG = 40
#: Words of a run that is a span wherever it starts, and of the shorter runs that give it its key.
RUN, PIECE = 50, 25

_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


class Sentences:
    """Sentences and spans of a slice; a sentence ends with a stop mark or a line break."""

    def __init__(self, part: Slice):
        words = Words(part.lowered(), part.offsets, BLANKS)
        n, found = len(words), words.hashes()
        lines = np.concatenate([[0], np.cumsum(part.data == 10)])
        last = _ENDS[part.data[words.end - 1]] if n else np.zeros(0, bool)
        if n:
            last[:-1] |= lines[words.start[1:]] > lines[words.end[:-1]]
            last[-1] = True
            last[words.first[1:][np.diff(words.first) > 0] - 1] = True
        self.end = np.flatnonzero(last) + 1  # in words
        self.start = np.concatenate([[0], self.end[:-1]]) if n else self.end
        self.first = np.searchsorted(self.start, words.first)  # sentences of document i
        count = len(self.end)
        own_first, own_end = (np.repeat(x, np.diff(self.first)) for x in (self.first[:-1], self.first[1:]))
        at = np.arange(count)
        several = np.maximum(at + SENTENCES - 1, np.searchsorted(self.end, self.start + WORDS))
        until = np.minimum(several, np.searchsorted(self.end, self.start + LONG)) + 1
        several = np.minimum(at - SENTENCES + 1, np.searchsorted(self.start, self.end - WORDS, "right") - 1)
        since = np.maximum(several, np.searchsorted(self.start, self.end - LONG, "right") - 1)
        ahead = (at * (count + 1) + until)[until <= own_end]
        back = (since * (count + 1) + at + 1)[since >= own_first]
        self.span, self.until = np.divmod(np.unique(np.concatenate([ahead, back])), count + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(found * _power(_BASE, n), out=sums[1:])
        self._sums = sums
        self.since, self.to = self.start[self.span], self.end[self.until - 1] if count else self.until  # in words
        self.hash = self._hashes(self.since, self.to)
        self.owner = np.searchsorted(self.first, self.span, "right") - 1
        #: the byte where each word starts; words of document i are first_word[i] to first_word[i + 1]
        self.opens, self.first_word = words.start, words.first
        at = np.arange(n)
        #: the first word of each run inside a document, its hash and its document
        self.run = at[at + RUN <= np.repeat(words.first[1:], words.counts())]
        self.run_hash = self._hashes(self.run, self.run + RUN)
        self.run_owner = np.searchsorted(words.first, self.run, "right") - 1
        self.run_key = self._run_keys()
        fresh = np.ones(len(self.run), bool)
        fresh[1:] = (np.diff(self.run_key) != 0) | (np.diff(self.run_owner) != 0)
        #: the first run of each stretch of runs with one key, and the hash of all its words
        self.stretch = np.flatnonzero(fresh)
        self.stretch_end = self.run[np.append(self.stretch[1:], len(self.run))[: len(self.stretch)] - 1] + RUN
        self.stretch_hash = self._hashes(self.run[self.stretch], self.stretch_end)

    def _hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A hash of the words from ``a`` to ``b``, wherever they stand."""
        raw = (self._sums[b] - self._sums[a]) * _power(_INVERSE, len(self._sums))[a]
        return mix(raw + (b - a).astype(np.uint64)).view(np.int64)

    def _run_keys(self) -> np.ndarray:
        """For each run the smallest hash of the pieces in it."""
        if not len(self.run):
            return self.run_hash
        at = np.arange(len(self._sums) - PIECE)
        least, width, pieces = self._hashes(at, at + PIECE), 1, RUN - PIECE + 1
        while width < pieces:
            step = min(width, pieces - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        return least[self.run]


def _distinct(ids: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """``doc_id, span``: each document's hashes, once."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return pa.RecordBatch.from_arrays([pa.array(ids[owner[fresh]]), pa.array(hashes[fresh])], ["doc_id", "span"])


def _shared_keys(docs: DataFrame) -> np.ndarray:
    """A bit map of the run keys that occur several times, and of the complements of those with unequal stretches."""

    def keys(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                found = Sentences(part)
                yield pa.RecordBatch.from_arrays([pa.array(found.run_key[found.stretch]), pa.array(found.stretch_hash)], ["key", "stretch"])

    found = docs.select("text").mapInArrow(keys, "key bigint, stretch bigint").groupBy("key")
    found = found.agg(F.count("*").alias("n"), F.min("stretch").alias("least"), F.max("stretch").alias("most")).where("n > 1")
    return _bit_map(found.select(F.explode(F.expr("if(least < most, array(key, ~key), array(key))")).alias("key")))


def _spans(docs: DataFrame) -> DataFrame:
    """``doc_id, span``: the distinct span hashes of each document, without runs that no other can have."""
    shared_map = docs.sparkSession.sparkContext.broadcast(_shared_keys(docs))

    def listed(keys):
        spot = keys.view(np.uint64) & np.uint64((1 << MAP_BITS) - 1)
        return (shared_map.value[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) == 1

    def spans(batches):
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for part in slices(batch.column(1)):
                found = Sentences(part)
                whole, single = listed(found.run_key[found.stretch]), listed(~found.run_key)
                owner = [found.owner, found.run_owner[found.stretch[whole]], found.run_owner[single]]
                hashes = [found.hash, found.stretch_hash[whole], found.run_hash[single]]
                yield _distinct(ids[part.lo : part.hi], np.concatenate(owner), np.concatenate(hashes))

    return docs.select("doc_id", "text").mapInArrow(spans, "doc_id bigint, span bigint")


def cut_text(part: Slice, found: Sentences, d: int, repeated: np.ndarray) -> tuple[str, int]:
    """Document ``d`` of a slice without the words under a repeated span, and how many sentences lost some.

    ``repeated`` has the hashes to remove.  Equal spans inside the document stay
    once.
    """
    raw = part.data[part.offsets[d] : part.offsets[d + 1]].tobytes()
    a, b = np.searchsorted(found.owner, [d, d + 1])
    hashes = found.hash[a:b]
    again = np.ones(b - a, bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    hit = np.flatnonzero(again | np.isin(hashes, repeated)) + a
    a, b = np.searchsorted(found.run_owner, [d, d + 1])
    _, once, which = np.unique(found.run_hash[a:b], return_index=True, return_inverse=True)
    # Where words repeat without end, runs overlap their own first place, which has to stay.
    again = np.arange(b - a) >= once[which] + RUN
    runs = found.run[a:b][again | np.isin(found.run_hash[a:b], repeated)]
    a, b = np.searchsorted(found.stretch, [a, b])
    stretches = np.flatnonzero(np.isin(found.stretch_hash[a:b], repeated)) + a
    if not len(hit) + len(runs) + len(stretches):
        return raw.decode(), 0
    lo, hi = found.first_word[d], found.first_word[d + 1]
    cover = np.zeros(hi - lo + 1, np.int64)
    np.add.at(cover, np.concatenate([found.since[hit], runs, found.run[found.stretch[stretches]]]) - lo, 1)
    np.add.at(cover, np.concatenate([found.to[hit], runs + RUN, found.stretch_end[stretches]]) - lo, -1)
    gone = np.cumsum(cover[:-1]) > 0
    # A word goes with the blanks after it, the first one also with those before it.
    bounds = np.append(found.opens[lo:hi] - part.offsets[d], len(raw))
    bounds[0] = 0
    turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    kept = [raw[bounds[i] : bounds[j]] for i, j in turns.reshape(-1, 2)]
    sentences = found.start[found.first[d] : found.first[d + 1]] - lo
    return b"".join(kept).decode(), int(np.logical_or.reduceat(gone, sentences).sum())


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its ``text`` cut, and ``removed_sentences``, how many lost words.

    A copy of a whole document is left with an empty text.  Null texts stay null.
    Rows that share an id count as one document, which keeps its spans in each of
    them; rows with a null id come last and lose what any other has.
    """
    docs = docs.drop("removed_sentences")
    last = F.lit((1 << 63) - 1)
    own = F.coalesce(F.col("doc_id").cast("bigint"), last)
    spans = written(_spans(docs.select(own.alias("doc_id"), "text")), "spans")
    keepers = spans.groupBy("span").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    lost = spans.join(keepers, "span").where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    lost = lost.select(F.col("doc_id").alias("owner"), "spans")
    rows = docs.select(F.struct(*docs.columns).alias("source"), "text", own.alias("own")).join(
        lost, F.col("own") == F.col("owner"), "left"
    )

    def cut(batches):
        for batch in batches:
            texts, counts = [], []
            spans = batch.column(2)
            for part in slices(batch.column(1)):
                found = Sentences(part)
                for d in range(len(part)):
                    repeated = spans[part.lo + d].values
                    text, n = cut_text(part, found, d, np.asarray(repeated) if repeated is not None else np.zeros(0, np.int64))
                    texts.append(text)
                    counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32())], ["source", "cut", "removed_sentences"])

    source = rows.schema["source"].dataType.simpleString()
    done = rows.select("source", "text", "spans").mapInArrow(cut, f"source {source}, cut string, removed_sentences int")
    text = F.when(F.col("source.text").isNotNull(), F.col("cut"))
    kept = [text.alias(c) if c == "text" else F.col("source").getField(c).alias(c) for c in docs.columns]
    return done.select(*kept, "removed_sentences")
