"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a document is tagged clean or toxic.  The field scores a word by
its letters (the whole word and its first few bytes, so inflected forms of a
stem count too) and a pair of neighbouring tags by a learned transition.
Forward-backward marginals give every word its probability of being toxic; they
add up to the score of the document and name the offending offsets.

Labels exist for documents only.  Words are labelled from them first: in a toxic
document, a word is toxic when it, or one of its stems, is far commoner in toxic
than in clean documents than chance allows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlens.llm.labelled import training_rows
from trendlens.llm.text_arrays import NOT_LETTERS, Slice, Words, give_back, mix, run_hashes, slices

#: Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 6000
#: Word windows that the field is fitted on, at most.
TRAINING_WINDOWS = 12000

STEMS = (3, 4, 5, 6, 8, None)
TABLE_BITS = 21
WINDOW = 24
BLOCK = 64
#: Bytes of text that are scored at a time, and that the fit counts words of at a time.
SCORED_BYTES, COUNTED_BYTES = 1 << 19, 1 << 20
#: Evidence (log likelihood ratio) from which a stem counts as toxic.
EVIDENCE = 16.0

SCORED = "toxic_score double, toxic_spans array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicModel:
    """Weights of the field and of the document score; ``share`` is the score without any model."""

    weights: np.ndarray | None
    transition: np.ndarray | None
    document: np.ndarray | None
    share: float = 0.0


def _words(part: Slice) -> tuple[Words, np.ndarray]:
    low = part.lowered(latin=True)
    words = Words(low, part.offsets, NOT_LETTERS)
    slots = np.empty((len(STEMS), len(words)), np.int32)
    for k, length in enumerate(STEMS):
        slots[k] = (words.hashes(length) + np.uint64(k * 0x1000193)) >> np.uint64(64 - TABLE_BITS)
    words.forget_bytes()
    return words, slots


def _document_rows(slots: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """In how many documents each slot occurs."""
    seen = np.unique((doc.astype(np.int64) << TABLE_BITS) | slots)
    return np.bincount(seen & ((1 << TABLE_BITS) - 1), minlength=size)


def _label_words(parts: list, target: np.ndarray) -> list:
    """For each part, which of its words are toxic, from the labels of the documents."""
    size = 1 << TABLE_BITS
    clean, bad = max(1, int((target == 0).sum())), max(1, int((target == 1).sum()))
    owners = [np.repeat(np.arange(part.lo, part.hi, dtype=np.int32), words.counts()) for part, words, _ in parts]
    toxic = [target[owner] == 1 for owner in owners]
    out = [np.zeros(len(words), bool) for _, words, _ in parts]
    for k in range(len(STEMS)):
        counts = np.zeros((2, size), np.float32)
        for (_, _, slots), owner, own in zip(parts, owners, toxic, strict=True):
            for t in (0, 1):
                counts[t] += _document_rows(slots[k][own == t], owner[own == t], size)
        lift = (counts[1] / bad) / ((counts[0] + 0.5) / clean)
        marked = (counts[1] * np.log(np.maximum(lift, 1e-9)) >= EVIDENCE) & (lift >= 5)
        for (_, _, slots), own, hit in zip(parts, toxic, out, strict=True):
            hit |= marked[slots[k]] & own
    return out


def _windows(parts: list, tags: list, doubts: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots (window, word, stem) and tags (window, word) of the windows to learn from.

    A third hold toxic words, a third are any others, and a third are others that
    hold words of ``doubts``: clean words that an earlier fit took for toxic.
    """
    marks, wrong = [], []
    for k, tag in enumerate(tags):
        n = len(tag) // WINDOW * WINDOW
        marks.append(tag[:n].reshape(-1, WINDOW))
        wrong.append((doubts[k] if doubts else np.zeros(len(tag), bool))[:n].reshape(-1, WINDOW).any(axis=1))
    ends = np.cumsum([len(m) for m in marks])
    marks, wrong = np.concatenate(marks), np.concatenate(wrong)
    order = np.random.default_rng(0).permutation(len(marks))
    holds, wrong = marks[order].any(axis=1), wrong[order]
    kinds = (order[holds], order[~holds & ~wrong], order[~holds & wrong])
    keep = np.concatenate([x[: TRAINING_WINDOWS // 3] for x in kinds])
    # The slots of all words are many times those of the chosen windows, so only these are copied.
    slots = np.empty((len(keep), WINDOW, len(STEMS)), np.int32)
    owner = np.searchsorted(ends, keep, "right")
    for k, (_, _, found) in enumerate(parts):
        own = np.flatnonzero(owner == k)
        first = (keep[own] - (ends[k - 1] if k else 0)) * WINDOW
        slots[own] = found[:, first[:, None] + np.arange(WINDOW)].transpose(1, 2, 0)
    return slots, marks[keep].astype(np.int8)


def _fit_field(slots: np.ndarray, tags: np.ndarray, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of the tags by AdaGrad over all windows at once."""
    used, flat = np.unique(slots, return_inverse=True)
    size, slots = len(used), flat.reshape(slots.shape)
    flat = flat.reshape(-1)
    weights, theta = np.zeros(size), np.array([[0.0, -2.0], [0.0, -1.0]])
    seen_w, seen_t = np.full(size, 1e-6), np.full((2, 2), 1e-6)
    n, length = tags.shape
    before = np.concatenate([np.zeros((n, 1), np.int8), tags[:, :-1]], axis=1)
    actual = np.bincount((before * 2 + tags).ravel(), minlength=4).reshape(2, 2)
    for _ in range(steps):
        a = np.exp(theta)
        e = np.exp(np.clip(weights[slots].sum(axis=2), -30, 30))
        forward = np.empty((length + 1, n, 2))
        forward[0] = [1.0, 0.0]
        for t in range(length):
            f = forward[t] @ a
            f[:, 1] *= e[:, t]
            forward[t + 1] = f / f.sum(axis=1, keepdims=True)
        back, expected, toxic = np.ones((n, 2)), np.zeros((2, 2)), np.empty((n, length))
        for t in range(length - 1, -1, -1):
            here = back * np.stack([np.ones(n), e[:, t]], axis=1)
            both = forward[t][:, :, None] * a * here[:, None, :]
            both /= both.sum(axis=(1, 2), keepdims=True)
            expected += both.sum(axis=0)
            toxic[:, t] = both[:, :, 1].sum(axis=1)
            back = here @ a.T
            back /= back.sum(axis=1, keepdims=True)
        error = np.repeat((tags - toxic).ravel(), slots.shape[2])
        slope = np.bincount(flat, error, minlength=size) - 0.05 * weights
        seen_w += slope**2
        weights += 0.5 * slope / np.sqrt(seen_w)
        slope = actual - expected
        slope[0, 0] = slope[1, 0] = 0.0
        seen_t += slope**2
        theta += 0.2 * slope / np.sqrt(seen_t)
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[used] = weights
    return table, np.exp(theta)


def marginals(emission: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Each word's probability of being toxic, given all words of its document.

    ``emission`` is the odds factor of each word, document i holds the words
    first[i] to first[i + 1].  Documents are cut into blocks of words; products of
    2x2 matrices carry the forward and backward messages across the blocks, so
    the loops are as long as a block and as the number of blocks of a document.
    """
    lengths = np.diff(first)
    blocks = -(-lengths // BLOCK)
    total = int(blocks.sum())
    if not total:
        return np.zeros(0)
    block_first = np.concatenate([[0], np.cumsum(blocks)])
    within = np.arange(len(emission)) - np.repeat(first[:-1], lengths)
    row = np.repeat(block_first[:-1], lengths) + within // BLOCK
    e = np.ones((BLOCK, total))
    real = np.zeros((BLOCK, total), bool)
    e[within % BLOCK, row], real[within % BLOCK, row] = emission, True
    a = transition
    product = np.tile(np.eye(2), (total, 1, 1))
    for t in range(BLOCK):
        step = product @ a
        step[:, :, 1] *= e[t][:, None]
        step /= step.sum(axis=(1, 2), keepdims=True)
        product = np.where(real[t][:, None, None], step, product)
    order = np.argsort(-blocks, kind="stable")
    having = np.searchsorted(-blocks[order], -np.arange(1, blocks.max() + 1), "right")
    forward, back = np.empty((total, 2)), np.empty((total, 2))
    f = np.tile([1.0, 0.0], (len(blocks), 1))
    for j, n in enumerate(having):
        at = block_first[order[:n]] + j
        forward[at] = f[:n]
        f[:n] = np.einsum("ni,nij->nj", f[:n], product[at])
        f[:n] /= f[:n].sum(axis=1, keepdims=True)
    b = np.ones((len(blocks), 2))
    for j in range(len(having) - 1, -1, -1):
        n = having[j]
        at = block_first[order[:n]] + j
        back[at] = b[:n]
        b[:n] = np.einsum("nij,nj->ni", product[at], b[:n])
        b[:n] /= b[:n].sum(axis=1, keepdims=True)
    ahead = np.empty((BLOCK, total, 2))
    for t in range(BLOCK):
        step = forward @ a
        step[:, 1] *= e[t]
        step /= step.sum(axis=1, keepdims=True)
        forward = np.where(real[t][:, None], step, forward)
        ahead[t] = forward
    toxic = np.empty((BLOCK, total))
    for t in range(BLOCK - 1, -1, -1):
        both = ahead[t] * back
        toxic[t] = both[:, 1] / both.sum(axis=1)
        step = back.copy()
        step[:, 1] *= e[t]
        step = step @ a.T
        step /= step.sum(axis=1, keepdims=True)
        back = np.where(real[t][:, None], step, back)
    return toxic[within % BLOCK, row]


def _summary(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the score of a document is made from: a constant, the expected toxic words and the most toxic word."""
    sums = np.concatenate([[0.0], np.cumsum(toxic)])
    expected = sums[first[1:]] - sums[first[:-1]]
    most = np.zeros(len(first) - 1)
    full = np.diff(first) > 0
    if full.any():
        most[full] = np.maximum.reduceat(toxic, first[:-1][full])
    return np.stack([np.ones(len(most)), np.log1p(np.maximum(expected, 0)), most], axis=1)


def _fit_score(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(h, x.T @ (y - p) - 0.1 * w)
    return w


def _toxic_tags(model: ToxicModel, words: Words, slots: np.ndarray) -> np.ndarray:
    score = model.weights[slots].sum(axis=0, dtype=np.float64)
    return marginals(np.exp(np.clip(score, -30, 30)), words.first, model.transition)


def first_of_copies(texts: pa.Array, keys: int = 4) -> np.ndarray:
    """Which texts are not near copies of an earlier one, by the smallest hashes of their three-word runs.

    Words of a text that was copied often would pass for signs of its label.
    """
    seen, keep = [set() for _ in range(keys)], []
    for part in slices(texts):
        words = Words(part.lowered(latin=True), part.offsets, NOT_LETTERS)
        runs = run_hashes(words.hashes(), 3)
        for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            own = runs[lo : max(lo, hi - 2)]
            least = [int(mix(own ^ np.uint64(k)).min()) for k in range(keys)] if len(own) else []
            keep.append(not any(x in s for x, s in zip(least, seen, strict=False)))
            for x, s in zip(least, seen, strict=False):
                s.add(x)
    return np.array(keep, bool)


def fit(texts: list | pa.Array, target: np.ndarray) -> ToxicModel:
    """A model from texts and their 0/1 labels; without both labels, or any marked word, scores are constant."""
    column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts
    keep = first_of_copies(column)
    column, target = column.filter(pa.array(keep)), np.asarray(target, np.int64)[keep]
    constant = ToxicModel(None, None, None, float(target.mean()) if len(target) else 0.0)
    if len(set(target.tolist())) < 2:
        return constant
    parts = [(part, *_words(part)) for part in slices(column, COUNTED_BYTES)]
    tags = _label_words(parts, target)
    slots, marks = _windows(parts, tags)
    if not marks.any():
        return constant
    model = ToxicModel(*_fit_field(slots, marks), None, constant.share)
    doubts = [(_toxic_tags(model, words, found) >= 0.1) & ~tag for (_, words, found), tag in zip(parts, tags, strict=True)]
    model = ToxicModel(*_fit_field(*_windows(parts, tags, doubts)), None, constant.share)
    found = [(words, _toxic_tags(model, words, slots)) for _, words, slots in parts]
    model.document = _fit_score(np.concatenate([_summary(p, w.first) for w, p in found]), target)
    return model


def _spans(part: Slice, words: Words, toxic: np.ndarray) -> list:
    """Character offsets of the toxic runs of each document, with their highest probability."""
    hits = np.flatnonzero(toxic >= 0.5)
    out = [[] for _ in range(len(part))]
    if not len(hits):
        return out
    chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    doc = np.searchsorted(words.first, hits, "right") - 1
    last = (-1, -1)
    for w, d in zip(hits.tolist(), doc.tolist(), strict=True):
        base, spans = chars[part.offsets[d]], out[d]
        end, p = int(chars[words.end[w]] - base), float(toxic[w])
        if last == (d, w - 1):
            spans[-1] = {"start": spans[-1]["start"], "end": end, "score": max(spans[-1]["score"], p)}
        else:
            spans.append({"start": int(chars[words.start[w]] - base), "end": end, "score": p})
        last = (d, w)
    return out


def score_column(model: ToxicModel, column: pa.Array) -> tuple[np.ndarray, list]:
    """Scores and toxic spans of a column of texts."""
    scores, spans = [], []
    for part in slices(column, SCORED_BYTES):
        if model.document is None:
            scores.append(np.full(len(part), model.share))
            spans += [[]] * len(part)
            continue
        words, slots = _words(part)
        toxic = _toxic_tags(model, words, slots)
        scores.append(1 / (1 + np.exp(-np.clip(_summary(toxic, words.first) @ model.document, -30, 30))))
        spans += _spans(part, words, toxic)
    return np.concatenate(scores) if scores else np.zeros(0), spans


def fit_from_labels(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicModel:
    """Fit on at most ``limit`` labelled documents outside the held-out part."""
    rows = training_rows(docs, labels, "toxic", limit, "text").toArrow()
    model = fit(rows["text"].combine_chunks(), rows["target"].to_numpy())
    give_back()
    return model


def tag_toxic(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """Every row of ``docs`` with ``toxic_score`` (0 to 1) and ``toxic_spans``, both replaced where they exist.

    Null and empty texts have no words: they score as the model scores a text
    without toxic words, and have no spans.  Offsets count characters.
    """
    docs = docs.drop("toxic_score", "toxic_spans")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), SCORED])

    def score(batches):
        for batch in batches:
            scores, spans = score_column(model, batch.column(batch.schema.names.index("text")))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(spans, kind)],
                [*batch.schema.names, "toxic_score", "toxic_spans"],
            )

    return docs.mapInArrow(score, schema)
