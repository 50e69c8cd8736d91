"""Document quality from an additive model with pairwise interactions.

Measures of the whole text (symbols, capitals, repeated words, line shape and
the like) are cut into bins.  Boosting visits the measures in turn and fits a
shallow tree on one measure at a time, then on the pairs that explain what is
left; the trees add up to one lookup table for each measure and pair.  A score
is the sum of the entries that a document's bins point to.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlens.llm.labelled import training_rows
from trendlens.llm.text_arrays import BLANKS, Slice, Words, mix, run_hashes, slices

#: Labelled documents that a model is fitted on, at most; only their measures leave the executors.
TRAINING_DOCUMENTS = 50000

BINS, PAIR_BINS = 48, 12
PAIRS = 8
ROUNDS, PAIR_ROUNDS = 60, 30
RATE = 0.15

_KINDS = {
    "letters": [*range(65, 91), *range(97, 123), *range(0x80, 0x100)],
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "stops": [ord(c) for c in ".,;:?"],
    "shouts": [ord("!")],
    "bars": [ord("|")],
    "symbols": [ord(c) for c in "#$%&*@^~=+<>{}[]\\/_"],
    "lines": [10],
}
_TABLES = np.stack([np.isin(np.arange(256), list(codes)) for codes in _KINDS.values()], axis=1).astype(float)
_MARKS = np.isin(np.arange(256), [*_KINDS["symbols"], *_KINDS["shouts"], *_KINDS["bars"]])

MEASURES = [
    "words",
    "word_length",
    *_KINDS,
    "distinct_words",
    "repeated_word",
    "distinct_runs",
    "top_word",
    "marked_words",
]


def _per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _slice_measures(part: Slice) -> np.ndarray:
    words = Words(part.lowered(latin=True), part.offsets, BLANKS)
    n, size = words.counts(), np.diff(part.offsets)
    many, long = np.maximum(n, 1), np.maximum(size, 1)
    columns = [np.log1p(n), _per_document(words.end - words.start, words.first) / many]
    bounds = part.offsets.tolist()
    bytes_seen = np.stack([np.bincount(part.data[a:b], minlength=256) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    columns += list((bytes_seen @ _TABLES / long[:, None]).T)
    doc = np.repeat(np.arange(len(part), dtype=np.uint64), n)
    found = words.hashes()
    same = np.zeros(len(found), bool)
    same[1:] = (found[1:] == found[:-1]) & (doc[1:] == doc[:-1])
    # Equal words of a document stand together once sorted by hash, as documents are told apart by it.
    own = np.sort(mix(found ^ mix(doc + np.uint64(1))) >> np.uint64(20) | doc << np.uint64(44)) if len(found) else found
    fresh = np.ones(len(own), bool)
    fresh[1:] = own[1:] != own[:-1]
    at = np.flatnonzero(fresh)
    copies = np.diff(np.append(at, len(own)))
    owner = (own[at] >> np.uint64(44)).astype(np.int64)
    top = np.zeros(len(part))
    np.maximum.at(top, owner, copies)
    runs = run_hashes(found, 3)
    run_doc = doc[: len(runs)][doc[2:] == doc[: len(runs)]] if len(runs) else doc[:0]
    runs = runs[doc[2:] == doc[: len(runs)]] if len(runs) else runs
    own = np.unique(runs >> np.uint64(20) | run_doc << np.uint64(44))
    distinct_runs = np.bincount((own >> np.uint64(44)).astype(np.int64), minlength=len(part))
    last = part.data[words.end - 1] if len(words) else np.zeros(0, np.uint8)
    marked = _MARKS[last]
    columns += [
        np.bincount(owner, minlength=len(part)) / many,
        _per_document(same, words.first) / many,
        distinct_runs / np.maximum(n - 2, 1),
        top / many,
        _per_document(marked, words.first) / many,
    ]
    return np.stack(columns, axis=1)


def measure(column: pa.Array) -> np.ndarray:
    """The measures of every text of a column, a row for each; null counts as empty."""
    rows = [_slice_measures(part) for part in slices(column)]
    return np.concatenate(rows) if rows else np.zeros((0, len(MEASURES)))


@dataclass
class QualityModel:
    """Bin edges, a lookup table for each measure, and one for each pair of measures."""

    edges: list
    coarse: list
    base: float
    tables: np.ndarray
    pairs: dict = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for k in range(len(self.edges)):
            total += self.tables[k][np.searchsorted(self.edges[k], x[:, k], "right")]
        for (i, j), table in self.pairs.items():
            a, b = (np.searchsorted(self.coarse[k], x[:, k], "right") for k in (i, j))
            total += table[a, b]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g**2 / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over one measure's bins: the step for each bin, from sums of gradients and curvatures."""
    if depth and len(g) > 1:
        gs, hs = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        better = _gain(gs, hs) + _gain(g.sum() - gs, h.sum() - hs)
        cut = int(better.argmax()) + 1
        if better[cut - 1] > _gain(g.sum(), h.sum()) + 1e-6:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two measures: a cut on the first, then one on the second at either side; and its gain."""
    best, most = np.zeros_like(g), -1.0
    for cut in range(1, len(g)):
        steps, total = [], 0.0
        for rows in (slice(0, cut), slice(cut, None)):
            gs, hs = g[rows].sum(axis=0), h[rows].sum(axis=0)
            step = _tree(gs, hs, 1)
            total += float((step * gs).sum())
            steps.append(np.tile(step, (len(g[rows]), 1)))
        if total > most:
            best, most = np.concatenate(steps), total
    return best, most


def fit(x: np.ndarray, target: np.ndarray) -> QualityModel:
    """A model from measures and 0/1 labels; with one label only, or no rows, scores are constant."""
    target = np.asarray(target, float)
    share = (target.sum() + 0.5) / (len(target) + 1)
    spread = [np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1]) if len(x) else np.zeros(1) for k in range(len(MEASURES))]
    edges = [np.unique(e) for e in spread]
    coarse = [np.unique(e[:: max(1, BINS // PAIR_BINS)]) for e in spread]
    model = QualityModel(edges, coarse, float(np.log(share / (1 - share))), np.zeros((len(edges), BINS + 1)))
    if len(np.unique(target)) < 2:
        return model
    bins = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(edges)]
    total = np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return target - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, own in enumerate(bins):
            g, h = slopes()
            size = len(edges[k]) + 1
            step = RATE * _tree(np.bincount(own, g, size), np.bincount(own, h, size))
            model.tables[k][:size] += step
            total += step[own]
    rough = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(coarse)]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        own = rough[i] * shape[1] + rough[j]
        g, h = slopes()
        return own, *(np.bincount(own, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))

    gains = {(i, j): _pair_tree(*grid(i, j)[1:])[1] for i in range(len(edges)) for j in range(i)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pairs = {pair: np.zeros((len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            own, g, h = grid(*pair)
            step = RATE * _pair_tree(g, h)[0]
            table += step
            total += step.ravel()[own]
    return model


def _with_arrays(docs: DataFrame, name: str, kind: str, arrow: pa.DataType, values) -> DataFrame:
    """``docs`` with one more column that ``values`` makes from each Arrow column of texts."""
    docs = docs.drop(name)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"{name} {kind}"])

    def add(batches):
        for batch in batches:
            made = values(batch.column(batch.schema.names.index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, arrow)], [*batch.schema.names, name])

    return docs.mapInArrow(add, schema)


def fit_from_labels(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on the measures of at most ``limit`` labelled documents outside the held-out part."""
    rows = training_rows(docs, labels, "quality", limit, "text")
    rows = _with_arrays(rows, "measures", "array<double>", pa.list_(pa.float64()), lambda texts: list(measure(texts)))
    found = rows.select("target", "measures").toPandas()
    x = np.stack(found["measures"]) if len(found) else np.zeros((0, len(MEASURES)))
    return fit(x, found["target"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``docs`` with ``quality_score`` (0 to 1), replaced where it exists.

    Null texts count as empty; an empty text gets the score of its measures, all zero.
    """
    return _with_arrays(docs, "quality_score", "double", pa.float64(), lambda texts: model.score(measure(texts)))
