"""Spelling variants, source mixing and whitening against plain Python on small, made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.odd_rows import SCHEMA, documents
from trendlens.llm import source_mixing, spelling_variants, whitening


def _one_letter_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected_spellings(uses, shortest, least, times):
    n = {w: c for w, c in Counter(uses).items() if w and len(w) >= shortest and c >= least}
    near = {w: [v for v in n if _one_letter_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


def _made_up_words():
    rng = random.Random(8)
    uses = []
    for _ in range(60):
        word = "".join(rng.choice("abcéÿz") for _ in range(rng.randint(4, 9)))
        uses += [word] * rng.choice([1, 2, 30, 400])
        for _ in range(6):
            at, new = rng.randrange(len(word)), rng.choice("abcéÿz")
            slip = rng.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at:], word[:at] + new + word[at + 1 :]])
            uses += [slip] * rng.choice([1, 2, 3, 40])
    long = "ab" * 4000
    return [*uses, *[long] * 30, *[long[1:]] * 2, None, "", "aaaaaa", "aaaaaa", "aaaaaaa", "aaaaaaa"]


@pytest.mark.parametrize("shortest", [4, 7])
def test_spellings_equal_all_pairs(spark, shortest):
    uses = _made_up_words()
    words = spark.createDataFrame([(w, 1) for w in uses], "word string, n int")
    got = spelling_variants.group_spellings(words, shortest, 2, 10)
    assert sorted(map(tuple, got.collect())) == _expected_spellings(uses, shortest, 2, 10)


def test_words_of_documents(spark):
    rows = [*documents(), (99, "Straße ÀÉÎabc x-rayed abcdefg1ABCDEFGH", 0.0, "x")]
    got = spelling_variants.document_words(spark.createDataFrame(rows, SCHEMA), 4).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(r[0], w.translate(lower)) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or "") if len(w) >= 4]
    assert Counter(map(tuple, got)) == Counter(want)


def test_no_words_and_one_word(spark):
    assert spelling_variants.group_spellings(spark.createDataFrame([], "word string")).count() == 0
    one = spelling_variants.group_spellings(spark.createDataFrame([("letters",)] * 3, "word string")).collect()
    assert [tuple(r) for r in one] == [("letters", None, "letters", 3, 0, None)]


def _mixed(spark, rows, weights):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    return source_mixing.mix_sources(docs, spark.createDataFrame(weights, "source string, weight int")).collect()


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(4)
    # A source with most rows, one with long texts, one that is too small for its weight, one without words.
    rows = [(k, " ".join(["w"] * rng.randint(0, 60)), "hot", "x") for k in range(3000)]
    rows += [(9000 + k, "\tw\n" * rng.choice([5, 5, 3000]), None, "x") for k in range(300)]
    rows += [(9500 + k, "a b", "small", "x") for k in range(5)] + [(9600, None, "none", "x"), (9601, " ", "none", "x")]
    rows += [(9700, "same text", "copies", "x")] * 40 + [(None, f"{k} of these", "copies", "x") for k in range(40)]
    weights = [("hot", 2), (None, 1), ("small", 3), ("none", 1), ("copies", 1)]
    got = _mixed(spark, rows, weights)
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    target, left = {}, dict(weights)
    while left:
        share = (sum(sizes.values()) - sum(target.values())) / sum(left.values())
        over = [s for s in left if 3 * sizes[s] < share * left[s]]
        target |= {s: 3 * sizes[s] if over else share * left[s] for s in over or left}
        left = {s: w for s, w in left.items() if s not in target}
    taken = Counter()
    for r in got:
        taken[r.source_size] += r.taken
        assert r.taken <= 3 * r.size and r.taken == r.copies * r.size
    for source, size in sizes.items():
        assert {round(r.target, 6) for r in got if r.source_size == size} == {round(target[source], 6)}
        assert abs(taken[size] - target[source]) <= 0.01 * target[source] + 60, source
    rng.shuffle(rows)
    assert Counter(_mixed(spark, rows, weights)) == Counter(got)


def test_every_document_can_be_chosen(spark):
    """Of documents of one size, about half are taken twice, whatever their place in the order of ids."""
    got = _mixed(spark, [(k, f"text {k}", "a" if k < 2000 else "b", "x") for k in range(3000)], [("a", 3), ("b", 1)])
    once = [r.copies for r in sorted(got, key=lambda r: r.doc_id) if r.source_size == 4000]
    assert set(once) == {1, 2}
    assert all(0.05 < np.mean(np.array(once[k : k + 500]) == 2) < 0.25 for k in range(0, 2000, 500))


def test_mixture_of_nothing(spark):
    assert _mixed(spark, [], [("a", 1)]) == []


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 64).astype(int) + 10**9
    vectors[:, 5] = vectors[:, 4]  # one direction has no spread
    vectors = np.concatenate([vectors, vectors[:5]])
    rows = [(k % 300, [int(x) for x in v], k) for k, v in enumerate(vectors)]
    odd = [(400, None, 0), (401, [], 0), (402, [1, None, 1, 1, 1, 1], 0), (403, [1, 2], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<bigint>, component int")
    got = whitening.whiten(df, 32).toPandas()
    assert len(got) == 305 * 5 and got.n.unique().tolist() == [305] and got.identity_error.max() < 1e-9
    centred = vectors - vectors.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 305)
    values, basis = values[::-1][:5], basis[:, ::-1][:, :5]
    want = centred @ basis / np.sqrt(values)
    exact = {k % 300: sum((305 * int(x) - int(s)) ** 2 for x, s in zip(v, vectors.sum(axis=0))) for k, v in enumerate(vectors)}
    assert {k: int(d) for k, d in zip(got.vec_id, got.deviation)} == exact
    for k in range(5):
        part = got[got.component == k + 1].groupby("vec_id").whitened.first().to_numpy()
        assert min(np.abs(part - want[:300, k]).max(), np.abs(part + want[:300, k]).max()) < 1e-6
        assert np.allclose(got[got.component == k + 1].explained, values[k] / np.trace(centred.T @ centred / 305))


def test_whitening_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_CELLS", 40)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(np.random.default_rng(1).normal(size=(200, 4)))]
    rows += [(900, [float("nan")] * 4), (901, [float("inf"), 0.0, 0.0, 0.0])]
    got = whitening.whiten(whitening.fixed_point(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))).toPandas()
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (200, 4) and np.abs(np.cov(table.T, bias=True) - np.eye(4)).max() < 1e-9


def test_whitening_without_spread(spark):
    df = spark.createDataFrame([(1, [3, 4])] * 3, "vec_id bigint, embedding array<bigint>")
    assert whitening.whiten(df).count() == 0 and whitening.whiten(df.where("false")).count() == 0
