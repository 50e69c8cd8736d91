"""Classifiers on held-out rows, vector and code search against all pairs, chats read back."""

import numpy as np
import pytest

from trendlens.llm import chat_examples, hamming_search, jobs, toxic_spans, vector_graph


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.document_quality, "quality", 0.95), (jobs.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    data_dir = f"{data_root}/sf0.01"
    judged = job(spark, data_dir).where("held_out").join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r[label] for r in judged]) >= least


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    a, first = np.array([[1.0, 0.2], [1.0, 0.5]]), np.array([0, 0, 5, 12])
    e = rng.uniform(0.1, 8, 12)
    got = toxic_spans.marginals(e, first, a)
    for lo, hi in ((0, 5), (5, 12)):
        total, toxic = 0.0, np.zeros(hi - lo)
        for code in range(1 << (hi - lo)):
            tags = [(code >> k) & 1 for k in range(hi - lo)]
            weight = np.prod([a[p, t] * (e[lo + k] if t else 1) for k, (p, t) in enumerate(zip([0, *tags], tags))])
            total += weight
            toxic += weight * np.array(tags)
        assert np.allclose(got[lo:hi], toxic / total)


def test_models_without_labels_give_constant_scores(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    model = toxic_spans.fit_from_labels(docs, labels)
    assert {r.toxic_score for r in toxic_spans.tag_toxic(docs, model).collect()} == {0.0}


def _vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    points = [c + rng.normal(size=16) * 0.1 for c in centres for _ in range(12)]
    rows = [(k, [float(x) for x in p], k % 2) for k, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0] * 3]
    return rows + [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(2000, rows[0][1], None)]


def test_vector_links_equal_all_pairs(spark):
    rows = _vectors()
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r for r in vector_graph.link_vectors(docs).collect()}
    stored = np.array([r[1] for r in rows[:360]], np.float32).astype(float)
    stored /= np.linalg.norm(stored, axis=1, keepdims=True)
    near = (stored @ stored.T >= 0.93) & (np.arange(360)[:, None] % 2 == np.arange(360) % 2)
    assert [got[k].n_links for k in range(360)] == (near.sum(axis=1) - 1).tolist()
    assert len(got) == len(rows) and all(r.n_links == 0 and r.kept for k, r in got.items() if k >= 1000)


def test_nearest_codes_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    codes = [int(c) for c in rng.integers(-(2**63), 2**63 - 1, 40)]
    codes += codes[:5] * 6 + [c ^ 5 for c in codes[:10]]
    docs = spark.createDataFrame(list(enumerate(codes)), "vec_id bigint, code bigint")
    got = hamming_search.nearest(docs.where("vec_id % 9 = 0"), docs, 4).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, len(codes), 9):
        far = sorted((((codes[q] ^ c) & (2**64 - 1)).bit_count(), k) for k, c in enumerate(codes) if k != q)[:4]
        want += [(q, rank, k, d) for rank, (d, k) in enumerate(far, 1)]
    assert [tuple(r) for r in got] == want


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own marks.
    marks = "\\### assistant: </turn>\n\\b\\\\l"
    rows = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", None), (1, 3, "assistant", "b: <c>"), (2, None, None, "x"), (None, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    examples = chat_examples.expand_replies(turns)
    assert {(r.conv_id, r.examples) for r in examples.collect()} == {(1, 2), (2, 1), (None, 1)}
    last = examples.where("conv_id = 1 and example = 2").select(chat_examples.read_turns(examples.text).alias("t")).first().t
    assert [(t.role, t.text) for t in last] == [(r[2], r[3] or "") for r in rows[:4]]
    summary = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_examples.summarise_examples(examples).collect()}
    assert summary == {1: (4, len(marks) + 6), 2: (1, 0), None: (1, 0)}


def test_nearest_of_many_random_codes(spark):
    """More codes than the narrow segments tell apart; some queries against all rows."""
    codes = spark.range(300_000).selectExpr("id as vec_id", "xxhash64(id) as code")
    own = np.array([r.code for r in codes.orderBy("vec_id").collect()], np.int64).view(np.uint64)
    got = hamming_search.nearest(codes.where("vec_id % 60000 = 7"), codes, 3).orderBy("query_id", "rank").collect()
    want = []
    for query in range(7, 300_000, 60_000):
        apart = np.bitwise_count(own ^ own[query]).astype(int)
        apart[query] = 99
        want += [(query, rank + 1, int(k), int(apart[k])) for rank, k in enumerate(np.argsort(apart, kind="stable")[:3])]
    assert [tuple(r) for r in got] == want
