"""Text operators against plain Python on small documents."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.odd_rows import SCHEMA, documents
from trendlens.llm import license_scan, repeated_sentences, sequence_packing, shingle_join, trie_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def _key(row):
    return tuple((x is not None, x) for x in row)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def test_near_duplicate_groups_equal_all_pairs(docs):
    rows = [(r[0], _shingles(r[1])) for r in documents()]
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if None not in (i, j) and a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = shingle_join.group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=_key) == sorted([(i, len(s), root[i]) for i, s in rows], key=_key)


def test_join_sets_links_what_all_pairs_link():
    rng = np.random.default_rng(3)
    base = [rng.integers(0, 500, 60) for _ in range(6)]
    sets = [np.unique(np.where(rng.random(60) < 0.08, rng.integers(0, 500, 60), b)).astype(np.uint64) for b in base for _ in range(9)]
    for open_ in (np.ones(len(sets), bool), np.arange(len(sets)) > 4):
        def groups(links, start):
            group = list(start)
            for a, b in links:
                group = [group[a] if g == group[b] else g for g in group]
            return {frozenset(k for k, g in enumerate(group) if g == h) for h in group}

        start = [k if o else 0 for k, o in enumerate(open_)]
        every = [(a, b) for a in range(len(sets)) for b in range(a) if (open_[a] or open_[b]) and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
        assert groups(shingle_join.join_sets(sets, open_), start) == groups(every, start)


def test_unlinked_sets_meet_all_others_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 20)
    # Regions by their number of linked and of unlinked sets.
    regions = {1: (1, 150), 2: (90, 3), 3: (45, 45), 4: (1, 1)}
    rows = [(1000 * root + k, root, k < linked) for root, (linked, open_) in regions.items() for k in range(linked + open_)]
    tasks = {}
    for r in shingle_join._block_pairs(spark.createDataFrame(rows, "id bigint, root bigint, linked boolean")).collect():
        tasks.setdefault((r.root, r.one, r.other), set()).add(r.id)
    assert max(map(len, tasks.values())) <= 80
    met = {(a, b) for ids in tasks.values() for a in ids for b in ids}
    assert all((a, b) in met for a, root, linked in rows if not linked for b, same, _ in rows if same == root)


def _grouped(links, ids):
    group = {i: i for i in ids}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("families", [1, 12])
def test_recursive_cells_link_what_all_pairs_link(spark, monkeypatch, families):
    """Families of sets around templates; with one family, nearly all sets are about as far from each other."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 25)
    chance, sets = random.Random(families), []
    for i in range(300):
        family = i % families
        changed = set(chance.sample(range(60), chance.choice([0, 3, 6, 12])))
        sets.append({family * 1000 + (k if k not in changed else 100 + chance.randrange(200)) for k in range(60)} | {7, 8})
    rows = [(i, len(s), bytearray(np.array(sorted(s), np.uint64).tobytes())) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "id bigint, n bigint, grams binary")
    regions = table.selectExpr("id as node", "0L as root")
    cells, _ = shingle_join.split_cells(regions.selectExpr("node as id", "root"), table, 25, 80)
    largest = cells.groupBy("root").count().agg({"count": "max"}).first()[0]
    assert (largest < 150) == (families > 1)
    got = [(r.a, r.b) for r in shingle_join._links(table, regions, 80).collect()]
    every = [(a, b) for a in range(300) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert set(map(frozenset, got)) <= set(map(frozenset, every))
    assert _grouped(got, range(300)) == _grouped(every, range(300))


def test_encoding_equals_the_tokenizer_and_decodes_back(spark):
    rng = random.Random(1)
    # Made-up strings of characters that the split pattern treats apart.
    odd = ["", "<|endoftext|>x <|endoftext|>", "it's 'tis can't've", "a  b\n\nc \t d  ", "日本 ½² ×÷ 🎉", "-" * 300, None]
    texts = odd + ["".join(rng.choice("ab's ret'vlmd  \n\t1é!日") for _ in range(rng.randint(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = trie_bpe.encode_documents(docs, trie_bpe.read_vocabulary(FILE)).orderBy("doc_id").collect()
    known = Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [r.token_ids for r in got] == [e.ids for e in known]
    assert [r.decoded_sha256 for r in got] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]


def test_packing_keeps_every_token_without_gaps(docs):
    got = sequence_packing.pack_documents(docs, trie_bpe.read_vocabulary(FILE), length=64).collect()
    encode = Tokenizer.from_file(FILE).encode
    want = sorted(([r[0] if r[0] is not None else -1, encode(r[1] or "", add_special_tokens=False).ids + [2]] for r in documents()))
    texts, places = {}, {}
    for r in sorted(got, key=lambda r: r.piece):
        assert r.ids_crc32 == zlib.crc32(np.array(r.input_ids, "<u4").tobytes()) and r.length == len(r.input_ids)
        texts.setdefault(r.doc_id if r.doc_id is not None else -1, []).extend(r.input_ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    once = {i: ids for i, ids in want if [x[0] for x in want].count(i) == 1}
    assert {i: texts[i] for i in once} == once
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64


def test_packing_encoder_keeps_a_bounded_number_of_words():
    # Made-up words, none twice.
    texts = pa.array([" ".join(f"w{k:x}q{k % 97}" for k in range(n, n + 1000)) for n in range(0, 300_000, 1000)])
    source = trie_bpe.read_vocabulary(FILE)
    coder, most, got = sequence_packing.WordTableEncoder(source), 0, []
    for n in range(0, len(texts), 20):
        got += [ids.tolist() for ids in trie_bpe.encode_column(coder, texts[n : n + 20])]
        most = max(most, len(coder._known))
    assert most < 200_000
    tokenizer = Tokenizer.from_file(FILE)
    assert got == [e.ids for e in tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(0)
    for n in (1, 7, 60):
        lengths = rng.integers(1, 33, n)
        assert sequence_packing.least_sequences(lengths, 32) <= len(sequence_packing.best_fit(lengths, 32)[2])
    assert sequence_packing.least_sequences(np.array([17, 17, 17]), 32) == 3


def test_repeated_passage_stays_in_the_first_document(spark):
    passage = "A shared passage of several plain words stands here. It has a second sentence with more words in it. And a third one ends it."
    rows = [(1, f"Own start one. {passage} Own end."), (2, f"Other words first. {passage} Tail two."), (3, "Quite alone. Nothing shared."), (4, None), (5, "")]
    got = {r.doc_id: r.text for r in repeated_sentences.remove_repeated(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Other words first. Tail two.", 3: rows[2][1], 4: None, 5: ""}


def test_repeated_passage_goes_up_to_its_last_sentence(spark):
    def sentence(tag, n):
        return " ".join(f"{tag}{k}" for k in range(n)) + "."

    rows, wanted = [], {}
    for k, sizes in enumerate([(35, 10, 10), (10, 10, 35), (45,), (5, 50, 3), (30, 25), (8, 8, 8, 8), (38, 1, 1, 1, 38, 1)]):
        passage = " ".join(sentence(f"p{k}s{j}w", n) for j, n in enumerate(sizes))
        for doc in (2 * k, 2 * k + 1):
            before, after = sentence(f"b{doc}w", 12), sentence(f"a{doc}w", 9)
            rows.append((doc, f"{before} {passage} {after}"))
            wanted[doc] = f"{before} {after}" if doc % 2 else rows[-1][1]
    got = repeated_sentences.remove_repeated(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == wanted


def test_repeated_passage_goes_where_it_starts_and_ends_inside_a_sentence(spark):
    def words(tag, n):
        return " ".join(f"{tag}{k}" for k in range(n))

    passages = [
        f"{words('a', 31)}. {words('b', 6)}. {words('c', 16)}",
        words("d", 50),
        f"{words('e', 25)}.\n{words('f', 25)}",
        " ".join(f"{words(f'g{k}x', 9)}." for k in range(30)),
    ]
    rows = [(10 * k + j, f"{words(f'u{k}{j}x', 7)} {p} {words(f'v{k}{j}x', 8)}.") for k, p in enumerate(passages) for j in (0, 1)]
    rows += [(90, f"{words('y', 5)} {words('h', 49)} end."), (91, f"{words('z', 5)} {words('h', 49)} stop."), (92, "ha " * 200)]
    got = repeated_sentences.remove_repeated(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: (r.text, r.removed_sentences) for r in got.collect()}
    wanted = {i: (text, 0) for i, text in rows}
    for k, sentences in enumerate([3, 1, 2, 30]):
        wanted[10 * k + 1] = (f"{words(f'u{k}1x', 7)} {words(f'v{k}1x', 8)}.", sentences)
    assert got == wanted | {92: ("ha " * 50, 1)}


def test_licenses(spark):
    rows = [
        (1, "Text.\nReleased under the MIT License."),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "cc-by-nc CC BY NC"),
        (4, None),
        (5, "nothing under the sun"),
    ]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in got] == [
        (6, 1, 2, 2, "mit", "mit", 1.0),
        (12, 0, None, None, "", "gpl-3", 1.0),
        (6, 2, 0, 3, "cc-by-nc", "cc-by-nc", 1.0),
        (0, 0, None, None, "", "", 0.0),
        (4, 0, None, None, "", "", 0.0),
    ]


def test_wrapped_license_notices(spark):
    rows = [
        (1, "/*\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that\n */"),
        (2, "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"),
        (3, "Redistribution and use in source\n" + "and so on\n" * 9 + "binary forms with or without modification are permitted"),
    ]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.base_labels, r.labels, r.score) for r in got] == [("", "bsd", 1.0), ("", "mpl-2", 1.0), ("", "", 0.0)]


def test_text_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    vocabulary = trie_bpe.read_vocabulary(FILE)
    assert not shingle_join.group_near_duplicates(none).count()
    assert not repeated_sentences.remove_repeated(none).count()
    assert not license_scan.scan_licenses(none).count()
    assert not sequence_packing.pack_documents(none, vocabulary).count()
    assert not trie_bpe.encode_documents(none, vocabulary).count()
