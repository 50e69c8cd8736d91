"""Byte-level BPE encoding with a trie of distinct words, and decoding.

A text is split into words as the tokenizer's pattern does, and each distinct
word is encoded once.  The words stand in a trie, walked depth first: the
encoding of a prefix is the encoding of a shorter prefix plus one last token,
the only one that fits there, so each node keeps just its last token and words
with a common beginning share the work for it.

The vocabulary file is read by the session that builds the job and travels with
the tasks.
"""

from __future__ import annotations

import hashlib
import json
import math
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trendlens.llm.text_arrays import Slice, Words, slices

#: Distinct words whose encodings a worker keeps; beyond it, it starts afresh.
KEPT_WORDS = 800_000

_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

_BLANK, _LETTER, _DIGIT, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _BLANK
_KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = _LETTER
_KIND[48:58] = _DIGIT
#: Bytes of texts that the array split below reads right; the rest takes the pattern.
_PLAIN = np.ones(256, bool)
_PLAIN[[*range(0x1C, 0x20), *range(0xC0, 0xC3), *range(0xC4, 0x100)]] = False


def _byte_letters() -> dict:
    """The printable stand-ins that byte-level vocabularies write for bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Encoder:
    """Encodes and decodes with one vocabulary file, given as its JSON text."""

    kept_words = KEPT_WORDS

    def __init__(self, source: str):
        spec = json.loads(source)
        byte = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for text, token in vocab.items():
            if text not in self.special:
                self.bytes[token] = bytes(byte[c] for c in text)
        for text, token in self.special.items():
            self.bytes[token] = text.encode()
        self._ranks, made = {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocab[a], vocab[b]] = rank
            made.setdefault(vocab[a + b], (vocab[a], vocab[b], rank))
        # For each token, the tokens at its left and right edge while it is merged together,
        # each with the rank of the merge that ends it.
        self._left, self._right = {}, {}
        for text, token in vocab.items():
            if len(text) == 1:
                self._left[token] = self._right[token] = [(token, math.inf)]
        for token, (a, b, rank) in sorted(made.items(), key=lambda x: x[1][2]):
            self._left[token] = [*self._left[a][:-1], (a, rank), (token, math.inf)]
            self._right[token] = [*self._right[b][:-1], (b, rank), (token, math.inf)]
        self._token = {
            self.bytes[t]: t for t in self._left if t not in made or self._meets(*made[t][:2]) == made[t][:2]
        }
        self._fits: dict = {}
        # States of a text read byte by byte: the longest ending that some token starts with.
        self._beginnings = {t[:k] for t in self._token for k in range(len(t) + 1)}
        self._states, self._texts, self._endings, self._moves = {b"": 0}, [b""], [()], {}
        self._split_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._forget()

    def _forget(self) -> None:
        self._known: dict = {}
        self._flat, self._used = np.zeros(1 << 16, np.int32), 0
        self._sizes, self._starts = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _meets(self, a: int, b: int) -> tuple | None:
        """The first pair that would merge across the border between two tokens, if any."""
        right, left, i, j = self._right[a], self._left[b], 0, 0
        while True:
            (x, ends_x), (y, ends_y) = right[i], left[j]
            rank = self._ranks.get((x, y))
            if rank is not None and rank < ends_x and rank <= ends_y:
                return x, y
            if ends_x == ends_y == math.inf:
                return None
            if ends_x <= ends_y:
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> int:
        """The state after one more byte, made when it is first met, with the tokens that may end there."""
        text = self._texts[state] + bytes([byte])
        while text not in self._beginnings:
            text = text[1:]
        found = self._states.setdefault(text, len(self._texts))
        if found == len(self._texts):
            self._texts.append(text)
            tails = (text[k:] for k in range(len(text)))
            self._endings.append([(self._token[t], len(t)) for t in tails if t in self._token])
        self._moves[state << 8 | byte] = found
        return found

    def encode_words(self, words: list) -> list:
        """Token ids of each word (distinct, sorted bytes), by one walk over their trie."""
        fits, moves, endings, size = self._fits, self._moves, self._endings, self.bytes
        out, last, states, before = [], [], [0], b""
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared:], states[shared + 1 :]
            state = states[-1]
            for at in range(shared, len(word)):
                move = state << 8 | word[at]
                state = moves[move] if move in moves else self._move(state, word[at])
                for token, length in endings[state]:
                    if length > at:
                        break
                    pair = last[at - length] << 32 | token
                    if pair not in fits:
                        fits[pair] = self._meets(last[at - length], token) is None
                    if fits[pair]:
                        break
                last.append(token)
                states.append(state)
            ids, at = [], len(word)
            while at:
                token = last[at - 1]
                ids.append(token)
                at -= len(size[token])
            ids.reverse()
            out.append(ids)
            before = word
        if len(fits) > 2_000_000:
            fits.clear()
        return out

    def _add(self, keys: list, words: list) -> None:
        order = sorted(range(len(words)), key=words.__getitem__)
        encoded = self.encode_words([words[k] for k in order])
        n = len(self._known)
        need = n + len(words)
        if need > len(self._sizes):
            self._sizes = np.resize(self._sizes, 2 * need)
            self._starts = np.resize(self._starts, 2 * need)
        flat = np.array(list(chain.from_iterable(encoded)), np.int32)
        if self._used + len(flat) > len(self._flat):
            self._flat = np.resize(self._flat, 2 * (self._used + len(flat)))
        self._flat[self._used : self._used + len(flat)] = flat
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self._sizes[n:need] = sizes
        self._starts[n:need] = self._used + np.cumsum(sizes) - sizes
        self._used += len(flat)
        self._known.update((keys[k], n + i) for i, k in enumerate(order))

    def _encode_cut(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and each word's number of ids."""
        keys, where, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self._known) > self.kept_words:
            self._forget()
        keys, known = keys.tolist(), self._known
        new = [k for k, key in enumerate(keys) if key not in known]
        if new:
            raw = data.tobytes()
            at = where[new]
            ends = zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)
            self._add([keys[k] for k in new], [raw[a:b] for a, b in ends])
        entry = np.array(list(map(known.__getitem__, keys)), np.int64)[back]
        sizes = self._sizes[entry]
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[entry] - (ends - sizes), sizes)
        return self._flat[place], sizes

    def encode_slice(self, part: Slice) -> list:
        """Token ids of each document of a slice."""
        out: list = [None] * len(part)
        bounds = part.offsets
        odd = np.concatenate([[0], np.cumsum(~_PLAIN[part.data])])
        # Letters written in two bytes, but for the signs among them; a special token may stand anywhere.
        sign = np.flatnonzero((part.data[:-1] == 0xC3) & ((part.data[1:] == 0x97) | (part.data[1:] == 0xB7)))
        lone = np.flatnonzero((part.data >= 0x80) & (part.data < 0xC0) & (np.append(0, part.data[:-1]) != 0xC3))
        strange = odd[bounds[1:]] > odd[bounds[:-1]]
        for found in (sign, lone):
            strange[np.searchsorted(bounds, found, "right") - 1] = True
        raw = part.data.tobytes()
        for text in self.special:
            at = raw.find(text.encode())
            while at >= 0:
                strange[np.searchsorted(bounds, at, "right") - 1] = True
                at = raw.find(text.encode(), at + 1)
        words = Words.cut(part.data, bounds, _word_starts(part.data, bounds))
        for d in np.flatnonzero(strange).tolist():
            out[d] = self._encode_by_pattern(raw[bounds[d] : bounds[d + 1]].decode())
        keep = np.repeat(~strange, words.counts())
        words.start, words.end = words.start[keep], words.end[keep]
        words.first = np.searchsorted(words.start, bounds)
        ids, sizes = self._encode_cut(part.data, words)
        ends = np.concatenate([[0], np.cumsum(sizes)])[words.first]
        for d in np.flatnonzero(~strange).tolist():
            out[d] = ids[ends[d] : ends[d + 1]]
        return out

    def _encode_by_pattern(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for found in self._split_special.finditer(text) if self.special else ():
            parts += [*map(str.encode, _SPLIT.findall(text[at : found.start()])), self.special[found.group()]]
            at = found.end()
        parts += map(str.encode, _SPLIT.findall(text[at:]))
        words = sorted({p for p in parts if isinstance(p, bytes)})
        ids = dict(zip(words, self.encode_words(words), strict=True))
        return np.array([t for p in parts for t in (ids[p] if isinstance(p, bytes) else [p])], np.int32)

    def decode(self, ids) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of plain texts start, as the split pattern has it."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kind = _KIND[data]
    fresh = np.ones(n, bool)
    fresh[1:] = kind[1:] != kind[:-1]
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    fresh |= first[:-1]
    starts = fresh.copy()
    follows = ~first[1:-1]  # the next byte belongs to the same document
    blank = kind == _BLANK
    # A blank before another kind starts a word; a space takes what follows along.
    leads = blank[:-1] & ~blank[1:] & follows
    starts[:-1] |= leads
    starts[1:][leads & (data[:-1] == 0x20)] = False
    # Short forms after an apostrophe that starts a word.
    marks = np.flatnonzero(starts & (data == ord("'")))
    document_end = bounds[np.searchsorted(bounds, marks, "right")] if len(marks) else marks
    for mark, end in zip(marks.tolist(), document_end.tolist(), strict=True):
        after = data[mark + 1 : min(mark + 3, end)].tobytes()
        size = 1 if after[:1] in (b"s", b"t", b"m", b"d") else 2 if after in (b"re", b"ve", b"ll") else 0
        if size:
            starts[mark + 1 : mark + 1 + size] = False
            if mark + 1 + size < end:
                starts[mark + 1 + size] = True
    return np.flatnonzero(starts)


@lru_cache(maxsize=2)
def encoder(source: str) -> Encoder:
    """The encoder of a vocabulary, built once in each worker."""
    return Encoder(source)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(encode: Encoder, column: pa.Array):
    """Token ids of every text of a column, one array at a time."""
    for part in slices(column):
        yield from encode.encode_slice(part)


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = True) -> DataFrame:
    """Every row of ``docs`` with its encoding, decoded again to prove it.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded text in UTF-8) and, with ``keep_ids``,
    ``token_ids``.  Columns of these names are replaced.  A null text counts as
    empty: no tokens.  Strings of special tokens become those tokens.
    """
    added = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    added |= {"token_ids": "array<int>"} if keep_ids else {}
    docs = docs.drop(*added, "token_ids")
    schema = ", ".join(
        [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{k} {v}" for k, v in added.items())]
    )
    source = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        coder = encoder(source.value)
        decimal = [str(t) for t in range(len(coder.bytes))]
        for batch in batches:
            sizes, digests, texts, kept = [], [], [], []
            for ids in encode_column(coder, batch.column(batch.schema.names.index("text"))):
                tokens = ids.tolist()
                sizes.append(len(tokens))
                digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, tokens)).encode()).hexdigest())
                texts.append(hashlib.sha256(coder.decode(tokens).encode()).hexdigest())
                if keep_ids:
                    kept.append(ids)
            arrays = [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]
            arrays += [pa.array(kept, pa.list_(pa.int32()))] if keep_ids else []
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *added])

    return docs.mapInArrow(encode, schema)
