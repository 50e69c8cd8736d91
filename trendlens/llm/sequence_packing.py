"""Packing documents into training sequences of a fixed length, with certified bounds.

Documents become token ids and an end mark; only those longer than a sequence
are cut.  The pieces are dealt into cells, and each cell packs its own by
best-fit decreasing: the largest piece first, each into the fullest sequence
that still takes it.  Dual feasible functions bound from below how many
sequences any packing of the cell needs.  A cell that meets its bound is done;
the others put the pieces of their unfilled sequences together, deal them anew
and pack again.
"""

from __future__ import annotations

import zlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.text_arrays import give_back
from trendlens.llm.trie_bpe import Encoder, encode_column
from trendlens.llm.written import written

#: Pieces that one task packs at a time.
CELL_PIECES = 10_000
#: How often unfilled sequences of uncertified cells are dealt anew.
EXCHANGES = 3

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACE = "sequence_id bigint, offset bigint"


class WordTableEncoder(Encoder):
    """The encoder with new words taken from a rank table instead of the trie, for bulk work.

    Workers keep it beside the executor's heap, so it holds no tables of the trie, and fewer
    words, as the rank table encodes them quickly.
    """

    kept_words = 100_000

    def __init__(self, source: str):
        super().__init__(source)
        ranks = {self.bytes[t]: t for t in self._token.values()}
        del self._left, self._right, self._ranks, self._token, self._beginnings
        self._table = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        give_back()

    def encode_words(self, words: list) -> list:
        encode = self._table.encode_ordinary
        return [encode(word.decode()) for word in words]


@lru_cache(maxsize=2)
def _encoder(source: str) -> WordTableEncoder:
    return WordTableEncoder(source)


def cut_documents(docs: DataFrame, vocabulary: str, length: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """The pieces of each document: its ids and ``end_id``, cut where they exceed ``length``.

    Later pieces are full; the first takes what is left over.  A null text is an
    empty document: the end mark alone.  ``keep_ids`` adds ``input_ids``.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["input_ids"] * keep_ids

    def cut(batches):
        coder = _encoder(source.value)
        end = np.array([end_id], np.int32)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode_column(coder, batch.column(1)), strict=True):
                ids = np.append(ids, end).astype("<u4")
                first = len(ids) % length or length
                bounds = [0, *range(first, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    own = ids[a:b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(own.tobytes())) + ((own.astype(np.int32),) * keep_ids))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * keep_ids
            columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECE + ", input_ids array<int>" * keep_ids)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences below which no packing can go, by two families of dual feasible functions."""
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int((count * size).sum()) // capacity)
    filled = np.cumsum(count * size)
    pieces = np.cumsum(count)
    for least in range(1, capacity // 2 + 1):
        # Pieces that leave less than ``least`` free count as whole sequences, smaller ones as nothing.
        large = pieces[-1] - pieces[capacity - least]
        middle = filled[capacity - least] - filled[least - 1]
        best = max(best, int(large - (-middle // capacity)))
    for k in range(1, 20):
        part, rest = np.divmod((k + 1) * size, capacity)
        worth = np.where(rest == 0, size * k, part * capacity)
        best = max(best, -(-int((count * worth).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and offset by best-fit decreasing, and each sequence's fill."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    having: list = [[] for _ in range(capacity + 1)]  # sequences by free room
    rooms, fill = 0, []  # rooms: bit r is set while a sequence has room r
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            own, room = len(fill), capacity
            fill.append(0)
        sequence[k], offset[k] = own, fill[own]
        fill[own] += size
        having[room - size].append(own)
        rooms |= 1 << (room - size)
    return sequence, offset, np.array(fill, np.int64)


def _pack_cells(pieces: DataFrame, cells: int, turn: int, capacity: int, last: bool) -> DataFrame:
    """Pieces with their place, and whether it is final."""
    names = [*pieces.columns, "sequence_id", "offset", "final"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), PLACE, "final boolean"])

    def pack(key, table):
        lengths = table["length"].to_numpy()
        sequence, offset, fill = best_fit(lengths, capacity)
        done = last or len(fill) == least_sequences(lengths, capacity)
        final = np.ones(len(lengths), bool) if done else fill[sequence] == capacity
        ids = (turn << 60) + (key[0].as_py() << 28) + sequence
        table = table.drop_columns(["cell"])
        return pa.Table.from_arrays([*table.columns, pa.array(ids), pa.array(offset), pa.array(final)], names)

    cell = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(cells))
    return pieces.withColumn("cell", cell).groupBy("cell").applyInArrow(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and a ``row`` that tells its rows apart.
    """
    full = pieces.length == capacity
    done = [pieces.where(full).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("bigint")})]
    left = pieces.where(~full)
    for turn in range(EXCHANGES + 1):
        count = left.count()
        if not count:
            break
        cells = -(-count // CELL_PIECES)
        last = turn == EXCHANGES or cells == 1
        packed = written(_pack_cells(left, cells, turn, capacity, last), "packed")
        done.append(packed.where("final").drop("final"))
        if last:
            break
        left = packed.where("not final").select(*pieces.columns)
    return reduce(DataFrame.unionByName, done)


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 2, keep_ids: bool = True
) -> DataFrame:
    """Documents (``doc_id``, ``text``) as pieces placed in training sequences of at most ``length`` tokens.

    Returns for each piece ``doc_id, piece, start, length, ids_crc32``, its
    ``sequence_id`` and ``offset``, and with ``keep_ids`` its ``input_ids``.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    pieces = cut_documents(docs, vocabulary, length, end_id, keep_ids)
    pieces = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    placed = pack_pieces(pieces.drop("input_ids"), length)
    if not keep_ids:
        return placed.drop("row")
    return placed.join(pieces.select("row", "input_ids"), "row").drop("row")
