"""Exact groups of documents whose five-word shingles overlap by a Jaccard similarity of at least 0.8.

1 - Jaccard similarity is a metric on sets, and the join works by distances to
pivots.  Three exact filters come first, as most documents of a corpus are far
from every other:

* A document that shares less than the threshold of its shingles with any other
  document links with nothing.  Shingles are counted by tasks that each own a
  range of hashes; a shingle repeated inside a batch is sent once for all of it.
* Equal sets are one set from there on.
* Two linked sets share one of the rarest shingles of each (prefix filter).  Sets
  connected by such shingles form a region, and no link leaves a region.

Large regions are split into Voronoi cells around pivots, again and again (see
``metric_cells``).  A cell that pivots can't split is joined in pairs of blocks of
bounded size.  Inside a task, further pivots and the triangle inequality name the few
sets that can be near enough, which are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.components import smallest_reachable
from trendlens.llm.metric_cells import split_cells
from trendlens.llm.text_arrays import BLANKS, Slice, Words, mix, run_hashes, slices
from trendlens.llm.written import written

WIDTH = 5
#: The threshold in hundredths, so that comparisons are exact.
SIMILAR = 80
#: Shingles that one counting task takes, about.
COUNTED_SHINGLES = 2_000_000
#: Bytes of text within which repeated shingles are sent once.
SENT_TOGETHER = 1 << 20
#: Sets in a cell or block, about; a task joins two blocks of a cell at a time.
BLOCK_SETS = 2000
#: Shingles of the small cells that one task joins, about.
JOINED_SHINGLES = 250_000
#: Size of the fixed bit map that tells tasks which documents to look at again.
MAP_BITS = 26
#: Pivots whose distances name the sets that can be near.
PIVOTS = 8


def shingle_sets(part: Slice, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document of a slice, sorted within it, and the document of each.

    Words are parted by blanks, with A-Z in lower case.  A document of fewer
    words has one shingle, all of them; one without words has none.
    """
    words = Words(part.lowered(), part.offsets, BLANKS)
    count, found = words.counts(), words.hashes()
    runs = run_hashes(found, width)
    doc = np.repeat(np.arange(len(part)), count)
    whole = doc[: len(runs)] == doc[width - 1 :] if len(runs) else np.zeros(0, bool)
    grams, owner = runs[whole], doc[: len(runs)][whole]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        alone = [int(run_hashes(found[words.first[d] : words.first[d + 1]], int(count[d]))[0]) for d in short]
        grams = np.concatenate([grams, mix(np.array(alone, np.uint64) + count[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], owner[fresh]


def _shared_shares(docs: DataFrame, ranges: int) -> DataFrame:
    """For each ``key`` its shingles ``n`` and how many of them other documents have too, ``shared``.

    A shingle travels as 32 bits besides its range; two that look alike count as
    shared, which only lets a document through to the exact steps.
    """
    span = (1 << 64) // ranges
    borders = np.array([k * span for k in range(ranges)], np.uint64)
    shift = np.uint64(max(0, span.bit_length() - 32))

    def deal(batches):
        """Per slice: each document's count of shingles that the slice repeats, and the others by hash range."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for part in slices(batch.column(1), SENT_TOGETHER):
                grams, owner = shingle_sets(part)
                order = np.argsort(grams, kind="stable")
                grams, owner = grams[order], owner[order]
                same = np.zeros(len(grams) + 1, bool)
                same[1:-1] = grams[1:] == grams[:-1]
                repeated = same[:-1] | same[1:]
                own = [keys[part.lo : part.hi], np.bincount(owner, minlength=len(part)), np.bincount(owner[repeated], minlength=len(part))]
                number += 1
                rows = [(-1 - number % 997, number, np.stack(own).astype(np.int64).tobytes(), b"")]
                send = ~same[:-1]
                grams, owner = grams[send], np.where(repeated, -1, owner)[send].astype(np.int32)
                bounds = [*np.searchsorted(grams, borders), len(grams)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    if a < b:
                        short = ((grams[a:b] - borders[k]) >> shift).astype(np.uint32)
                        rows.append((k, number, short.tobytes(), owner[a:b].tobytes()))
                kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["range", "slice", "grams", "owners"],
                )

    def count(table: pa.Table) -> pa.Table:
        """For each slice, the documents of the shingles that others have, too; tables of documents pass through."""
        if table["range"][0].as_py() < 0:
            return pa.table({"slice": table["slice"], "documents": table["grams"], "owners": table["owners"]})
        grams = [np.frombuffer(x, np.uint32) for x in table["grams"].to_pylist()]
        bounds, grams = np.cumsum([0, *map(len, grams)]), np.concatenate(grams)
        owners = np.concatenate([np.frombuffer(x, np.int32) for x in table["owners"].to_pylist()])
        order = np.argsort(grams)
        equal = np.diff(grams[order]) == 0
        shared = np.zeros(len(grams), bool)
        shared[order[1:][equal]] = shared[order[:-1][equal]] = True
        shared &= owners >= 0
        found = [owners[a:b][shared[a:b]].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        return pa.table({"slice": table["slice"], "documents": pa.nulls(len(found), pa.binary()), "owners": pa.array(found, pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        documents = next(x for x in table["documents"].to_pylist() if x is not None)
        keys, sizes, shared = np.frombuffer(documents, np.int64).reshape(3, -1)
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int32)
        return pa.table({"key": keys, "n": sizes, "shared": shared + np.bincount(owners, minlength=len(keys))})

    dealt = docs.select("key", "text").mapInArrow(deal, "range int, slice bigint, grams binary, owners binary")
    counted = dealt.groupBy("range").applyInArrow(count, "slice bigint, documents binary, owners binary")
    totals = counted.groupBy("slice").applyInArrow(total, "key bigint, n bigint, shared bigint")
    return totals.groupBy("key").agg(F.max("n").alias("n"), F.max("shared").alias("shared"))


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A fixed number of bits with those of all ``key`` set; its size doesn't depend on the rows."""
    bit = F.pmod("key", F.lit(1 << MAP_BITS))
    words = keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {1 << MAP_BITS}) & 63 as int))")).alias("bits")
    )
    found, out = words.toArrow(), np.zeros(1 << (MAP_BITS - 6), np.int64)
    out[np.asarray(found["word"])] = np.asarray(found["bits"])
    return out.view(np.uint64)


def _sets_of(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``key, doc_id, n, grams, content`` of the documents in the bit map; equal sets have equal ``content``."""
    shared_map = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches):
        bits = shared_map.value
        for batch in batches:
            spot = np.asarray(batch.column(0)).astype(np.uint64) & np.uint64((1 << MAP_BITS) - 1)
            chosen = (bits[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) == 1
            batch = batch.filter(pa.array(chosen))
            for part in slices(batch.column(2)):
                grams, owner = shingle_sets(part)
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                own = [grams[a:b] for a, b in zip(ends, ends[1:], strict=False)]
                content = [int((mix(g ^ np.uint64(77)).sum() if len(g) else np.uint64(0)).astype(np.int64)) for g in own]
                rows = batch.slice(part.lo, len(part))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(np.diff(ends), pa.int64()), pa.array([g.tobytes() for g in own], pa.binary()), pa.array(content, pa.int64())],
                    ["key", "doc_id", "n", "grams", "content"],
                )

    return docs.select("key", "doc_id", "text").mapInArrow(read, "key bigint, doc_id bigint, n bigint, grams binary, content bigint")


def _regions(sets: DataFrame, similar: int) -> DataFrame:
    """``node, root``: the region of each set that shares a shingle of its prefix with another."""

    def spread(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                grams = [np.frombuffer(x, np.int64) for x in rows.column(2).to_pylist()]
                size = np.array([len(g) for g in grams])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.asarray(rows.column(0)), size)), pa.array(np.repeat(size, size)), pa.array(np.concatenate(grams))],
                    ["id", "n", "gram"],
                )

    postings = sets.select("id", "n", "grams").mapInArrow(spread, "id bigint, n bigint, gram bigint")
    common = postings.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    shared = postings.join(common, "gram")
    own = Window.partitionBy("id")
    prefix = (
        shared.withColumn("place", F.row_number().over(own.orderBy("df", "gram")))
        .withColumn("alone", F.col("n") - F.count("*").over(own))
        .where(F.col("alone") + F.col("place") <= F.col("n") - F.ceil(F.col("n") * similar / 100) + 1)
        .select("id", "gram")
    )
    prefix = written(prefix, "prefixes")
    least = prefix.groupBy("gram").agg(F.min("id").alias("least"))
    return smallest_reachable(prefix.join(least, "gram").select("id", "least").distinct(), "id", "least")


def join_sets(grams: list, open_: np.ndarray, similar: int = SIMILAR) -> list:
    """Links that connect every group of similar sets: pairs of positions.

    Only pairs with an ``open_`` set are looked at; the others are known to be
    connected among each other.  Distances to the first pivots bound all others
    by the triangle inequality, and sets already connected aren't compared.
    """
    sizes = np.array([len(g) for g in grams])
    flat, starts = np.concatenate(grams), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    vocabulary, flat = np.unique(flat, return_inverse=True)
    mark, group, links = np.zeros(len(vocabulary), bool), np.arange(len(grams)), []
    closed = np.flatnonzero(~open_)
    if len(closed):
        group[closed] = closed[0]
    reach = 1 - similar / 100 + 1e-9
    distances: list = []
    for p in np.flatnonzero(open_).tolist():
        near = (group != group[p]) & (100 * np.minimum(sizes, sizes[p]) >= similar * np.maximum(sizes, sizes[p]))
        for d in distances:
            near &= np.abs(d - d[p]) <= reach
        near = np.flatnonzero(near)
        if not len(near):
            continue
        own = flat[starts[p] : starts[p] + sizes[p]]
        mark[own] = True
        if len(distances) < PIVOTS:
            both = np.add.reduceat(mark[flat], starts, dtype=np.int64)
            distances.append(1 - both / (sizes + sizes[p] - both))
            both = both[near]
        else:
            both = np.array([np.count_nonzero(mark[flat[starts[k] : starts[k] + sizes[k]]]) for k in near])
        mark[own] = False
        for k in near[100 * both >= similar * (sizes[near] + sizes[p] - both)].tolist():
            if group[k] != group[p]:
                links.append((p, k))
                group[group == group[k]] = group[p]
    return links


def _block_pairs(cells: DataFrame) -> DataFrame:
    """Each set of ``cells`` (``id, root, linked``) once for each pair of blocks, ``one`` and ``other``, that it is in.

    Blocks hold either linked or open sets, the open ones first.  Every open set
    meets every set of its cell; two blocks of linked sets don't meet.  ``small`` cells are one pair.
    """
    sizes = cells.groupBy("root").agg(F.count_if("linked").alias("closed"), F.count_if(~F.col("linked")).alias("open")).where("open > 0")
    small = (F.col("open") + F.col("closed") <= BLOCK_SETS).alias("small")
    sizes = sizes.select("root", F.ceil(F.col("open") / BLOCK_SETS).alias("opens"), F.ceil(F.col("closed") / BLOCK_SETS).alias("closes"), small)
    placed = cells.join(sizes, "root").withColumn("spot", F.xxhash64("id"))
    placed = placed.withColumn("block", F.expr("if(linked, opens + pmod(spot, closes), pmod(spot, opens))"))
    # A pair of blocks also joins each with itself, so a block is paired with itself only if it is alone.
    others = F.expr("filter(sequence(0L, if(linked, opens, opens + closes) - 1), k -> k <> block or opens + closes = 1)")
    placed = placed.withColumn("with", F.explode(others))
    return placed.withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))


def _links(sets: DataFrame, regions: DataFrame, similar: int) -> DataFrame:
    """Links ``a, b`` that connect the similar sets of each region."""
    cells, links = split_cells(regions.select("root", F.col("node").alias("id")), sets, BLOCK_SETS, similar)
    volume = sets.agg(F.sum("n")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("root"), F.lit(max(1, -(-volume // JOINED_SHINGLES))))
    task = F.when(F.col("small"), bundle).otherwise(F.xxhash64("root", "one", "other"))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("root", "one", "other", "id")])
        ids, open_ = np.asarray(table["id"]), ~np.asarray(table["linked"])
        grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        pair = np.stack([np.asarray(table[c]) for c in ("root", "one", "other")])
        bounds = [0, *(np.flatnonzero((np.diff(pair) != 0).any(axis=0)) + 1), len(ids)]
        found = [(ids[a + p], ids[a + k]) for a, b in zip(bounds, bounds[1:], strict=False) for p, k in join_sets(grams[a:b], open_[a:b], similar)]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    dealt = _block_pairs(cells).select("root", "one", "other", "id", "linked", task.alias("task")).join(sets.select("id", "grams"), "id")
    return links.unionByName(dealt.groupBy("task").applyInArrow(join, "a bigint, b bigint"))


def group_near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text``): ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A null or blank text has no shingles and links with nothing.  Rows with a null
    id keep a null component and connect nothing.  Rows that repeat an id are
    documents of their own that share its component.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = written(_shared_shares(docs, max(1, -(-volume // (6 * COUNTED_SHINGLES)))), "shingle-shares")
    likely = shares.where(F.col("n") > 0).where(F.col("shared") * 100 >= F.col("n") * similar)
    found = written(_sets_of(docs, _bit_map(likely)).where("n > 0 and doc_id is not null"), "shingle-sets")
    sets = found.groupBy("content", "n").agg(F.min("doc_id").alias("id"), F.min("grams").alias("grams"))
    # An id that is repeated with different texts names several sets; they belong together anyway.
    sets = written(sets.withColumn("doc_id", F.col("id")).withColumn("id", F.xxhash64("content", "n")), "distinct-sets")
    links = _links(sets, _regions(sets, similar), similar)
    names = sets.select("id", "doc_id")
    by_id = links.join(names, links.a == names.id).select(F.col("doc_id").alias("a"), "b")
    by_id = by_id.join(names, by_id.b == names.id).select("a", F.col("doc_id").alias("b"))
    copies = found.join(sets.select("content", "n", F.col("doc_id").alias("b")), ["content", "n"]).select(F.col("doc_id").alias("a"), "b")
    roots = smallest_reachable(by_id.unionByName(copies), "a", "b")
    return (
        docs.select("doc_id", "key")
        .join(shares.select("key", "n", "shared"), "key", "left")
        .join(roots, F.col("doc_id") == roots.node, "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))
    )
