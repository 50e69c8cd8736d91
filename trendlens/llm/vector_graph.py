"""Near-duplicate vectors by navigable small-world graphs.

The vectors of each label are dealt into shards of bounded size.  Each shard
gets a hierarchical navigable small-world graph: every vector is linked to a
few near and diverse others, and a share of them also on sparser levels above,
from which a search descends.  Blocks of vectors search every shard of their
label.  A search keeps a beam of the nearest vectors seen; a sample of each block
is audited against all vectors of the shard, and the beam widens until the
sample misses nothing.  Similarities are computed in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import smallest_reachable
from trendlens.llm.written import written

SHARD_VECTORS = 2500
NEIGHBOURS = 16
BATCH = 128
BEAM = 32
#: Vectors of each search block that are also compared with the whole shard.
AUDITED = 48


class Graph:
    """Levels of neighbour lists over unit vectors; level 0 holds them all."""

    def __init__(self, vectors: np.ndarray, levels: list, members: list):
        self.vectors, self.levels, self.members = vectors, levels, members
        #: vectors that every search of level 0 also starts from
        self.entries = np.zeros(0, np.int64)

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Insert the vectors in batches, those of the highest levels first, so any prefix of them is a level."""
        n = len(vectors)
        sizes = [n]
        while sizes[-1] > NEIGHBOURS * 4:
            sizes.append(-(-sizes[-1] // NEIGHBOURS))
        graph = cls(vectors, [np.full((size, 2 * NEIGHBOURS), -1, np.int32) for size in sizes], sizes)
        at = 0
        while at < n:
            new = np.arange(at, min(n, at + BATCH))
            near = vectors[new] @ vectors[new].T
            np.fill_diagonal(near, -2.0)
            known = at
            for level in range(len(sizes) - 1, -1, -1):
                own = new[new < sizes[level]]
                if not len(own):
                    continue
                found, close = graph._descend(vectors[own], BEAM, known, level) if known else (np.zeros((len(own), 0), int), np.zeros((len(own), 0)))
                found = np.concatenate([found, np.tile(own, (len(own), 1))], axis=1)
                close = np.concatenate([close, near[: len(own), : len(own)]], axis=1)
                graph._connect(level, own, found, close)
            at += len(new)
        return graph

    def _connect(self, level: int, own: np.ndarray, found: np.ndarray, close: np.ndarray) -> None:
        order = np.argsort(-close, axis=1)[:, : BEAM + 8]
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        valid = (close > -2.0) & (found >= 0)
        points = self.vectors[np.maximum(found, 0)]
        among = points @ points.transpose(0, 2, 1)
        taken = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            # Diverse neighbours: nearer to the vector than to any neighbour taken before.
            rival = np.where(taken, among[:, k], -2.0).max(axis=1)
            taken[:, k] = valid[:, k] & (close[:, k] > rival) & (taken.sum(axis=1) < NEIGHBOURS)
        rank = np.where(valid, np.where(taken, 0, found.shape[1]) + np.arange(found.shape[1]), 10**6)
        pick = np.argsort(rank, axis=1)[:, :NEIGHBOURS]
        links = self.levels[level]
        chosen = np.where(np.take_along_axis(valid, pick, 1), np.take_along_axis(found, pick, 1), -1)
        links[own, : chosen.shape[1]] = chosen
        for node, others in zip(own.tolist(), chosen.tolist(), strict=True):
            for other in others:
                if other < 0:
                    continue
                row = links[other]
                free = np.flatnonzero(row < 0)
                if node in row:
                    continue
                if len(free):
                    row[free[0]] = node
                else:
                    # The first half stays as chosen at insertion; the farthest of the rest gives way.
                    rest = row[NEIGHBOURS:]
                    distance = self.vectors[rest] @ self.vectors[other]
                    worst = int(distance.argmin())
                    if distance[worst] < self.vectors[node] @ self.vectors[other]:
                        rest[worst] = node

    def _descend(self, queries: np.ndarray, beam: int, known: int, to: int) -> tuple[np.ndarray, np.ndarray]:
        """The beam at level ``to`` for each query, entered from the levels above, among the first ``known``."""
        top = min(self.members[-1], known)
        ids = np.tile(np.arange(top), (len(queries), 1))
        close = queries @ self.vectors[:top].T
        for level in range(len(self.levels) - 1, to - 1, -1):
            ids, close, _ = self._search(level, queries, ids, close, beam)
        return ids, close

    def _search(self, level: int, queries, ids, close, beam: int, reach: float = 2.0):
        """Follow links from the beam until all of it is followed, and everything at least ``reach`` near.

        Also returns which vectors each query has met with that nearness.
        """
        links, rows = self.levels[level], np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[rows, ids] = True
        seen[:, -1] = True
        within = np.zeros((len(queries), len(links)), bool)
        within[rows, ids] = close >= reach
        done = np.zeros(ids.shape, bool)
        order = np.argsort(-close, axis=1)[:, :beam]
        ids, close, done = (np.take_along_axis(x, order, 1) for x in (ids, close, done))
        followed = np.zeros(within.shape, bool)
        while not done.all():
            step = np.argsort(np.where(done, 3.0, -close), axis=1, kind="stable")[:, :4]
            fresh = ~np.take_along_axis(done, step, 1)
            at = np.take_along_axis(ids, step, 1)
            followed[rows, at] = True
            np.put_along_axis(done, step, True, 1)
            near = np.where(fresh[:, :, None], links[at], -1).reshape(len(queries), -1)
            near = np.where(seen[rows, near], -1, near)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[rows, near] = True
            near = near[:, (near >= 0).any(axis=0)]
            if not near.shape[1]:
                continue
            closeness = np.einsum("qd,qkd->qk", queries, self.vectors[near])
            closeness[near < 0] = -3.0
            q, k = np.nonzero(closeness >= reach)
            within[q, near[q, k]] = True
            ids, close = np.concatenate([ids, near], axis=1), np.concatenate([close, closeness], axis=1)
            done = np.concatenate([done, near < 0], axis=1)
            order = np.argsort(-close, axis=1, kind="stable")[:, :beam]
            ids, close, done = (np.take_along_axis(x, order, 1) for x in (ids, close, done))
        if reach <= 1:
            q, node = np.nonzero(within & ~followed)
            while len(q):
                followed[q, node] = True
                next_q, next_node = [], []
                for lo in range(0, len(q), 20000):
                    own, near = np.repeat(q[lo : lo + 20000], links.shape[1]), links[node[lo : lo + 20000]].ravel()
                    new = ~seen[own, near]
                    own, near = own[new], near[new]
                    pair = np.unique(own.astype(np.int64) * len(links) + near)
                    own, near = pair // len(links), pair % len(links)
                    seen[own, near] = True
                    hit = np.einsum("nd,nd->n", queries[own], self.vectors[near]) >= reach
                    within[own[hit], near[hit]] = True
                    next_q.append(own[hit])
                    next_node.append(near[hit])
                q, node = np.concatenate(next_q), np.concatenate(next_node)
        return ids, close, within

    def within(self, queries: np.ndarray, reach: float) -> np.ndarray:
        """Which vectors are at least ``reach`` near to each query (a matrix), with beams that pass the audit."""
        self.entries = self._unreached()
        sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
        truth = queries[sample] @ self.vectors.T >= reach
        beam = BEAM
        while True:
            found = np.concatenate([self._within(queries[k : k + 512], reach, beam) for k in range(0, len(queries), 512)])
            missed = np.flatnonzero((truth & ~found[sample]).any(axis=0))
            if not len(missed):
                return found
            self.entries = np.union1d(self.entries, missed)
            beam = min(2 * beam, len(self.vectors))

    def _unreached(self) -> np.ndarray:
        """Vectors to start from besides the top level, so that links lead to every vector."""
        links, reached = self.levels[0], np.zeros(len(self.vectors) + 1, bool)
        reached[-1] = True
        new, entries = np.arange(self.members[-1]), []
        while True:
            reached[new] = True
            while len(new):
                new = np.unique(links[new])
                new = new[~reached[new]]
                reached[new] = True
            left = np.flatnonzero(~reached)
            if not len(left):
                return np.array(entries, np.int64)
            new = left[:1]
            entries.append(int(new[0]))

    def _within(self, queries: np.ndarray, reach: float, beam: int) -> np.ndarray:
        top = self.members[-1]
        ids, close = np.tile(np.arange(top), (len(queries), 1)), queries @ self.vectors[:top].T
        for level in range(len(self.levels) - 1, 0, -1):
            ids, close, _ = self._search(level, queries, ids, close, beam)
        ids = np.concatenate([ids, np.tile(self.entries, (len(queries), 1))], axis=1)
        close = np.concatenate([close, queries @ self.vectors[self.entries].T], axis=1)
        return self._search(0, queries, ids, close, beam, reach)[2]


def _roots(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> dict:
    """The smallest id that each linked id reaches through the links of a block (a matrix)."""
    root: dict = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for k in np.flatnonzero(links.any(axis=1)).tolist():
        own = find(int(left[k]))
        for other in right[links[k]].tolist():
            other = find(other)
            if other != own:
                own, other = min(own, other), max(own, other)
                root[other] = own
    return {x: find(x) for x in list(root)}


def _unit(blob: bytes, count: int) -> np.ndarray:
    return np.frombuffer(blob, np.float64).reshape(count, -1)


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """For each row of ``vectors`` (``vec_id, embedding, label``): its links and its component.

    Two vectors link when their labels are equal and not null and their cosine is
    at least ``least``.  Returns ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links lead to, itself
    included) and ``kept`` (it is that one).  Vectors that are null, empty, zero
    or hold null or non-finite numbers, and those with a null label or id, link with nothing.
    Vectors of different lengths don't link.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>"), "label")
    group = F.struct("label", F.size("embedding").alias("length"))
    good = rows.where(usable).select("vec_id", "embedding", group.alias("kind"))
    sizes = good.groupBy("kind").count().withColumn("shards", F.ceil(F.col("count") / SHARD_VECTORS)).drop("count")
    shard = F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int")
    dealt = good.join(sizes, "kind").withColumn("shard", shard)
    kind = good.schema["kind"].dataType.simpleString()

    def pack(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("vec_id")
        points = np.stack(table["embedding"].to_numpy())
        points = points / np.abs(points).max(axis=1, keepdims=True)
        points /= np.sqrt((points * points).sum(axis=1, keepdims=True))
        # A fixed shuffle: levels are prefixes, and ids may follow some order of the data.
        order = np.random.default_rng(0).permutation(len(points))
        points, ids = points[order], table["vec_id"].to_numpy(np.int64)[order]
        graph = Graph.build(points)
        first = table.iloc[0]
        blobs = [ids.tobytes(), points.tobytes(), b"".join(x.tobytes() for x in graph.levels)]
        head = {"kind": [first["kind"]], "shard": [first["shard"]], "count": [len(ids)]}
        return pd.DataFrame(head | dict(zip(["ids", "points", "links"], [[b] for b in blobs], strict=True)))

    blocks = f"kind {kind}, shard int, count int, ids binary, points binary, links binary"
    shards = written(dealt.groupBy("kind", "shard").applyInPandas(pack, blocks), "graphs")
    searching = shards.select("kind", F.col("shard").alias("block"), *(F.col(c).alias(f"own_{c}") for c in ("count", "ids", "points")))
    pairs = searching.join(shards, "kind").where("block <= shard").repartition(F.col("kind"), F.col("block"), F.col("shard"))

    def search(tables):
        for table in tables:
            for row in table.itertuples():
                points, sizes, levels, at = _unit(row.points, row.count_), [row.count_], [], 0
                while sizes[-1] > NEIGHBOURS * 4:
                    sizes.append(-(-sizes[-1] // NEIGHBOURS))
                flat = np.frombuffer(row.links, np.int32)
                for size in sizes:
                    levels.append(flat[at : at + size * 2 * NEIGHBOURS].reshape(size, -1))
                    at += size * 2 * NEIGHBOURS
                own, ids = np.frombuffer(row.own_ids, np.int64), np.frombuffer(row.ids, np.int64)
                links = Graph(points, levels, sizes).within(_unit(row.own_points, row.own_count), least)
                if row.block == row.shard:
                    links |= links.T
                    np.fill_diagonal(links, False)
                    counts = dict(zip(own.tolist(), links.sum(axis=1).tolist(), strict=True))
                else:
                    counts = dict(zip([*own.tolist(), *ids.tolist()], [*links.sum(axis=1).tolist(), *links.sum(axis=0).tolist()], strict=True))
                roots = _roots(links, own, ids)
                yield pd.DataFrame({"vec_id": list(roots), "n": [counts[x] for x in roots], "root": list(roots.values())}, dtype="int64")

    found = written(
        pairs.withColumnRenamed("count", "count_").mapInPandas(search, "vec_id bigint, n bigint, root bigint"), "vector-links"
    )
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    roots = smallest_reachable(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
            F.coalesce(F.coalesce("root", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
