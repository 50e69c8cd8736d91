"""Voronoi cells of sets under the Jaccard distance, split until each is small enough to compare.

1 - Jaccard similarity is a metric.  A set belongs to its nearest pivot, or to the rest
cell if all pivots are farther than ``REACH``.  So if two sets are at most ``r`` apart and one
belongs to pivot ``p``, the other is at most ``2 r`` farther from ``p`` than from its own nearest
pivot, and at most ``REACH + r`` from ``p``; if one belongs to the rest, the other has no pivot within
``REACH - r``.  A cell gets all sets within its window: its own and copies of
those at its boundary.  Two similar sets then meet in a cell, whatever pivots are
taken, and each cell is split again by pivots of its own.

Where all sets are about equally far from each other, every cell would get nearly all of them.
So a cell is split only where that leaves clearly fewer copies of its sets to join; else it stays whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.written import written

#: Pivots of a cell that is split, at most; smaller cells get two for each part that they need.
PIVOTS = 32
#: Sets farther than this from all pivots make up a cell of their own.
REACH = 0.5
#: A cell is split if at most this share of the copies is left.
WORTH = 0.75


def _to_pivots(large: DataFrame, sets: DataFrame, level: int, chunk_sets: int, similar: int) -> DataFrame:
    """Where each set of the large cells lies: ``root, id, pivot``, a row for each cell that it is in.

    The rest cell has no pivot.  ``linked``: the set is similar to the pivot.  Sets of a cell are
    measured in chunks that get the pivots, too.
    """
    apart = 1 - similar / 100 + 1e-9
    order = Window.partitionBy("root").orderBy(F.xxhash64("id", F.lit(level)), "id")
    chunks = F.ceil(F.col("n") / chunk_sets)
    pivots = large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS).where(F.col("place") <= 2 * chunks)
    each = pivots.select("root", F.explode(F.sequence(F.lit(0).cast("bigint"), chunks - 1)).alias("chunk"), "id", F.lit(True).alias("pivot"))
    rows = large.select("root", F.pmod(F.xxhash64("id"), chunks).alias("chunk"), "id", F.lit(False).alias("pivot"))

    def measure(table: pa.Table) -> pa.Table:
        pivot = np.asarray(table["pivot"])
        ids = np.asarray(table["id"])
        grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        own = [g for g, p in zip(grams, pivot, strict=True) if not p]
        if not own:
            return kinds.empty_table()
        sizes = np.array([len(g) for g in own])
        flat, starts = np.concatenate(own), np.concatenate([[0], np.cumsum(sizes)[:-1]])
        distance, linked = [], []
        for p in np.flatnonzero(pivot):
            at = np.minimum(np.searchsorted(grams[p], flat), len(grams[p]) - 1)
            both = np.add.reduceat(grams[p][at] == flat, starts, dtype=np.int64)
            union = sizes + len(grams[p]) - both
            distance.append(1 - both / union)
            linked.append(100 * both >= similar * union)
        distance, linked = np.array(distance), np.array(linked)
        least = distance.min(axis=0)
        near = distance <= np.minimum(least + 2 * apart, REACH + apart)
        which, member = np.nonzero(np.vstack([near, least > REACH - apart]))
        rest = which == len(distance)
        centre = pa.array(np.append(ids[pivot], 0)[which], mask=rest)
        similar_ = np.vstack([linked, np.zeros_like(least, bool)])[which, member]
        root = np.full(len(member), table["root"][0].as_py())
        return pa.table([pa.array(root), pa.array(ids[~pivot][member]), centre, pa.array(similar_)], schema=kinds)

    kinds = pa.schema([("root", pa.int64()), ("id", pa.int64()), ("pivot", pa.int64()), ("linked", pa.bool_())])
    placed = rows.unionByName(each).join(sets.select("id", "grams"), "id").select("root", "chunk", "id", "pivot", "grams")
    return placed.groupBy("root", "chunk").applyInArrow(measure, "root bigint, id bigint, pivot bigint, linked boolean")


def _copies(sets: str, left: str, most: int) -> Column:
    """How often the sets of a cell are copied to join it: once, or to each block of its open sets."""
    return F.col(sets) * F.greatest(F.lit(1.0), F.col(left) / most)


def split_cells(cells: DataFrame, sets: DataFrame, most: int, similar: int) -> tuple[DataFrame, DataFrame]:
    """Cells of at most ``most`` sets, where splitting helps, and the links found on the way.

    ``cells`` has ``root`` (the cell) and ``id``; ``sets`` has ``id`` and its sorted hashes ``grams``.
    The first result has ``root, id, linked``: sets marked as linked are connected among each
    other by the second result, links ``a, b``, and need no comparison.  Any other two similar sets meet in a cell.
    Only ids and flags travel by cell; the hashes are fetched by id.
    """
    now = written(cells.select("root", "id", F.lit(False).alias("linked")), "cells")
    done, links, level = now.limit(0), now.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0), 0
    while True:
        sizes = now.groupBy("root").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("open"))
        sizes = written(sizes.where((F.col("n") > most) & (F.col("open") > 0)), "large-cells")
        if sizes.isEmpty():
            return done.unionByName(now), links
        done = done.unionByName(now.join(sizes, "root", "left_anti"))
        found = written(_to_pivots(now.join(sizes, "root"), sets, level, most, similar), "pivot-distances")
        links = links.unionByName(found.where("linked and id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        parts = found.groupBy("root", "pivot").agg(
            F.count("*").alias("all"), F.count_if(~F.col("linked")).alias("left"), F.count_if("linked").alias("similar")
        )
        # Cells without open sets have nothing left to compare.
        copies = F.when(F.col("left") > 0, _copies("all", "left", most)).otherwise(0)
        choice = parts.groupBy("root").agg(F.sum(copies).alias("copies"), F.max(F.struct("similar", "pivot")).alias("best"))
        choice = choice.join(sizes, "root").select(
            "root",
            (F.col("copies") <= WORTH * _copies("n", "open", most)).alias("split"),
            F.col("best.pivot").alias("pivot"),
            (F.col("n") - F.col("best.similar") < F.col("open")).alias("better"),
        )
        choice = written(choice, "cell-choices")
        whole = now.join(choice.where("not split"), "root").join(
            found.where("linked").select("root", "id", "pivot", F.lit(True).alias("similar")), ["root", "id", "pivot"], "left"
        )
        flag = F.when(F.col("better"), F.coalesce("similar", F.lit(False))).otherwise(F.col("linked"))
        done = done.unionByName(whole.select("root", "id", flag.alias("linked")))
        parted = found.join(choice.where("split").select("root"), "root")
        now = written(parted.select(F.xxhash64("root", F.coalesce("pivot", F.lit(level))).alias("root"), "id", "linked"), "cells")
        level += 1
