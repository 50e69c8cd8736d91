"""Exact nearest neighbours of 64-bit codes by multi-index hashing.

Each code is cut into segments, and an index holds every code under each of its
segments.  A search looks up the query's segments, then all values that differ
from them in one bit, in two, and so on.  Once every segment was searched up to
radius r, no code within ``segments * (r + 1) - 1`` bits can have been missed; a
query is done as soon as its k-th verified distance is that small.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.llm.written import written

BITS = 64
#: Flipped values that are made at a time.
PROBES = 4096


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id, code``: a bit for each positive component; longer vectors fold onto 64 bits.

    Null ids, and vectors that are null or empty or hold nulls, have no code.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull())

    def code(batches):
        weights = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        for batch in batches:
            codes = []
            for vector in batch.column(1):
                bits = np.asarray(vector.values) > 0
                bits = np.bitwise_xor.reduce(np.pad(bits, (0, -len(bits) % BITS)).reshape(-1, BITS), axis=0)
                codes.append(int((weights[bits].sum(dtype=np.uint64)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["vec_id", "code"])

    rows = vectors.where(usable).select(F.col("vec_id").cast("bigint"), "embedding")
    return rows.mapInArrow(code, "vec_id bigint, code bigint")


def segment_borders(codes: int) -> list:
    """Where the segments of a code begin and end: each has at most as many bits as tell ``codes`` values apart.

    With wider segments most look-ups would find nothing; narrower ones find more codes in each.
    """
    segments = min(8, max(2, int(np.ceil(BITS / np.log2(max(codes, 2))))))
    return [BITS * k // segments for k in range(segments + 1)]


def _flips(width: int, radius: int):
    """All ways to flip ``radius`` of ``width`` bits, some thousand at a time."""
    found = combinations(range(width), radius)
    while some := list(islice(found, PROBES)):
        yield np.bitwise_or.reduce(np.int64(1) << np.array(some, np.int64).reshape(len(some), radius), axis=1)


def _probes(queries: DataFrame, borders: list, radius: int) -> DataFrame:
    """``query, query_code, segment, value`` for all segment values that differ in ``radius`` bits."""

    def probe(batches):
        for batch in batches:
            ids, codes = (np.asarray(c) for c in batch.columns)
            for segment, (low, high) in enumerate(zip(borders, borders[1:])):
                own = (codes.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << (high - low)) - 1)
                for flips in _flips(high - low, radius):
                    for at in range(0, len(ids), 64):
                        values = own[at : at + 64, None] ^ flips
                        named = [np.repeat(x[at : at + 64], len(flips)) for x in (ids, codes)]
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, named), pa.array(np.full(values.size, segment, np.int32)), pa.array(values.ravel())],
                            ["query", "query_code", "segment", "value"],
                        )

    return queries.select("query", "query_code").mapInArrow(
        probe, "query bigint, query_code bigint, segment int, value bigint"
    )


def nearest(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` (``vec_id, code``) nearest to each row of ``queries``, itself left out.

    Returns ``query_id, rank`` (from 1), ``vec_id, distance``.  Ties go to the
    smallest ids.  With fewer than ``k`` other rows, a query gets them all.
    Rows that repeat an id count once.
    """
    codes = codes.dropDuplicates(["vec_id"])
    # Of equal codes only the smallest ids can be among the nearest; one more, as a query may be one of them.
    kept = codes.withColumn("place", F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))).where(
        F.col("place") <= k + 1
    )
    members = written(kept.drop("place"), "codes")
    total = codes.count()
    borders = segment_borders(total)
    segments = len(borders) - 1
    parts = F.array(*(F.shiftrightunsigned("code", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(borders, borders[1:])))
    index = written(members.select("code").distinct().select("code", F.posexplode(parts).alias("segment", "value")), "code-index")

    left = queries.dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query"), F.col("code").alias("query_code"))
    left = written(left, "queries")
    wanted, done, best = min(k, total - 1), [], None
    nearest_first = Window.partitionBy("query").orderBy("distance", "vec_id")
    for radius in range(max(b - a for a, b in zip(borders, borders[1:])) + 1):
        if wanted < 1 or not left.count():
            break
        # Spark takes the look-ups for as few as the queries; the hints keep it from broadcasting them.
        hits = _probes(left, borders, radius).hint("merge").join(index, ["segment", "value"]).select("query", "query_code", "code").distinct()
        found = hits.hint("merge").join(members, "code").where("query <> vec_id")
        found = found.select("query", "query_code", "vec_id", F.bit_count(F.col("query_code").bitwiseXOR(F.col("code"))).alias("distance"))
        if best is not None:
            found = found.unionByName(best).distinct()
        best = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
        best = written(best, "nearest")
        proven = segments * (radius + 1) - 1
        ready = best.where((F.col("rank") == wanted) & (F.col("distance") <= proven)).select("query")
        done.append(written(best.join(ready, "query"), "done"))
        left = written(left.join(ready, "query", "left_anti"), "queries")
        best = best.join(ready, "query", "left_anti").drop("rank")
    columns = [F.col("query").alias("query_id"), "rank", "vec_id", "distance"]
    if not done:
        none = members.where("false").select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).alias("distance"))
        return none
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(*columns)
